"""Near duplicates by min-max hashing: both ends of every permutation of a text's shingles count.

The smallest and the largest shingle under a permutation are as good as two independent samples, so
signatures need half the hash evaluations of plain MinHash. Texts that agree on a band of minima or of
maxima are candidates, and every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.llm.hashing import WORD_BASE, hash_spans, running_sums, scramble, window_hashes, word_hashes
from roadwx.llm.near_copies import SKETCH_BITS, parity_sketch
from roadwx.llm.texts import by_batch, documents, text_rows
from roadwx.operators.components import component_roots
from roadwx.session import stored

SHINGLE_WORDS = 3
#: Two texts link when 100 * shared >= SIMILARITY * all distinct shingles.
SIMILARITY = 85
#: Values that must agree for two texts to meet in a band, and permutations evaluated. A pair just at the
#: limit agrees on a band with a chance of 0.85 ** 6 = 0.38, so it misses all 32 bands 3 times in 10 million.
BAND_VALUES, PERMUTATIONS = 6, 96

SIGNED = "doc_id long, n_shingles long, set_id binary, sketch array<long>, bands array<long>"


def shingle_sets(texts: pa.StringArray) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle, an empty one none."""
    words, begins = word_hashes(texts, lower=True)
    hashes, sums = window_hashes(words, SHINGLE_WORDS), running_sums(words, WORD_BASE)
    return [
        np.unique(hashes[start:end - SHINGLE_WORDS + 1]) if end - start >= SHINGLE_WORDS
        else hash_spans(sums, np.array([start]), np.array([end]), WORD_BASE) if end > start else hashes[:0]
        for start, end in zip(begins[:-1], begins[1:])]


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Band keys of non-empty shingle sets, one row per set; each key stands for BAND_VALUES minima or maxima."""
    shingles = np.concatenate(sets)
    begins = np.cumsum([0, *map(len, sets[:-1])])
    factors = scramble(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
    ends = np.empty((2, PERMUTATIONS, len(sets)), np.uint64)
    for at, factor in enumerate(factors):
        permuted = shingles * factor
        np.minimum.reduceat(permuted, begins, out=ends[0, at])
        np.maximum.reduceat(permuted, begins, out=ends[1, at])
    values = scramble(ends.reshape(-1, BAND_VALUES, len(sets)))
    keys = np.repeat(np.arange(len(values), dtype=np.uint64)[:, None], len(sets), axis=1)
    for part in range(BAND_VALUES):
        keys = scramble(keys * np.uint64(31) + values[:, part])
    return np.ascontiguousarray(keys.T).view(np.int64)


def signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of texts; those without words have no bands."""
    for batch in batches:
        sets = shingle_sets(batch.column(1))
        bands: list = [None] * len(sets)
        used = [at for at, own in enumerate(sets) if len(own)]
        if used:
            for at, keys in zip(used, band_keys([sets[at] for at in used])):
                bands[at] = keys
        digests = [blake2b(own.tobytes(), digest_size=16).digest() for own in sets]
        longs = pa.list_(pa.int64())
        yield pa.record_batch(
            [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()),
             pa.array(map(parity_sketch, sets), longs), pa.array(bands, longs)],
            ["doc_id", "n_shingles", "set_id", "sketch", "bands"])


def set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            [batch.column(0), pa.array([own.tobytes() for own in shingle_sets(batch.column(1))], pa.binary())],
            ["doc_id", "shingles"])


def alike(sets_a: pa.Array, sets_b: pa.Array) -> pa.Array:
    """Whether two full shingle sets link."""
    linked = []
    for a, b in zip(sets_a, sets_b):
        a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        linked.append(100 * shared >= SIMILARITY * (len(a) + len(b) - shared))
    return pa.array(linked, pa.bool_())


def may_link(a: str, b: str) -> Column:
    """Whether sizes and parity sketches leave room for a link; they never rule out a real one.

    Sketches differ in no more bits than their sets in shingles. As part of a join, this keeps
    implausible pairs from being written.
    """
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = sum(F.bit_count(F.get(f"{a}.sketch", F.lit(at)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(at))))
                    for at in range(SKETCH_BITS // 64))
    return (100 * F.least(*sizes) >= SIMILARITY * F.greatest(*sizes)) & (
        (100 + SIMILARITY) * differing <= (100 - SIMILARITY) * (sizes[0] + sizes[1]))


def minmax_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of three-word shingles have a Jaccard similarity of 0.85 or more.

    Letters A-Z compare without case. Texts with equal sets are one from the start, so a text that is copied
    very often costs no more than a single one. A text first meets the leader, the first text, of the band that it
    shares most with. Then groups meet the leaders of other groups, one pair for two groups, until no round adds a link.
    So a large group of near copies connects in linear work. Only texts still apart meet all others in their bands.

    One row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept``, true for the smallest. Null and empty texts have no shingles and no links. Rows without
    an id stay alone, kept, with a null component. Rows that share an id count as linked. An empty table gives no rows.
    """
    rows = text_rows(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    signed = stored(by_batch(rows, signature_batches, SIGNED), "signatures")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(usable.groupBy("set_id").agg(F.min("doc_id").alias("class_id")), "set-classes")
    first = usable.join(classes.withColumnRenamed("set_id", "class_set"), F.expr("doc_id = class_id AND set_id = class_set"), "left_semi")
    first = stored(first.dropDuplicates(["doc_id"]), "class-signatures")
    sketches = first.select("doc_id", "n_shingles", "sketch")

    members = first.select(F.explode("bands").alias("band"), "doc_id")
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(members.join(shared, "band", "left_semi"), "shared-bands")
    contested = members.select("doc_id").distinct()
    sets = stored(by_batch(rows.join(contested, "doc_id", "left_semi"), set_batches, "doc_id long, shingles binary")
                  .dropDuplicates(["doc_id"]), "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
        other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
        known = pairs.join(one, "a").join(other, "b")
        return stored(known.where(F.arrow_udf(alike, "boolean")("set_a", "set_b")).select("a", "b"), "confirmed-links")

    links = roots = None
    while True:
        rooted = with_roots(members, roots)
        leaders = rooted.groupBy("band").agg(F.min(F.struct("root", "doc_id")).alias("leader"))
        leaders = leaders.select(F.col("band").alias("leader_band"), F.col("leader.root").alias("leader_root"), F.col("leader.doc_id").alias("a"))
        apart = rooted.join(leaders, F.expr("band = leader_band AND root != leader_root")).withColumnRenamed("doc_id", "b")
        shared = apart.groupBy("root", "leader_root", "a", "b").agg(F.count(F.lit(1)).alias("bands"))
        closest = F.max_by(F.struct("a", "b"), "bands").alias("pair")
        meetings = shared.groupBy(*["root", "leader_root"][:1 if links is None else 2]).agg(closest).select("pair.*")
        one, other = sketches.alias("one"), sketches.alias("other")
        found = confirmed(
            meetings.join(one, F.col("a") == F.col("one.doc_id"))
            .join(other, (F.col("b") == F.col("other.doc_id")) & may_link("one", "other")).select("a", "b"))
        if links is not None and found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        roots = component_roots(links, "a", "b")

    mixed = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    left = stored(rooted.join(mixed, "band", "left_semi").join(sketches, "doc_id"), "bands-apart")
    one, other = left.alias("one"), left.alias("other")
    meet = F.expr("one.band = other.band AND one.doc_id < other.doc_id AND one.root != other.root")
    pairs = one.join(other, meet & may_link("one", "other"))
    found = confirmed(pairs.select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct())
    if not found.isEmpty():
        roots = component_roots(links.unionByName(found), "a", "b")

    component = F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.coalesce("root", "class_id", "doc_id")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
        .join(roots, F.col("class_id") == F.col("node"), "left")
        .select(F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"))
    )


def with_roots(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Band members with the smallest id that each is linked to so far."""
    if roots is None:
        return members.withColumn("root", F.col("doc_id"))
    known = members.join(roots, F.col("doc_id") == F.col("node"), "left")
    return stored(known.select("band", "doc_id", F.coalesce("root", "doc_id").alias("root")), "rooted-bands")


def document_minmax_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set, the group of near copies it belongs to, and whether it stays."""
    return minmax_copies(documents(spark, folder))
