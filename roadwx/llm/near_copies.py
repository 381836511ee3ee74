"""Near copies: a similarity join on word shingles through parity sketches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from math import ceil, log, log1p
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.llm.hashing import WORD_BASE, hash_spans, running_sums, scramble, window_hashes, word_hashes
from roadwx.llm.texts import by_batch, documents, text_rows
from roadwx.operators.components import component_roots
from roadwx.session import stored

SHINGLE_WORDS = 5
#: Two texts link when 100 * shared >= SIMILARITY * all distinct shingles.
SIMILARITY = 80
#: Upper size of band b is BAND_BASE * BAND_RATIO ** b.
BAND_BASE, BAND_RATIO = 4, 1.5
#: Shingles that a block of the sketch holds at the upper size of its band, about.
BLOCK_SHINGLES = 7
#: Blocks each document offers for matching in a band. A pair just at the limit leaves a block
#: untouched with a chance of 0.2 or more, so all of these differ about once in a million pairs.
BLOCKS = 60
#: Chance that a pair just at the limit differs in all wide blocks.
MISSED = 1e-6
SKETCH_BITS = 1024

SKETCHED = "doc_id long, n_shingles long, set_id binary, sketch array<long>, keys array<long>"


def shingle_sets(texts: pa.StringArray) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle, an empty one none."""
    words, begins = word_hashes(texts, lower=True)
    hashes = window_hashes(words, SHINGLE_WORDS)
    sums = running_sums(words, WORD_BASE)
    sets = []
    for start, end in zip(begins[:-1], begins[1:]):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(hashes[start:end - SHINGLE_WORDS + 1]))
        elif end > start:
            sets.append(hash_spans(sums, np.array([start]), np.array([end]), WORD_BASE))
        else:
            sets.append(hashes[:0])
    return sets


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per cell: whether an odd number of shingles fall in it, so each differing shingle flips at most one."""
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def band_limit(band: int) -> int:
    return int(BAND_BASE * BAND_RATIO ** band)


def bands(size: int) -> list[int]:
    """The band of a set, and the next ones where a similar larger set may lie."""
    band = 0
    while band_limit(band) < size:
        band += 1
    found = [band]
    while band_limit(band) < size * 100 // SIMILARITY:
        band += 1
        found.append(band)
    return found


def narrow_blocks(band: int) -> tuple[int, int]:
    """Blocks of a partition, and blocks to draw, for the first matching."""
    limit = band_limit(band)
    return max(2 * limit * (100 - SIMILARITY) // (100 + SIMILARITY) + 1 if limit < 40 else 0, -(-limit // BLOCK_SHINGLES)), BLOCKS


def wide_blocks(band: int) -> tuple[int, int]:
    """Blocks of a partition, and blocks to draw, for the last matching.

    A wide block holds about twice the shingles of a narrow one, so unlike texts seldom agree on it. The
    linked pairs that differ most within a band are a set at its limit and one inside it. As many blocks
    are drawn as keep the chance that these differ in all of them at ``MISSED``.
    """
    differing = max(1, band_limit(band) * (100 - SIMILARITY) // 100)
    count = differing * 2 // 5 + 2
    return count, ceil(log(MISSED) / log1p(-(1 - 1 / count) ** differing))


def block_keys(shingles: np.ndarray, band: int, count: int, blocks: int) -> np.ndarray:
    """Hashes of ``blocks`` sketch blocks of one band, from partitions into ``count``.

    A partition deals the shingles into blocks, and a block's value is the XOR of its shingles'
    hashes. Two sets agree on all blocks that none of their differing shingles hit. Small bands
    have few blocks, so they use several independent partitions. Blocks without shingles say nothing.
    """
    keys = []
    for partition in range(-(-blocks // count)):
        wanted = min(count, blocks - partition * count)
        mixed = scramble(shingles + np.uint64((partition + 1) * 0x9E3779B97F4A7C15 % 2**64))
        block = ((mixed >> np.uint64(32)) % np.uint64(count)).astype(np.int64)
        used = block < wanted
        order = np.argsort(block[used], kind="stable")
        ordered = block[used][order]
        if len(ordered):
            first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            values = np.bitwise_xor.reduceat(mixed[used][order], first)
            keys.append(scramble(values ^ scramble((ordered[first] + (partition << 20) + (band << 40)).astype(np.uint64))))
    return np.concatenate(keys)


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch.column(1))
        keys = [np.concatenate([block_keys(own, band, *narrow_blocks(band)) for band in bands(len(own))]).view(np.int64) if len(own) else
                np.empty(0, np.int64) for own in sets]
        yield pa.record_batch(
            [batch.column(0), pa.array([len(own) for own in sets], pa.int64()),
             pa.array([blake2b(own.tobytes(), digest_size=16).digest() for own in sets], pa.binary()),
             pa.array([parity_sketch(own) for own in sets], pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_id", "sketch", "keys"])


def set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [own.tobytes() for own in shingle_sets(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def wide_key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(own.as_buffer(), np.uint64) for own in batch.column(2)]
        keys = [np.concatenate([block_keys(own, band, *wide_blocks(band)) for band in bands(len(own))]).view(np.int64) for own in sets]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "root", "keys"])


def may_link(a: str, b: str) -> Column:
    """Whether the sizes and sketches of two rows leave room for a link.

    Sketches never differ in more bits than their sets in shingles. As a plain expression this is
    part of the join that pairs the rows, so pairs that fail are never written or shuffled.
    """
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    words = range(SKETCH_BITS // 64)
    distance = reduce(add, [F.bit_count(F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i)))) for i in words])
    return (100 * F.least(*sizes) >= SIMILARITY * F.greatest(*sizes)) & (
        (100 + SIMILARITY) * distance <= (100 - SIMILARITY) * (sizes[0] + sizes[1]))


def exact_test(sets_a: pa.Array, sets_b: pa.Array) -> pa.Array:
    """Whether 100 * shared >= SIMILARITY * union for each pair of shingle sets."""
    linked = []
    for a, b in zip(sets_a, sets_b):
        a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        linked.append(100 * shared >= SIMILARITY * (len(a) + len(b) - shared))
    return pa.array(linked, pa.bool_())


def linked_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose shingle sets really link."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(a, "a").join(b, "b").where(F.arrow_udf(exact_test, "boolean")("set_a", "set_b")).select("a", "b")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Letters A-Z compare without case. Texts with equal sets are one from the start. Every other set
    offers blocks of its parity sketch in its size band. A document is first compared with the one
    it shares most blocks with, of those that come first in a block. Then, block by block, documents
    outside the first component are compared with a member of it. So large groups connect in linear
    work. Documents that still share a block with another component are matched, all with all, on wider
    blocks. Pairs whose sketches differ too much are dropped, and all others are verified on the full sets.

    One row per input row: ``id_col``, ``n_shingles``, ``component_id``, the smallest id reachable by
    links, the document itself included. Null and empty texts have no shingles and no links.
    Rows without an id stay alone with a null component. Rows that share an id count as linked.
    """
    rows = text_rows(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    sketched = stored(by_batch(rows, sketch_batches, SKETCHED), "sketches")
    usable = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(usable.groupBy("set_id").agg(F.min("doc_id").alias("class_id")), "set-classes")
    heads = usable.join(classes, (usable.doc_id == classes.class_id) & (usable.set_id == classes.set_id), "left_semi")
    heads = heads.dropDuplicates(["doc_id"])
    narrow = stored(heads.select("doc_id", "n_shingles", "sketch"), "class-sketches")
    blocks = heads.select(F.explode("keys").alias("key"), "doc_id")

    def plausible(pairs: DataFrame) -> DataFrame:
        one, other = narrow.alias("one"), narrow.alias("other")
        known = pairs.join(one, F.col("a") == F.col("one.doc_id"))
        return known.join(other, (F.col("b") == F.col("other.doc_id")) & may_link("one", "other")).select("a", "b")

    ends = blocks.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = stored(blocks.join(ends.select("key", "low"), "key"), "shared-blocks")
    contested = shared.select("doc_id").distinct()
    sets = stored(
        by_batch(rows.join(contested, "doc_id", "left_semi"), set_batches, "doc_id long, shingles binary")
        .dropDuplicates(["doc_id"]), "shingle-sets")

    mates = shared.where("low < doc_id").groupBy("doc_id", "low").agg(F.count(F.lit(1)).alias("blocks"))
    closest = mates.groupBy("doc_id").agg(F.max_by("low", "blocks").alias("low"))
    links = stored(linked_pairs(plausible(closest.select(F.col("low").alias("a"), F.col("doc_id").alias("b"))), sets), "linked")
    roots = component_roots(links, "a", "b")

    def rooted(roots: DataFrame) -> DataFrame:
        known = shared.join(roots, F.col("doc_id") == F.col("node"), "left")
        return stored(known.select("key", "doc_id", F.coalesce("root", "doc_id").alias("root")), "rooted-blocks")

    def split_keys(blocks: DataFrame) -> DataFrame:
        return blocks.groupBy("key").agg(F.min("root").alias("first"), F.max("root").alias("last")).where("first < last").select("key")

    owned = rooted(roots)
    centres = owned.groupBy("key").agg(F.min(F.struct("root", "doc_id")).alias("centre")).select(
        F.col("key").alias("centre_key"), F.col("centre.root").alias("centre_root"), F.col("centre.doc_id").alias("a"))
    apart = owned.join(centres, F.expr("key = centre_key AND root != centre_root"))
    more = stored(linked_pairs(plausible(apart.select("a", F.col("doc_id").alias("b")).distinct()), sets), "linked")
    links = links.unionByName(more)
    roots = component_roots(links, "a", "b")

    owned = rooted(roots)
    undecided = owned.join(split_keys(owned), "key", "left_semi").select("doc_id", "root").distinct()
    wide = by_batch(sets.join(undecided, "doc_id").select("doc_id", "root", "shingles"), wide_key_batches, "doc_id long, root long, keys array<long>")
    wide = stored(wide, "wide-blocks").select("doc_id", "root", F.explode("keys").alias("key"))
    wide = stored(wide.join(split_keys(wide), "key", "left_semi").join(narrow, "doc_id"), "unconnected-mates")
    one, other = wide.alias("one"), wide.alias("other")
    rest = one.join(other, F.expr("one.key = other.key AND one.doc_id < other.doc_id AND one.root != other.root") & may_link("one", "other"))
    rest = rest.select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()
    found = stored(linked_pairs(rest, sets), "linked")
    if not found.isEmpty():
        roots = component_roots(links.unionByName(found), "a", "b")

    return (
        sketched.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
        .join(roots, F.col("class_id") == F.col("node"), "left")
        .select(F.col("doc_id").alias(id_col), "n_shingles",
                F.when(F.col("n_shingles") > 0, F.coalesce("root", "class_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set and the group of near copies it belongs to."""
    return near_copies(documents(spark, folder))
