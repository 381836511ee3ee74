"""How far the vocabularies of sources differ within each language, and which terms set a source apart."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwx.llm.texts import by_batch, documents
from roadwx.session import stored

#: Documents of a language that a term must occur in to be kept.
LEAST_DOCUMENTS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Terms that a task counts before it hands them on; bounds memory, not the result.
COUNTED_TERMS = 1_000_000
#: Terms of one language that a task compares, about.
SLICE_TERMS = 25_000
#: Index entries that are scattered at once.
SCATTERED = 1_000_000

#: A term is a run of ASCII letters and of bytes beyond ASCII. All other bytes become spaces, and A-Z become a-z.
TERM_BYTES = bytes(byte if byte > 127 or chr(byte).islower() else byte + 32 if chr(byte).isupper() else 32 for byte in range(256))


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that hold it, by language and source."""
    occurrences: dict[tuple, Counter] = defaultdict(Counter)
    holders: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            docs = holders[lang, source]
            columns = [pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                       pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64()),
                       pa.array([docs[term] for term in counts], pa.int64())]
            yield pa.record_batch(columns, ["lang", "source", "term", "count", "docs"])
        occurrences.clear()
        holders.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.translate(TERM_BYTES).split()
            occurrences[lang, source].update(terms)
            holders[lang, source].update(set(terms))
        if sum(map(len, occurrences.values())) > COUNTED_TERMS:
            yield from counted()
    yield from counted()


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), worked out three digits at a time so that nothing overflows."""
    digits, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        rest = rest * 1000
        digits, rest = digits * 1000 + rest // total, rest % total
    return digits + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def share_of(counts: pa.Array, totals: pa.Array) -> pa.Array:
    return pa.array(share(counts.to_numpy(), totals.to_numpy()))


def slice_gaps(terms: pa.Table, peers: pa.Table) -> pa.Table:
    """Gap of every source to every other one, summed over the terms of one slice of a language's index.

    A source starts with the gaps of two sources that both lack all terms. Its own terms and those of each
    peer then replace a zero count on one side. Last, the source scatters its terms: for each one, the index
    row gives the peers that share it, and what both counts change together is added to these peers' sums.
    """
    names, total = peers["source"].combine_chunks(), np.maximum(peers["total"].to_numpy(), 1)
    zero = share(np.zeros_like(total), total)
    rows = terms["postings"].combine_chunks()
    flat = rows.flatten()
    sizes = pc.list_value_length(rows).to_numpy().astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    peer = pc.index_in(flat.field("source"), names).to_numpy().astype(np.int64)
    p = share(flat.field("count").to_numpy(), total[peer])
    term = np.repeat(np.arange(len(sizes)), sizes)

    order = np.lexsort((p, peer))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(peer[order]) != 0) | (np.diff(p[order]) != 0)
    level = order[new]
    level_peer, level_p = peer[level], p[level]
    level_terms = np.diff(np.append(np.flatnonzero(new), len(order)))
    own_terms = np.searchsorted(peer[order], np.arange(len(names) + 1))
    own_levels = np.searchsorted(level_peer, np.arange(len(names) + 1))

    found = []
    for at, lacking in enumerate(zero):
        both_lack = gap(lacking, zero)
        sums = both_lack * len(sizes)
        for own in range(own_levels[at], own_levels[at + 1]):
            sums += level_terms[own] * (gap(level_p[own], zero) - both_lack)
        np.add.at(sums, level_peer, level_terms * (gap(lacking, level_p) - both_lack[level_peer]))
        mine = order[own_terms[at]:own_terms[at + 1]]
        for part in np.array_split(mine, sizes[term[mine]].sum() // SCATTERED + 1):
            length = sizes[term[part]]
            shared = np.repeat(begins[term[part]] - np.cumsum(length) + length, length) + np.arange(length.sum())
            other, own_p = peer[shared], np.repeat(p[part], length)
            np.add.at(sums, other, gap(own_p, p[shared]) - gap(own_p, zero[other]) - gap(lacking, p[shared]) + both_lack[other])
        found.append(sums)
    count = len(names)
    lang = pa.array(peers["lang"].to_pylist()[:1] * count * count, pa.string())
    source = names.take(pa.array(np.repeat(np.arange(count), count)))
    item = names.take(pa.array(np.tile(np.arange(count), count)))
    return pa.table({"lang": lang, "source": source, "item": item, "value": np.concatenate(found)})


def source_divergences(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Compare the term shares of all sources of a language with each other and with the whole language.

    Only terms in at least ``least_documents`` documents of the language count. A term's share is smoothed by one
    occurrence and written in parts of 10**9; the gap between shares p and q is floor((p - q)**2 / q), exactly.

    Rows: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from 1 by value, then item.
    Part ``pair`` has every other source of the language with the gaps of all kept terms summed; part ``term``
    the ``top_terms`` terms that the source uses more than its language does. Null texts, languages and sources
    count as empty ones. A source without kept terms has no part ``term``; a source alone in its language has
    no pairs. Repeated rows are documents of their own.
    """
    rows = docs.select(*[F.coalesce(docs[column], F.lit("")).alias(name) for column, name in
                         ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = by_batch(rows.withColumn("text", F.col("text").cast("binary")), count_batches,
                       "lang string, source string, term string, count long, docs long")
    index = stored(
        counted.repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(
            F.sum("docs").alias("docs"), F.sum("count").alias("count"),
            F.collect_list(F.struct("source", "count")).alias("postings"))
        .where(F.col("docs") >= least_documents).drop("docs"), "term-index")

    langs = index.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("count").alias("lang_count"))
    used = index.select("lang", F.inline("postings")).groupBy("lang", "source").agg(F.sum("count").alias("count"))
    groups = rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
    terms = F.coalesce("terms", F.lit(0))
    groups = stored(groups.select(
        "lang", "source", (F.coalesce("count", F.lit(0)) + terms).alias("total"),
        (F.coalesce("lang_count", F.lit(0)) + terms).alias("lang_total"),
        F.ceil(F.greatest(terms, F.lit(1)) / SLICE_TERMS).alias("slices")), "sources")

    slices = groups.select("lang", "slices").distinct()
    dealt = index.join(slices, "lang").withColumn("slice", F.pmod(F.xxhash64("term"), "slices"))
    peers = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "source", "total")
    pairs = (
        dealt.select("lang", "slice", "postings").groupBy("lang", "slice")
        .cogroup(peers.groupBy("lang", "slice")).applyInArrow(slice_gaps, "lang string, source string, item string, value long")
        .where("source != item").groupBy("lang", "source", "item")
        .agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("long").alias("value"))
    )

    shares = F.arrow_udf(share_of, "long")
    excess = (
        index.select("lang", "term", F.col("count").alias("lang_count"), F.inline("postings")).join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), shares("count", "total").alias("p"),
                shares("lang_count", "lang_total").alias("q"))
        .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(part: str, rows: DataFrame) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked("pair", pairs).unionByName(ranked("term", excess).where(F.col("rank") <= top_terms))


def document_source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of all documents, language by language."""
    return source_divergences(documents(spark, folder))
