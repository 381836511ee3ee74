"""Repeated passages: find every fixed-length word window seen in an earlier document and cut it out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.llm.hashing import sliding_minimum, window_hashes, word_hashes
from roadwx.llm.texts import WORD, by_batch, documents, text_rows
from roadwx.session import ship_package, stored

WINDOW = 50
#: Words of the short windows whose smallest hash marks a long window. Equal long windows share it.
ANCHOR_WORDS = 16
#: Longest run of windows in one row; only periodic text comes near it.
SEGMENT_WINDOWS = 64

SEGMENT = "anchor long, doc_id long, first int, hashes binary"


def window_segments(texts: pa.StringArray, doc_ids: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: (anchors, doc ids, first word in the document, sizes, hashes)."""
    words, begins = word_hashes(texts)
    hashes = window_hashes(words, window)
    short = min(ANCHOR_WORDS, window)
    anchors = sliding_minimum(window_hashes(words, short), window - short + 1)
    doc = np.repeat(np.arange(len(texts)), np.diff(begins))[:len(hashes)]
    start = np.arange(len(hashes))
    inside = start + window <= begins[doc + 1]
    hashes, anchors, doc, start = hashes[inside], anchors[inside], doc[inside], start[inside]
    new = np.ones(len(hashes), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
    run = np.flatnonzero(new)
    since = np.arange(len(hashes)) - np.repeat(run, np.diff(np.append(run, len(hashes))))
    at = np.flatnonzero(since % SEGMENT_WINDOWS == 0)
    sizes = np.diff(np.append(at, len(hashes)))
    return anchors[at].view(np.int64), doc_ids[doc[at]], (start[at] - begins[doc[at]]).astype(np.int32), sizes, hashes


def anchor_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchors, doc_ids, *_ = window_segments(batch.column(1), batch.column(0).to_numpy(), window)
        pairs = np.unique(np.stack([anchors, doc_ids]), axis=1) if len(anchors) else np.empty((2, 0), np.int64)
        yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["anchor", "doc_id"])


def segment_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchors, doc_ids, first, sizes, hashes = window_segments(batch.column(1), batch.column(0).to_numpy(), window)
        offsets = np.append(0, np.cumsum(sizes) * 8).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(anchors), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)])
        yield pa.record_batch([pa.array(anchors), pa.array(doc_ids), pa.array(first), packed],
                              ["anchor", "doc_id", "first", "hashes"])


def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, variant, owner, hashes) to one row per window with its place in the segment."""
    for batch in batches:
        packed = batch.column(3)
        ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + len(packed) + 1]
        values = np.frombuffer(packed.buffers()[2] or b"", np.int64, count=ends[-1] // 8)[ends[0] // 8:]
        sizes = np.diff(ends) // 8
        places = np.arange(len(values)) - np.repeat((ends[:-1] - ends[0]) // 8, sizes)
        yield pa.record_batch(
            [*[pa.array(np.repeat(batch.column(i).to_numpy(), sizes)) for i in range(3)],
             pa.array(places.astype(np.int32)), pa.array(values)],
            ["anchor", "variant", "owner", "place", "window"])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Word ranges of each document that windows of documents with a smaller id already hold.

    Every window of ``window`` words gets a Rabin-Karp hash. Neighbouring windows with the same
    anchor, the smallest hash of their short windows, travel as one segment. A window can only
    repeat where its anchor does, so segments whose anchor one document alone has are dropped
    after a count. Of equal segments, all but the one of the smallest id repeat in whole; only
    windows of these first ones are then counted singly. A passage that very many documents
    share thus shrinks to one row per task before it is shuffled. Smaller sides are stored before they are
    joined, so Spark splits the segments of a very common phrase over several tasks.

    Returns ``doc_id`` and ``spans``, an array of (from, to) word positions, for documents that have any.
    """
    rows = text_rows(docs, id_col, text_col).where("doc_id IS NOT NULL").withColumn("doc_id", F.col("doc_id").cast("long"))
    shared = stored(
        by_batch(rows, lambda batches: anchor_batches(batches, window), "anchor long, doc_id long")
        .groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high").select("anchor"), "shared-anchors")
    segments = stored(
        by_batch(rows, lambda batches: segment_batches(batches, window), SEGMENT)
        .join(shared, "anchor", "left_semi").withColumn("variant", F.xxhash64("hashes")), "segments")
    key = ["anchor", "variant"]
    firsts = stored(segments.groupBy(*key).agg(F.min("doc_id").alias("owner"), F.max("hashes").alias("hashes")), "variants")
    contested = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    windows = by_batch(
        firsts.join(contested, "anchor", "left_semi").select(*key, "owner", "hashes"), single_windows,
        "anchor long, variant long, owner long, place int, window long")
    earliest = (
        windows.groupBy("anchor", "window").agg(F.min("owner").alias("low"), F.max("owner").alias("high"))
        .where("low < high").select("anchor", "window", "low")
    )
    places = (
        windows.join(earliest, ["anchor", "window"]).where("low < owner")
        .groupBy(*key).agg(F.collect_set("place").alias("places"))
    )
    whole = F.array(F.struct(
        F.col("first").alias("from"), (F.col("first") + F.col("size") - 1 + window).alias("to")))
    single = F.transform("places", lambda place: F.struct(
        (F.col("first") + place).alias("from"), (F.col("first") + place + window).alias("to")))
    found = (
        segments.select(*key, "doc_id", "first", (F.length("hashes") / 8).cast("int").alias("size"))
        .join(stored(firsts.select(*key, "owner").join(places, key, "left"), "repeated-places"), key)
        .select("doc_id", F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(single).alias("spans"))
    )
    return found.where("spans IS NOT NULL").groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def cut_text(text: str, spans: list[dict]) -> tuple[int, int, str]:
    """Words of a text, words removed, and the text without them; merges overlapping spans."""
    words = list(WORD.finditer(text))
    kept, removed, end, at = [], 0, 0, 0
    for span in sorted((span["from"], span["to"]) for span in spans):
        low, high = max(span[0], end), min(span[1], len(words))
        if low >= high:
            continue
        kept.append(text[at:words[low].start()])
        at = words[high].start() if high < len(words) else len(text)
        removed += high - low
        end = high
    kept.append(text[at:])
    return len(words), removed, "".join(kept)


CUT = "struct<n_words: long, n_removed: long, kept_text: string>"


def cut_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = [cut_text(text, own) if own else (len(WORD.findall(text)), 0, text)
            for text, own in zip(texts.to_pylist(), spans.to_pylist())]
    columns = zip(*rows) if rows else ((), (), ())
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.StructArray.from_arrays(
        [pa.array(x, kind) for x, kind in zip(columns, kinds)], ["n_words", "n_removed", "kept_text"])


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, result: str = "cut"
) -> DataFrame:
    """The input rows with a struct column ``result``: ``n_words``, ``n_removed`` and ``kept_text``.

    Each word that a repeated window covers goes; the first document of a passage keeps it, and
    repeats inside one document stay. What is left keeps its white space. A null or empty text has
    no words. Texts shorter than a window and rows without an id stay whole. Rows that share an id
    count as one document: what repeats in one is cut from each.
    """
    ship_package(docs.sparkSession)
    spans = repeated_spans(docs, id_col, text_col, window)
    spans = spans.select(F.col("doc_id").alias("__span_id"), F.col("spans").alias("__spans"))
    text = F.coalesce(docs[text_col], F.lit(""))
    return (
        docs.join(spans, docs[id_col] == spans["__span_id"], "left")
        .withColumn(result, F.arrow_udf(cut_texts, CUT).asNondeterministic()(text, F.col("__spans"))).drop("__span_id", "__spans")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document as repeats of earlier ones, and a digest of the words left."""
    cut = without_repeats(documents(spark, folder).select("doc_id", "text"))
    words = F.trim(F.regexp_replace("cut.kept_text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(words, 256).alias("kept_sha256"))
