"""Exact duplicates: frequent texts are settled map-side, all others by a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.llm.texts import by_batch, documents, text_rows
from roadwx.session import stored

#: Counters of each task's summary, and the most digests that can count as frequent.
COUNTERS = 1000


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """Find texts that are identical byte for byte; of each group the largest id stays.

    Texts are compared by SHA-256. Misra-Gries summaries of ``counters`` entries, one
    per task, are summed to find digests that hold over 2/``counters`` of all rows. At
    most ``counters`` digests can qualify, so their groups are counted exactly and
    broadcast; rows of these digests never reach a shuffle. All other groups are too
    small to burden one task and are aggregated and joined in the ordinary way.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``. A null text equals the empty text. A null id ranks below every other
    id. Rows that repeat both id and text get the same answer. An empty table gives none.
    """
    rows = text_rows(docs, id_col, text_col)
    digests = stored(rows.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")), "digests")
    total = digests.count()
    frequent = (
        by_batch(digests.select("digest"), lambda batches: frequent_values(batches, counters), "digest binary, seen long")
        .groupBy("digest").agg(F.sum("seen").alias("seen"))
        .where((F.col("seen") * counters >= total) & (F.col("seen") > 1)).select("digest")
    )
    group = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    settled = stored(digests.join(F.broadcast(frequent), "digest").groupBy("digest").agg(*group), "frequent-groups")
    marked = digests.join(F.broadcast(settled), "digest", "left")
    rest = marked.where("group_size IS NULL").select("digest", "doc_id")
    groups = rest.groupBy("digest").agg(*group)
    return (
        marked.where("group_size IS NOT NULL").unionByName(rest.join(groups, "digest"))
        .select(
            F.col("doc_id").alias(id_col), "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def frequent_values(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Misra-Gries: any value with over 1/(counters + 1) of a task's rows keeps a counter."""
    seen: dict[bytes, int] = {}
    for batch in batches:
        for value in batch.column(0).to_pylist():
            if value in seen:
                seen[value] += 1
            elif len(seen) < counters:
                seen[value] = 1
            else:
                seen = {key: count - 1 for key, count in seen.items() if count > 1}
    if seen:
        yield pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["digest", "seen"])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical documents and which one of each stays."""
    return exact_copies(documents(spark, folder))
