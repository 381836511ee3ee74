"""Global numbering and first-row-per-key selection without single-task bottlenecks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwx.functions._util import as_col
from roadwx.session import stored

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def surrogate_key(df: DataFrame, order_by: Sequence, name: str = "row_key",
                  partitions: int | None = None, position: Sequence | None = None) -> DataFrame:
    """Number every row 1..N without gaps in ``order_by`` order, as ``name`` (BIGINT).

    ``row_number()`` over an unpartitioned window moves every row into one task.
    Instead rows are range-partitioned on the sort key (plus the scan position,
    so even a key repeated across a third of the table splits evenly), sorted
    inside each partition and indexed there; each partition's offset is the
    running total of the earlier partitions' sizes. That table has one row per
    partition, so broadcasting it is bounded by the partition count.

    ``position`` names columns that tell stored rows apart (file hash and row
    index of the scan, see ``row_position``); it is the last tie-break, which
    keeps many identical copies of one record from landing in one partition.
    Without it the tie-break is a hash of all columns. Rows equal in every
    sort column are numbered in an unspecified order. The indexed rows are
    stored once on shared storage; sizes, offsets and the result all come from
    these stored rows, so they always agree.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if position:
        tiebreak = [as_col(c) for c in position]
    else:
        tiebreak = [F.xxhash64(*[F.col(c) for c in df.columns])]
    positioned = df.select("*", *[t.alias(f"__pos{i}") for i, t in enumerate(tiebreak)])
    order = [as_col(c) for c in order_by] + [F.col(f"__pos{i}") for i in range(len(tiebreak))]
    indexed = stored(
        positioned.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright(F.col("__mid"), _INDEX_BITS))
        .withColumn("__idx", F.col("__mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
        .drop("__mid", *[f"__pos{i}" for i in range(len(tiebreak))]), "numbered-rows")
    sizes = indexed.groupBy("__part").agg((F.max("__idx") + 1).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    )
    numbered = indexed.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__idx") + 1).cast("long")
    )
    return numbered.drop("__part", "__idx", "__offset")


def row_position(scan: DataFrame) -> list:
    """Deterministic position columns of a Parquet scan: file path hash and row index.

    Must be applied to the scan itself, where the hidden ``_metadata`` column exists.
    """
    return [F.xxhash64(scan["_metadata.file_path"]), scan["_metadata.row_index"]]


def empty_last(c) -> list[Column]:
    """Sort keys that order a text column ascending with NULL and '' after any other value."""
    col = as_col(c)
    return [col.isNull() | (col == F.lit("")), col]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one whole row per ``keys``: the one whose ``order_by`` values are smallest.

    Written as ``row_number() == 1`` over a window partitioned by the keys,
    which Spark plans with a WindowGroupLimit on both sides of the shuffle:
    each map task already keeps a single row per key, so a key repeated many
    times (a re-appended day) ships one candidate per task, not every copy.
    The survivor depends only on the values, never on arrival order; rows
    tied on every order value are interchangeable.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn("__rank", F.row_number().over(window))
    return ranked.where(F.col("__rank") == 1).drop("__rank")


def first_in_text_order(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with the text ``columns`` of the row that comes first by them, '' after any other value.

    Unlike ``keep_first`` this is an aggregate, so a caller that reads none of ``columns`` doesn't make Spark read,
    shuffle and compare them.
    """
    ranked = F.struct(*[part.alias(f"{name}{c}") for c in columns for name, part in zip(("empty_", ""), empty_last(c))])
    return df.groupBy(*keys).agg(F.min(ranked).alias("__first")).select(*keys, *[F.col("__first")[c].alias(c) for c in columns])
