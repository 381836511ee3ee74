"""What the text operators share: word rule, input columns and small-batch Arrow steps."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.session import configure, ship_package, stored
from roadwx.sources.tables import scan

#: A word is a run of characters other than the space and the ASCII controls \t \n \v \f \r.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

#: A text runs to megabytes, so Arrow batches hold few rows.
ROWS_PER_BATCH = 256

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return scan(spark, folder, "documents")


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator needs, under fixed names; a null text counts as empty."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def with_row_keys(docs: DataFrame, key: str, id_col: str = "doc_id") -> DataFrame:
    """The different rows of a table, each with a number of its own in the column ``key``.

    The number is the row's id, unless that is null or several rows have it; such rows get a hash of all their
    columns instead. Of rows that are equal in every column one is left. Only rows with a repeated id are shuffled.
    """
    repeated = stored(docs.groupBy(id_col).count().where(f"count > 1 OR {id_col} IS NULL").select(F.col(id_col).alias(key)), "repeated-ids")
    same_id = docs[id_col].eqNullSafe(repeated[key])
    plain = docs.join(repeated, same_id, "left_anti").withColumn(key, F.col(id_col).cast("long"))
    odd = docs.join(repeated, same_id, "left_semi").distinct()
    return plain.unionByName(odd.withColumn(key, F.xxhash64(*docs.columns)))


def by_batch(
    df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str,
    rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """``mapInArrow`` with batches small enough for very long texts.

    The batch size is a session setting that holds when a job starts, so a plan that mixes
    long and short rows keeps the small default.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return df.mapInArrow(step, schema)


def training_rows(id_col: Column, folds: int, held_out: int) -> Column:
    """Whether a row may be learned from: crc32 of its id as text, modulo ``folds``, isn't ``held_out``."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds != held_out, F.lit(True))
