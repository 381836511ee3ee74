"""Named Parquet tables: scanning, replacing, appending, loading and copying."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.sources import files


def scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def load_raw(df: DataFrame, target: str, columns=None) -> int:
    """Drop and recreate an all-text raw table from ``df`` (columns by position); return its rows."""
    if columns is not None:
        df = df.select(*[F.col(src).cast("string").alias(dst) for src, dst in zip(df.columns, columns)])
    stored = replace_table(df, target)
    return stored.count()


def load_if_empty(df: DataFrame, target: str) -> tuple[int, bool]:
    """Load ``df`` only when the target table is missing or has no rows.

    Returns (rows in the target afterwards, whether it was loaded).
    """
    spark = df.sparkSession
    if files.exists(spark, target):
        existing = spark.read.parquet(target)
        if not existing.isEmpty():
            return existing.count(), False
    return load_raw(df, target), True


def full_refresh(sources: Mapping[str, DataFrame], targets: Mapping[str, str]) -> list[tuple[str, int]]:
    """Replace every target with a complete copy of its source; return rows copied per table."""
    copied = []
    for name, df in sources.items():
        copied.append((name, load_raw(df, targets[name])))
    return copied
