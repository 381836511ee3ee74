"""The input tables of a folder, as the jobs read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwx.plans.models import raw_accidents
from roadwx.session import configure_text_tables
from roadwx.sources.tables import scan

ACCIDENT_RECORDS = "accident_records"
WEATHER_HOURLY = "weather_hourly"
WEATHER_PAYLOADS = "weather_payloads"
LEDGER_LINES = "ledger_lines"
PROVIDER_RESPONSES = "provider_responses"


def accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Raw accidents: records of the original files with every field stripped."""
    configure_text_tables(spark)
    return raw_accidents(scan(spark, folder, ACCIDENT_RECORDS), with_position=True)


def weather_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stored raw weather rows, all text."""
    configure_text_tables(spark)
    return scan(spark, folder, WEATHER_HOURLY)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure_text_tables(spark)
    return scan(spark, folder, name)


def raw_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored raw accident table (already stripped), with its scan position for keying."""
    from roadwx.operators.keys import row_position
    from roadwx.plans.models import POSITION_COLUMNS
    from roadwx.schemas import ACCIDENT_COLUMNS

    stored = spark.read.parquet(path)
    return stored.select(*ACCIDENT_COLUMNS, *[p.alias(n) for p, n in zip(row_position(stored), POSITION_COLUMNS)])
