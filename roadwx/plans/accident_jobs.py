"""Jobs that stage, join and store the accident/weather data of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.operators.deliveries import delivery_changes
from roadwx.operators.reports import filter_dates
from roadwx.plans import inputs
from roadwx.plans.models import (
    ACCIDENT_WEATHER_JOIN_SQL,
    CELL_TEXT,
    DEDUPLICATED_WEATHER_SQL,
    MART_SQL,
    RAW_ACCIDENTS_SQL,
    STAGED_ACCIDENTS_SQL,
    STAGED_WEATHER_SQL,
    accident_weather_join,
    build_mart,
    stage_accidents,
    stage_weather,
    weather_deduplicate,
)
from roadwx.schemas import ACCIDENT_COLUMNS
from roadwx.session import scratch_dir
from roadwx.sources.tables import replace_table


def staged_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Typed accidents with the gapless key and grid coordinates."""
    return stage_accidents(inputs.accidents(spark, folder))


def staged_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, typed hourly weather with join keys and labels."""
    return stage_weather(inputs.weather_rows(spark, folder))


def deduplicated_weather(spark: SparkSession, folder: str) -> DataFrame:
    """One whole raw weather row per raw place and time text."""
    return weather_deduplicate(inputs.weather_rows(spark, folder))


def accident_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The gapless key beside the raw id, date and time text it was ordered by."""
    staged = stage_accidents(inputs.accidents(spark, folder))
    return staged.select(
        "id_accidente",
        "id_source_record",
        F.date_format("data_inversa", "yyyy-MM-dd").alias("data_inversa"),
        "horario",
    )


def accidents_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged accident with the weather of its grid cell and hour, or NULLs."""
    staged = stage_accidents(inputs.accidents(spark, folder))
    return accident_weather_join(staged, stage_weather(inputs.weather_rows(spark, folder), events=staged, keep=CELL_TEXT))


def mart(spark: SparkSession, folder: str, keyed: bool = True) -> DataFrame:
    """The mart as a lazy plan over the folder's tables (nothing stored).

    ``keyed=False`` skips the surrogate key (left NULL) for reports that never read it.
    """
    return build_mart(inputs.accidents(spark, folder), inputs.weather_rows(spark, folder), keyed=keyed)


def stored_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the mart and store it as a Parquet table, replacing any earlier one."""
    path = target or f"{scratch_dir(spark, 'warehouse')}/marts/obt_accidentes"
    return replace_table(mart(spark, folder), path)


MONTH = "mes"


def store_by_month(mart: DataFrame, path: str) -> DataFrame:
    """Store the mart split by month and return the stored rows; everything stored there before is replaced.

    Months that no longer occur vanish too. A busy month is written as several files, by several tasks.
    """
    rows = mart.withColumn(MONTH, F.date_format("data_inversa", "yyyy-MM"))
    rows.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(MONTH).parquet(path)
    return mart.sparkSession.read.schema(rows.schema).parquet(path)


def months_between(stored: DataFrame, start=None, end=None) -> DataFrame:
    """Rows of a mart stored by month whose date lies in [start, end]; only months in that range are read."""
    rows = filter_dates(stored, start, end)
    if start is not None:
        rows = rows.where(F.col(MONTH) >= str(start)[:7])
    if end is not None:
        rows = rows.where(F.col(MONTH) <= str(end)[:7])
    return rows


def mart_by_month(spark: SparkSession, folder: str, start=None, end=None, target: str | None = None) -> DataFrame:
    """Build the mart, store it split by month and read back the rows between two dates, by default all."""
    path = target or f"{scratch_dir(spark, 'warehouse')}/marts/obt_accidentes_by_month"
    return months_between(store_by_month(mart(spark, folder), path), start, end)


def accident_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the latest accident file, by name, brings: new records, repeats and amendments of earlier ones."""
    records = inputs.accidents(spark, folder)
    latest = records.agg(F.max("source_file")).scalar()
    return delivery_changes(records, F.col("source_file") == latest, "id", ACCIDENT_COLUMNS)


# Reference SQL (DuckDB) for the jobs above, over the folder's tables as views.

STAGED_ACCIDENTS_QUERY_SQL = f"WITH {STAGED_ACCIDENTS_SQL} SELECT * FROM staged_accidents"
STAGED_WEATHER_QUERY_SQL = f"WITH {STAGED_WEATHER_SQL} SELECT * FROM staged_weather"
DEDUPLICATED_WEATHER_QUERY_SQL = f"WITH {DEDUPLICATED_WEATHER_SQL} SELECT * FROM deduplicated_weather"
ACCIDENT_KEYS_SQL = (
    f"WITH {STAGED_ACCIDENTS_SQL} SELECT id_accidente, id_source_record, "
    "strftime(data_inversa, '%Y-%m-%d') AS data_inversa, horario FROM staged_accidents"
)
ACCIDENTS_WITH_WEATHER_SQL = f"WITH {ACCIDENT_WEATHER_JOIN_SQL} SELECT * FROM accident_weather_join"
MART_QUERY_SQL = f"WITH {MART_SQL} SELECT * FROM mart"
MART_BY_MONTH_SQL = f"WITH {MART_SQL} SELECT *, strftime(data_inversa, '%Y-%m') AS mes FROM mart"

ACCIDENT_DELIVERY_CHANGES_SQL = f"""WITH {RAW_ACCIDENTS_SQL.replace(' FROM', ', source_file FROM', 1)},
latest AS (SELECT max(source_file) AS name FROM raw_accidents),
new AS (SELECT * EXCLUDE source_file FROM raw_accidents WHERE source_file = (SELECT name FROM latest)),
old AS (SELECT * EXCLUDE source_file FROM raw_accidents WHERE source_file <> (SELECT name FROM latest)),
unseen AS (SELECT DISTINCT id FROM (SELECT * FROM new EXCEPT SELECT * FROM old)),
counts AS (SELECT id, count(*) AS new_records, (SELECT count(*) FROM old WHERE old.id = new.id) AS earlier_records FROM new GROUP BY id),
changes AS (SELECT id, name, place FROM (
  {" UNION ALL ".join(f"SELECT id, '{c}' AS name, {i} AS place FROM (SELECT id, {c} AS v FROM new EXCEPT SELECT id, {c} FROM old)"
                      for i, c in enumerate(ACCIDENT_COLUMNS))})
  GROUP BY ALL)
SELECT c.id, CASE WHEN earlier_records = 0 THEN 'new' WHEN u.id IS NULL THEN 'repeated' ELSE 'amended' END AS status,
  new_records, earlier_records,
  coalesce(list(name ORDER BY place) FILTER (WHERE earlier_records > 0 AND name IS NOT NULL), []) AS changed_columns
FROM counts c LEFT JOIN unseen u USING (id) LEFT JOIN changes USING (id)
GROUP BY c.id, u.id, new_records, earlier_records"""
