"""What typing would lose or stop on, told before the mart is built."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.functions import comma_number, safe_int, to_double
from roadwx.plans import inputs
from roadwx.plans.models import RAW_ACCIDENTS_SQL
from roadwx.schemas import COUNT_COLUMNS, HOURLY_VARIABLES

#: Weather measures that are typed as whole numbers; all others are doubles.
WHOLE_MEASURES = ["weather_code", "cloud_cover_low", "is_day"]


def _moment(text: Column, pattern: str) -> Column:
    return F.try_to_timestamp(text, F.lit(pattern))


def accident_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    """Typed accident columns, without failing on bad text: those that must be readable, and those that may be lost."""
    strict = {"data_inversa": _moment(F.col("data_inversa"), "yyyy-MM-dd"),
              "horario": _moment(F.concat(F.lit("1970-01-01 "), "horario"), "yyyy-MM-dd HH:mm:ss")}
    lenient = {"km": comma_number("km", "decimal(10,3)"), "latitude": comma_number("latitude"), "longitude": comma_number("longitude")}
    return strict, lenient | {c: safe_int(c) for c in COUNT_COLUMNS}


def weather_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    """Typed weather columns, likewise."""
    strict = {"latitude": to_double("latitude"), "longitude": to_double("longitude"),
              "timestamp": _moment(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm")}
    return strict, {c: safe_int(c) if c in WHOLE_MEASURES else to_double(c) for c in HOURLY_VARIABLES}


def staging_losses(raw: DataFrame, table: str, strict: dict[str, Column], lenient: dict[str, Column], missing: list[str]) -> DataFrame:
    """One row per column and text that typing can't read, with the records that hold it.

    ``effect`` is 'stops' for texts of ``strict`` columns, which fail the job, and 'lost' for texts of ``lenient`` ones that
    become NULL though they are none of the ``missing`` marks. Each record is judged where it is read; only unreadable
    texts are counted.
    """
    def judged(column: str, typed: Column, effect: str, counts: Column) -> Column:
        unread = F.col(column).isNotNull() & typed.isNull() & counts
        return F.when(unread, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("raw_value"), F.lit(effect).alias("effect")))

    found = [judged(c, typed, "stops", F.lit(True)) for c, typed in strict.items()]
    found += [judged(c, typed, "lost", ~F.col(c).isin(missing)) for c, typed in lenient.items()]
    unread = raw.select(F.inline(F.filter(F.array(*found), lambda row: row.isNotNull())))
    return unread.groupBy(F.lit(table).alias("table_name"), "column_name", "raw_value", "effect").agg(F.count(F.lit(1)).alias("records"))


def staging_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values of accidents and weather that staging would turn into NULL or stop on."""
    accidents = staging_losses(inputs.accidents(spark, folder), "accidentes_raw", *accident_columns(), ["NA", ""])
    return accidents.unionByName(staging_losses(inputs.weather_rows(spark, folder), "clima_raw", *weather_columns(), [""]))


# Reference SQL (DuckDB) for the report.


def _unread_sql(table: str, source: str, column: str, typed: str, effect: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, \"{column}\" AS raw_value, '{effect}' AS effect, count(*) AS records "
            f"FROM {source} WHERE {typed} IS NULL{{}} GROUP BY ALL")


def _number_sql(column: str, kind: str) -> str:
    return f"TRY_CAST(replace({column}, ',', '.') AS {kind})"


_PARTS = [
    _unread_sql("accidentes_raw", "raw_accidents", "data_inversa", "try_strptime(data_inversa, '%Y-%m-%d')", "stops").format(""),
    _unread_sql("accidentes_raw", "raw_accidents", "horario", "try_strptime(horario, '%H:%M:%S')", "stops").format(""),
    *[_unread_sql("accidentes_raw", "raw_accidents", c, typed, "lost").format(f" AND {c} NOT IN ('NA', '')") for c, typed in
      [("km", _number_sql("km", "DECIMAL(10,3)")), ("latitude", _number_sql("latitude", "DOUBLE")), ("longitude", _number_sql("longitude", "DOUBLE")),
       *[(c, f"TRY_CAST(round(TRY_CAST({c} AS DECIMAL(38,18))) AS INTEGER)") for c in COUNT_COLUMNS]]],
    *[_unread_sql("clima_raw", "weather_hourly", c, f"TRY_CAST({c} AS DOUBLE)", "stops").format("") for c in ("latitude", "longitude")],
    _unread_sql("clima_raw", "weather_hourly", "timestamp", "try_strptime(\"timestamp\", '%Y-%m-%dT%H:%M')", "stops").format(""),
    *[_unread_sql("clima_raw", "weather_hourly", c, f"TRY_CAST({c} AS DOUBLE)", "lost").format(f" AND {c} <> ''") for c in HOURLY_VARIABLES],
]
STAGING_LOSS_REPORT_SQL = f"WITH {RAW_ACCIDENTS_SQL} {' UNION ALL '.join(_PARTS)}"
