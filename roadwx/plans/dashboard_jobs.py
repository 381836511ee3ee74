"""Dashboard panels and spot checks over the mart of a table folder.

Every panel takes the optional filters of the dashboard: a list of states
and an inclusive date range. Without them all mart rows count. Pass ``mart``
to read a stored mart; otherwise each panel builds the mart from the tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.operators import reports as R
from roadwx.plans import accident_jobs
from roadwx.plans.models import (
    ACCIDENT_WEATHER_JOIN_SQL,
    MART_SQL,
    RAW_ACCIDENTS_SQL,
    STAGED_ACCIDENTS_SQL,
    stage_accidents_without_key,
)
from roadwx.plans import inputs
from roadwx.functions import split_multivalue


def _rows(spark, folder, states, start, end, mart, by: str = "") -> DataFrame:
    """Rows of the given mart, or of one built on the spot without the key, which no panel reads.

    The mart has one row per accident, so weather is joined only where the panel groups ``by`` it.
    """
    if mart is None and by.startswith("clima_"):
        mart = accident_jobs.mart(spark, folder, keyed=False)
    elif mart is None:
        mart = stage_accidents_without_key(inputs.accidents(spark, folder))
    return R.dashboard_rows(mart, states, start, end)


def accident_count(spark: SparkSession, folder: str, states: Sequence[str] | None = None,
                   start=None, end=None, mart: DataFrame | None = None) -> DataFrame:
    """Mart rows left after the optional filters: the load check and the dashboard total."""
    return _rows(spark, folder, states, start, end, mart).agg(F.count(F.lit(1)).alias("accidents"))


def top_causes(spark: SparkSession, folder: str, k: int = 5, states=None, start=None, end=None,
               mart: DataFrame | None = None) -> DataFrame:
    """The k most frequent causes with their share of all accidents and of the top k."""
    return R.top_causes(_rows(spark, folder, states, start, end, mart), k)


def accidents_by_weekday(spark: SparkSession, folder: str, states=None, start=None, end=None,
                         mart: DataFrame | None = None) -> DataFrame:
    """Accidents per weekday name (a capitalised spelling is its own group)."""
    return R.accidents_by_weekday(_rows(spark, folder, states, start, end, mart))


def accidents_deaths_by_weekday(spark: SparkSession, folder: str, states=None, start=None, end=None,
                                mart: DataFrame | None = None) -> DataFrame:
    """Accidents and deaths per weekday name."""
    return R.accidents_deaths_by_weekday(_rows(spark, folder, states, start, end, mart))


def accidents_by_condition(spark: SparkSession, folder: str, states=None, start=None, end=None,
                           mart: DataFrame | None = None) -> DataFrame:
    """Accidents and share per weather condition noted by the officer."""
    return R.count_share(_rows(spark, folder, states, start, end, mart), ["condicao_metereologica"])


def accidents_by_measured_weather(spark: SparkSession, folder: str, states=None, start=None, end=None,
                                  mart: DataFrame | None = None) -> DataFrame:
    """Accidents and share per measured weather label; NULL groups accidents without weather."""
    return R.count_share(_rows(spark, folder, states, start, end, mart, "clima_weather_desc"), ["clima_weather_desc"])


def casualties_by_condition(spark: SparkSession, folder: str, by: str = "condicao_metereologica",
                            states=None, start=None, end=None,
                            mart: DataFrame | None = None) -> DataFrame:
    """Deaths, light and serious injuries per condition."""
    return R.casualties_by_condition(_rows(spark, folder, states, start, end, mart, by), by)


def severity_rates(spark: SparkSession, folder: str, by: str = "dia_semana",
                   states=None, start=None, end=None,
                   mart: DataFrame | None = None) -> DataFrame:
    """Deaths and people affected per accident, by weekday or weather condition."""
    return R.severity_rates(_rows(spark, folder, states, start, end, mart, by), by)


def state_share_vs_national(spark: SparkSession, folder: str, state: str = "RJ",
                            by: str = "condicao_metereologica", start=None, end=None,
                            mart: DataFrame | None = None) -> DataFrame:
    """Each category's share within one state beside its national share."""
    return R.share_vs_overall(_rows(spark, folder, None, start, end, mart, by), state, by)


def previous_period_condition_share(spark: SparkSession, folder: str, states: Sequence[str] = ("RJ",),
                                    n: int = 12, as_of=dt.date(2026, 7, 1),
                                    mart: DataFrame | None = None) -> DataFrame:
    """Condition shares for some states over the n whole months before ``as_of``'s month."""
    start, end = R.previous_months(as_of, n)
    return R.count_share(_rows(spark, folder, states, start, end, mart), ["condicao_metereologica"])


def reported_vs_measured_weather(spark: SparkSession, folder: str, states=None, start=None, end=None,
                                 mart: DataFrame | None = None) -> DataFrame:
    """Officer's weather note against the measured label, with the share of each note."""
    return R.cross_tab(_rows(spark, folder, states, start, end, mart, "clima_weather_desc"), "condicao_metereologica", "clima_weather_desc")


def mart_preview(spark: SparkSession, folder: str, n: int = 5, mart: DataFrame | None = None) -> DataFrame:
    """The n mart rows with the smallest key."""
    return R.preview(accident_jobs.mart(spark, folder) if mart is None else mart, n, ["id_accidente"]).select(
        "id_accidente", "data_inversa", "uf", "municipio", "condicao_metereologica", "clima_weather_desc")


def accident_hotspot_cells(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k grid cells with most located accidents, with deaths and share of located accidents."""
    staged = stage_accidents_without_key(inputs.accidents(spark, folder))
    located = staged.where(F.col("lat_r").isNotNull() & F.col("lon_r").isNotNull())
    cells = located.groupBy("lat_r", "lon_r").agg(
        F.count(F.lit(1)).alias("accidents"), R.null_as_zero_sum("mortos").alias("mortos_total"))
    total = R.total_of(cells, "accidents")
    ranked = R.top_k(cells, "accidents", ["lat_r", "lon_r"], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "lat_r", "lon_r", "accidents", "mortos_total",
                         R.share_pct("accidents", total).alias("pct"))


def weather_match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: accidents, accidents with coordinates, accidents that found weather, match share."""
    grouped = accident_jobs.mart(spark, folder, keyed=False).groupBy("uf").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("with_coordinates"),
        F.count_if("clima_join_match").alias("matched"),
    )
    return grouped.withColumn("match_pct", R.share_pct("matched", "accidents"))


def road_layout_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents and deaths per single road-layout feature of the multi-valued layout text."""
    staged = stage_accidents_without_key(inputs.accidents(spark, folder))
    features = staged.select(F.explode(split_multivalue("tracado_via")).alias("layout_feature"), "mortos")
    return features.groupBy("layout_feature").agg(
        F.count(F.lit(1)).alias("accidents"), R.null_as_zero_sum("mortos").alias("mortos_total"))


def accident_coordinates_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Raw accident rows whose coordinate texts are both present (neither 'NA' nor '')."""
    from roadwx.operators.enrich import with_coordinates
    return with_coordinates(inputs.accidents(spark, folder)).select("id", "data_inversa", "latitude", "longitude")


def quoted_delimiter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw accident rows whose road layout holds a ';' that survived quoting."""
    raw = inputs.accidents(spark, folder)
    return raw.where(F.col("tracado_via").contains(";")).select("id", "tracado_via")


def dashboard_from_stored_mart(spark: SparkSession, folder: str, states: Sequence[str] | None = None,
                               start=None, end=None, mart: DataFrame | None = None) -> DataFrame:
    """The whole dashboard under one filter, from a stored mart; without one, the mart is built and stored first."""
    stored = accident_jobs.stored_mart(spark, folder) if mart is None else mart
    return R.dashboard_panels(R.dashboard_rows(stored, states, start, end))


# Reference SQL (DuckDB) for the panels above with no filters and default parameters.


def _pct_sql(part: str, total: str) -> str:
    return f"CASE WHEN ({total}) > 0 THEN CAST((({part}) * 20000 + ({total})) // (2 * ({total})) AS DOUBLE) / 100.0 END"


ACCIDENT_COUNT_SQL = f"WITH {MART_SQL} SELECT count(*) AS accidents FROM mart"

TOP_CAUSES_SQL = f"""WITH {MART_SQL},
g AS (SELECT causa_acidente, count(*) AS accidents FROM mart GROUP BY causa_acidente),
k AS (SELECT *, row_number() OVER (ORDER BY accidents DESC, causa_acidente ASC) AS rank
      FROM g ORDER BY accidents DESC, causa_acidente ASC LIMIT 5)
SELECT CAST(rank AS INTEGER) AS rank, causa_acidente, accidents,
  {_pct_sql('accidents', '(SELECT sum(accidents) FROM g)')} AS pct_of_total,
  {_pct_sql('accidents', '(SELECT sum(accidents) FROM k)')} AS pct_of_top
FROM k"""

ACCIDENTS_BY_WEEKDAY_SQL = f"""WITH {MART_SQL}
SELECT dia_semana, CAST(isodow(min(data_inversa)) AS INTEGER) AS weekday_no, count(*) AS accidents
FROM mart GROUP BY dia_semana"""

ACCIDENTS_DEATHS_BY_WEEKDAY_SQL = f"""WITH {MART_SQL}
SELECT dia_semana, count(*) AS accidents, CAST(coalesce(sum(mortos), 0) AS BIGINT) AS mortos_total
FROM mart GROUP BY dia_semana"""


def _count_share_sql(column: str, rows: str = "mart") -> str:
    return f"""g AS (SELECT {column}, count(*) AS accidents FROM {rows} GROUP BY {column})
SELECT {column}, accidents, {_pct_sql('accidents', '(SELECT sum(accidents) FROM g)')} AS pct FROM g"""


ACCIDENTS_BY_CONDITION_SQL = f"WITH {MART_SQL}, {_count_share_sql('condicao_metereologica')}"
ACCIDENTS_BY_MEASURED_WEATHER_SQL = f"WITH {MART_SQL}, {_count_share_sql('clima_weather_desc')}"

CASUALTIES_BY_CONDITION_SQL = f"""WITH {MART_SQL}
SELECT condicao_metereologica AS condition, count(*) AS accidents,
  CAST(coalesce(sum(mortos), 0) AS BIGINT) AS mortos_total,
  CAST(coalesce(sum(feridos_leves), 0) AS BIGINT) AS feridos_leves_total,
  CAST(coalesce(sum(feridos_graves), 0) AS BIGINT) AS feridos_graves_total
FROM mart GROUP BY condicao_metereologica"""

SEVERITY_RATES_SQL = f"""WITH {MART_SQL}
SELECT dia_semana AS category, count(*) AS accidents,
  CAST(sum(coalesce(mortos, 0)) AS DOUBLE) / count(*) AS deaths_per_accident,
  CAST(sum(coalesce(mortos, 0) + coalesce(feridos_leves, 0) + coalesce(feridos_graves, 0)) AS DOUBLE) / count(*)
    AS affected_per_accident
FROM mart GROUP BY dia_semana"""

STATE_SHARE_VS_NATIONAL_SQL = f"""WITH {MART_SQL},
g AS (SELECT condicao_metereologica AS category, count(*) AS national_accidents,
        count(*) FILTER (WHERE uf = 'RJ') AS state_accidents FROM mart GROUP BY condicao_metereologica)
SELECT category, national_accidents, state_accidents,
  {_pct_sql('national_accidents', '(SELECT sum(national_accidents) FROM g)')} AS national_pct,
  {_pct_sql('state_accidents', '(SELECT sum(state_accidents) FROM g)')} AS state_pct
FROM g"""

PREVIOUS_PERIOD_CONDITION_SHARE_SQL = f"""WITH {MART_SQL},
rows AS (SELECT * FROM mart WHERE uf IN ('RJ') AND data_inversa BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'),
{_count_share_sql('condicao_metereologica', 'rows')}"""

REPORTED_VS_MEASURED_WEATHER_SQL = f"""WITH {MART_SQL},
g AS (SELECT condicao_metereologica, clima_weather_desc, count(*) AS accidents FROM mart
      GROUP BY condicao_metereologica, clima_weather_desc)
SELECT condicao_metereologica, clima_weather_desc, accidents,
  {_pct_sql('accidents', 'sum(accidents) OVER (PARTITION BY condicao_metereologica)')} AS pct_of_reported
FROM g"""

MART_PREVIEW_SQL = f"""WITH {MART_SQL}
SELECT id_accidente, data_inversa, uf, municipio, condicao_metereologica, clima_weather_desc
FROM mart ORDER BY id_accidente LIMIT 5"""

ACCIDENT_HOTSPOT_CELLS_SQL = f"""WITH {STAGED_ACCIDENTS_SQL},
c AS (SELECT lat_r, lon_r, count(*) AS accidents, CAST(coalesce(sum(mortos), 0) AS BIGINT) AS mortos_total
      FROM staged_accidents WHERE lat_r IS NOT NULL AND lon_r IS NOT NULL GROUP BY lat_r, lon_r),
k AS (SELECT *, row_number() OVER (ORDER BY accidents DESC, lat_r, lon_r) AS rank FROM c
      ORDER BY accidents DESC, lat_r, lon_r LIMIT 20)
SELECT CAST(rank AS INTEGER) AS rank, lat_r, lon_r, accidents, mortos_total,
  {_pct_sql('accidents', '(SELECT sum(accidents) FROM c)')} AS pct
FROM k"""

WEATHER_MATCH_COVERAGE_SQL = f"""WITH {ACCIDENT_WEATHER_JOIN_SQL},
g AS (SELECT uf, count(*) AS accidents,
        count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_coordinates,
        count(*) FILTER (WHERE clima_join_match) AS matched
      FROM accident_weather_join GROUP BY uf)
SELECT uf, accidents, with_coordinates, matched, {_pct_sql('matched', 'accidents')} AS match_pct FROM g"""

ROAD_LAYOUT_BREAKDOWN_SQL = f"""WITH {STAGED_ACCIDENTS_SQL},
f AS (SELECT DISTINCT id_accidente, mortos, trim(v, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)) AS layout_feature
      FROM staged_accidents, unnest(string_split(tracado_via, ';')) AS t(v))
SELECT layout_feature, count(*) AS accidents, CAST(coalesce(sum(mortos), 0) AS BIGINT) AS mortos_total
FROM f WHERE layout_feature <> '' GROUP BY layout_feature"""

ACCIDENT_COORDINATES_FILTER_SQL = f"""WITH {RAW_ACCIDENTS_SQL}
SELECT id, data_inversa, latitude, longitude FROM raw_accidents
WHERE latitude NOT IN ('NA', '') AND longitude NOT IN ('NA', '')"""

QUOTED_DELIMITER_ROWS_SQL = f"""WITH {RAW_ACCIDENTS_SQL}
SELECT id, tracado_via FROM raw_accidents WHERE contains(tracado_via, ';')"""

_CASUALTIES_SQL = ", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT)" for c in ("mortos", "feridos_leves", "feridos_graves"))

DASHBOARD_FROM_STORED_MART_SQL = f"""WITH {MART_SQL}
SELECT 1 AS panel, causa_acidente AS category, accidents, {_pct_sql('accidents', '(SELECT count(*) FROM mart)')} AS pct,
  CAST(NULL AS BIGINT) AS mortos_total, CAST(NULL AS BIGINT) AS feridos_leves_total, CAST(NULL AS BIGINT) AS feridos_graves_total
FROM (SELECT causa_acidente, count(*) AS accidents FROM mart GROUP BY ALL ORDER BY accidents DESC, causa_acidente LIMIT 5)
UNION ALL SELECT 2, dia_semana, count(*), NULL, NULL, NULL, NULL FROM mart GROUP BY dia_semana
UNION ALL SELECT 3, dia_semana, count(*), NULL, CAST(coalesce(sum(mortos), 0) AS BIGINT), NULL, NULL FROM mart GROUP BY dia_semana
UNION ALL SELECT 4, condicao_metereologica, count(*), {_pct_sql('count(*)', '(SELECT count(*) FROM mart)')}, NULL, NULL, NULL
FROM mart GROUP BY condicao_metereologica
UNION ALL SELECT 5, condicao_metereologica, count(*), NULL, {_CASUALTIES_SQL} FROM mart GROUP BY condicao_metereologica"""
