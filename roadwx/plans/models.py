"""Staging, join and mart models of the accident/weather data.

raw accident records --strip--> raw accidents --type + key--> staged accidents --+
raw weather rows --dedup--> --type + label--> staged weather ----------------------+--join--> mart
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwx.functions import (
    comma_number,
    flag,
    grid_key,
    hour_of,
    null_if,
    safe_int,
    strict_date,
    strict_local_timestamp,
    strip_field,
    time_of_day,
    to_double,
    wmo_label,
)
from roadwx.operators.joins import join_grid_hour
from roadwx.operators.keys import empty_last, first_in_text_order, keep_first, row_position, surrogate_key
from roadwx.schemas import (
    ACCIDENT_COLUMNS,
    COUNT_COLUMNS,
    HOURLY_VARIABLES,
    WEATHER_COLUMNS,
    WEATHER_MEASURES,
    WMO_LABELS,
    WMO_UNKNOWN,
)

CONVERTED_SUFFIX = "_utf8.csv"

# Order of the surrogate key: id, date and time as text, then the remaining raw
# columns in file order so that only fully identical records tie.
KEY_ORDER = ["id", "data_inversa", "horario"] + [
    c for c in ACCIDENT_COLUMNS if c not in ("id", "data_inversa", "horario")
]

# A raw weather row's place and time, as written.
WEATHER_KEYS = ["latitude", "longitude", "timestamp"]

# A grid cell as text and a date. Weather is shuffled by these alone: unlike numbers with a fraction, which Spark
# normalises first, they let its later steps and its join to accidents use the same shuffle.
CELL_TEXT = ["cell_lat", "cell_lon"]
CELL_DAY = [*CELL_TEXT, "fecha"]

# Mart columns carried over from the staged weather row, prefixed with clima_.
WEATHER_CARRY = ["precipitation", "weather_code", "weather_desc"] + WEATHER_MEASURES

STAGED_ACCIDENT_COLUMNS = [
    "id_accidente", "id_source_record", "data_inversa", "dia_semana", "horario", "fase_dia",
    "uf", "municipio", "br", "km", "latitude", "longitude", "lat_r", "lon_r",
    "causa_acidente", "tipo_acidente", "classificacao_acidente", "sentido_via", "tipo_pista",
    "tracado_via", "uso_solo", *COUNT_COLUMNS, "condicao_metereologica",
    "regional", "delegacia", "uop",
]
JOINED_COLUMNS = [c for c in STAGED_ACCIDENT_COLUMNS if c not in ("lat_r", "lon_r")] + [
    f"clima_{c}" for c in WEATHER_CARRY
] + ["clima_join_match"]
MART_COLUMNS = [c for c in JOINED_COLUMNS if c not in ("regional", "delegacia", "uop")]


def strip_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip edge white space from every listed text column, keeping the others."""
    return df.select(*[strip_field(c).alias(c) if c in columns else F.col(c) for c in df.columns])


POSITION_COLUMNS = ["__file_hash", "__row_index"]


def raw_accidents(records: DataFrame, with_position: bool = False) -> DataFrame:
    """Accident records of the original files, every field stripped.

    Records of ``*_utf8.csv`` files are converted copies of an original file
    and are left out so nothing is counted twice. ``with_position`` keeps the
    Parquet scan position (``POSITION_COLUMNS``), which the surrogate key uses
    to spread identical copies of a record; ``records`` must then be the scan.
    """
    if with_position:
        records = records.select("*", *[p.alias(n) for p, n in zip(row_position(records), POSITION_COLUMNS)])
    originals = records.where(~F.col("source_file").endswith(CONVERTED_SUFFIX))
    return strip_columns(originals, ACCIDENT_COLUMNS)


def numbered_accidents(raw: DataFrame) -> DataFrame:
    """Raw accident records with the gapless key ``id_accidente``, ordered by id, date and time as text."""
    position = [c for c in POSITION_COLUMNS if c in raw.columns]
    numbered = surrogate_key(raw.select(*ACCIDENT_COLUMNS, *position), KEY_ORDER, "id_accidente", position=position or None)
    return numbered.select("id_accidente", *ACCIDENT_COLUMNS)


def stage_accidents(raw: DataFrame) -> DataFrame:
    """Type the 30 raw text columns into the 33 staged ones.

    Adds the key ``id_accidente`` and the grid keys ``lat_r``/``lon_r``. ``NA`` becomes NULL only in
    km, the coordinates, the classification and the counts; elsewhere it stays
    text. An unparsable date or time fails the job. No row is dropped.
    """
    return stage_accidents_without_key(numbered_accidents(raw), keep=("id_accidente",)).select(*STAGED_ACCIDENT_COLUMNS)


def stage_accidents_without_key(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """``stage_accidents`` without the surrogate key, row by row (usable on a stream).

    ``keep`` names input columns carried through unchanged, first.
    """
    latitude = comma_number("latitude", "double")
    longitude = comma_number("longitude", "double")
    return raw.select(
        *keep,
        F.col("id").alias("id_source_record"),
        strict_date("data_inversa").alias("data_inversa"),
        "dia_semana",
        time_of_day("horario").alias("horario"),
        "fase_dia", "uf", "municipio", "br",
        comma_number("km", "decimal(10,3)").alias("km"),
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        grid_key(latitude).alias("lat_r"),
        grid_key(longitude).alias("lon_r"),
        "causa_acidente", "tipo_acidente",
        null_if("classificacao_acidente", "NA").alias("classificacao_acidente"),
        "sentido_via", "tipo_pista", "tracado_via", "uso_solo",
        *[safe_int(null_if(c, "NA")).alias(c) for c in COUNT_COLUMNS],
        "condicao_metereologica", "regional", "delegacia", "uop",
    )


def text_order(columns: Sequence[str]) -> list[Column]:
    """Ascending text order by several columns, each with '' after any other value."""
    return [key for column in columns for key in empty_last(column)]


def with_cell_text(df: DataFrame) -> DataFrame:
    """Add the grid cell ``lat_r``/``lon_r`` as text, unless it is there."""
    if set(CELL_TEXT) <= set(df.columns):
        return df
    return df.withColumns({"cell_lat": F.col("lat_r").cast("string"), "cell_lon": F.col("lon_r").cast("string")})


def weather_deduplicate(raw_weather: DataFrame) -> DataFrame:
    """One whole raw weather row per raw (latitude, longitude, timestamp) text.

    Keys compare as exact text, so ``-7.3`` and ``-7.30`` stay apart. The
    survivor has the smallest other ten columns compared as text in column
    order, with '' after any other value, so every run keeps the same row.
    Rows are shuffled before they are sorted, in pieces whose size doesn't
    depend on how many rows a stored file holds.
    """
    rows = raw_weather.select(*WEATHER_COLUMNS).repartition(*WEATHER_KEYS)
    return keep_first(rows, WEATHER_KEYS, text_order(HOURLY_VARIABLES))


def stage_weather(raw_weather: DataFrame, events: DataFrame | None = None, one_per_hour: bool = False,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate raw weather, then type it and add the join keys and a Spanish label.

    Coordinates and timestamp are strict (bad text fails the job); measures
    are lenient ('' or junk gives NULL). The timestamp is São Paulo wall time
    and is never shifted.

    With ``events`` (columns lat_r, lon_r, data_inversa), only weather of a
    grid cell and date some event has is kept, before deduplication. A dedup
    group shares one raw place and time, hence one cell and date, so groups
    are kept or dropped whole and the join result is unchanged. The key
    set is a distinct (cell, date) list; AQE broadcasts it when its measured
    size is small and shuffles it otherwise.

    A place written in two ways gives two rows for the same cell and hour.
    ``one_per_hour`` keeps only the first of them in text order.

    Weather is shuffled once, by ``CELL_DAY``. With ``keep=CELL_TEXT`` these
    columns stay and ``accident_weather_join`` uses the same shuffle.
    """
    ts = strict_local_timestamp("timestamp")
    placed = raw_weather.select(
        *WEATHER_COLUMNS,
        grid_key(to_double("latitude", strict=True)).cast("string").alias("cell_lat"),
        grid_key(to_double("longitude", strict=True)).cast("string").alias("cell_lon"),
        F.to_date(ts).alias("fecha"),
        F.hour(ts).alias("hora"),
    ).repartition(*CELL_DAY)
    if events is not None:
        wanted = with_cell_text(events).select(*CELL_TEXT, F.col("data_inversa").alias("fecha")).distinct()
        placed = placed.join(wanted, CELL_DAY, "left_semi")
    if one_per_hour:
        deduped = first_in_text_order(placed, [*CELL_DAY, "hora"], WEATHER_KEYS + HOURLY_VARIABLES)
    else:
        deduped = first_in_text_order(placed, [*CELL_DAY, "hora", *WEATHER_KEYS], HOURLY_VARIABLES)
    code = safe_int("weather_code")
    return deduped.select(
        *keep,
        F.col("cell_lat").cast("double").alias("lat_r"), F.col("cell_lon").cast("double").alias("lon_r"),
        ts.alias("timestamp_utc"), "fecha", "hora",
        code.alias("weather_code"),
        wmo_label(code, WMO_LABELS, WMO_UNKNOWN).alias("weather_desc"),
        to_double("precipitation").alias("precipitation"),
        to_double("temperature_2m").alias("temperature_2m"),
        to_double("relative_humidity_2m").alias("relative_humidity_2m"),
        to_double("dew_point_2m").alias("dew_point_2m"),
        safe_int("cloud_cover_low").alias("cloud_cover_low"),
        to_double("wind_speed_10m").alias("wind_speed_10m"),
        to_double("wind_gusts_10m").alias("wind_gusts_10m"),
        to_double("shortwave_radiation").alias("shortwave_radiation"),
        flag("is_day").alias("is_day"),
    )


def accident_weather_join(staged_accidents: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Left-join staged accidents to staged weather on grid cell, date and hour.

    04:59:59 takes the 04:00 row; there is no tolerance and no zone shift.
    Output: the staged accident columns without the grid keys, the weather
    columns prefixed ``clima_`` and ``clima_join_match``.
    """
    events = with_cell_text(staged_accidents).withColumn("__hour", hour_of("horario"))
    joined = join_grid_hour(
        events,
        with_cell_text(staged_weather),
        keys=[*zip(CELL_TEXT, CELL_TEXT), ("data_inversa", "fecha"), ("__hour", "hora")],
        carry=WEATHER_CARRY,
    )
    return joined.select(*JOINED_COLUMNS)


def accident_mart(joined: DataFrame) -> DataFrame:
    """The 40 mart columns: the join output without the police-unit columns."""
    return joined.select(*MART_COLUMNS)


def mart_of_staged(staged_accidents: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """The mart of accidents that are staged already: one row for every accident."""
    weather = stage_weather(weather_raw, events=staged_accidents, one_per_hour=True, keep=CELL_TEXT)
    return accident_mart(accident_weather_join(staged_accidents, weather))


def build_mart(accident_records_raw: DataFrame, weather_raw: DataFrame, keyed: bool = True) -> DataFrame:
    """Raw accidents (already stripped) and raw weather rows to the mart.

    ``keyed=False`` leaves ``id_accidente`` NULL and skips numbering, for
    reports that never read the key: the rows are the same.
    """
    if keyed:
        staged = stage_accidents(accident_records_raw)
    else:
        staged = stage_accidents_without_key(accident_records_raw, keep=(F.lit(None).cast("long").alias("id_accidente"),))
    return mart_of_staged(staged, weather_raw)


# Reference SQL (DuckDB dialect) stating what the models compute, over tables
# named accident_records and weather_hourly. Used by the tests to check the
# DataFrame plans; each piece is a list of CTEs ending in a relation named as
# the constant says.

_EDGE_SQL = "||".join(f"chr({ord(ch)})" for ch in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0")


def _strip_sql(column: str) -> str:
    return f"trim({column}, {_EDGE_SQL})"


def _int_sql(expr: str) -> str:
    return f"TRY_CAST(round(TRY_CAST({expr} AS DECIMAL(38,18))) AS INTEGER)"


def _wmo_case_sql(code: str) -> str:
    arms = " ".join(f"WHEN {k} THEN '{v}'" for k, v in sorted(WMO_LABELS.items()))
    return f"CASE {code} {arms} ELSE '{WMO_UNKNOWN}' END"


RAW_ACCIDENTS_SQL = (
    "raw_accidents AS (SELECT "
    + ", ".join(f"{_strip_sql(c)} AS {c}" for c in ACCIDENT_COLUMNS)
    + " FROM accident_records WHERE NOT suffix(source_file, '_utf8.csv'))"
)

STAGED_ACCIDENTS_SQL = RAW_ACCIDENTS_SQL + """,
staged_accidents AS (SELECT
  CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS id_accidente,
  id AS id_source_record,
  CAST(strptime(data_inversa, '%Y-%m-%d') AS DATE) AS data_inversa,
  dia_semana,
  strftime(strptime(horario, '%H:%M:%S'), '%H:%M:%S') AS horario,
  fase_dia, uf, municipio, br,
  TRY_CAST(replace(nullif(km, 'NA'), ',', '.') AS DECIMAL(10,3)) AS km,
  TRY_CAST(replace(nullif(latitude, 'NA'), ',', '.') AS DOUBLE) AS latitude,
  TRY_CAST(replace(nullif(longitude, 'NA'), ',', '.') AS DOUBLE) AS longitude,
  round(TRY_CAST(replace(nullif(latitude, 'NA'), ',', '.') AS DOUBLE) * 100) / 100 + 0.0 AS lat_r,
  round(TRY_CAST(replace(nullif(longitude, 'NA'), ',', '.') AS DOUBLE) * 100) / 100 + 0.0 AS lon_r,
  causa_acidente, tipo_acidente, nullif(classificacao_acidente, 'NA') AS classificacao_acidente,
  sentido_via, tipo_pista, tracado_via, uso_solo,
  {counts},
  condicao_metereologica, regional, delegacia, uop
FROM raw_accidents)""".format(
    order=", ".join(KEY_ORDER),
    counts=", ".join(f"{_int_sql(f'nullif({c}, {chr(39)}NA{chr(39)})')} AS {c}" for c in COUNT_COLUMNS),
)

DEDUPLICATED_WEATHER_SQL = """deduplicated_weather AS (SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude, "timestamp" ORDER BY {order}) AS rn
  FROM weather_hourly) WHERE rn = 1)""".format(
    cols=", ".join(f'"{c}"' for c in WEATHER_COLUMNS),
    order=", ".join(f"({c} IS NULL OR {c} = '') ASC, {c} ASC" for c in HOURLY_VARIABLES),
)

_TYPED_WEATHER_SQL = """SELECT
  round(CAST(latitude AS DOUBLE) * 100) / 100 + 0.0 AS lat_r,
  round(CAST(longitude AS DOUBLE) * 100) / 100 + 0.0 AS lon_r,
  strptime("timestamp", '%Y-%m-%dT%H:%M') AS timestamp_utc,
  CAST(strptime("timestamp", '%Y-%m-%dT%H:%M') AS DATE) AS fecha,
  CAST(hour(strptime("timestamp", '%Y-%m-%dT%H:%M')) AS INTEGER) AS hora,
  {code} AS weather_code,
  {label} AS weather_desc,
  TRY_CAST(precipitation AS DOUBLE) AS precipitation,
  TRY_CAST(temperature_2m AS DOUBLE) AS temperature_2m,
  TRY_CAST(relative_humidity_2m AS DOUBLE) AS relative_humidity_2m,
  TRY_CAST(dew_point_2m AS DOUBLE) AS dew_point_2m,
  {low} AS cloud_cover_low,
  TRY_CAST(wind_speed_10m AS DOUBLE) AS wind_speed_10m,
  TRY_CAST(wind_gusts_10m AS DOUBLE) AS wind_gusts_10m,
  TRY_CAST(shortwave_radiation AS DOUBLE) AS shortwave_radiation,
  {day} = 1 AS is_day
FROM """.format(
    code=_int_sql("nullif(weather_code, '')"),
    label=_wmo_case_sql(_int_sql("nullif(weather_code, '')")),
    low=_int_sql("nullif(cloud_cover_low, '')"),
    day=_int_sql("nullif(is_day, '')"),
)

STAGED_WEATHER_SQL = f"{DEDUPLICATED_WEATHER_SQL},\nstaged_weather AS ({_TYPED_WEATHER_SQL} deduplicated_weather)"

# One row per grid cell and hour: of a place written in several ways, the first in text order.
CELL_WEATHER_SQL = f"""{DEDUPLICATED_WEATHER_SQL},
first_written AS (SELECT * FROM deduplicated_weather QUALIFY row_number() OVER (
  PARTITION BY round(CAST(latitude AS DOUBLE) * 100), round(CAST(longitude AS DOUBLE) * 100), "timestamp"
  ORDER BY latitude, longitude) = 1),
cell_weather AS ({_TYPED_WEATHER_SQL} first_written)"""

ACCIDENT_WEATHER_JOIN_SQL = STAGED_ACCIDENTS_SQL + ",\n" + STAGED_WEATHER_SQL + """,
accident_weather_join AS (SELECT a.* EXCLUDE (lat_r, lon_r),
  w.precipitation AS clima_precipitation, w.weather_code AS clima_weather_code,
  w.weather_desc AS clima_weather_desc, {measures},
  w.lat_r IS NOT NULL AS clima_join_match
FROM staged_accidents a LEFT JOIN staged_weather w
  ON a.lat_r = w.lat_r AND a.lon_r = w.lon_r AND a.data_inversa = w.fecha
 AND hour(strptime(a.horario, '%H:%M:%S')) = w.hora)""".format(
    measures=", ".join(f"w.{m} AS clima_{m}" for m in WEATHER_MEASURES))

MART_SQL = ACCIDENT_WEATHER_JOIN_SQL + """,
mart AS (SELECT * EXCLUDE (regional, delegacia, uop) FROM accident_weather_join)"""
