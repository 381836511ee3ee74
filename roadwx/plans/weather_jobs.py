"""What stored weather says about accidents beyond the exact join, and where it has gaps."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwx.functions import grid_key, hour_of, to_double
from roadwx.operators.enrich import FAILED_LEDGER, PROGRESS_LEDGER
from roadwx.operators.joins import join_grid_hour
from roadwx.operators.nearest import great_circle_km, tile_of, tiles_within
from roadwx.plans import extraction_jobs, inputs
from roadwx.plans.extraction_jobs import LOOKUP_KEYS_CTE
from roadwx.plans.models import (
    ACCIDENT_WEATHER_JOIN_SQL,
    CELL_DAY,
    CELL_TEXT,
    CELL_WEATHER_SQL,
    STAGED_ACCIDENTS_SQL,
    stage_accidents,
    stage_accidents_without_key,
    stage_weather,
    with_cell_text,
)
from roadwx.schemas import HOURLY_VARIABLES

#: Farthest place whose weather still stands for an accident's.
MAX_KM = 20

#: Measures that a matched accident carries.
CARRIED = ["weather_desc", "temperature_2m", "precipitation"]


def nearest_weather(staged_accidents: DataFrame, raw_weather: DataFrame, max_km: float = MAX_KM) -> DataFrame:
    """Each accident with the weather of its own grid cell and hour, else of the closest place within ``max_km``.

    Accidents look into the tiles around them and weather lies in one tile, so places meet by an equi-join on
    tile, date and hour. Weather far from all accidents of its date is dropped before it is deduplicated.
    Distances compare in whole metres; ties go to the smaller place.

    One row per accident: ``match`` is 'exact', 'nearest' or 'none', and all further columns are NULL for 'none'.
    """
    searched = staged_accidents.select(
        "id_accidente", "latitude", "longitude", "lat_r", "lon_r", "data_inversa", hour_of("horario").alias("hour"),
        F.explode_outer(tiles_within("latitude", "longitude", max_km)).alias("tile"))
    wanted = searched.select("tile", F.date_format("data_inversa", "yyyy-MM-dd").alias("day")).distinct()
    places = grid_key(to_double("latitude", strict=True)), grid_key(to_double("longitude", strict=True))
    nearby = raw_weather.withColumns({"tile": tile_of(*places), "day": F.left("timestamp", F.lit(10))}).join(
        wanted, ["tile", "day"], "left_semi").drop("tile", "day")
    weather = stage_weather(nearby, one_per_hour=True).select(
        F.col("lat_r").alias("place_lat"), F.col("lon_r").alias("place_lon"), "fecha", "hora",
        tile_of("lat_r", "lon_r").alias("place_tile"), *[F.col(c).alias(f"clima_{c}") for c in CARRIED])

    exact = F.expr("lat_r = place_lat AND lon_r = place_lon")
    distance = great_circle_km("latitude", "longitude", "place_lat", "place_lon")
    metres = F.round(distance * 1000).cast("long")
    same_hour = F.expr("tile = place_tile AND data_inversa = fecha AND hour = hora")
    candidates = searched.join(weather, same_hour & (exact | (metres <= F.lit(max_km * 1000))), "left")
    found = F.struct(
        (~exact).alias("other_place"), metres.alias("metres"), "place_lat", "place_lon", distance.alias("distance_km"),
        *[f"clima_{c}" for c in CARRIED])
    best = candidates.groupBy("id_accidente").agg(F.min(F.when(F.col("place_tile").isNotNull(), found)).alias("best"))
    match = F.when(F.col("best").isNull(), "none").when(F.col("best.other_place"), "nearest").otherwise("exact")
    return best.select("id_accidente", match.alias("match"), "best.place_lat", "best.place_lon", "best.distance_km",
                       *[f"best.clima_{c}" for c in CARRIED])


def accident_nearest_weather(spark: SparkSession, folder: str, max_km: float = MAX_KM) -> DataFrame:
    """Weather of every accident's place and hour, or of the nearest place that the service answered with."""
    return nearest_weather(stage_accidents(inputs.accidents(spark, folder)), inputs.weather_rows(spark, folder), max_km)


def weather_gaps(raw_weather: DataFrame, keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Places whose stored weather ends early on a date, and places of settled dates without any.

    An hour is empty unless some row of it has a value. ``gap`` is 'late_hours' with the number of empty hours at the
    end of the day, or 'missing'. Dates in neither ledger are still to be fetched, so they are never missing.
    ``failed_date`` tells whether the date stands in the failed ledger.
    """
    filled = reduce(or_, [F.coalesce(F.col(c) != "", F.lit(False)) for c in HOURLY_VARIABLES])
    days = raw_weather.groupBy(
        F.left("timestamp", F.lit(10)).alias("fecha"),
        F.col("latitude").cast("decimal(10,2)").alias("lat"), F.col("longitude").cast("decimal(10,2)").alias("lon"),
    ).agg(F.max(F.when(filled, F.substring("timestamp", 12, 2).cast("int"))).alias("last_hour"))
    empty = (23 - F.coalesce("last_hour", F.lit(-1))).cast("int")
    late = days.where(empty > 0).select("fecha", "lat", "lon", F.lit("late_hours").alias("gap"), empty.alias("empty_hours"))

    lines = ledger.where(F.col("ledger").isin(PROGRESS_LEDGER, FAILED_LEDGER)).groupBy(F.col("line").alias("fecha")).agg(
        F.max(F.col("ledger") == FAILED_LEDGER).alias("failed"))
    missing = keys.join(lines, "fecha", "left_semi").join(days, ["fecha", "lat", "lon"], "left_anti").select(
        "fecha", "lat", "lon", F.lit("missing").alias("gap"), F.lit(24).alias("empty_hours"))
    return late.unionByName(missing).join(lines, "fecha", "left").select(
        "fecha", "lat", "lon", "gap", "empty_hours", F.coalesce("failed", F.lit(False)).alias("failed_date"))


def weather_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dates and places to fetch again, because their weather lacks late hours or is missing."""
    return weather_gaps(inputs.weather_rows(spark, folder), extraction_jobs.lookup_keys(spark, folder),
                        extraction_jobs.ledger(spark, folder))


def exposure_risk(accidents: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Accidents under each weather label against the number expected from how often it occurred.

    Every staged weather row is one hour at one place. Accidents are counted per cell and hour before they meet the
    weather, so weather is read once and a busy cell stays one row. Expected numbers are worked out for each hour of
    the day apart, because traffic and weather both follow the clock. ``relative_risk`` is NULL when none are expected.
    """
    counted = with_cell_text(accidents).groupBy(*CELL_TEXT, F.col("data_inversa").alias("fecha"), hour_of("horario").alias("hora")).agg(
        F.count(F.lit(1)).alias("accidents"))
    by_hour = with_cell_text(staged_weather).join(counted, [*CELL_DAY, "hora"], "left").groupBy("weather_desc", "hora").agg(
        F.count(F.lit(1)).alias("place_hours"), F.coalesce(F.sum("accidents"), F.lit(0)).alias("accidents"))
    hour = Window.partitionBy("hora")
    expected = F.col("place_hours") * F.sum("accidents").over(hour) / F.sum("place_hours").over(hour)
    totals = by_hour.withColumn("expected", expected).groupBy("weather_desc").agg(
        F.sum("place_hours").alias("place_hours"), F.sum("accidents").alias("accidents"), F.sum("expected").alias("expected"))
    return totals.withColumn("relative_risk", F.when(F.col("expected") > 0, F.col("accidents") / F.col("expected")))


def weather_exposure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How much more or less often than expected accidents happen under each measured condition."""
    return exposure_risk(stage_accidents_without_key(inputs.accidents(spark, folder)),
                         stage_weather(inputs.weather_rows(spark, folder), keep=CELL_TEXT))


#: Hours before an accident in which rain still counts as recent.
PRIOR_HOURS = 6


def prior_rain(staged_accidents: DataFrame, raw_weather: DataFrame, hours: int = PRIOR_HOURS) -> DataFrame:
    """Rain at each accident's place in the ``hours`` whole hours before its own hour, and in that hour.

    An accident asks for each of these hours by an equi-join on cell, date and hour, so the window crosses midnight
    without a range join, and only weather that some accident asks for is deduplicated. One row per accident:
    ``hours_known`` hours with a measurement, their sum ``rain_before_mm``, ``hours_since_rain`` back to the latest wet
    hour, and ``rain_now_mm``. Without measurements the last three are NULL.
    """
    own_hour = F.timestamp_add("HOUR", hour_of("horario"), F.col("data_inversa").cast("timestamp_ntz"))
    asked = staged_accidents.select("id_accidente", "lat_r", "lon_r", own_hour.alias("own_hour"),
                                    F.explode(F.sequence(F.lit(0), F.lit(hours))).alias("back"))
    moment = F.timestamp_add("HOUR", -F.col("back"), F.col("own_hour"))
    asked = asked.select("id_accidente", "lat_r", "lon_r", "back", F.to_date(moment).alias("data_inversa"), F.hour(moment).alias("hour"))
    weather = stage_weather(raw_weather, events=asked, one_per_hour=True).select(
        F.col("lat_r").alias("cell_lat"), F.col("lon_r").alias("cell_lon"), "fecha", "hora", "precipitation")
    known = asked.join(weather, F.expr("lat_r = cell_lat AND lon_r = cell_lon AND data_inversa = fecha AND hour = hora"), "left")
    before = F.col("back") > 0
    return known.groupBy("id_accidente").agg(
        F.count(F.when(before, F.col("precipitation"))).cast("int").alias("hours_known"),
        F.sum(F.when(before, F.col("precipitation"))).alias("rain_before_mm"),
        F.min(F.when(before & (F.col("precipitation") > 0), F.col("back"))).alias("hours_since_rain"),
        F.max(F.when(~before, F.col("precipitation"))).alias("rain_now_mm"))


def accident_prior_rain(spark: SparkSession, folder: str, hours: int = PRIOR_HOURS) -> DataFrame:
    """How wet the road may still have been: rain at every accident's place in the hours before it."""
    return prior_rain(stage_accidents(inputs.accidents(spark, folder)), inputs.weather_rows(spark, folder), hours)


#: Farthest accident on the same highway, in km along it, whose coordinates stand for a missing one's.
MAX_ROAD_KM = 1


def recovered_locations(staged_accidents: DataFrame, raw_weather: DataFrame, max_km: int = MAX_ROAD_KM) -> DataFrame:
    """Place accidents without coordinates at the closest located accident of their highway, and give them its weather.

    Located accidents at one kilometre mark count once, by their smallest number, so a busy spot is one row. Marks and
    accidents meet in stretches of ``max_km``: an accident looks into its own stretch and both next to it.
    """
    on_road = F.expr("uf NOT IN ('NA', '') AND br NOT IN ('NA', '') AND km IS NOT NULL")
    stretch = F.floor(F.col("km") / max_km).cast("long")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    place = F.struct(F.col("id_accidente").alias("neighbour_id"), "latitude", "longitude", "lat_r", "lon_r")
    marks = staged_accidents.where(located & on_road).groupBy("uf", "br", "km", stretch.alias("stretch")).agg(
        F.min(place).alias("place")).withColumnRenamed("km", "mark_km")

    lost = staged_accidents.where(~located).select("id_accidente", "uf", "br", "km", "data_inversa", hour_of("horario").alias("hour"))
    offset = F.abs(F.col("km") - F.col("mark_km")).cast("decimal(10,3)")
    searching = lost.where(on_road).withColumn("stretch", F.explode(F.sequence(stretch - 1, stretch + 1)))
    nearest = searching.join(marks, ["uf", "br", "stretch"]).where(offset <= max_km).groupBy("id_accidente").agg(
        F.min(F.struct(offset.alias("km_offset"), "place")).alias("near"))
    placed = lost.join(nearest, "id_accidente", "left").select(
        "id_accidente", "data_inversa", "hour", "near.km_offset", "near.place.*")

    weather = stage_weather(raw_weather, events=placed, one_per_hour=True)
    joined = join_grid_hour(placed, weather, [("lat_r", "lat_r"), ("lon_r", "lon_r"), ("data_inversa", "fecha"), ("hour", "hora")], CARRIED)
    return joined.select("id_accidente", "neighbour_id", "km_offset", "latitude", "longitude",
                         *[f"clima_{c}" for c in CARRIED], "clima_join_match")


def accident_location_recovery(spark: SparkSession, folder: str, max_km: int = MAX_ROAD_KM) -> DataFrame:
    """Coordinates and weather for accidents that lack usable coordinates, from their highway and kilometre."""
    return recovered_locations(stage_accidents(inputs.accidents(spark, folder)), inputs.weather_rows(spark, folder), max_km)


# Reference SQL (DuckDB) for the jobs above.

_KM_SQL = """2 * 6371 * asin(sqrt(pow(sin(radians(w.lat_r - a.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(w.lat_r)) * pow(sin(radians(w.lon_r - a.longitude) / 2), 2)))"""

ACCIDENT_NEAREST_WEATHER_SQL = f"""WITH {STAGED_ACCIDENTS_SQL}, {CELL_WEATHER_SQL},
pairs AS (SELECT a.id_accidente, w.*, a.lat_r = w.lat_r AND a.lon_r = w.lon_r AS exact, {_KM_SQL} AS distance_km
  FROM staged_accidents a JOIN cell_weather w
    ON a.data_inversa = w.fecha AND hour(strptime(a.horario, '%H:%M:%S')) = w.hora),
best AS (SELECT * FROM pairs WHERE exact OR round(distance_km * 1000) <= {MAX_KM * 1000}
  QUALIFY row_number() OVER (PARTITION BY id_accidente ORDER BY exact DESC, round(distance_km * 1000), lat_r, lon_r) = 1)
SELECT a.id_accidente, CASE WHEN exact THEN 'exact' WHEN exact IS NULL THEN 'none' ELSE 'nearest' END AS match,
  b.lat_r AS place_lat, b.lon_r AS place_lon, distance_km, weather_desc AS clima_weather_desc,
  temperature_2m AS clima_temperature_2m, precipitation AS clima_precipitation
FROM staged_accidents a LEFT JOIN best b USING (id_accidente)"""

WEATHER_GAP_REPORT_SQL = f"""WITH {LOOKUP_KEYS_CTE},
hours AS (SELECT "timestamp"[:10] AS fecha, CAST(latitude AS DECIMAL(10,2)) AS lat, CAST(longitude AS DECIMAL(10,2)) AS lon,
    CAST("timestamp"[12:13] AS INTEGER) AS hour, {" || ".join(HOURLY_VARIABLES)} <> '' AS filled FROM weather_hourly),
days AS (SELECT fecha, lat, lon, coalesce(max(hour) FILTER (WHERE filled), -1) AS last_hour FROM hours GROUP BY ALL),
gaps AS (SELECT fecha, lat, lon, 'late_hours' AS gap, 23 - last_hour AS empty_hours FROM days WHERE last_hour < 23
  UNION ALL SELECT fecha, lat, lon, 'missing', 24 FROM lookup_keys k
  WHERE fecha IN (SELECT line FROM ledger_lines) AND NOT EXISTS (
    SELECT 1 FROM days d WHERE d.fecha = k.fecha AND d.lat = k.lat AND d.lon = k.lon))
SELECT fecha, lat, lon, gap, CAST(empty_hours AS INTEGER) AS empty_hours,
  fecha IN (SELECT line FROM ledger_lines WHERE ledger = 'failed') AS failed_date FROM gaps"""

WEATHER_EXPOSURE_RISK_SQL = f"""WITH {ACCIDENT_WEATHER_JOIN_SQL},
exposure AS (SELECT weather_desc, hora, count(*) AS place_hours FROM staged_weather GROUP BY ALL),
hit AS (SELECT clima_weather_desc AS weather_desc, hour(strptime(horario, '%H:%M:%S')) AS hora, count(*) AS accidents
  FROM accident_weather_join WHERE clima_join_match GROUP BY ALL),
expected AS (SELECT weather_desc, place_hours, coalesce(accidents, 0) AS accidents,
    place_hours * sum(coalesce(accidents, 0)) OVER h / sum(place_hours) OVER h AS expected
  FROM exposure LEFT JOIN hit USING (weather_desc, hora) WINDOW h AS (PARTITION BY hora))
SELECT weather_desc, CAST(sum(place_hours) AS BIGINT) AS place_hours, CAST(sum(accidents) AS BIGINT) AS accidents,
  sum(expected) AS expected, CASE WHEN sum(expected) > 0 THEN sum(accidents) / sum(expected) END AS relative_risk
FROM expected GROUP BY weather_desc"""

ACCIDENT_PRIOR_RAIN_SQL = f"""WITH {STAGED_ACCIDENTS_SQL}, {CELL_WEATHER_SQL},
known AS (SELECT id_accidente, w.precipitation AS mm,
    date_diff('hour', w.timestamp_utc, date_trunc('hour', a.data_inversa + CAST(a.horario AS TIME))) AS back
  FROM staged_accidents a LEFT JOIN cell_weather w ON a.lat_r = w.lat_r AND a.lon_r = w.lon_r
   AND w.timestamp_utc BETWEEN date_trunc('hour', a.data_inversa + CAST(a.horario AS TIME)) - INTERVAL {PRIOR_HOURS} HOUR
     AND a.data_inversa + CAST(a.horario AS TIME))
SELECT id_accidente, CAST(count(mm) FILTER (WHERE back > 0) AS INTEGER) AS hours_known, sum(mm) FILTER (WHERE back > 0) AS rain_before_mm,
  CAST(min(back) FILTER (WHERE back > 0 AND mm > 0) AS INTEGER) AS hours_since_rain, max(mm) FILTER (WHERE back = 0) AS rain_now_mm
FROM known GROUP BY id_accidente"""

ACCIDENT_LOCATION_RECOVERY_SQL = f"""WITH {STAGED_ACCIDENTS_SQL}, {CELL_WEATHER_SQL},
near AS (SELECT a.id_accidente, b.id_accidente AS neighbour_id, abs(a.km - b.km) AS km_offset, b.latitude, b.longitude, b.lat_r, b.lon_r
  FROM staged_accidents a JOIN staged_accidents b ON a.uf = b.uf AND a.br = b.br AND abs(a.km - b.km) <= {MAX_ROAD_KM}
  WHERE (a.latitude IS NULL OR a.longitude IS NULL) AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
    AND a.uf NOT IN ('NA', '') AND a.br NOT IN ('NA', '')
  QUALIFY row_number() OVER (PARTITION BY a.id_accidente ORDER BY km_offset, neighbour_id) = 1)
SELECT a.id_accidente, neighbour_id, CAST(km_offset AS DECIMAL(10,3)) AS km_offset, n.latitude, n.longitude,
  w.weather_desc AS clima_weather_desc, w.temperature_2m AS clima_temperature_2m, w.precipitation AS clima_precipitation,
  w.lat_r IS NOT NULL AS clima_join_match
FROM staged_accidents a LEFT JOIN near n USING (id_accidente)
LEFT JOIN cell_weather w ON n.lat_r = w.lat_r AND n.lon_r = w.lon_r AND a.data_inversa = w.fecha
  AND hour(strptime(a.horario, '%H:%M:%S')) = w.hora
WHERE a.latitude IS NULL OR a.longitude IS NULL"""
