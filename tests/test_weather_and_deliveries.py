"""Nearest weather, weather gaps, exposure, deliveries, the mart by month and the whole dashboard on small invented rows."""

import contextlib
import datetime as dt
import io
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from roadwx.operators.deliveries import delivery_changes
from roadwx.operators.nearest import great_circle_km, tile_of, tiles_within
from roadwx.operators.reports import dashboard_panels
from roadwx.plans.accident_jobs import months_between, store_by_month
from roadwx.plans.chain_jobs import accident_chains
from roadwx.plans.staging_loss import accident_columns, staging_losses
from roadwx.plans.weather_jobs import exposure_risk, nearest_weather, prior_rain, recovered_locations, weather_gaps
from roadwx.schemas import ACCIDENT_COLUMNS, ACCIDENT_RAW_SCHEMA, HOURLY_VARIABLES, WEATHER_RAW_SCHEMA

ACCIDENTS = "id_accidente long, latitude double, longitude double, lat_r double, lon_r double, data_inversa date, horario string"


def accident(number, lat, lon, time="04:59:59", day=1):
    rounded = [None if x is None else round(x, 2) for x in (lat, lon)]
    return number, lat, lon, *rounded, dt.date(2026, 1, day), time


def weather(lat, lon, hour, day=1, **values):
    measures = {"precipitation": "0.5", "weather_code": "3", "temperature_2m": "20"} | values
    return lat, lon, f"2026-01-{day:02d}T{hour:02d}:00", *[measures.get(c, "") for c in HOURLY_VARIABLES]


def km(lat_a, lon_a, lat_b, lon_b):
    a, b, c, d = map(radians, (lat_a, lon_a, lat_b, lon_b))
    return 2 * 6371 * asin(sqrt(sin((c - a) / 2) ** 2 + cos(a) * cos(c) * sin((d - b) / 2) ** 2))


def test_tiles_around_a_point_hold_everything_near_it(spark):
    points = [(lat / 4, lon) for lat in range(-360, 361, 37) for lon in (-180.0, -179.95, -0.01, 0.0, 55.5, 179.99, 180.0)]
    points += [(lat + d, lon + e) for lat, lon in points[::5] for d in (-0.1, 0.17) for e in (-0.3, 0.02, 0.21) if abs(lat + d) <= 90 and abs(lon + e) <= 180]
    df = spark.createDataFrame(points, "lat double, lon double")
    other = df.select(F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), tile_of("lat", "lon").alias("tile"))
    met = df.withColumn("tile", F.explode(tiles_within("lat", "lon", 20))).join(other, "tile")
    found = {tuple(row[:4]): row.km for row in met.select("lat", "lon", "lat_b", "lon_b", great_circle_km("lat", "lon", "lat_b", "lon_b").alias("km")).collect()}
    assert {pair for pair, distance in found.items() if distance <= 20} == {(*a, *b) for a in points for b in points if km(*a, *b) <= 20}


def test_nearest_weather(spark):
    accidents = spark.createDataFrame([
        accident(1, -10.004, -50.0), accident(2, -10.10, -50.0), accident(3, -12.0, -50.0), accident(4, None, -50.0),
        accident(5, -10.0, -50.0, time="05:00:00"), accident(6, -20.0, -50.1), accident(7, 999.0, -50.0)], ACCIDENTS)
    rows = [
        weather("-10.0", "-50.0", 4), weather("-10.00", "-50.0", 4, temperature_2m="99"), weather("-10.05", "-50.0", 4),
        weather("-10.18", "-50.0", 4, temperature_2m=""), weather("-20.0", "-50.0", 4), weather("-20.0", "-50.2", 4)]
    got = nearest_weather(accidents, spark.createDataFrame(rows + rows[:2], WEATHER_RAW_SCHEMA)).orderBy("id_accidente").collect()
    assert [(r.match, r.place_lat, r.place_lon, r.clima_temperature_2m) for r in got] == [
        ("exact", -10.0, -50.0, 20.0), ("nearest", -10.05, -50.0, 20.0), *[("none", None, None, None)] * 3,
        ("nearest", -20.0, -50.2, 20.0), ("none", None, None, None)]
    assert got[0].distance_km == pytest.approx(km(-10.004, -50.0, -10.0, -50.0)) and got[2].clima_weather_desc is None


def test_weather_gaps(spark):
    full = [weather("-1.5", "-2.0", hour) for hour in range(24)]
    late = [weather("-1.50", "-2", hour, day=2, **{c: "" for c in HOURLY_VARIABLES[:3]} if hour > 20 or hour == 3 else {}) for hour in range(24)]
    empty = [weather("7.0", "7.0", 0, day=1, precipitation="", weather_code="", temperature_2m="")]
    keys = spark.sql("""SELECT fecha, CAST(lat AS DECIMAL(10,2)) AS lat, CAST(-2 AS DECIMAL(10,2)) AS lon FROM VALUES
        ('2026-01-01', -1.5), ('2026-01-02', 3), ('2026-01-03', 4), ('2026-01-04', 5) AS t (fecha, lat)""")
    ledger = spark.createDataFrame([("progress", "2026-01-02"), ("failed", "2026-01-02"), ("failed", "2026-01-03"), ("progress", " ")],
                                   "ledger string, line string")
    got = weather_gaps(spark.createDataFrame(full + late + late[:5] + empty, WEATHER_RAW_SCHEMA), keys, ledger).collect()
    assert sorted((r.fecha, float(r.lat), r.gap, r.empty_hours, r.failed_date) for r in got) == [
        ("2026-01-01", 7.0, "late_hours", 24, False), ("2026-01-02", -1.5, "late_hours", 3, True),
        ("2026-01-02", 3.0, "missing", 24, True), ("2026-01-03", 4.0, "missing", 24, True)]


def test_exposure_risk(spark):
    staged = spark.createDataFrame(
        [(1.0, 1.0, 4, "dry"), (2.0, 1.0, 4, "dry"), (3.0, 1.0, 4, "wet"), (1.0, 1.0, 5, "wet"), (1.0, 1.0, 6, "fog")],
        "lat_r double, lon_r double, hora int, weather_desc string").withColumn("fecha", F.lit(dt.date(2026, 1, 1)))
    accidents = spark.createDataFrame(
        [accident(i, *place, time) for i, (place, time) in enumerate([((3.0, 1.0), "04:10:00")] * 3 + [((1.0, 1.0), "05:00:00"), ((9.0, 9.0), "04:00:00")])],
        ACCIDENTS)
    got = {r.weather_desc: tuple(r[1:]) for r in exposure_risk(accidents, staged).collect()}
    assert got == {"dry": (2, 0, 2.0, 0.0), "wet": (2, 4, 2.0, 2.0), "fog": (1, 0, 0.0, None)}


def test_rain_before_an_accident_crosses_midnight(spark):
    accidents = spark.createDataFrame([accident(1, -1.0, -2.0, day=2), accident(2, None, None), accident(3, -1.0, -2.0, "10:00:00")], ACCIDENTS)
    rows = [weather("-1.0", "-2.0", hour, day, precipitation=mm) for day, hour, mm in
            ((1, 21, "9"), (1, 22, "1.5"), (1, 23, "0.5"), (2, 0, "0"), (2, 1, ""), (2, 4, "0.25"), (2, 5, "7"))]
    got = prior_rain(accidents, spark.createDataFrame(rows + rows, WEATHER_RAW_SCHEMA)).orderBy("id_accidente").collect()
    assert [tuple(r) for r in got] == [(1, 3, 2.0, 5, 0.25), (2, 0, None, None, None), (3, 0, None, None, None)]


def test_locations_come_from_the_nearest_accident_on_the_road(spark):
    roads = [(1, "SP", "116", "10.9", -1.0), (2, "SP", "116", "12.1", -3.0), (3, "SP", "116", "11.5", None), (4, "SP", "116", "13.100", None),
             (5, "SP", "116", "13.101", None), (6, "RJ", "116", "11.5", None), (7, "NA", "116", "1", -5.0), (8, "NA", "116", "1", None),
             (9, "SP", "116", None, None), (10, "SP", "116", "12.1", -4.0)]
    df = spark.createDataFrame(roads, "id_accidente long, uf string, br string, km string, latitude double").selectExpr(
        "* EXCEPT (km)", "CAST(km AS DECIMAL(10,3)) AS km", "CAST(-2 AS DOUBLE) AS longitude", "latitude AS lat_r", "CAST(-2 AS DOUBLE) AS lon_r",
        "DATE'2026-01-01' AS data_inversa", "'04:30:00' AS horario")
    stored_weather = spark.createDataFrame([weather("-3.0", "-2.0", 4)], WEATHER_RAW_SCHEMA)
    got = {r.id_accidente: (r.neighbour_id, r.km_offset and float(r.km_offset), r.latitude, r.clima_temperature_2m, r.clima_join_match)
           for r in recovered_locations(df, stored_weather).collect()}
    nothing = (None, None, None, None, False)
    assert got == {3: (1, 0.6, -1.0, None, False), 4: (2, 1.0, -3.0, 20.0, True), 5: nothing, 6: nothing, 8: nothing, 9: nothing}


def test_chains_reach_over_midnight_and_count_repeats_once(spark):
    rows = [(1, "a", "BR", "10", "2026-01-01", "23:30:00", 1), (2, "b", "BR", "12", "2026-01-02", "00:30:00", 2), (3, "b", "BR", "12", "2026-01-02", "00:30:00", 3),
            (4, "c", "BR", "14", "2026-01-02", "01:30:00", None), (5, "d", "BR", "16.001", "2026-01-02", "01:30:00", 9), (6, "e", "BR", "14", "2026-01-02", "02:30:01", 9),
            (7, "f", "NA", "14", "2026-01-02", "01:30:00", 9), (8, "g", "XX", "0", "2026-01-02", "01:30:00", 9), (9, "g", "XX", "0", "2026-01-02", "01:30:00", 9)]
    df = spark.createDataFrame(rows, "id_accidente long, id_source_record string, br string, km string, data_inversa string, horario string, mortos int").selectExpr(
        "* EXCEPT (km, data_inversa)", "CAST(km AS DECIMAL(10,3)) AS km", "CAST(data_inversa AS DATE) AS data_inversa", "'SP' AS uf")
    chain, = accident_chains(df).collect()
    assert (chain.chain_id, chain.accidents, float(chain.km_from), float(chain.km_to), chain.mortos_total) == (1, 3, 10.0, 14.0, 4)
    assert (chain.first_at, chain.last_at) == (dt.datetime(2026, 1, 1, 23, 30), dt.datetime(2026, 1, 2, 1, 30))


def test_values_that_staging_would_lose(spark):
    raw = {"data_inversa": ["2026-01-01", "01/02/2026", "NA"], "horario": ["10:00:00", "10:00", ""], "km": ["1.234,5", "NA", "7,5"],
           "latitude": ["-1,5", "", "x"], "pessoas": ["na", "1.5", "NA"]}
    rows = [{c: raw.get(c, ["1"] * 3)[i] for c in ACCIDENT_COLUMNS} for i in (0, 1, 2, 2)]
    df = spark.createDataFrame([tuple(row.values()) for row in rows], ACCIDENT_RAW_SCHEMA)
    got = staging_losses(df, "t", *accident_columns(), ["NA", ""]).collect()
    assert sorted(tuple(r)[1:] for r in got) == [
        ("data_inversa", "01/02/2026", "stops", 1), ("data_inversa", "NA", "stops", 2), ("horario", "", "stops", 2), ("horario", "10:00", "stops", 1),
        ("km", "1.234,5", "lost", 1), ("latitude", "x", "lost", 2), ("pessoas", "na", "lost", 1)]


def test_delivery_changes(spark):
    columns = ["id", "town", "cause", "km"]
    rows = [("1", "a", "x", "NA", 1), ("1", "a", "x", "NA", 1), ("2", "a", "x", "1", 0), ("2", "a", "x", "1", 1), ("2", "a", "x", "1", 1),
            ("3", "a", "x", "", 0), ("3", "A", "x", "NA", 1), ("3", "a", "x", "", 1), ("4", "a", "x", "1", 0), ("4", "b", "y", "1", 0),
            ("4", "a", "y", "1", 1), ("5", "a", "x", "1", 0), (None, "a", None, "1", 1)]
    df = spark.createDataFrame(rows, "id string, town string, cause string, km string, latest int")
    got = delivery_changes(df, F.col("latest") == 1, "id", columns).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("1", "new", 2, 0, []), ("2", "repeated", 2, 1, []), ("3", "amended", 2, 1, ["town", "km"]), ("4", "amended", 1, 2, []),
        (None, "new", 1, 0, [])], key=str)


def mart_rows(spark, days):
    return spark.createDataFrame([(i, day) for i, day in enumerate(days)], "id_accidente long, data_inversa date")


def test_mart_by_month_reads_only_wanted_months(spark, tmp_dir):
    days = [dt.date(2026, 1, 31), dt.date(2026, 2, 1), dt.date(2026, 2, 28), dt.date(2026, 3, 1)]
    for _ in range(2):
        stored = store_by_month(mart_rows(spark, days), f"{tmp_dir}/mart")
    assert sorted(map(tuple, stored.collect())) == [(i, day, f"{day:%Y-%m}") for i, day in enumerate(days)]
    some = months_between(stored, "2026-02-02", dt.date(2026, 3, 1))
    assert sorted(r.id_accidente for r in some.collect()) == [2, 3]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        some.explain("formatted")
    filters = next(line for line in plan.getvalue().splitlines() if "PartitionFilters" in line)
    assert ">= 2026-02" in filters and "<= 2026-03" in filters
    assert [r.mes for r in store_by_month(mart_rows(spark, days[:1]), f"{tmp_dir}/mart").collect()] == ["2026-01"]
    assert store_by_month(mart_rows(spark, []), f"{tmp_dir}/mart").count() == 0


def test_dashboard_panels(spark):
    rows = [(f"c{i % 7}" if i else "C1", "lunes" if i % 3 else "Lunes", "sol" if i % 4 else "", i % 2 or None, 1, None) for i in range(50)]
    df = spark.createDataFrame(rows, "causa_acidente string, dia_semana string, condicao_metereologica string, mortos int, feridos_leves int, feridos_graves int")
    panels = {}
    for row in dashboard_panels(df).collect():
        panels.setdefault(row.panel, {})[row.category] = tuple(row[2:])
    assert panels[1] == {f"c{i}": (7, 14.0, None, None, None) for i in range(5)}
    assert panels[2] == {"lunes": (33, None, None, None, None), "Lunes": (17, None, None, None, None)}
    assert panels[3]["Lunes"] == (17, None, sum(i % 2 for i in range(0, 50, 3)), None, None)
    assert panels[4] == {"sol": (37, 74.0, None, None, None), "": (13, 26.0, None, None, None)}
    assert panels[5]["sol"] == (37, None, sum(i % 2 for i in range(50) if i % 4), 37, 0)
