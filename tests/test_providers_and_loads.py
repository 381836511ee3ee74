"""Provider answers, table loads and sketches against values worked out by hand or in plain Python.

The answers and rows are made up for these tests.
"""

import json
from collections import defaultdict

import pytest
from roadwx.plans import approx_jobs, extraction_jobs, inputs
from roadwx.sources import tables

RESPONSES = ("response_id long, id string, data_inversa string, horario string, uf string, latitude string, "
             "longitude string, provider string, http_status int, body string")


def answer(number, provider, status, body, time="02:30:00"):
    text = body if isinstance(body, str) else json.dumps(body)
    return number, str(number), "2026-01-05", time, "SP", "-23.5", "-46.6", provider, status, text


@pytest.fixture(scope="module")
def responses(spark):
    hourly = {"time": ["a", "b", "c"], "temperature_2m": [20.0, 21.0, 22.5], "rain": [0.0], "is_day": [0, 0, 1],
              "weather_code": [0, 0, 3], "precipitation": [0.1, 0.2, None]}
    # 02:30 in São Paulo is 05:30 UTC, half an hour before this sunrise.
    point = {"dt": 1767591000, "sunrise": 1767592800, "sunset": 1767640000, "temp": 19.5, "wind_speed": 3.0,
             "rain": {"1h": 1.5}, "weather": [{"id": 500, "main": "Rain", "description": "light rain"}]}
    return spark.createDataFrame([
        answer(1, "archive_hourly", 200, {"hourly": hourly}),
        answer(2, "archive_hourly", 429, {"error": True}),
        answer(3, "archive_hourly", 200, {"hourly": hourly}, time="01:00:00"),
        answer(4, "point_timemachine", 200, {"data": [point]}),
        answer(5, "point_timemachine", 401, {"message": "no"}),
    ], RESPONSES)


def test_tables_load_only_where_empty(spark, tmp_dir):
    first, second = spark.createDataFrame([("a",), ("a",)], "x string"), spark.createDataFrame([("b",)], "x string")
    path = f"{tmp_dir}/table"
    assert tables.load_if_empty(first.limit(0), path) == (0, True)
    assert tables.load_if_empty(first, path) == (2, True)
    assert tables.load_if_empty(second, path) == (2, False)
    assert tables.load_raw(second, path) == 1
    assert [row.x for row in spark.read.parquet(path).collect()] == ["b"]


def test_appended_weather_follows_the_stored_rows(spark, sf_tiny, tmp_dir):
    store = extraction_jobs.weather_append(spark, sf_tiny, f"{tmp_dir}/weather")
    old = inputs.weather_rows(spark, sf_tiny).select(*store.columns)
    new = extraction_jobs.payload_flatten(spark, sf_tiny)
    assert store.count() == old.count() + new.count()
    assert old.exceptAll(store).isEmpty()
    assert store.where(" OR ".join(f"{column} IS NULL" for column in store.columns)).isEmpty()


def test_extraction_ends_when_nothing_is_pending(spark, sf_tiny):
    runs = extraction_jobs.extraction_until_settled(spark, sf_tiny, dates_per_run=9).orderBy("run_no").collect()
    pending = extraction_jobs.pending_lookup_keys(spark, sf_tiny).select("fecha").distinct().count()
    assert sum(run.dates_settled for run in runs) == pending
    assert [run.pending_after for run in runs] == [max(0, pending - 9 * (at + 1)) for at in range(len(runs))]


def test_estimated_places_are_near_the_exact_count(spark, sf_small):
    exact = defaultdict(set)
    for row in extraction_jobs.lookup_keys(spark, sf_small).collect():
        exact[row.fecha].add((row.lat, row.lon))
    estimates = {row.fecha: row.approx_places for row in approx_jobs.approx_places_per_date(spark, sf_small).collect()}
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[date] - len(places)) <= max(1, 0.05 * len(places)) for date, places in exact.items())
