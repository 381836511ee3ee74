import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from roadwx.operators import enrich as E
from roadwx.plans import extraction_jobs as X
from roadwx.schemas import HOURLY_VARIABLES


def test_batches_of_one_date_do_not_span_dates(spark):
    keys = [("2026-01-01", Decimal(f"-{10 + i / 100:.2f}"), Decimal("-40.00")) for i in range(201)]
    keys += [("2026-01-02", Decimal("-5.00"), Decimal("-40.00"))]
    df = spark.createDataFrame(keys, "fecha string, lat decimal(10,2), lon decimal(10,2)")
    sizes = {(r.fecha, r.batch_no): r.n for r in E.batch_keys(df).groupBy("fecha", "batch_no").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {("2026-01-01", 0): 100, ("2026-01-01", 1): 100, ("2026-01-01", 2): 1, ("2026-01-02", 0): 1}


def _fetch(spark, script):
    """A made-up service answering each batch from a fixed script of statuses."""
    requests = spark.createDataFrame([(f, 0) for f in script], "fecha string, batch_no int")
    body = '[{"latitude": -7.3, "longitude": -48.0, "hourly": {"time": ["t0"]}}]'

    def transport(request, attempt):
        status = script[request["fecha"]][attempt - 1]
        return status, body if status == 200 else '{"error": true}'

    slept = []
    answers = E.fetch_batches(requests, transport, sleep=slept.append)
    return {r.fecha: (r.attempts, r.http_status, r.ok) for r in E.batch_outcomes(answers).collect()}


def test_only_rate_limits_are_retried_four_times(spark):
    script = {"a": [429, 429, 429, 429, 200], "b": [429] * 5, "c": [500], "d": [200]}
    got = _fetch(spark, script)
    assert got == {"a": (5, 200, True), "b": (5, 429, False), "c": (1, 500, False), "d": (1, 200, True)}


def test_payload_validity_and_flattening_edge_cases(spark):
    # Made-up answer bodies: a bare object, a short and a null value, no hourly, and a cut-off body.
    bodies = [
        ("d1", 0, 1, 200, '{"latitude": -48.125, "longitude": -7.0, "hourly": {"time": ["t0", "t1"], '
                         '"precipitation": [0.0, null], "weather_code": [3]}}'),
        ("d1", 1, 1, 200, '[{"latitude": 1.0, "longitude": 2.0}]'),
        ("d2", 0, 1, 200, '[{"latitude": 1.0, "longitude": 2.0, "hourly": {"time": ["t'),
        ("d3", 0, 1, 400, '{"error": true}'),
    ]
    answers = spark.createDataFrame(bodies, "fecha string, batch_no int, attempt int, http_status int, body string")
    outcomes = E.batch_outcomes(answers)
    rows = E.flatten_hourly(outcomes).orderBy("timestamp").collect()
    assert [(r.latitude, r.longitude, r.timestamp, r.precipitation, r.weather_code) for r in rows] == [
        ("-48.12", "-7.0", "t0", "0.0", "3"), ("-48.12", "-7.0", "t1", "", "")]
    ledger = {r.fecha: (r.status, r.n_batches, r.n_failed_batches) for r in E.ledger_entries(outcomes).collect()}
    assert ledger == {"d1": ("complete", 2, 0), "d2": ("failed", 1, 1), "d3": ("failed", 1, 1)}


def _brute_force_flatten(rows):
    final = {}
    for r in rows:
        key = (r["fecha"], r["batch_no"])
        if key not in final or r["attempt"] > final[key]["attempt"]:
            final[key] = r
    out = []
    for r in final.values():
        if r["http_status"] != 200:
            continue
        try:
            data = json.loads(r["body"])
        except ValueError:
            continue
        places = data if isinstance(data, list) else [data]
        if not all(isinstance(p.get("latitude"), (int, float)) and isinstance(p.get("longitude"), (int, float))
                   for p in places):
            continue
        for p in places:
            hourly = p.get("hourly") or {}
            for i, t in enumerate(hourly.get("time") or []):
                vals = []
                for v in HOURLY_VARIABLES:
                    arr = hourly.get(v)
                    x = arr[i] if arr is not None and i < len(arr) else None
                    vals.append("" if x is None else str(x))
                out.append((str(round(p["latitude"], 2)), str(round(p["longitude"], 2)), t, *vals))
    return sorted(out)


def test_flatten_matches_plain_python_on_recorded_answers(spark, sf_small):
    path = os.path.join(sf_small, "weather_payloads.parquet")
    rows = [r.asDict() for r in spark.read.parquet(path).collect()]
    got = sorted(tuple(r) for r in X.payload_flatten(spark, sf_small).collect())
    assert got == _brute_force_flatten(rows)


def test_rerun_after_settling_sends_no_request(spark, sf_tiny):
    stores = X.ExtractionStores.seeded(spark, sf_tiny)
    first = X.extraction_run(spark, sf_tiny, stores=stores, run_id=1).collect()
    second = X.extraction_run(spark, sf_tiny, stores=stores, run_id=2).collect()
    assert first and not second
    sent = spark.read.parquet(stores.answers).where(F.col("run_id") == 2).count()
    assert sent == 0


def test_a_timeout_fails_its_own_batch_only(spark):
    # Made-up requests; the second one's connection breaks.
    requests = spark.createDataFrame([("2026-01-01", i, "1.0", "2.0") for i in range(3)],
                                     "fecha string, batch_no int, latitude string, longitude string")

    def transport(request, attempt):
        if request["batch_no"] == 1:
            raise TimeoutError("no answer")
        return 200, '{"latitude": 1.0, "longitude": 2.0, "hourly": {"time": []}}'

    answers = E.fetch_batches(requests, transport, wait=0, pause=0)
    outcomes = {r.batch_no: (r.http_status, r.ok) for r in E.batch_outcomes(answers).collect()}
    assert outcomes == {0: (200, True), 1: (None, False), 2: (200, True)}


def test_repeated_runs_settle_every_date_and_a_rerun_adds_nothing(spark, sf_tiny):
    from roadwx.plans import extraction_jobs as jobs

    runs = jobs.extraction_until_settled(spark, sf_tiny, dates_per_run=40).orderBy("run_no").collect()
    assert runs[-1].pending_after == 0 and all(run.dates_settled for run in runs)
    stores = jobs.ExtractionStores.seeded(spark, sf_tiny)
    jobs.extraction_run(spark, sf_tiny, stores=stores)
    before = [spark.read.parquet(path).count() for path in (stores.weather, stores.ledger)]
    jobs.extraction_run(spark, sf_tiny, stores=stores)
    assert [spark.read.parquet(path).count() for path in (stores.weather, stores.ledger)] == before


def test_a_stopped_extraction_keeps_settled_dates(spark, sf_tiny):
    stores = X.ExtractionStores.seeded(spark, sf_tiny)
    old_weather, old_lines = (spark.read.parquet(path).count() for path in (stores.weather, stores.ledger))
    got = X.crash_recovery(spark, sf_tiny, stop_after=3, stores=stores).orderBy("fecha").collect()
    recorded = {}
    for row in spark.read.parquet(os.path.join(sf_tiny, "weather_payloads.parquet")).orderBy("attempt").collect():
        recorded.setdefault((row.fecha, row.batch_no), []).append(row.asDict())
    expected = {}
    for batch in X.resume_plan(spark, sf_tiny).collect():
        last = recorded.get((batch.fecha, batch.batch_no), [None])[-1]
        rows = _brute_force_flatten([last]) if last else []
        ok = bool(rows) and last["http_status"] == 200
        batches, failed, hours = expected.get(batch.fecha, (0, 0, set()))
        expected[batch.fecha] = batches + 1, failed + (not ok), hours | {row[:3] for row in rows}
    assert [tuple(r) for r in got] == [
        (day, 1 if at < 3 else 2, "failed" if failed else "complete", batches, failed, len(hours))
        for at, (day, (batches, failed, hours)) in enumerate(sorted(expected.items()))]
    assert stores.answers_of(spark, 1).select("fecha").distinct().count() == 4
    assert spark.read.parquet(stores.ledger).count() == old_lines + len(expected)
    assert spark.read.parquet(stores.weather).count() >= old_weather + sum(r.place_hours for r in got)
    assert X.extraction_run(spark, sf_tiny, stores=stores, run_id=3).isEmpty() and stores.answers_of(spark, 3).isEmpty()
