"""Severity predictions on invented accidents whose outcome follows from their type."""

import random

import pytest
from pyspark.sql import functions as F

from roadwx.plans.severity_jobs import severity_predictions


@pytest.fixture(scope="module")
def mart(spark, sf_tiny):
    from roadwx.plans import accident_jobs

    rng = random.Random(1)
    plain = accident_jobs.mart(spark, sf_tiny, keyed=False).limit(1)
    rows = [(i, f"2026-0{4 if i < 1500 else 5}-1{i % 9}", rng.choice("abcdefg") if i < 1900 else rng.choice("abcdefgX")) for i in range(2000)]
    known = spark.createDataFrame(rows, "id_accidente long, data_inversa string, tipo_acidente string")
    rest = [c for c in plain.columns if c not in (*known.columns, "mortos", "feridos_graves", "km", "clima_precipitation")]
    return known.join(F.broadcast(plain.select(*rest))).withColumns({
        "data_inversa": F.to_date("data_inversa"), "mortos": F.when(F.col("tipo_acidente") == "a", 1), "feridos_graves": F.lit(0),
        "km": F.lit(None).cast("decimal(10,3)"), "clima_precipitation": F.lit(None).cast("double")})


def test_predictions_follow_the_type(mart):
    rows = severity_predictions(mart).collect()
    assert sorted(r.id_accidente for r in rows) == list(range(1500, 2000))
    for name in ("p_severe", "p_without_weather"):
        assert min(r[name] for r in rows if r.severe) > max(r[name] for r in rows if not r.severe)
        assert all(0 < r[name] < 1 for r in rows)


def test_later_outcomes_change_no_prediction(mart):
    later = F.col("data_inversa") >= "2026-05-01"
    changed = mart.withColumn("mortos", F.when(later, 5).otherwise(F.col("mortos")))
    first, second = ({r.id_accidente: (r.p_severe, r.p_without_weather) for r in severity_predictions(df).collect()} for df in (mart, changed))
    assert all(first[i] == pytest.approx(second[i]) for i in first)
    with pytest.raises(ValueError):
        severity_predictions(mart.where(later))
