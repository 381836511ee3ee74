import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from roadwx.functions import (
    comma_number,
    day_phase,
    flag,
    grid_key,
    hour_of,
    local_to_epoch,
    request_coordinate,
    response_coordinate,
    safe_int,
    split_multivalue,
    strict_date,
    strip_field,
    time_of_day,
    wmo_label,
)
from roadwx.schemas import PROVIDER_WMO_LABELS


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_field_removes_tab_nbsp_and_keeps_inner_spaces(spark):
    assert one(spark, strip_field("v"), "\t\xa0 Céu Claro \x85\x0b") == "Céu Claro"
    assert one(spark, strip_field("v"), "") == ""


@pytest.mark.parametrize("text,expected", [("12,3455", "12.346"), ("12345678,1", None), ("1.234,5", None), ("NA", None)])
def test_km_comma_decimal(spark, text, expected):
    got = one(spark, comma_number("v", "decimal(10,3)"), text)
    assert (None if got is None else str(got)) == expected


@pytest.mark.parametrize("text,expected", [("7", 7), ("1.5", 2), ("-1.5", -2), ("1e2", 100), ("NA", None), ("", None), ("x", None)])
def test_safe_int(spark, text, expected):
    assert one(spark, safe_int("v"), text) == expected


@pytest.mark.parametrize("text,expected", [("1", True), ("0", False), ("2", False), ("", None)])
def test_flag(spark, text, expected):
    assert one(spark, flag("v"), text) is expected


def test_three_rounding_rules_on_a_tie(spark):
    assert str(one(spark, request_coordinate("v"), "-16,025")) == "-16.03"
    assert one(spark, grid_key(F.col("v")), -16.025, "v double") == -16.02


def test_response_coordinate_matches_float_rounding(spark):
    rng = random.Random(7)
    values = [-48.125, -16.025, 2.675, -22.785, -0.004, 0.125, 1.005, -7.291548]
    values += [round(rng.uniform(-75, 6), 3) for _ in range(2000)] + [rng.uniform(-75, 6) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", response_coordinate("x").alias("r")).collect():
        assert str(row["r"]) == str(round(row["x"], 2)), row


def test_local_time_to_epoch(spark):
    df = spark.createDataFrame([("2026-01-01", "04:04:00")], "d string, t string")
    assert df.select(local_to_epoch("d", "t", "America/Sao_Paulo")).first()[0] == 1767251040


def test_day_phase_bounds_inclusive_and_unknown(spark):
    df = spark.createDataFrame([(10, 10, 20), (20, 10, 20), (21, 10, 20), (15, 0, 20), (15, None, 20)],
                               "t long, r long, s long")
    assert [r[0] for r in df.select(day_phase("t", "r", "s")).collect()] == ["Día", "Día", "Noche", "?", "?"]


def test_time_of_day_and_hour(spark):
    assert one(spark, time_of_day("v"), "04:59:59") == "04:59:59"
    assert one(spark, hour_of("v"), "04:59:59") == 4


def test_strict_parses_fail_the_job(spark):
    with pytest.raises(Exception):
        spark.createDataFrame([("NA",)], "v string").select(strict_date("v")).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([("25:00:00",)], "v string").select(time_of_day("v")).collect()
    assert one(spark, strict_date("v"), "2026-02-16") == dt.date(2026, 2, 16)


def test_wmo_labels(spark):
    df = spark.createDataFrame([(0,), (56,), (None,), (86,)], "c int")
    assert [r[0] for r in df.select(wmo_label("c")).collect()] == ["Despejado", "Desconocido", "Desconocido",
                                                                  "Chubasco de nieve intenso"]
    got = [r[0] for r in df.select(wmo_label("c", PROVIDER_WMO_LABELS, fallback_prefix="WMO ")).collect()]
    assert got == ["Cielo despejado", "WMO 56", None, "WMO 86"]


def test_split_multivalue_strips_dedups_and_drops_empty(spark):
    assert one(spark, split_multivalue("v"), " Aclive ;Reta;;Reta") == ["Aclive", "Reta"]
