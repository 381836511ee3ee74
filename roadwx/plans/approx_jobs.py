"""Sketch-based summaries: approximate distinct counts and quantiles with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.functions import request_coordinate
from roadwx.operators.enrich import with_coordinates
from roadwx.plans import accident_jobs, inputs

# HyperLogLog++ relative standard deviation: 1% keeps nearly every date within 5%.
PLACES_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_places_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct lookup places per date, merged from per-task sketches.

    No exact distinct is computed: each task builds a HyperLogLog sketch of
    the rounded places per date, and only sketches are shuffled.
    """
    raw = with_coordinates(inputs.accidents(spark, folder))
    places = raw.select(F.col("data_inversa").alias("fecha"),
                        request_coordinate("latitude").alias("lat"), request_coordinate("longitude").alias("lon"))
    places = places.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return places.groupBy("fecha").agg(
        F.approx_count_distinct(F.struct("lat", "lon"), PLACES_RSD).cast("long").alias("approx_places"))


def weather_quantiles_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of measured temperature and precipitation per noted condition."""
    matched = accident_jobs.mart(spark, folder, keyed=False).where("clima_join_match")
    temp = F.percentile_approx("clima_temperature_2m", [0.5, 0.9], QUANTILE_ACCURACY)
    precip = F.percentile_approx("clima_precipitation", [0.5, 0.9], QUANTILE_ACCURACY)
    grouped = matched.groupBy("condicao_metereologica").agg(
        F.count(F.lit(1)).alias("matched"), temp.alias("__t"), precip.alias("__p"))
    return grouped.select(
        "condicao_metereologica", "matched",
        F.get("__t", 0).alias("temp_p50"), F.get("__t", 1).alias("temp_p90"),
        F.get("__p", 0).alias("precip_p50"), F.get("__p", 1).alias("precip_p90"))
