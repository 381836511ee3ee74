"""How likely an accident is to kill or seriously injure someone, and what weather adds to the prediction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.functions import hour_of
from roadwx.operators.reports import as_date
from roadwx.plans import accident_jobs

#: First date that is predicted; earlier accidents are learned from.
SPLIT = "2026-05-01"

ROAD_CATEGORIES = ["uf", "br", "dia_semana", "hour", "fase_dia", "causa_acidente", "tipo_acidente", "sentido_via", "tipo_pista",
                   "tracado_via", "uso_solo"]
ROAD_NUMBERS = ["latitude", "longitude", "km", "pessoas", "veiculos"]
WEATHER_CATEGORIES = ["condicao_metereologica", "clima_weather_desc", "clima_is_day"]
WEATHER_NUMBERS = ["clima_precipitation", "clima_temperature_2m", "clima_relative_humidity_2m", "clima_dew_point_2m",
                   "clima_cloud_cover_low", "clima_wind_speed_10m", "clima_wind_gusts_10m", "clima_shortwave_radiation"]

#: Slots that all categories share. Unseen categories fall into a slot too, so every row gets a prediction.
SLOTS = 4096
#: Strength of the penalty on weights. It keeps many rare categories from being learned by heart.
PENALTY = 1.0


def _probabilities(rows: DataFrame, learned: DataFrame, categories: Sequence[str], numbers: Sequence[str], name: str) -> DataFrame:
    hashed = FeatureHasher(inputCols=[*categories, *numbers], categoricalCols=list(categories), numFeatures=SLOTS, outputCol=f"{name}_features")
    regression = LogisticRegression(featuresCol=f"{name}_features", labelCol="label", regParam=PENALTY, probabilityCol=f"{name}_both",
                                    rawPredictionCol=f"{name}_raw", predictionCol=f"{name}_class")
    model = Pipeline(stages=[hashed, regression]).fit(learned)
    return model.transform(rows).withColumn(name, vector_to_array(f"{name}_both")[1])


def severity_predictions(mart: DataFrame, split=SPLIT) -> DataFrame:
    """Predict, for accidents from ``split`` on, whether anyone dies or is seriously hurt; earlier ones are learned from.

    ``p_severe`` knows place, time, road, cause, type, people, vehicles and weather, ``p_without_weather`` all but the
    weather; no prediction sees ids or any count of victims. Measures count as NULL-safe numbers, and NULL or unseen
    categories add nothing. One row per later accident. Without earlier accidents there is nothing to learn from, which
    is an error.
    """
    harmed = F.coalesce("mortos", F.lit(0)) + F.coalesce("feridos_graves", F.lit(0)) > 0
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ROAD_NUMBERS + WEATHER_NUMBERS]
    categories = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ROAD_CATEGORIES + WEATHER_CATEGORIES]
    rows = mart.withColumn("hour", hour_of("horario")).select(
        "id_accidente", "data_inversa", harmed.alias("severe"), harmed.cast("double").alias("label"), *categories, *numbers)
    learned, later = rows.where(F.col("data_inversa") < as_date(split)), rows.where(F.col("data_inversa") >= as_date(split))
    if learned.isEmpty():
        raise ValueError(f"no accident before {split} to learn from")
    predicted = _probabilities(later, learned, ROAD_CATEGORIES + WEATHER_CATEGORIES, ROAD_NUMBERS + WEATHER_NUMBERS, "p_severe")
    predicted = _probabilities(predicted, learned, ROAD_CATEGORIES, ROAD_NUMBERS, "p_without_weather")
    return predicted.select("id_accidente", "severe", "p_severe", "p_without_weather")


def accident_severity_model(spark: SparkSession, folder: str, split=SPLIT) -> DataFrame:
    """Severity of later accidents as learned from earlier ones, with and without weather."""
    return severity_predictions(accident_jobs.stored_mart(spark, folder), split)
