"""Streaming jobs. Each returns a started query; progress lives in its checkpoint folder.

Sinks are Parquet tables fed by ``foreachBatch`` or the file sink, both
exactly-once with the checkpoint: a restarted query resumes after the last
committed micro-batch, so no file or row is skipped or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from roadwx.functions import strip_field
from roadwx.operators.keys import keep_first
from roadwx.plans.models import CONVERTED_SUFFIX, WEATHER_KEYS, accident_weather_join, strip_columns
from roadwx.schemas import ACCIDENT_COLUMNS, ACCIDENT_RAW_SCHEMA, WEATHER_COLUMNS, WEATHER_RAW_SCHEMA
from roadwx.session import configure
from roadwx.sources import files
from roadwx.sources.csv_files import field_values, file_name


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def accident_file_stream(spark: SparkSession, folder: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Accident CSV files landing in ``folder`` (Latin-1, ';', quoted, header) as a stream.

    A file may land in parts, as a folder with its name that is moved in whole.

    Converted copies (``*_utf8.csv``) are ignored; every field is stripped and
    the file name kept in ``source_file``.
    """
    stream = (spark.readStream.schema(ACCIDENT_RAW_SCHEMA)
              .option("maxBytesPerTrigger", bytes_per_batch)
              .option("pathGlobFilter", "*.csv")
              .csv(f"{folder.rstrip('/')}/*.csv", sep=";", quote='"', escape='"', header=True, encoding="ISO-8859-1", multiLine=True, lineSep="\n"))
    named = stream.select(*field_values(ACCIDENT_COLUMNS), file_name().alias("source_file"))
    originals = named.where(~F.col("source_file").endswith(CONVERTED_SUFFIX))
    return strip_columns(originals, ACCIDENT_COLUMNS)


def load_accident_files(spark: SparkSession, folder: str, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append every record of every new accident file to the raw table, each exactly once."""
    writer = (accident_file_stream(spark, folder).writeStream.format("parquet")
              .option("path", table).option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, available_now)


def deduplicate_weather_stream(stream: DataFrame, table: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the first-arrived whole row per raw (latitude, longitude, timestamp) text.

    ``stream`` comes from ``weather_file_stream``, with each row's file and place in it. Keys are kept for good, so
    they aren't held in memory: each micro-batch is compared with the rows that earlier ones stored in ``table``.
    It replaces its own folder, so one that is run again after a failure adds nothing twice.
    """
    stored_rows = StructType([*WEATHER_RAW_SCHEMA, StructField("batch", LongType())])

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = configure(batch.sparkSession)
        rows = batch.withColumn("arrived", F.lit(True))
        if files.exists(spark, table):
            earlier = spark.read.schema(stored_rows).parquet(table).where(F.col("batch") < batch_id)
            rows = rows.unionByName(earlier.select(*WEATHER_KEYS, F.lit(False).alias("arrived")), allowMissingColumns=True)
        first = keep_first(rows, WEATHER_KEYS, [F.col(c) for c in ("arrived", "file", "place")])
        first.where("arrived").select(*WEATHER_COLUMNS).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return _start(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint), available_now)


def weather_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw weather Parquet files landing in ``folder``, with each row's file, in order of arrival, and place."""
    stream = spark.readStream.schema(WEATHER_RAW_SCHEMA).parquet(folder)
    file = F.struct("_metadata.file_modification_time", "_metadata.file_name")
    return stream.select(*WEATHER_COLUMNS, file.alias("file"), F.col("_metadata.row_index").alias("place"))


def enrich_accident_stream(accidents: DataFrame, staged_weather: DataFrame, table: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Join arriving raw accidents to static staged weather (stream-static left join) into a table."""
    from roadwx.plans.models import stage_accidents_without_key

    typed = stage_accidents_without_key(accidents)
    joined = accident_weather_join(typed.withColumn("id_accidente", F.lit(None).cast("long")), staged_weather)
    out = joined.select("id_source_record", "data_inversa", "horario", "uf", "clima_weather_desc",
                        "clima_temperature_2m", "clima_join_match")
    writer = (out.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, available_now)


def daily_totals_stream(accidents: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running per-day accidents and deaths; late records for old dates update their day.

    No watermark: every date keeps its state (one small row per calendar
    day), so a record arriving weeks late still counts. Each micro-batch
    rewrites the whole, small, result table.
    """
    from roadwx.functions import safe_int, null_if, strict_date

    typed = accidents.select(strict_date("data_inversa").alias("data_inversa"),
                             safe_int(null_if("mortos", "NA")).alias("mortos"))
    totals = typed.groupBy("data_inversa").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.coalesce(F.sum(F.col("mortos").cast("long")), F.lit(0)).cast("long").alias("mortos_total"))

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = totals.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)
