"""Resumable, batched weather enrichment as DataFrame steps.

keys -> pending keys -> batches -> requests -> fetched answers (stored once)
     -> batch outcomes -> flattened weather rows (appended) -> ledger entries

Only ``fetch_batches`` runs Python on executors, because it performs the
remote calls; everything else is native Spark. Answers are written to storage
before anything parses them, so a task retry or a second action never repeats
a request's effect on the results.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwx.functions import float_text, request_coordinate, response_coordinate
from roadwx.operators.keys import surrogate_key
from roadwx.session import ship_package
from roadwx.schemas import ARCHIVE_TIMEZONE, HOURLY_VARIABLES, WEATHER_COLUMNS

BATCH_SIZE = 100
MAX_RETRIES = 4          # retries after the first try, for rate-limit answers only
RETRY_WAIT_SECONDS = 20  # fixed wait between retries
BATCH_PAUSE_SECONDS = 2  # pause after each batch
RATE_LIMITED = 429
HTTP_OK = 200

ANSWER_SCHEMA = T.StructType([
    T.StructField("fecha", T.StringType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def with_coordinates(raw: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose coordinate texts are both present: neither exactly 'NA' nor ''.

    Unreadable text such as ``-7,291,548`` is kept here; NULL drops out.
    """
    present = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    return raw.where(present & ~F.col(lat).isin("NA", "") & ~F.col(lon).isin("NA", ""))


def lookup_keys(raw: DataFrame) -> DataFrame:
    """Distinct (fecha, lat, lon) to fetch: the date text and the place rounded as requested.

    Coordinates are exact decimals rounded half away from zero to 2 places;
    a row whose coordinate text cannot be read is dropped.
    """
    keyed = with_coordinates(raw).select(
        F.col("data_inversa").alias("fecha"),
        request_coordinate("latitude").alias("lat"),
        request_coordinate("longitude").alias("lon"),
    )
    return keyed.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()


def batch_keys(keys: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Cut each date's places, ordered by (lat, lon), into batches of at most ``size``.

    The k-th place of a date (from 0) gets ``batch_no = k div size`` and
    ``position = k mod size``; batches never span dates. The within-date
    number is a global gapless number minus the first number of the date, so
    no date, however busy, is numbered inside a single task.
    """
    numbered = surrogate_key(keys.select("fecha", "lat", "lon"), ["fecha", "lat", "lon"], "__n")
    firsts = numbered.groupBy("fecha").agg(F.min("__n").alias("__first"))
    k = F.col("__n") - F.col("__first")
    return numbered.join(firsts, "fecha").select(
        "fecha",
        F.floor(k / size).cast("int").alias("batch_no"),
        F.pmod(k, F.lit(size)).cast("int").alias("position"),
        "lat",
        "lon",
    )


def place_lists(batches: DataFrame) -> DataFrame:
    """One row per (fecha, batch_no): the batch's places in position order as comma-joined text."""
    grouped = batches.groupBy("fecha", "batch_no").agg(
        F.sort_array(F.collect_list(F.struct("position", "lat", "lon"))).alias("__places"))
    return grouped.select(
        "fecha",
        "batch_no",
        F.size("__places").cast("int").alias("n_places"),
        F.array_join(F.transform("__places", lambda p: float_text(p["lat"])), ",").alias("latitudes"),
        F.array_join(F.transform("__places", lambda p: float_text(p["lon"])), ",").alias("longitudes"),
    )


def build_requests(batches: DataFrame, variables: Sequence[str] = HOURLY_VARIABLES,
                   timezone: str = ARCHIVE_TIMEZONE) -> DataFrame:
    """One hourly-archive request per batch: aligned place lists, one date, the variables, the zone."""
    lists = place_lists(batches)
    return lists.select(
        "fecha", "batch_no", "latitudes", "longitudes",
        F.col("fecha").alias("start_date"),
        F.col("fecha").alias("end_date"),
        F.lit(",".join(variables)).alias("hourly"),
        F.lit(timezone).alias("timezone"),
    )


Transport = Callable[[dict, int], tuple]


def fetch_batches(requests: DataFrame, transport: Transport, retries: int = MAX_RETRIES,
                  wait: float = RETRY_WAIT_SECONDS, pause: float = BATCH_PAUSE_SECONDS,
                  parallelism: int = 1, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send every request through ``transport`` and return one row per answer received.

    ``transport(request, attempt)`` returns ``(http_status, body)``. Only a
    rate-limit answer (429) is retried, at most ``retries`` times, ``wait``
    seconds apart; any other answer ends the batch at once. When the transport
    raises (a timeout, a broken connection), the batch fails with a NULL status
    and the error as its body. So one failing batch never affects another. After each batch the task pauses ``pause``
    seconds. ``parallelism`` tasks call the service concurrently, so the
    request rate is ``parallelism`` times that of a single caller: choose it
    for the service's limit. The result is lazy; store it before use
    (``store_answers``) so the requests are sent once.
    """
    columns = requests.columns
    ship_package(requests.sparkSession)

    def run(batches):
        for frame in batches:
            out = []
            for values in frame.itertuples(index=False, name=None):
                request = dict(zip(columns, values))
                attempt = 0
                while True:
                    attempt += 1
                    try:
                        status, body = transport(request, attempt)
                    except Exception as error:
                        status, body = None, repr(error)
                    out.append((request["fecha"], int(request["batch_no"]), attempt,
                                None if status is None else int(status), body))
                    if status == RATE_LIMITED and attempt <= retries:
                        sleep(wait)
                        continue
                    break
                sleep(pause)
            yield pd.DataFrame(out, columns=[f.name for f in ANSWER_SCHEMA.fields])

    return requests.repartition(parallelism).mapInPandas(run, ANSWER_SCHEMA)


def replay_requests(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """Attach recorded answers to requests for ``replay_transport``.

    ``recorded`` holds (fecha, batch_no, attempt, http_status, body) rows of an
    earlier run; each request gets its batch's answers in attempt order
    (at most one per attempt, so the list is as short as the retry limit).
    """
    answers = recorded.groupBy("fecha", "batch_no").agg(
        F.sort_array(F.collect_list(F.struct("attempt", "http_status", "body"))).alias("recorded_answers"))
    return requests.join(answers, ["fecha", "batch_no"], "left")


NOT_RECORDED = (404, '{"error":true,"reason":"no recorded answer"}')


def replay_transport(request: dict, attempt: int) -> tuple:
    """A stand-in service: the n-th request of a batch gets the batch's recorded answer n."""
    answers = request.get("recorded_answers")
    if answers is None:
        return NOT_RECORDED
    for answer in answers:
        if answer["attempt"] == attempt:
            return int(answer["http_status"]), answer["body"]
    return NOT_RECORDED


def store_answers(answers: DataFrame, path: str) -> DataFrame:
    """Write fetched answers once, then read them back: later steps never re-send requests."""
    answers.write.mode("append").parquet(path)
    return answers.sparkSession.read.parquet(path)


def payload_schema(variables: Sequence[str] = HOURLY_VARIABLES) -> T.DataType:
    """Schema of an hourly answer body: an array of place objects (a bare object reads as one).

    Hourly values are read as their JSON text, so numbers keep the form the
    service wrote (``15.2``, ``0``, ``0.0``) and JSON null stays NULL.
    """
    hourly = T.StructType([T.StructField("time", T.ArrayType(T.StringType()))] + [
        T.StructField(v, T.ArrayType(T.StringType())) for v in variables])
    place = T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("hourly", hourly),
    ])
    return T.ArrayType(place)


def parse_payload(body, variables: Sequence[str] = HOURLY_VARIABLES) -> Column:
    return F.from_json(body if isinstance(body, Column) else F.col(body), payload_schema(variables))


def payload_ok(status, places) -> Column:
    """A batch succeeds when its answer is 200 and valid JSON whose every object has numeric coordinates."""
    coords_ok = F.forall(places, lambda p: p["latitude"].isNotNull() & p["longitude"].isNotNull())
    return F.coalesce((status == HTTP_OK) & places.isNotNull() & coords_ok, F.lit(False))


def final_answers(answers: DataFrame) -> DataFrame:
    """Each batch's last answer (largest attempt) and the number of attempts made."""
    grouped = answers.groupBy("fecha", "batch_no").agg(
        F.max("attempt").cast("int").alias("attempts"),
        F.max_by(F.struct("http_status", "body"), "attempt").alias("__last"),
    )
    return grouped.select("fecha", "batch_no", "attempts",
                          F.col("__last.http_status").alias("http_status"), F.col("__last.body").alias("body"))


def batch_outcomes(answers: DataFrame, variables: Sequence[str] = HOURLY_VARIABLES) -> DataFrame:
    """One row per batch: attempts, last status, ``ok`` and the parsed places."""
    last = final_answers(answers).withColumn("places", parse_payload("body", variables))
    return last.withColumn("ok", F.coalesce(payload_ok(F.col("http_status"), F.col("places")), F.lit(False)))


def flatten_hourly(outcomes: DataFrame, variables: Sequence[str] = HOURLY_VARIABLES, keep: Sequence[str] = ()) -> DataFrame:
    """Weather rows of succeeding batches: one per answered place and listed hour, all text.

    ``keep`` names columns of the batch to put in front.

    Coordinates are the answered ones rounded to 2 places as a float rounds
    and written in float form; a missing, short or null value gives ''.
    Surplus values are ignored; a place without hourly times gives no rows.
    """
    places = outcomes.where("ok").select(*keep, F.explode("places").alias("p"))
    hours = places.select(*keep, "p", F.posexplode(F.col("p.hourly.time")).alias("i", "time"))
    values = [F.coalesce(F.get(F.col(f"p.hourly.{v}"), F.col("i")), F.lit("")).alias(v) for v in variables]
    rows = hours.select(
        *keep,
        float_text(response_coordinate(F.col("p.latitude"))).alias("latitude"),
        float_text(response_coordinate(F.col("p.longitude"))).alias("longitude"),
        F.coalesce(F.col("time"), F.lit("")).alias("timestamp"),
        *values,
    )
    return rows.select(*keep, *WEATHER_COLUMNS)


def ledger_entries(outcomes: DataFrame) -> DataFrame:
    """Settle each fetched date: complete when no batch failed, else failed with the count."""
    per_date = outcomes.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("n_batches"), F.count_if(~F.col("ok")).alias("n_failed_batches"))
    status = F.when(F.col("n_failed_batches") == 0, F.lit("complete")).otherwise(F.lit("failed"))
    return per_date.select("fecha", status.alias("status"), "n_batches", "n_failed_batches")


PROGRESS_LEDGER = "progress"
FAILED_LEDGER = "failed"


def settled_dates(ledger: DataFrame) -> DataFrame:
    """Distinct ledger lines over both ledgers, with the ledgers each appears in."""
    return ledger.groupBy("line").agg(
        F.max(F.col("ledger") == PROGRESS_LEDGER).alias("in_progress"),
        F.max(F.col("ledger") == FAILED_LEDGER).alias("in_failed"),
    ).select("line", F.coalesce("in_progress", F.lit(False)).alias("in_progress"),
             F.coalesce("in_failed", F.lit(False)).alias("in_failed"))


def pending_keys(keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keys whose date is settled in neither ledger (complete or failed): a rerun skips the rest.

    The settled set is a distinct list of dates; AQE broadcasts it when its
    measured size is small and shuffles otherwise.
    """
    settled = ledger.where(F.col("ledger").isin(PROGRESS_LEDGER, FAILED_LEDGER)).select(
        F.col("line").alias("fecha")).distinct()
    return keys.join(settled, "fecha", "left_anti")


def extraction_progress(keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Dates and keys to fetch, and how many key dates are complete, failed or pending."""
    per_date = keys.groupBy("fecha").agg(F.count(F.lit(1)).alias("pairs"))
    flags = settled_dates(ledger).withColumnRenamed("line", "fecha")
    joined = per_date.join(flags, "fecha", "left")
    done = F.coalesce(F.col("in_progress"), F.lit(False))
    failed = F.coalesce(F.col("in_failed"), F.lit(False)) & ~done
    return joined.agg(
        F.count(F.lit(1)).alias("total_dates"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("total_pairs"),
        F.count_if(done).alias("complete_dates"),
        F.count_if(failed).alias("failed_dates"),
        F.count_if(~done & ~failed).alias("pending_dates"),
    )


def ledger_lines_for(entries: DataFrame) -> DataFrame:
    """Ledger lines to append for settled dates: complete dates to progress, others to failed."""
    ledger = F.when(F.col("status") == "complete", F.lit(PROGRESS_LEDGER)).otherwise(F.lit(FAILED_LEDGER))
    return entries.select(ledger.alias("ledger"), F.col("fecha").alias("line"))

