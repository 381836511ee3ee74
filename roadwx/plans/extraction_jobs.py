"""Weather extraction jobs over a table folder.

A live run passes a transport that calls the weather service. Without one,
the jobs answer every request from the answers recorded in the folder's
``weather_payloads`` table (a replayed service): the n-th request of a batch
gets that batch's recorded answer n. Replayed answers carry no rate limit, so
replays skip the waiting between retries and batches; the retry rule itself
is unchanged.
"""

from __future__ import annotations

import itertools
import time
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.operators import enrich as E
from roadwx.plans import inputs
from roadwx.plans.models import RAW_ACCIDENTS_SQL
from roadwx.schemas import ARCHIVE_TIMEZONE, HOURLY_VARIABLES, WEATHER_COLUMNS
from roadwx.session import scratch_dir, stored
from roadwx.sources import files


#: Dates of recorded answers that one step of a run settles.
RECORDED_DATES_AT_ONCE = 31


def _no_wait(_seconds: float) -> None:
    return None


def lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (date, place) keys to fetch weather for."""
    return E.lookup_keys(inputs.accidents(spark, folder))


def lookup_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each date's places cut into ordered batches of at most 100."""
    return E.batch_keys(lookup_keys(spark, folder))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """One hourly-archive request per batch."""
    return E.build_requests(lookup_batches(spark, folder))


def recorded_answers(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.table(spark, folder, inputs.WEATHER_PAYLOADS).select(
        "fecha", "batch_no", "attempt", "http_status", "body")


def batch_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Send each recorded batch's request to the replayed service and report each outcome.

    Answers are stored before they are parsed; outcomes are read from the store.
    """
    payloads = inputs.table(spark, folder, inputs.WEATHER_PAYLOADS)
    reqs = payloads.select("fecha", "batch_no", "latitudes", "longitudes").dropDuplicates(["fecha", "batch_no"])
    replay = E.replay_requests(reqs, recorded_answers(spark, folder))
    answers = E.fetch_batches(replay, E.replay_transport, parallelism=_parallelism(spark), sleep=_no_wait)
    outcomes = E.batch_outcomes(E.store_answers(answers, f"{scratch_dir(spark, 'answers')}/answers"))
    return outcomes.select("fecha", "batch_no", "attempts", "http_status", "ok")


def _parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))


def payload_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Weather rows from the recorded answers of succeeding batches."""
    return E.flatten_hourly(E.batch_outcomes(recorded_answers(spark, folder)))


def ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Per recorded date: complete, or failed with its number of failed batches."""
    return E.ledger_entries(E.batch_outcomes(recorded_answers(spark, folder)))


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.table(spark, folder, inputs.LEDGER_LINES).select("ledger", "line")


def pending_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose date is settled in neither ledger."""
    return E.pending_keys(lookup_keys(spark, folder), ledger(spark, folder))


def settled_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines of both ledgers and which ledger holds each."""
    return E.settled_dates(ledger(spark, folder))


def extraction_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Dates and keys to fetch; complete, failed and pending dates."""
    return E.extraction_progress(lookup_keys(spark, folder), ledger(spark, folder))


def resume_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The requests a restarted extraction would send: pending places in batches, settled dates skipped."""
    book = ledger(spark, folder).where(F.trim("line") != "")
    pending = E.pending_keys(lookup_keys(spark, folder), book)
    return E.place_lists(E.batch_keys(pending)).select("fecha", "batch_no", "n_places", "latitudes", "longitudes")


def weather_append(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Append the flattened recorded answers to a copy of the stored weather rows and return the store."""
    path = store or f"{scratch_dir(spark, 'weather-store')}/clima_raw"
    inputs.weather_rows(spark, folder).select(*WEATHER_COLUMNS).write.mode("overwrite").parquet(path)
    append_weather(payload_flatten(spark, folder), path)
    return spark.read.parquet(path)


def append_weather(rows: DataFrame, path: str) -> None:
    """Append weather rows in the fixed 13-column order, NULL written as ''."""
    rows.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in WEATHER_COLUMNS]) \
        .write.mode("append").parquet(path)


class ExtractionStores:
    """Where one extraction keeps its state: weather rows, ledger lines and fetched answers."""

    def __init__(self, root: str):
        self.root = root
        self.weather = f"{root}/clima_raw"
        self.ledger = f"{root}/ledger"
        self.answers = f"{root}/answers"

    @classmethod
    def seeded(cls, spark: SparkSession, folder: str, root: str | None = None) -> "ExtractionStores":
        """Stores starting from the folder's stored weather rows and ledger lines."""
        stores = cls(root or scratch_dir(spark, "extraction"))
        inputs.weather_rows(spark, folder).select(*WEATHER_COLUMNS).write.mode("overwrite").parquet(stores.weather)
        ledger(spark, folder).write.mode("overwrite").parquet(stores.ledger)
        return stores

    def answers_of(self, spark: SparkSession, run_id: int) -> DataFrame:
        """Every answer that one run has stored, none if it sent no request."""
        folder = f"{self.answers}/run_id={run_id}"
        if not files.exists(spark, folder):
            return spark.createDataFrame([], E.ANSWER_SCHEMA)
        return spark.read.schema(E.ANSWER_SCHEMA).option("recursiveFileLookup", True).parquet(folder)


class Step(NamedTuple):
    """A stored step of an extraction: more answers of a date or, when ``settled``, its weather and ledger line."""

    day: str
    settled: bool


def pending_of(spark: SparkSession, raw_accidents: DataFrame, stores: ExtractionStores) -> DataFrame:
    """Places and dates of accidents whose date stands in neither ledger."""
    return E.pending_keys(E.lookup_keys(raw_accidents), spark.read.parquet(stores.ledger))


def extraction_steps(spark: SparkSession, pending: DataFrame, stores: ExtractionStores, transport=None,
                     recorded: DataFrame | None = None, max_dates: int | None = None, run_id: int = 1,
                     callers: int = 1, dates_at_once: int = 1, batches_at_once: int | None = None,
                     wait: Callable[[float], None] = time.sleep) -> Iterator[Step]:
    """Fetch weather of ``pending`` keys date by date, in ascending order, and report every step after it is stored.

    Of each date, answers are stored first, then the weather of its good
    batches, then its ledger line. So a run that stops at any point, because its caller stops asking for steps or the
    process dies, keeps all settled dates and repeats at most the ``dates_at_once`` it was fetching.
    ``batches_at_once`` limits how many answers for a date are fetched between two steps; by default all.
    ``callers`` tasks call the service at the same time. Without a ``transport``, requests are answered from
    ``recorded`` answers, without waiting.
    """
    requests = E.build_requests(E.batch_keys(pending))
    if transport is None:
        requests, transport, wait = E.replay_requests(requests, recorded), E.replay_transport, _no_wait
    requests = requests.withColumn("day", F.col("fecha"))
    path = f"{scratch_dir(spark, 'requests')}/requests"
    requests.repartition("day").write.partitionBy("day").parquet(path)
    requests = spark.read.schema(requests.schema).parquet(path)

    dates = requests.groupBy("day").agg((F.max("batch_no") + 1).alias("batches")).orderBy("day")
    dates = (dates if max_dates is None else dates.limit(max_dates)).collect()
    for start in range(0, len(dates), dates_at_once):
        days = [row.day for row in dates[start:start + dates_at_once]]
        batches = max(row.batches for row in dates[start:start + dates_at_once])
        folder = f"{stores.answers}/run_id={run_id}/from_date={start}"
        size = batches_at_once or batches
        for first in range(0, batches, size):
            sent = requests.where(F.col("day").isin(days) & F.col("batch_no").between(first, first + size - 1)).drop("day")
            answers = E.fetch_batches(sent, transport, parallelism=min(callers, size * len(days)), sleep=wait)
            answers.write.mode("append").parquet(folder)
            yield from [Step(day, settled=False) for day in days]
        outcomes = E.batch_outcomes(spark.read.schema(E.ANSWER_SCHEMA).parquet(folder))
        append_weather(E.flatten_hourly(outcomes), stores.weather)
        E.ledger_lines_for(E.ledger_entries(outcomes)).coalesce(1).write.mode("append").parquet(stores.ledger)
        yield from [Step(day, settled=True) for day in days]


def extract_weather(spark: SparkSession, raw_accidents: DataFrame, stores: ExtractionStores, transport=None,
                    recorded: DataFrame | None = None, max_dates: int | None = None,
                    run_id: int | None = None, callers: int = 1) -> DataFrame:
    """One extraction run over raw accidents; returns the ledger entries it settled.

    Progress is saved after every date of a live service. Recorded answers can be read again at no cost, so a month of
    them is settled at once. ``max_dates`` ends the run after that many pending dates; a later run goes on with the rest.
    Failed dates are settled too and not fetched again. Answers are stored under ``run_id``, by default a fresh number.
    """
    run_id = uuid.uuid4().int >> 65 if run_id is None else run_id
    dates_at_once = 1
    if transport is None:
        callers, dates_at_once = _parallelism(spark), RECORDED_DATES_AT_ONCE
    for _ in extraction_steps(spark, pending_of(spark, raw_accidents, stores), stores, transport, recorded, max_dates, run_id, callers, dates_at_once):
        pass
    return E.ledger_entries(E.batch_outcomes(stores.answers_of(spark, run_id)))


def crash_recovery(spark: SparkSession, folder: str, stop_after: int = 10, transport=None,
                   stores: ExtractionStores | None = None) -> DataFrame:
    """Stop an extraction midway, start it again, and report which run settled each date and what was stored for it.

    The first run is left once ``stop_after`` dates are settled and the first batch of the next one has been answered;
    the second run fetches all dates that are still pending.
    """
    stores = stores or ExtractionStores.seeded(spark, folder)
    accidents, recorded = inputs.accidents(spark, folder), recorded_answers(spark, folder)
    kept: list[tuple[str]] = []
    pending = pending_of(spark, accidents, stores)
    for step in extraction_steps(spark, pending, stores, transport, recorded, run_id=1, batches_at_once=1):
        if step.settled:
            kept.append((step.day,))
        elif len(kept) == stop_after:
            break
    extract_weather(spark, accidents, stores, transport, recorded, run_id=2)

    first = stores.answers_of(spark, 1).join(spark.createDataFrame(kept, "fecha string"), "fecha", "left_semi")
    outcomes = [E.batch_outcomes(answers) for answers in (first, stores.answers_of(spark, 2))]
    settled = [E.ledger_entries(own).withColumn("settled_in_run", F.lit(run)) for run, own in enumerate(outcomes, 1)]
    hours = E.flatten_hourly(outcomes[0].unionByName(outcomes[1]), keep=["fecha"]).groupBy("fecha").agg(
        F.count_distinct("latitude", "longitude", "timestamp").alias("place_hours"))
    return settled[0].unionByName(settled[1]).join(hours, "fecha", "left").select(
        "fecha", "settled_in_run", "status", "n_batches", "n_failed_batches",
        F.coalesce("place_hours", F.lit(0)).alias("place_hours"))


def failed_keys(spark: SparkSession, raw_accidents: DataFrame, stores: ExtractionStores) -> DataFrame:
    """Places and dates of accidents whose date failed and was never completed, and whether weather is ``missing``."""
    dates = E.settled_dates(spark.read.parquet(stores.ledger)).where("in_failed AND NOT in_progress")
    keys = E.lookup_keys(raw_accidents).join(dates.select(F.col("line").alias("fecha")), "fecha", "left_semi")
    known = spark.read.parquet(stores.weather).select(
        F.left("timestamp", F.lit(10)).alias("fecha"), F.col("latitude").cast("decimal(10,2)").alias("lat"),
        F.col("longitude").cast("decimal(10,2)").alias("lon"), F.lit(True).alias("known")).distinct()
    return keys.join(known, ["fecha", "lat", "lon"], "left").select("fecha", "lat", "lon", F.col("known").isNull().alias("missing"))


def repair_failed_dates(spark: SparkSession, raw_accidents: DataFrame, stores: ExtractionStores, transport,
                        callers: int = 1, wait: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch the places that failed dates still lack, and settle these dates as complete.

    A normal run never asks for a settled date again, failed ones included. Here only missing places are requested, and
    stored weather stays as it is. A date is completed by a progress line after its weather is stored, at once if it
    lacks nothing. One that fails again is asked for again by the next repair.

    One row per date: ``missing_places``, ``n_batches``, ``n_failed_batches``, ``rows_added`` and ``status``.
    """
    keys = stored(failed_keys(spark, raw_accidents, stores), "failed-keys")
    dates = keys.groupBy("fecha").agg(F.count_if("missing").alias("missing_places"))
    whole = dates.where("missing_places = 0").select(F.lit(E.PROGRESS_LEDGER).alias("ledger"), F.col("fecha").alias("line"))
    whole.write.mode("append").parquet(stores.ledger)
    run_id = uuid.uuid4().int >> 65
    for _ in extraction_steps(spark, keys.where("missing").drop("missing"), stores, transport, run_id=run_id, callers=callers, wait=wait):
        pass
    outcomes = E.batch_outcomes(stores.answers_of(spark, run_id))
    added = E.flatten_hourly(outcomes, keep=["fecha"]).groupBy("fecha").agg(F.count(F.lit(1)).alias("rows_added"))
    found = dates.join(E.ledger_entries(outcomes), "fecha", "left").join(added, "fecha", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_batches", "n_failed_batches", "rows_added")]
    return found.select("fecha", "missing_places", *counts, F.coalesce("status", F.lit("complete")).alias("status"))


def extraction_run(spark: SparkSession, folder: str, transport=None, stores: ExtractionStores | None = None,
                   max_dates: int | None = None, run_id: int | None = None) -> DataFrame:
    """One resumable extraction run for the folder's accidents, answered from its recorded answers
    unless a transport is given; returns the ledger entries it settled."""
    stores = stores or ExtractionStores.seeded(spark, folder)
    return extract_weather(spark, inputs.accidents(spark, folder), stores, transport,
                           recorded_answers(spark, folder), max_dates, run_id)


def extraction_until_settled(spark: SparkSession, folder: str, transport=None, dates_per_run: int = 7) -> DataFrame:
    """Repeat extraction runs, each stopping after ``dates_per_run`` dates, until no date is pending.

    Returns one row per run: dates it settled, how many of them failed,
    requests sent and dates still pending afterwards.
    """
    stores = ExtractionStores.seeded(spark, folder)
    summaries = []
    for run_id in itertools.count(1):
        entries = extraction_run(spark, folder, transport, stores, max_dates=dates_per_run, run_id=run_id)
        summary = entries.agg(F.count(F.lit(1)).alias("dates_settled"),
                              F.count_if(F.col("status") == "failed").alias("dates_failed")).first()
        sent = stores.answers_of(spark, run_id).count()
        book = spark.read.parquet(stores.ledger)
        remaining = E.pending_keys(lookup_keys(spark, folder), book).select("fecha").distinct().count()
        summaries.append((run_id, summary["dates_settled"], summary["dates_failed"], sent, remaining))
        if remaining == 0:
            break
        if summary["dates_settled"] == 0:
            raise RuntimeError(f"{remaining} dates are pending, but a run settled none of them")
    return spark.createDataFrame(
        summaries, "run_no int, dates_settled bigint, dates_failed bigint, requests_sent bigint, pending_after bigint")


# Reference SQL (DuckDB) for the extraction jobs that have fixed results.
LOOKUP_KEYS_CTE = RAW_ACCIDENTS_SQL + """,
lookup_keys AS (SELECT DISTINCT fecha, lat, lon FROM (
  SELECT data_inversa AS fecha,
    CAST(round(TRY_CAST(replace(latitude, ',', '.') AS DECIMAL(10,6)), 2) AS DECIMAL(10,2)) AS lat,
    CAST(round(TRY_CAST(replace(longitude, ',', '.') AS DECIMAL(10,6)), 2) AS DECIMAL(10,2)) AS lon
  FROM raw_accidents WHERE latitude NOT IN ('NA', '') AND longitude NOT IN ('NA', ''))
  WHERE lat IS NOT NULL AND lon IS NOT NULL)"""

_BATCHES_CTE = """
batches AS (SELECT fecha,
    CAST((row_number() OVER (PARTITION BY fecha ORDER BY lat, lon) - 1) // 100 AS INTEGER) AS batch_no,
    CAST((row_number() OVER (PARTITION BY fecha ORDER BY lat, lon) - 1) % 100 AS INTEGER) AS position,
    lat, lon FROM {source})"""

_LISTS_SELECT = """SELECT fecha, batch_no, CAST(count(*) AS INTEGER) AS n_places,
  string_agg(CAST(CAST(lat AS DOUBLE) AS VARCHAR), ',' ORDER BY position) AS latitudes,
  string_agg(CAST(CAST(lon AS DOUBLE) AS VARCHAR), ',' ORDER BY position) AS longitudes
FROM batches GROUP BY fecha, batch_no"""

LOOKUP_KEYS_SQL = f"WITH {LOOKUP_KEYS_CTE} SELECT * FROM lookup_keys"

LOOKUP_BATCHES_SQL = f"WITH {LOOKUP_KEYS_CTE}, {_BATCHES_CTE.format(source='lookup_keys')} SELECT * FROM batches"

REQUESTS_SQL = f"""WITH {LOOKUP_KEYS_CTE}, {_BATCHES_CTE.format(source='lookup_keys')},
lists AS ({_LISTS_SELECT})
SELECT fecha, batch_no, latitudes, longitudes, fecha AS start_date, fecha AS end_date,
  '{",".join(HOURLY_VARIABLES)}' AS hourly, '{ARCHIVE_TIMEZONE}' AS timezone FROM lists"""

PENDING_LOOKUP_KEYS_SQL = f"""WITH {LOOKUP_KEYS_CTE}
SELECT * FROM lookup_keys WHERE fecha NOT IN (
  SELECT line FROM ledger_lines WHERE ledger IN ('progress', 'failed'))"""

SETTLED_DATES_SQL = """SELECT line, bool_or(ledger = 'progress') AS in_progress, bool_or(ledger = 'failed') AS in_failed
FROM ledger_lines GROUP BY line"""

EXTRACTION_PROGRESS_SQL = f"""WITH {LOOKUP_KEYS_CTE},
d AS (SELECT fecha, count(*) AS pairs FROM lookup_keys GROUP BY fecha),
s AS ({SETTLED_DATES_SQL}),
j AS (SELECT d.pairs, coalesce(s.in_progress, false) AS done,
        coalesce(s.in_failed, false) AND NOT coalesce(s.in_progress, false) AS failed
      FROM d LEFT JOIN s ON d.fecha = s.line)
SELECT count(*) AS total_dates, CAST(coalesce(sum(pairs), 0) AS BIGINT) AS total_pairs,
  count(*) FILTER (WHERE done) AS complete_dates, count(*) FILTER (WHERE failed) AS failed_dates,
  count(*) FILTER (WHERE NOT done AND NOT failed) AS pending_dates FROM j"""

RESUME_PLAN_SQL = f"""WITH {LOOKUP_KEYS_CTE},
pending AS (SELECT * FROM lookup_keys WHERE fecha NOT IN (
  SELECT line FROM ledger_lines WHERE trim(line) <> '' AND ledger IN ('progress', 'failed'))),
{_BATCHES_CTE.format(source='pending')}
{_LISTS_SELECT}"""
