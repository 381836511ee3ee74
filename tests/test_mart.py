"""The mart's one row per accident, and reports that read a stored mart."""

from roadwx.operators.reports import count_share
from roadwx.plans import dashboard_jobs, inputs
from roadwx.plans.accident_jobs import mart
from roadwx.plans.models import build_mart
from roadwx.schemas import ACCIDENT_COLUMNS, WEATHER_COLUMNS, all_text
from roadwx.session import configure_text_tables


def test_places_written_in_two_ways_give_one_row_per_accident(spark, sf_tiny):
    accidents, weather = inputs.accidents(spark, sf_tiny), inputs.weather_rows(spark, sf_tiny)
    padded = weather.selectExpr("latitude || '0' AS latitude", "longitude || '0' AS longitude", "* EXCEPT (latitude, longitude)")
    built = build_mart(accidents, weather.unionByName(padded))
    assert built.count() == accidents.count()
    assert sorted(map(str, built.collect())) == sorted(map(str, mart(spark, sf_tiny).collect()))


def test_reports_read_a_given_mart(spark, sf_tiny):
    stored = mart(spark, sf_tiny).where("uf = 'SP'")
    expected = stored.count()
    assert dashboard_jobs.accident_count(spark, "/no/such/folder", mart=stored).first().accidents == expected
    by_weather = dashboard_jobs.accidents_by_measured_weather(spark, "/no/such/folder", mart=stored).collect()
    by_day = dashboard_jobs.accidents_by_weekday(spark, "/no/such/folder", mart=stored).collect()
    assert sum(row.accidents for row in by_weather) == sum(row.accidents for row in by_day) == expected


def test_weather_is_read_only_by_panels_that_show_it(spark, sf_tiny):
    def tables(df):
        return {path.rsplit("/", 1)[-1] for path in df.inputFiles()}

    assert tables(dashboard_jobs.top_causes(spark, sf_tiny)) == {"accident_records.parquet"}
    assert "weather_hourly.parquet" in tables(dashboard_jobs.casualties_by_condition(spark, sf_tiny, by="clima_weather_desc"))


def scanned(df) -> str:
    """Columns that a query reads from stored files."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(line for line in plan.splitlines() if "ReadSchema" in line)


def test_shares_work_out_their_rows_once(spark):
    rows = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    shares = count_share(rows, ["k"])
    assert {row[:] for row in shares.collect()} == {("a", 2, 66.67), (None, 1, 33.33)}
    assert "ubquery" not in shares._jdf.queryExecution().executedPlan().toString()


def test_weather_is_shuffled_once(spark):
    configure_text_tables(spark)
    accidents = spark.createDataFrame([], all_text(ACCIDENT_COLUMNS))
    weather = spark.createDataFrame([], all_text(WEATHER_COLUMNS))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation,"
                   "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation")
    try:
        plan = build_mart(accidents, weather, keyed=False)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.conf.unset("spark.sql.optimizer.excludedRules")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 3, plan  # weather, the cells and dates of accidents, and accidents
