import datetime as dt
from roadwx.operators.reports import previous_months, share_pct


def test_share_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 200), (0, 0)], "p long, t long")
    assert [r[0] for r in df.select(share_pct("p", "t")).collect()] == [12.5, 33.33, 66.67, 0.5, None]


def test_previous_months_never_reads_the_clock():
    assert previous_months(dt.date(2026, 7, 15), 12) == (dt.date(2025, 7, 1), dt.date(2026, 6, 30))
    assert previous_months("2026-01-01", 1) == (dt.date(2025, 12, 1), dt.date(2025, 12, 31))
