"""Dashboard filters, shares, top-k and grouped reports over the mart.

Grouped reports aggregate with map-side partial aggregation, so a category
holding a third of all rows costs no more than any other. Totals used as
denominators are scalar subqueries: one value computed once and shipped to
every task, never a join that multiplies rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwx.functions._util import as_col


def filter_state(df: DataFrame, states: Sequence[str] | None = None, column: str = "uf") -> DataFrame:
    """Keep rows whose state is in ``states``; no list keeps every row."""
    return df if not states else df.where(F.col(column).isin(list(states)))


def filter_dates(df: DataFrame, start=None, end=None, column: str = "data_inversa") -> DataFrame:
    """Keep rows whose date lies in [start, end]; both ends inclusive, either may be omitted."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(as_date(end)))
    return df


def previous_months(as_of, n: int = 12) -> tuple[dt.date, dt.date]:
    """First and last day of the ``n`` whole months before the month holding ``as_of``."""
    day = as_date(as_of)
    first_of_month = day.replace(day=1)
    months = first_of_month.year * 12 + first_of_month.month - 1 - n
    start = dt.date(months // 12, months % 12 + 1, 1)
    return start, first_of_month - dt.timedelta(days=1)


def filter_previous(df: DataFrame, n: int, as_of, column: str = "data_inversa") -> DataFrame:
    """Keep the ``n`` whole months before the month of ``as_of``; the clock is never read."""
    start, end = previous_months(as_of, n)
    return filter_dates(df, start, end, column)


def dashboard_rows(mart: DataFrame, states: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    """Mart rows after the optional state and date filters shared by every panel."""
    return filter_dates(filter_state(mart, states), start, end)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def share_pct(part, total) -> Column:
    """100 * part / total rounded half up to 2 decimals, in exact integer arithmetic.

    NULL when ``total`` is 0 or NULL. Both inputs are non-negative counts.
    """
    p, t = as_col(part).cast("long"), as_col(total).cast("long")
    hundredths = F.floor((p * F.lit(20000) + t) / (t * F.lit(2)))
    return F.when(t > 0, hundredths / F.lit(100.0))


def total_of(df: DataFrame, column: str) -> Column:
    """The sum of ``column`` over ``df`` as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()


def count_share(df: DataFrame, by: Sequence[str], count_name: str = "accidents",
                pct_name: str = "pct") -> DataFrame:
    """Row count per group and its share of all rows of ``df``.

    The total is a window over the few groups, so ``df`` is worked out once.
    """
    grouped = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name))
    return grouped.withColumn(pct_name, share_pct(count_name, F.sum(count_name).over(Window.partitionBy(F.lit(1)))))


def top_k(df: DataFrame, measure: str, labels: Sequence[str], k: int, rank_name: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties go to the smallest labels.

    ``orderBy().limit()`` plans as a per-partition top-k merged on the driver
    side (TakeOrderedAndProject), so only k rows per partition move.
    """
    order = [F.desc(measure)] + [F.asc(c) for c in labels]
    kept = df.orderBy(*order).limit(k)
    return kept.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a stated order."""
    return df.orderBy(*order_by).limit(n)


def null_as_zero_sum(column: str) -> Column:
    """Sum ignoring NULLs, 0 when there is nothing to add, as BIGINT."""
    return F.coalesce(F.sum(F.col(column).cast("long")), F.lit(0)).cast("long")


def top_causes(rows: DataFrame, k: int = 5, column: str = "causa_acidente") -> DataFrame:
    """The k most frequent values with their share of all rows and of the k kept."""
    grouped = rows.groupBy(column).agg(F.count(F.lit(1)).alias("accidents"))
    total = total_of(grouped, "accidents")
    kept = top_k(grouped, "accidents", [column], k)
    kept_total = total_of(kept, "accidents")
    return kept.select(
        F.col("rank").cast("int").alias("rank"),
        column,
        "accidents",
        share_pct("accidents", total).alias("pct_of_total"),
        share_pct("accidents", kept_total).alias("pct_of_top"),
    )


def accidents_by_weekday(rows: DataFrame) -> DataFrame:
    """Accidents per weekday name, with the ISO weekday (1 Monday .. 7 Sunday) of the group's first date."""
    return rows.groupBy("dia_semana").agg(
        (F.weekday(F.min("data_inversa")) + 1).cast("int").alias("weekday_no"),
        F.count(F.lit(1)).alias("accidents"),
    )


def accidents_deaths_by_weekday(rows: DataFrame) -> DataFrame:
    """Accidents and total deaths per weekday name."""
    return rows.groupBy("dia_semana").agg(
        F.count(F.lit(1)).alias("accidents"), null_as_zero_sum("mortos").alias("mortos_total")
    )


def casualties_by_condition(rows: DataFrame, by: str = "condicao_metereologica") -> DataFrame:
    """Deaths, light and serious injuries per condition (NULL is its own group)."""
    return rows.groupBy(F.col(by).alias("condition")).agg(
        F.count(F.lit(1)).alias("accidents"),
        null_as_zero_sum("mortos").alias("mortos_total"),
        null_as_zero_sum("feridos_leves").alias("feridos_leves_total"),
        null_as_zero_sum("feridos_graves").alias("feridos_graves_total"),
    )


def severity_rates(rows: DataFrame, by: str = "dia_semana") -> DataFrame:
    """Deaths and people affected (deaths + light + serious injuries) per accident."""
    deaths = F.coalesce(F.col("mortos"), F.lit(0))
    affected = deaths + F.coalesce(F.col("feridos_leves"), F.lit(0)) + F.coalesce(F.col("feridos_graves"), F.lit(0))
    grouped = rows.groupBy(F.col(by).alias("category")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.sum(deaths.cast("long")).alias("__deaths"),
        F.sum(affected.cast("long")).alias("__affected"),
    )
    return grouped.select(
        "category",
        "accidents",
        (F.col("__deaths") / F.col("accidents")).alias("deaths_per_accident"),
        (F.col("__affected") / F.col("accidents")).alias("affected_per_accident"),
    )


def share_vs_overall(rows: DataFrame, state: str, by: str = "condicao_metereologica") -> DataFrame:
    """Each category's share within one state beside its share over all rows, in one pass."""
    grouped = rows.groupBy(F.col(by).alias("category")).agg(
        F.count(F.lit(1)).alias("national_accidents"),
        F.count_if(F.col("uf") == F.lit(state)).alias("state_accidents"),
    )
    return grouped.select(
        "category",
        "national_accidents",
        "state_accidents",
        share_pct("national_accidents", total_of(grouped, "national_accidents")).alias("national_pct"),
        share_pct("state_accidents", total_of(grouped, "state_accidents")).alias("state_pct"),
    )


def cross_tab(rows: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Accidents per (row_key, col_key) pair with the share of its row_key.

    The per-row total is a window over the already grouped pairs, partitioned
    by ``row_key``; the pair table is small next to the input.
    """
    pairs = rows.groupBy(row_key, col_key).agg(F.count(F.lit(1)).alias("accidents"))
    per_row = F.sum("accidents").over(Window.partitionBy(row_key))
    return pairs.withColumn("pct_of_reported", share_pct("accidents", per_row))


def dashboard_panels(rows: DataFrame, k: int = 5) -> DataFrame:
    """All five dashboard panels from one scan: rows are grouped by cause, weekday and condition at once.

    Panels: 1 the ``k`` most frequent causes, 2 accidents and 3 accidents and deaths by weekday, 4 accidents and
    5 casualties by the officer's weather note. ``pct`` is the share of all rows. Measures that a panel doesn't show are
    NULL. Everything after the grouping works on its few categories.
    """
    groupings = ["causa_acidente", "dia_semana", "condicao_metereologica"]
    grouped = rows.groupingSets([[column] for column in groupings], *groupings).agg(
        F.grouping_id().alias("without"), F.count(F.lit(1)).alias("accidents"),
        *[null_as_zero_sum(c).alias(f"{c}_total") for c in ("mortos", "feridos_leves", "feridos_graves")])

    def panel(number: int, *shown: str) -> Column:
        measures = ("share", "mortos_total", "feridos_leves_total", "feridos_graves_total")
        return F.struct(F.lit(number).alias("panel"), *[
            (F.lit(c in shown) if c == "share" else F.when(F.lit(c in shown), F.col(c))).alias(c) for c in measures])

    # grouping_id has one bit per column, set where the column isn't grouped by: 011 by cause, 101 by weekday, 110 by condition.
    panels = (
        F.when(F.col("without") == 0b011, F.array(panel(1, "share")))
        .when(F.col("without") == 0b101, F.array(panel(2), panel(3, "mortos_total")))
        .otherwise(F.array(panel(4, "share"), panel(5, "mortos_total", "feridos_leves_total", "feridos_graves_total"))))
    shown = grouped.select(F.coalesce(*groupings).alias("category"), "accidents", F.inline(panels))
    by_panel = Window.partitionBy("panel")
    ranked = shown.withColumns({
        "rank": F.row_number().over(by_panel.orderBy(F.desc("accidents"), "category")),
        "pct": F.when(F.col("share"), share_pct("accidents", F.sum("accidents").over(by_panel)))})
    return ranked.where((F.col("panel") != 1) | (F.col("rank") <= k)).select(
        "panel", "category", "accidents", "pct", "mortos_total", "feridos_leves_total", "feridos_graves_total")
