"""Space-time equi-join of events to hourly observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_grid_hour(events: DataFrame, observations: DataFrame,
                   keys: Sequence[tuple[str, str]], carry: Sequence[str],
                   prefix: str = "clima_", flag_name: str = "join_match") -> DataFrame:
    """Left outer equi-join on grid cell, date and hour, keeping every event.

    ``keys`` pairs an event column with an observation column (for example
    ``("lat_r", "lat_r")``, ``("__hour", "hora")``). NULL keys never match.
    Each column of ``carry`` is copied from the matching observation as
    ``<prefix><name>``; ``<prefix><flag_name>`` is true exactly when a row
    matched, even if all its measures are NULL. An event matching several
    observations appears once per match.

    No join strategy is forced: AQE picks broadcast or sort-merge from the
    runtime sizes and splits a skewed event partition (a hot place on a
    holiday) instead of leaving it to a single task.
    """
    right = observations.select(
        *[F.col(o).alias(f"__r_{i}") for i, (_, o) in enumerate(keys)],
        *[F.col(c).alias(f"{prefix}{c}") for c in carry],
        F.lit(True).alias("__matched"),
    )
    condition = None
    for i, (e, _) in enumerate(keys):
        term = events[e] == right[f"__r_{i}"]
        condition = term if condition is None else condition & term
    joined = events.join(right, condition, "left")
    return joined.drop(*[f"__r_{i}" for i in range(len(keys))]).withColumn(
        f"{prefix}{flag_name}", F.coalesce(F.col("__matched"), F.lit(False))
    ).drop("__matched")
