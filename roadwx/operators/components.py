"""Connected components of a graph whose edges live in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwx.session import stored


def signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node``, ``root``: the smallest id that each linked node reaches, for every node but the roots.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest one, then its smaller ones. Paths shrink quickly, so few rounds suffice, and every
    round is an aggregation and a join over edges, however many edges one node has. Null ends,
    self links and repeated links count for nothing. Each round is stored, which ends its lineage.
    """
    pairs = edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
    pairs = stored(pairs.where(f"{left} IS NOT NULL AND {right} IS NOT NULL AND node > root").distinct(), "links")
    before = signature(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (
            both.join(smallest, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct()
        )
        smallest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(smallest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = stored(small.unionByName(smallest.withColumnRenamed("low", "root")).distinct(), "links")
        after = signature(pairs)
        if after == before:
            break
        before = after
    return pairs
