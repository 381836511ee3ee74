"""Pile-ups and follow-on crashes: accidents close in time and place on one highway, joined into chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwx.operators.components import component_roots
from roadwx.plans import inputs
from roadwx.plans.models import STAGED_ACCIDENTS_SQL, stage_accidents
from roadwx.session import stored

#: Two accidents of one highway are linked when they lie at most so far apart.
CHAIN_KM, CHAIN_MINUTES = 2, 60


def accident_chains(staged_accidents: DataFrame, max_km: int = CHAIN_KM, minutes: int = CHAIN_MINUTES) -> DataFrame:
    """Chains of at least two accidents that are linked directly or through others, limits included.

    The road is cut into cells as long as the distance limit and as wide as the time limit, so all accidents of one cell
    are linked and a busy spot needs no pairs. Neighbouring cells are linked when, for some two kilometre marks
    in reach of each other, the last accident at one and the first at the other are. Connected cells are chains.

    Records that share ``id_source_record`` are one accident; its largest number of deaths counts. ``chain_id`` is the
    smallest ``id_accidente`` of the chain. Records without kilometre, state or highway are left out.
    """
    seconds = F.unix_seconds(F.concat_ws(" ", "data_inversa", "horario").cast("timestamp"))
    road = staged_accidents.where("uf NOT IN ('NA', '') AND br NOT IN ('NA', '') AND km IS NOT NULL").withColumn("at", seconds)
    cell = ["uf", "br", "stretch", "slot"]
    records = road.groupBy(
        "uf", "br", F.floor(F.col("km") / max_km).cast("long").alias("stretch"), F.floor(F.col("at") / (60 * minutes)).alias("slot"),
        "km", "id_source_record",
    ).agg(F.min("id_accidente").alias("id"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("mortos").alias("mortos"))
    records = stored(records.withColumn("cell", F.min("id").over(Window.partitionBy(*cell))), "road-cells")

    marks = records.groupBy("cell", *cell, "km").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    ahead = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(t).alias("t")) for s, t in ((0, 1), (1, -1), (1, 0), (1, 1))])
    near = marks.select("uf", "br", "cell", "km", "first", "last", "stretch", "slot", F.explode(ahead).alias("next")).withColumns(
        {"stretch": F.col("stretch") + F.col("next.s"), "slot": F.col("slot") + F.col("next.t")})
    one, other = near.alias("one"), marks.alias("other")
    same_cell = F.expr(" AND ".join(f"one.{c} = other.{c}" for c in cell))
    waited = F.greatest(F.expr("other.first - one.last"), F.expr("one.first - other.last"))
    linked = one.join(other, same_cell & (F.abs(F.expr("one.km - other.km")) <= max_km) & (waited <= 60 * minutes))
    roots = component_roots(linked.select(F.col("one.cell").alias("a"), F.col("other.cell").alias("b")), "a", "b")

    in_chain = records.join(roots, F.col("cell") == F.col("node"), "left").withColumn("chain_id", F.coalesce("root", "cell"))
    accidents = in_chain.groupBy("chain_id", "uf", "br", "id_source_record").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("km").alias("low"), F.max("km").alias("high"),
        F.coalesce(F.max("mortos"), F.lit(0)).alias("mortos"))
    chains = accidents.groupBy("chain_id", "uf", "br").agg(
        F.count(F.lit(1)).alias("accidents"), F.timestamp_seconds(F.min("first")).cast("timestamp_ntz").alias("first_at"),
        F.timestamp_seconds(F.max("last")).cast("timestamp_ntz").alias("last_at"), F.min("low").alias("km_from"),
        F.max("high").alias("km_to"), F.sum("mortos").alias("mortos_total"))
    return chains.where("accidents > 1")


def chained_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of accidents on one highway with their extent and deaths."""
    return accident_chains(stage_accidents(inputs.accidents(spark, folder)))


# Reference SQL (DuckDB) for the chains: all links, followed from every accident.

CHAINED_ACCIDENTS_SQL = f"""WITH RECURSIVE {STAGED_ACCIDENTS_SQL},
road AS (SELECT *, data_inversa + CAST(horario AS TIME) AS moment FROM staged_accidents
  WHERE km IS NOT NULL AND uf NOT IN ('NA', '') AND br NOT IN ('NA', '')),
links AS (SELECT a.id_accidente AS a, b.id_accidente AS b FROM road a JOIN road b ON a.uf = b.uf AND a.br = b.br
  AND abs(a.km - b.km) <= {CHAIN_KM} AND b.moment BETWEEN a.moment - INTERVAL {CHAIN_MINUTES} MINUTE AND a.moment + INTERVAL {CHAIN_MINUTES} MINUTE),
reach AS (SELECT id_accidente AS id, id_accidente AS other FROM road UNION SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.other),
chains AS (SELECT id, min(other) AS chain_id FROM reach GROUP BY id),
accidents AS (SELECT chain_id, uf, br, id_source_record, min(moment) AS first_at, max(moment) AS last_at, min(km) AS low, max(km) AS high,
  coalesce(max(mortos), 0) AS mortos FROM road JOIN chains ON id = id_accidente GROUP BY chain_id, uf, br, id_source_record)
SELECT chain_id, uf, br, count(*) AS accidents, min(first_at) AS first_at, max(last_at) AS last_at, min(low) AS km_from,
  max(high) AS km_to, CAST(sum(mortos) AS BIGINT) AS mortos_total
FROM accidents GROUP BY chain_id, uf, br HAVING count(*) > 1"""
