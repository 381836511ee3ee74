"""Merkle manifest of a data set: one digest for all rows, and a proof for each row.

Rows are leaves of one tree per group, and the groups' roots are leaves of a last tree. Built
levels are stored as node rows that name their parent; a recursive query climbs from every leaf
to the root, collects the siblings that it passes and folds the leaf's present digest with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from roadwx.llm.texts import by_batch, documents
from roadwx.operators.keys import surrogate_key
from roadwx.session import stored

#: Levels between two stored ones. A node row holds its siblings on the way to its parent, so a
#: climb over a billion rows takes four steps and a task never holds more than 2 ** LEVELS nodes.
LEVELS = 8
#: Stage number of the groups' roots; no tree has as many stored stages.
GROUP_ROOTS = 100

NODE = "struct<stage: int, number: long>"
PATH = "array<struct<left: binary, right: binary>>"

FOLD = "aggregate(path, {start}, (h, s) -> unhex(sha2(lower(hex(concat(s.left, h, s.right))), 256)))"
PROVE = "aggregate(path, {start}, (p, s) -> concat(p, s.left, s.right))"
# Each step applies one stored path: siblings go to the end of the proof, and the digest is hashed with them.
CLIMB = f"""
WITH RECURSIVE climb (id, tree, leaf, parent, folded, proof) AS (
  SELECT id, tree, digest, parent, {FOLD.format(start="present")}, {PROVE.format(start="CAST('' AS BINARY)")}
  FROM {{leaves}} leaves
  UNION ALL
  SELECT climb.id, climb.tree, climb.leaf, nodes.parent,
    {FOLD.format(start="climb.folded")}, {PROVE.format(start="climb.proof")}
  FROM climb JOIN {{nodes}} nodes ON climb.parent = nodes.node)
SELECT id, tree, leaf, folded, proof FROM climb WHERE parent IS NULL"""


def row_digest(*fields: Column) -> Column:
    """SHA-256 over the fields in order, each as its length in UTF-8 bytes, ``:`` and its text, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def parent_digest(children: list[bytes]) -> bytes:
    return sha256(b"".join(children).hex().encode()).digest()


def subtree_paths(digests: list[bytes], levels: int) -> tuple[bytes, list[list[tuple[bytes, bytes]]]]:
    """Top of a subtree of ``levels`` levels, and each leaf's (left, right) siblings on the way there.

    Two neighbours have one parent. A last node without a neighbour has a parent of its own.
    """
    built = [digests]
    for _ in range(levels):
        below = built[-1]
        built.append([parent_digest(below[at:at + 2]) for at in range(0, len(below), 2)])

    def siblings(level: int, at: int) -> tuple[bytes, bytes]:
        return (built[level][at - 1], b"") if at % 2 else (b"", b"".join(built[level][at + 1:at + 2]))

    return built[-1][0], [[siblings(level, at >> level) for level in range(levels)] for at in range(len(digests))]


def block_batches(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, members = batch.column(1).to_pylist(), batch.column(3)
        found = []
        for nodes, held in zip(size, members):
            height = min(levels, (nodes - 1).bit_length())
            found.append(subtree_paths(held.values.field("digest").to_pylist(), height))
        tops, paths = zip(*found) if found else ((), ())
        kind = pa.list_(pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())])))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(tops, pa.binary()), pa.array(paths, kind)], [*batch.schema.names, "top", "paths"])


def grow(nodes: DataFrame, first_stage: int, root_parent: Column, levels: int) -> tuple[DataFrame, list[DataFrame]]:
    """Build trees over ``nodes``: their roots (tree, digest), and the node rows of every stored stage.

    ``nodes`` has tree, size (nodes of that tree in this stage), place (from 0), node and digest; further
    columns are kept in the first stage. A node row adds parent and path; a root has none.
    """
    roots, stages = [], []
    while True:
        roots.append(nodes.where("size = 1").select("tree", "digest"))
        lone = nodes.where("size = 1").withColumns({"parent": root_parent, "path": F.expr(f"CAST(array() AS {PATH})")})
        tall = nodes.where("size > 1")
        if tall.isEmpty():
            return reduce(DataFrame.unionByName, roots), stages or [lone]
        held = [column for column in nodes.columns if column not in ("tree", "size")]
        blocks = tall.groupBy("tree", "size", F.shiftright("place", levels).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", *[c for c in held if c != "place"]))).alias("members"))
        schema = StructType([*blocks.schema, *DataType.fromDDL(f"top binary, paths array<{PATH}>")])
        blocks = stored(by_batch(blocks, lambda batches: block_batches(batches, levels), schema), "manifest-level")
        stage = first_stage + len(stages) + 1
        above = F.struct(F.lit(stage).alias("stage"), (F.col("tree") + F.col("block")).alias("number")).cast(NODE)
        parent = F.when(F.col("size") > 2 ** levels, above).otherwise(root_parent)
        members = blocks.select("tree", "size", parent.alias("parent"), F.inline(F.arrays_zip("members", "paths")))
        rows = members.select("tree", "size", *[F.col(f"members.{c}").alias(c) for c in held], "parent", F.col("paths").alias("path"))
        stages.append(rows if stages else rows.unionByName(lone))
        nodes = blocks.select(
            "tree", F.ceil(F.col("size") / 2 ** levels).alias("size"), F.col("block").alias("place"),
            above.alias("node"), F.col("top").alias("digest"))


def audit(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Check every row's present digest against the manifest of the rows as they were.

    ``rows`` has ``id`` and ``group`` (of any orderable type), ``digest`` (binary, as recorded) and
    ``present`` (binary, as found now). Leaves are ordered by id within their group and groups by their
    value, nulls first; rows of one id by their digest. Within a tree, every two neighbours have one parent.

    Returns per row ``id``, ``leaf``, ``subroot`` (root of its group), ``root``, ``proof`` (all siblings from the
    leaf to the root, left to right) and ``folded``, the root that the present digest leads to. All are binary.
    Repeated rows are leaves of their own. An empty table gives no rows.
    """
    spark = rows.sparkSession
    numbered = surrogate_key(rows, ["group", "id", "digest"], "number")
    groups = stored(numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size")), "groups")
    leaves = numbered.join(groups.withColumnRenamed("group", "__group"), F.col("group").eqNullSafe(F.col("__group")))
    leaves = leaves.select(
        "tree", "size", (F.col("number") - F.col("tree")).alias("place"),
        F.lit(None).cast(NODE).alias("node"), "digest", "id", "present")

    group_count = groups.count()
    group_node = F.struct(F.lit(GROUP_ROOTS).alias("stage"), F.col("tree").alias("number")).cast(NODE)
    no_node = F.lit(None).cast(NODE)
    subroots, stages = grow(leaves, 0, group_node if group_count > 1 else no_node, levels)
    subroots = stored(subroots, "subroots")
    tops = surrogate_key(subroots, ["tree"], "number").select(
        F.lit(0).cast("long").alias("tree"), F.lit(group_count).cast("long").alias("size"),
        (F.col("number") - 1).alias("place"), group_node.alias("node"), "digest")
    root, group_stages = grow(tops, GROUP_ROOTS, no_node, levels)
    root = root.first()

    inner = stages[1:] + (group_stages if group_count > 1 else [])
    columns = ["node", "parent", "path"]
    nodes = reduce(DataFrame.unionByName, [stage.select(*columns) for stage in inner],
                   spark.createDataFrame([], f"node {NODE}, parent {NODE}, path {PATH}"))
    climbed = recursive_climb(stages[0], stored(nodes, "manifest-nodes"))
    subroots = subroots.select("tree", F.col("digest").alias("subroot"))
    return climbed.join(subroots, "tree").select(
        "id", "leaf", "subroot", F.lit(bytes(root.digest) if root else None).cast("binary").alias("root"), "proof", "folded")


def recursive_climb(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Follow the parent links from every leaf to the root and store what each climb gathered."""
    spark = leaves.sparkSession
    rows_allowed = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(rows_allowed)
    spark.conf.set(rows_allowed, "-1")
    try:
        return stored(spark.sql(CLIMB, leaves=leaves, nodes=nodes), "climbed")
    finally:
        spark.conf.set(rows_allowed, before)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, audited after a change to the length of about every seventh one.

    The change adds 1 to ``n_chars`` where 7 divides the CRC-32 of the id; only such rows fail the audit,
    unless their length is null.
    """
    docs = documents(spark, folder)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    recorded = row_digest(*[F.col(c) for c in columns])
    changed = row_digest(*[F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns])
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("group"), recorded.alias("digest"),
        F.when(chosen, changed).otherwise(recorded).alias("present"))
    audited = audit(stored(rows, "leaves"))

    def as_hex(column: str) -> Column:
        return F.lower(F.hex(column))

    return audited.select(
        F.col("id").alias("doc_id"), as_hex("leaf").alias("leaf"), as_hex("subroot").alias("subroot"),
        as_hex("root").alias("root"), F.sha2(as_hex("proof"), 256).alias("proof_sha256"),
        as_hex("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
