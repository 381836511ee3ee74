import random

from pyspark.sql import functions as F

from roadwx.operators.keys import empty_last, keep_first, surrogate_key


def test_text_order_and_ties(spark):
    df = spark.createDataFrame([("9", "a"), ("10", "b"), ("10", "a")], "id string, x string")
    rows = surrogate_key(df, ["id", "x"], "k").orderBy("k").collect()
    assert [(r.id, r.x, r.k) for r in rows] == [("10", "a", 1), ("10", "b", 2), ("9", "a", 3)]


def test_gapless_and_same_for_any_partitioning(spark):
    rng = random.Random(3)
    # Made-up ids with many exact repeats, one of them holding a third of the rows.
    rows = [(str(rng.choice([5, 17, 170, 1700, 99])), str(rng.randint(0, 3))) for _ in range(3000)]
    rows += [("42", "0")] * 1500
    expected = sorted(rows)
    for parts in (1, 3, 16):
        df = spark.createDataFrame(rows, "id string, x string").repartition(parts)
        got = surrogate_key(df, ["id", "x"], "k", partitions=parts).orderBy("k").collect()
        assert [r.k for r in got] == list(range(1, len(rows) + 1))
        assert [(r.id, r.x) for r in got] == expected


def test_keep_first_prefers_smallest_with_empty_last(spark):
    rows = [("p", "", "9"), ("p", "5", "1"), ("p", "5", ""), ("q", "", ""), ("q", "", "")]
    df = spark.createDataFrame(rows, "k string, a string, b string")
    order = empty_last("a") + empty_last("b")
    for parts in (1, 4):
        got = {r.k: (r.a, r.b) for r in keep_first(df.repartition(parts), ["k"], order).collect()}
        assert got == {"p": ("5", "1"), "q": ("", "")}


def test_keep_first_ignores_duplicates(spark):
    df = spark.createDataFrame([("p", "2"), ("p", "1")], "k string, a string")
    doubled = df.unionByName(df).unionByName(df)
    got = keep_first(doubled, ["k"], [F.col("a")]).collect()
    assert [(r.k, r.a) for r in got] == [("p", "1")]


def test_keys_stay_unique_with_other_columns_and_without_shuffle_reuse(spark):
    df = spark.range(40_000).selectExpr("cast(id % 7 AS string) AS a", "uuid() AS other", "id AS place")
    before = spark.conf.get("spark.sql.exchange.reuse")
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            keyed = surrogate_key(df, ["a"], "k", partitions=8)
            assert keyed.agg(F.count_distinct("k"), F.min("k"), F.max("k")).first()[:] == (40_000, 1, 40_000)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
