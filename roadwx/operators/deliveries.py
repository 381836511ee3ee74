"""What a new delivery of records changes against all earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delivery_changes(records: DataFrame, is_new: Column, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key of the new delivery: is it new, repeated or amended, and in which columns.

    ``is_new`` tells rows of the new delivery from earlier ones. A key is 'new' when no earlier row has it, and
    'repeated' when each of its new rows equals an earlier one in all ``columns``; else it is 'amended', and
    ``changed_columns`` lists, in order, the columns in which a new row holds a value that no earlier row of the key
    holds. Values compare as exact text.

    Equal rows are counted before anything is shuffled, and values of amended keys are compared one by one, so
    neither a record that was sent very often nor a key with very many versions burdens a single task.
    """
    rows = records.withColumn("__new", is_new)
    distinct = rows.groupBy(*columns).agg(
        F.count_if("__new").alias("new_records"), F.count_if(~F.col("__new")).alias("earlier_records"))
    keys = distinct.groupBy(key).agg(
        F.sum("new_records").alias("new_records"), F.sum("earlier_records").alias("earlier_records"),
        F.max(F.expr("new_records > 0 AND earlier_records = 0")).alias("__unseen")).where("new_records > 0")
    status = F.when(F.col("earlier_records") == 0, "new").when(F.col("__unseen"), "amended").otherwise("repeated")
    keys = keys.withColumn("status", status)

    amended = keys.where("status = 'amended'").select(key)
    values = distinct.join(amended, key, "left_semi").select(
        key, "new_records", "earlier_records", F.posexplode(F.array(*columns)).alias("place", "value"))
    changed = (
        values.groupBy(key, "place", "value").agg(F.max("earlier_records").alias("earlier"), F.max("new_records").alias("new"))
        .where("new > 0 AND earlier = 0").groupBy(key).agg(F.sort_array(F.collect_set("place")).alias("places")))
    names = F.array(*[F.lit(c) for c in columns])
    listed = F.transform(F.coalesce("places", F.array().cast("array<int>")), lambda place: F.get(names, place))
    return keys.join(changed, key, "left").select(key, "status", "new_records", "earlier_records", listed.alias("changed_columns"))
