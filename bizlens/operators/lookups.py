"""Names for lists of ids.

Many rows share the same few lists, so names are looked up once per distinct
list by ordinary joins, and each row then takes the named list of its ids.
The named lists are stored, so the planner knows that they are few and sends
them to the rows. Moving the rows to their list would put all rows with the
same list, or with none, into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.sources.staging import stage


def with_names(facts: DataFrame, ids: str, lookup: DataFrame, key: str, name: str, into: str) -> DataFrame:
    """Add ``into``: the names of the ids in array column ``ids``, in the same order.

    Ids without a name are left out. A NULL list stays NULL; one without any
    named id gives an empty array. ``key`` is unique in ``lookup``.
    """
    lists = facts.where(F.col(ids).isNotNull()).select(F.col(ids).alias("_list")).distinct()
    each = lists.select("_list", F.posexplode("_list").alias("_at", "_id"))
    names = lookup.where(F.col(name).isNotNull()).select(F.col(key).alias("_id"), F.col(name).alias("_name"))
    listed = F.transform(F.array_sort(F.collect_list(F.struct("_at", "_name"))), lambda x: x["_name"])
    named = stage(each.join(names, "_id").groupBy("_list").agg(listed.alias("_named")), "named-lists")
    out = F.when(F.col(ids).isNotNull(), F.coalesce("_named", F.array().cast("array<string>")))
    return facts.join(named, F.col(ids) == F.col("_list"), "left").withColumn(into, out).drop("_list", "_named")
