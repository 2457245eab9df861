"""Consecutive numbers for the rows of very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.sources.staging import stage


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``pos`` (0, 1, ... in ``order`` within their group), ``size`` (rows of the group) and ``name``.

    ``name`` is a whole number of the group's own, larger for later groups.

    Rows are dealt to tasks by ranges of group and order, so a group can fill
    many tasks. Each task counts its own rows, and sums over the tasks' counts
    say how many rows of a group come before. Nulls come first and a null
    group is a group.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    dealt = stage(dealt, "ordered").withColumn("_task", F.shiftright("_at", 33))
    counts = dealt.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    own = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("_group", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(own).alias("size"), F.min("_first").over(own).alias("name"))
    same = dealt[group].eqNullSafe(counts["_group"]) & (F.col("_task") == F.col("_part"))
    return dealt.join(counts, same).withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_group", "_part", "_shift")
