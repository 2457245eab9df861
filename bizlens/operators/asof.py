"""The latest mark at or before each point in time, for keys of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import hour_start


def latest_mark(points: DataFrame, marks: DataFrame, key: str, at: str, mark: str) -> DataFrame:
    """``points`` with ``mark``: the latest time in ``marks`` of the same key that is not after ``at``, or NULL.

    Both sides are cut into hours, so a key with very many rows fills many
    tasks. Within an hour a window finds the latest mark so far; what earlier
    hours leave behind is carried over from one small row per key and hour.
    """
    both = points.withColumn("_at", F.col(at)).withColumn("_is_point", F.lit(True)).unionByName(
        marks.select(key, F.col(mark).alias("_at"), F.col(mark).alias("_mark"), F.lit(False).alias("_is_point")), allowMissingColumns=True
    )
    both = both.withColumn("_hour", hour_start("_at"))
    hours = both.groupBy(key, "_hour").agg(F.max("_mark").alias("_latest"))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(key, "_hour", F.max("_latest").over(earlier).alias("_carried")).where("_carried IS NOT NULL")
    so_far = Window.partitionBy(key, "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_own", F.max("_mark").over(so_far)).where("_is_point").join(carried, [key, "_hour"], "left")
    return found.select(*points.columns, F.coalesce("_own", "_carried").alias(mark))
