"""How many deliveries are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.delivery.analyses import delivered_orders
from bizlens.operators.windows import running_sum


def peak_deliveries(orders: DataFrame) -> DataFrame:
    """Per day on which any delivery is under way: the most at once (``peak``) and when that was first so.

    A delivery runs from its pickup until its duration has passed, so one
    that ends when another starts does not overlap it. Those under way at
    midnight count on both days.

    Starts and ends are summed up per moment, which leaves a day with no more
    rows than it has seconds. Each day is swept on its own, from the number
    that the days before leave under way.
    """
    known = delivered_orders(orders).where("pickup_time IS NOT NULL AND duration > 0")
    end = F.col("pickup_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("duration"))
    edges = known.select(F.explode(F.map_from_arrays(F.array(F.lit(1), F.lit(-1)), F.array("pickup_time", end))).alias("step", "at"))
    moments = edges.groupBy("at").agg(F.sum("step").alias("step")).withColumn("day", F.to_date("at"))

    per_day = moments.groupBy("day").agg(F.sum("step").alias("net"))
    later = F.lead("day").over(Window.partitionBy(F.lit(0)).orderBy("day"))  # over one row per day
    per_day = per_day.withColumn("carried", running_sum("net", [F.lit(0)], [F.col("day")])).withColumn("later", later)
    nights = per_day.where("carried > 0").select(F.explode(F.sequence(F.date_add("day", 1), F.col("later"))).alias("day"), F.col("carried").alias("step"))
    midnights = nights.select(F.col("day").cast("timestamp_ntz").alias("at"), "step", "day")

    so_far = Window.partitionBy("day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = moments.unionByName(midnights).withColumn("running", F.sum("step").over(so_far))
    swept = swept.withColumn("peak", F.max("running").over(Window.partitionBy("day"))).where("peak > 0 AND running = peak")
    return swept.groupBy("day", "peak").agg(F.min("at").alias("peak_time"))
