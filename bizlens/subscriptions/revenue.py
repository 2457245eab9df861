"""Yearly recurring revenue, and why it changes from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.dates import date_int_key, int_of_key, month_start
from bizlens.operators.windows import previous_value, running_sum
from bizlens.subscriptions.analyses import distinct_changes

#: What a subscriber of each paid plan brings in a year, in cents.
YEARLY_CENTS = {1: 11880, 2: 23880, 3: 19900}
MONEY = "decimal(28,2)"


def recurring_revenue_bridge(subs: DataFrame) -> DataFrame:
    """Per month: revenue at its start and end, and what new, risen, fallen and lost subscriptions changed.

    Only months in which a customer changes plan carry a row of that
    customer; running sums over the months give the totals. Months run from
    the first to the last plan change, idle ones included.
    """
    last = distinct_changes(subs).groupBy("customer_id", month_start("start_date").alias("month")).agg(F.max(date_int_key("start_date", "plan_id")).alias("key"))
    cents = F.create_map(*[F.lit(x) for pair in YEARLY_CENTS.items() for x in pair])
    after = F.coalesce(F.try_element_at(cents, int_of_key("key")), F.lit(0)).cast("bigint")
    values = last.select("customer_id", "month", after.alias("after"))
    before = F.coalesce(previous_value("after", ["customer_id"], [F.col("month")]), F.lit(0))
    moves = values.withColumn("before", before).withColumn("rise", F.col("after") - F.col("before"))
    total = lambda test, amount: F.coalesce(F.sum(F.when(F.expr(test), F.expr(amount))), F.lit(0))
    months = moves.groupBy("month").agg(
        total("before = 0", "after").alias("gained"),
        total("before > 0 AND rise > 0", "rise").alias("expansion"),
        total("after > 0 AND rise < 0", "-rise").alias("contraction"),
        total("after = 0", "before").alias("lost"),
        F.sum("rise").alias("rise"),
    )
    ends = subs.agg(month_start(F.min("start_date")).alias("low"), month_start(F.max("start_date")).alias("high")).where("low IS NOT NULL")
    spine = ends.select(F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"))
    filled = spine.join(months, "month", "left").na.fill(0)
    filled = filled.withColumn("closing", running_sum("rise", [F.lit(0)], [F.col("month")]))  # over one row per month
    filled = filled.withColumn("opening", F.col("closing") - F.col("rise"))
    money = lambda c: (F.col(c).cast("decimal(26,0)") / F.lit(100)).cast(MONEY).alias(c)
    return filled.select("month", *[money(c) for c in ("opening", "gained", "expansion", "contraction", "lost", "closing")])
