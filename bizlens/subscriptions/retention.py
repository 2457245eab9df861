"""How long customers keep paying, by the month in which they first paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import date_int_key, int_of_key, month_start
from bizlens.functions.numeric import percent
from bizlens.operators.windows import previous_value, running_sum
from bizlens.subscriptions.analyses import BASIC, PRO_ANNUAL


def subscription_retention(subs: DataFrame) -> DataFrame:
    """Per cohort and month since: customers who first paid in the cohort's month, and those on a paid plan at the month's end.

    A customer who left and came back counts again. Customers add a row only
    for months in which they change plan: +1 when they begin to pay and -1
    when they stop. Running sums over a cohort's months give those who pay.
    """
    paid = F.col("plan_id").between(BASIC, PRO_ANNUAL)
    last = subs.groupBy("customer_id", month_start("start_date").alias("month")).agg(
        F.max(date_int_key("start_date", "plan_id")).alias("key"), F.min(F.when(paid, F.col("start_date"))).alias("first_paid")
    )
    pays = int_of_key("key").between(BASIC, PRO_ANNUAL).cast("int")
    moves = last.select("customer_id", "month", pays.alias("pays"), month_start(F.min("first_paid").over(Window.partitionBy("customer_id"))).alias("cohort_month"))
    before = F.coalesce(previous_value("pays", ["customer_id"], [F.col("month")]), F.lit(0))
    moves = moves.withColumn("change", F.col("pays") - before).where("month >= cohort_month")
    changes = moves.groupBy("cohort_month", "month").agg(F.sum("change").alias("change"), F.count_if(F.col("month") == F.col("cohort_month")).alias("joined"))

    end = subs.agg(month_start(F.max("start_date")).alias("end"))
    months = F.explode(F.sequence("cohort_month", "end", F.expr("interval 1 month"))).alias("month")
    cohorts = changes.where("month = cohort_month").select("cohort_month", F.col("joined").alias("customers"))
    spine = cohorts.crossJoin(F.broadcast(end)).select("cohort_month", "customers", months)
    filled = spine.join(changes.select("cohort_month", "month", "change"), ["cohort_month", "month"], "left").na.fill(0, ["change"])
    filled = filled.withColumn("paying", running_sum("change", ["cohort_month"], [F.col("month")]))
    return filled.select("cohort_month", "month", "customers", "paying", percent(F.col("paying"), F.col("customers")).alias("retention"))
