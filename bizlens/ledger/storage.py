"""Storage to provide each month when every customer's limit follows its balance.

A balance is a step function: it changes on days with transactions and stays
in between. A sum over all customers therefore needs no row per customer and
month. Each step adds its change to the months after it, and running sums
over the months give the totals. Only customers with transactions in a period
can differ from their balance at its start, so the mean and the peak need
rows for those alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.dates import month_start
from bizlens.functions.numeric import round_ratio
from bizlens.ledger.analyses import signed_amount
from bizlens.operators.windows import running_sum

#: Days before a month that its mean balance covers.
MEAN_DAYS = 30


def daily_balances(txns: DataFrame) -> DataFrame:
    """Per customer and day with transactions: ``change``, and the balance ``before`` and ``after``."""
    signed = txns.select("customer_id", F.col("txn_date").alias("day"), signed_amount().alias("amount")).where("amount IS NOT NULL")
    days = signed.groupBy("customer_id", "day").agg(F.sum("amount").alias("change"))
    after = running_sum("change", ["customer_id"], [F.col("day")])
    return days.withColumn("after", after).withColumn("before", F.col("after") - F.col("change"))


def _held(balance: str) -> Column:
    """What a balance counts for: nothing if it is negative."""
    return F.greatest(F.col(balance), F.lit(0).cast("bigint"))


def storage_demand(txns: DataFrame) -> DataFrame:
    """Per month: storage by last, mean and peak balance of every customer, idle months included.

    ``by_last_balance`` takes the balance on the eve of the month,
    ``by_mean_balance`` the mean of the 30 days before it, and
    ``by_peak_balance`` the highest balance on any of its days. Negative
    figures count as 0. Without transactions the result is empty.
    """
    daily = daily_balances(txns)
    step = (_held("after") - _held("before")).alias("amount")
    # the first month that begins after the day, and the first whose mean covers no day before it
    last = daily.select(F.add_months(month_start("day"), 1).alias("month"), F.lit("last").alias("kind"), step)
    base = daily.select(F.add_months(month_start(F.date_add("day", MEAN_DAYS)), 1).alias("month"), F.lit("base").alias("kind"), step)

    # a month's highest balance, against what the customer had on its eve
    active = daily.groupBy("customer_id", month_start("day").alias("month")).agg(
        F.max("after").alias("top"), F.min("day").alias("first"), F.min_by("before", "day").alias("start")
    )
    top = F.greatest("top", F.when(F.col("first") > F.col("month"), F.col("start")))
    peak = active.withColumn("top", top).select("month", F.lit("peak").alias("kind"), (_held("top") - _held("start")).alias("amount"))

    # the sum over the days before a month, against the balance that they began with
    coming = F.explode(F.array(F.add_months(month_start("day"), 1), F.add_months(month_start("day"), 2)))
    covered = daily.withColumn("month", coming).withColumn("left", F.datediff("month", "day")).where(F.col("left") <= MEAN_DAYS)
    sums = covered.groupBy("customer_id", "month").agg(F.sum(F.col("change") * F.col("left")).alias("gained"), F.min_by("before", "day").alias("start"))
    sums = sums.withColumn("total", F.col("gained") + F.col("start") * MEAN_DAYS)
    mean = sums.select("month", F.lit("mean").alias("kind"), (_held("total") - _held("start") * MEAN_DAYS).alias("amount"))

    sum_of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).alias(f"_{kind}")
    changes = last.union(base).union(peak).union(mean).groupBy("month").agg(*[sum_of(k) for k in ("last", "base", "peak", "mean")])
    ends = daily.agg(month_start(F.min("day")).alias("low"), month_start(F.max("day")).alias("high")).where("low IS NOT NULL")
    months = ends.select(F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"))
    filled = months.join(changes, "month", "left").na.fill(0)
    so_far = lambda c: running_sum(c, [F.lit(0)], [F.col("month")])  # over one row per month
    return filled.select(
        "month",
        so_far("_last").alias("by_last_balance"),
        round_ratio(so_far("_base") * MEAN_DAYS + F.col("_mean"), F.lit(MEAN_DAYS), 2, precision=28).alias("by_mean_balance"),
        (so_far("_last") + F.col("_peak")).alias("by_peak_balance"),
    )
