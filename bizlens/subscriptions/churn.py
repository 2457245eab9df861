"""The chance that a paying subscriber churns soon, from how long others stayed on the same plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import date_int_key, int_of_key
from bizlens.operators.windows import running_sum
from bizlens.subscriptions.analyses import BASIC, CHURN, PRO_ANNUAL, distinct_changes

#: Days before and after an age whose experience counts for it.
NEAR_DAYS = 15
#: Chances are kept this far from 0 and 1.
LEAST_CHANCE = 0.002


def plan_stays(subs: DataFrame, as_of: dt.date) -> DataFrame:
    """Stays on a paid plan up to ``as_of``: ``customer_id``, ``plan_id``, ``days``, and the plan they ended with or NULL."""
    known = distinct_changes(subs).where(F.col("start_date") <= F.lit(as_of))
    order = Window.partitionBy("customer_id").orderBy("start_date", "plan_id")
    stays = known.withColumn("next_plan", F.lead("plan_id").over(order)).withColumn("end", F.coalesce(F.lead("start_date").over(order), F.lit(as_of)))
    return stays.where(F.col("plan_id").between(BASIC, PRO_ANNUAL)).select("customer_id", "plan_id", F.datediff("end", "start_date").alias("days"), "next_plan")


def churn_chances(stays: DataFrame, horizon: int) -> DataFrame:
    """Per plan and age in days: the chance of churning within the next ``horizon`` days.

    For each age the stays that lasted as long are those at risk. The share
    that churned, and the share that ended in any way, are taken over
    neighbouring ages. Ages that nobody has reached yet take the last known
    shares. The tables hold one row per plan and day.
    """
    ended = stays.groupBy("plan_id", "days").agg(
        F.count("*").alias("n"), F.count_if(F.col("next_plan") == CHURN).alias("churned"), F.count("next_plan").alias("ended")
    )
    ages = ended.groupBy("plan_id").agg(F.max("days").alias("oldest"))
    ages = ages.select("plan_id", "oldest", F.explode(F.sequence(F.lit(0), F.col("oldest") + horizon + 1)).alias("days"))
    table = ages.join(ended, ["plan_id", "days"], "left").na.fill(0)
    by_age = Window.partitionBy("plan_id").orderBy("days")
    at_risk = F.sum("n").over(by_age.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("at_risk", at_risk)
    near = by_age.rowsBetween(-NEAR_DAYS, NEAR_DAYS)
    share = lambda c: F.try_divide(F.sum(c).over(near), F.sum("at_risk").over(near))
    reached = F.col("days") <= F.greatest(F.col("oldest") - NEAR_DAYS, F.lit(0))
    last = by_age.rowsBetween(Window.unboundedPreceding, 0)
    table = table.withColumn("churn", share("churned")).withColumn("end", share("ended"))
    for c in ("churn", "end"):
        table = table.withColumn(c, F.last(F.when(reached, F.col(c)), ignorenulls=True).over(last))
    # chance of still being there at each age, and of having churned before it, for a stay that begins now
    stayed = F.exp(F.coalesce(F.sum(F.log1p(-F.least("end", F.lit(0.999)))).over(by_age.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    table = table.withColumn("stayed", stayed).withColumn("gone", running_sum(F.col("stayed") * F.col("churn"), ["plan_id"], [F.col("days")]))
    soon = F.lead("gone", horizon).over(by_age) - F.col("gone")
    left = F.lead("stayed", 1).over(by_age)
    return table.select("plan_id", "days", F.try_divide(soon, left).alias("chance")).where("chance IS NOT NULL")


def subscriber_churn_risk(subs: DataFrame, as_of: dt.date = dt.date(2020, 12, 31), horizon: int = 90) -> DataFrame:
    """Every paying subscriber on ``as_of`` with its chance of churning in the ``horizon`` days after it.

    Only plan changes up to that day are looked at. Churning after another
    change of plan within the horizon is rare and left out.
    """
    chances = churn_chances(plan_stays(subs, as_of), horizon)
    known = subs.where(F.col("start_date") <= F.lit(as_of))
    current = known.groupBy("customer_id").agg(F.max(date_int_key("start_date", "plan_id")).alias("key"), F.max("start_date").alias("since"))
    current = current.select("customer_id", int_of_key("key").alias("plan_id"), F.datediff(F.lit(as_of), "since").alias("days"))
    paying = current.where(F.col("plan_id").between(BASIC, PRO_ANNUAL))
    chance = F.greatest(F.lit(LEAST_CHANCE), F.least(F.lit(1 - LEAST_CHANCE), F.coalesce("chance", F.lit(0.0))))
    return paying.join(chances, ["plan_id", "days"], "left").select("customer_id", "plan_id", chance.alias("churn_probability"))
