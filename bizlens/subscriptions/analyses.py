"""Subscription analyses: plan journeys, churn, upgrades and payment schedules.

Input ``subscriptions`` has one row per plan change (``customer_id``,
``plan_id``, ``start_date``); an exactly repeated row is one change. A plan
lasts until the customer's next row, rows ordered by start date, then plan
id. Plans are 0 trial, 1 basic monthly, 2 pro monthly, 3 pro annual and
4 churn.

Per-customer questions are answered with aggregates wherever the question
allows (``max_by``, conditional ``min``, the second-smallest key), which
combine partially on each map task. Only the payment schedule, where each
plan ends where the next begins, windows a customer's rows; its windows
share one partitioning, so the table is shuffled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import date_int_key, int_of_key, month_start
from bizlens.functions.numeric import percent, round_ratio
from bizlens.operators.joins import with_total

TRIAL, BASIC, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4

# Plan names by plan id.
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}

# Prices of the paid plans, in dollars.
PLAN_PRICES = {1: "9.90", 2: "19.90", 3: "199.00"}

# Customers whose journeys are shown by default.
SAMPLE_CUSTOMERS = (1, 2, 11, 13, 15, 16, 18, 19)


def plan_name(c="plan_id"):
    """The plan's name as a column expression."""
    c = F.col(c) if isinstance(c, str) else c
    m = F.create_map(*[x for k, v in PLAN_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return m[c]


def plan_price(c="plan_id"):
    c = F.col(c) if isinstance(c, str) else c
    m = F.create_map(
        *[x for k, v in PLAN_PRICES.items() for x in (F.lit(k), F.lit(v).cast("decimal(5,2)"))]
    )
    return m[c]


def distinct_changes(subs: DataFrame) -> DataFrame:
    """Plan changes with exact repeats kept once."""
    return subs.distinct()


def _year_bounds(year: int):
    return F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))


def _plans_spine(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(k, v) for k, v in PLAN_NAMES.items()], "plan_id int, plan_name string"
    )


def journeys(subs: DataFrame, customers=SAMPLE_CUSTOMERS) -> DataFrame:
    """Plan history of the given customers, with plan names."""
    chosen = distinct_changes(subs.filter(F.col("customer_id").isin(list(customers))))
    return chosen.select("customer_id", "plan_id", plan_name().alias("plan_name"), "start_date")


def churn_rate(subs: DataFrame) -> DataFrame:
    """Customers, customers with a churn row, and the churned share (1 dp)."""
    per_customer = subs.groupBy("customer_id").agg(F.bool_or(F.col("plan_id") == CHURN).alias("churned"))
    return per_customer.agg(
        F.count("*").alias("customer_count"),
        F.count_if("churned").alias("churned_customers"),
        percent(F.count_if("churned"), F.count("*"), scale=1, precision=4).alias("percentage_churned"),
    )


def monthly_trial_starts(subs: DataFrame) -> DataFrame:
    """Trial starts per calendar month: ``month_starting``, ``trials_started``."""
    trials = distinct_changes(subs.filter(F.col("plan_id") == TRIAL))
    return trials.groupBy(month_start("start_date").alias("month_starting")).agg(
        F.count("*").alias("trials_started")
    )


def plan_starts_since(subs: DataFrame, since: str = "2021-01-01") -> DataFrame:
    """Plan starts of each plan on or after a date: ``plan_name``, ``customers``."""
    later = distinct_changes(subs.filter(F.col("start_date") >= F.lit(since).cast("date")))
    return later.groupBy("plan_id").agg(F.count("*").alias("customers")).select(
        plan_name().alias("plan_name"), "customers"
    )


def trial_churn(subs: DataFrame, days: int = 7) -> DataFrame:
    """Customers churning within ``days`` of a trial start, and their share (whole %).

    Each churn row is expanded to the ``days + 1`` dates a matching trial
    could start on and semi-joined with the trial starts on (customer, date).
    The join is keyed on the date too, so a customer with very many rows is
    spread over many tasks, and no pairs of a customer's rows are formed.
    """
    s = distinct_changes(subs)
    trials = s.filter(F.col("plan_id") == TRIAL).select("customer_id", F.col("start_date").alias("_d"))
    churns = s.filter(F.col("plan_id") == CHURN).select(
        "customer_id",
        F.explode(F.sequence(F.date_sub("start_date", days), F.col("start_date"))).alias("_d"),
    )
    churned = churns.join(trials, ["customer_id", "_d"], "left_semi").select("customer_id").distinct()
    customers = s.agg(F.count_distinct("customer_id").alias("_all"))
    counted = churned.agg(F.count("*").alias("churned_customers"))
    return with_total(counted, customers).select(
        "churned_customers",
        percent(F.col("churned_customers"), F.col("_all"), scale=0, precision=3).alias("percentage_churned"),
    )


def _ordered(subs: DataFrame):
    return Window.partitionBy("customer_id").orderBy("start_date", "plan_id")


def post_trial_plans(subs: DataFrame) -> DataFrame:
    """Distribution of each customer's second plan; churn hidden but counted in the total.

    The second row is found with two aggregates instead of a window: the
    customer's first (start date, plan) key, then the smallest key after it.
    Both combine partially on each map task, so a customer with very many
    rows is never sorted in one task.
    """
    s = distinct_changes(subs).withColumn("_k", date_int_key("start_date", "plan_id"))
    first = s.groupBy("customer_id").agg(F.min("_k").alias("_k1"))
    second = (
        s.join(first, "customer_id")
        .filter(F.col("_k") > F.col("_k1"))
        .groupBy("customer_id")
        .agg(F.min("_k").alias("_k2"))
        .select(int_of_key("_k2").alias("plan_id"))
    )
    total = s.agg(F.count_distinct("customer_id").alias("_all"))
    counts = (
        second.filter(F.col("plan_id").isin(BASIC, PRO_MONTHLY, PRO_ANNUAL))
        .groupBy("plan_id")
        .agg(F.count("*").alias("customer_number"))
    )
    return with_total(counts, total).select(
        plan_name().alias("plan_name"),
        "customer_number",
        percent(F.col("customer_number"), F.col("_all"), scale=1, precision=4).alias(
            "customer_percentage"
        ),
    )


def plan_snapshot(spark: SparkSession, subs: DataFrame, as_of: str = "2020-12-31") -> DataFrame:
    """Customers on each plan on a date (their latest row starting by then), with shares.

    Five rows, zeros allowed. The latest row per customer is a ``max`` over
    a fixed-width (date, plan) key: a hash aggregate, not a window or a sort.
    """
    started = subs.filter(F.col("start_date") <= F.lit(as_of).cast("date"))
    current = started.groupBy("customer_id").agg(
        int_of_key(F.max(date_int_key("start_date", "plan_id"))).alias("plan_id")
    )
    counts = current.groupBy("plan_id").agg(F.count("*").alias("customer_count"))
    filled = _plans_spine(spark).join(counts, "plan_id", "left").select(
        "plan_name", F.coalesce(F.col("customer_count"), F.lit(0).cast("bigint")).alias("customer_count")
    )
    total = counts.agg(F.coalesce(F.sum("customer_count"), F.lit(0)).alias("_all"))
    return with_total(filled, total).select(
        "plan_name",
        "customer_count",
        percent(F.col("customer_count"), F.col("_all")).alias("customer_percentage"),
    )


def annual_upgrades(subs: DataFrame, year: int = 2020) -> DataFrame:
    """Distinct customers starting the annual plan in ``year``."""
    lo, hi = _year_bounds(year)
    rows = subs.filter((F.col("plan_id") == PRO_ANNUAL) & F.col("start_date").between(lo, hi))
    return rows.agg(F.count_distinct("customer_id").alias("number_upgraded"))


def annual_gaps(subs: DataFrame) -> DataFrame:
    """Per customer with an annual plan: days from its first row to its first annual start."""
    per_customer = subs.groupBy("customer_id").agg(
        F.min("start_date").alias("joined"),
        F.min(F.when(F.col("plan_id") == PRO_ANNUAL, F.col("start_date"))).alias("annual"),
    )
    return per_customer.filter(F.col("annual").isNotNull()).select(
        "customer_id", F.datediff("annual", "joined").alias("gap")
    )


def days_to_annual(subs: DataFrame) -> DataFrame:
    """Mean days from joining to the first annual start, whole days."""
    return annual_gaps(subs).agg(
        round_ratio(F.sum("gap"), F.count("*"), scale=0, precision=6).alias("average_days_to_annual")
    )


def days_to_annual_histogram(subs: DataFrame, width: int = 30) -> DataFrame:
    """Customers per ``width``-day bucket of the gap, labelled ``0 - 29 days``."""
    gaps = annual_gaps(subs).filter(F.col("gap") >= 0)
    lo = (F.col("gap") - F.pmod(F.col("gap"), F.lit(width))).cast("bigint")
    counts = gaps.groupBy(lo.alias("lo")).agg(F.count("*").alias("customers"))
    label = F.concat(
        F.col("lo").cast("string"), F.lit(" - "), (F.col("lo") + width - 1).cast("string"), F.lit(" days")
    )
    return counts.select(label.alias("days_to_annual"), "customers")


def pro_to_basic_downgrades(subs: DataFrame, year: int = 2020) -> DataFrame:
    """Customers with a basic start in ``year`` after an earlier pro monthly start."""
    lo, hi = _year_bounds(year)
    per_customer = subs.groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id") == PRO_MONTHLY, F.col("start_date"))).alias("pro"),
        F.max(
            F.when((F.col("plan_id") == BASIC) & F.col("start_date").between(lo, hi), F.col("start_date"))
        ).alias("basic"),
    )
    return per_customer.agg(F.count_if(F.col("basic") > F.col("pro")).alias("customers_downgraded"))


def payment_schedule(subs: DataFrame, year: int = 2020) -> DataFrame:
    """Dated payments of ``year`` with upgrade credits.

    A row ends the day before the customer's next row (churn included), else
    on 31 December. Monthly plans pay on their start date and on each later
    month anniversary (day clamped to the month's end) up to their end; the
    annual plan pays once on its start. Ordered by date then plan, a pro
    payment directly after a basic payment is reduced by the basic amount.
    """
    _, year_end = _year_bounds(year)
    s = distinct_changes(subs)
    w = _ordered(subs)
    s = s.withColumn(
        "end_date", F.coalesce(F.date_sub(F.lead("start_date").over(w), 1), year_end)
    )
    paid = s.filter(F.col("plan_id").isin(BASIC, PRO_MONTHLY, PRO_ANNUAL) & (F.col("start_date") <= year_end))
    start, end = F.col("start_date"), F.col("end_date")
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    later = F.when(
        months >= 1,
        F.filter(F.transform(F.sequence(F.lit(1), months), lambda k: F.add_months(start, k)), lambda d: d <= end),
    ).otherwise(F.array().cast("array<date>"))
    dates = F.when(F.col("plan_id") == PRO_ANNUAL, F.array(start)).otherwise(F.concat(F.array(start), later))
    payments = paid.select(
        "customer_id", "plan_id", F.explode(dates).alias("payment_date")
    ).filter(F.col("payment_date") <= year_end)
    pw = Window.partitionBy("customer_id").orderBy("payment_date", "plan_id")
    price = plan_price()
    credit = F.when(
        F.col("plan_id").isin(PRO_MONTHLY, PRO_ANNUAL) & (F.lag("plan_id").over(pw) == BASIC),
        F.lag(price).over(pw),
    ).otherwise(F.lit(0))
    return payments.select(
        "customer_id",
        "plan_id",
        plan_name().alias("plan_name"),
        "payment_date",
        (price - credit).cast("decimal(5,2)").alias("amount"),
        F.row_number().over(pw).cast("int").alias("payment_order"),
    )


def monthly_plan_starts(subs: DataFrame) -> DataFrame:
    """Plan starts of every plan per calendar month: ``month_starting``, ``plan_starts``."""
    return distinct_changes(subs).groupBy(month_start("start_date").alias("month_starting")).agg(
        F.count("*").alias("plan_starts")
    )
