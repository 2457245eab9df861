"""Ledger analyses: node allocations, transaction profiles and monthly balances.

Inputs:

* ``nodes``: one row per stay of a customer on a node (``customer_id``,
  ``region_id``, ``node_id``, ``start_date``, ``end_date``). A stay's length
  is ``end_date - start_date`` in days; a stay ending 9999-12-31 is still
  open and has no length. Consecutive stays on one node stay separate.
* ``txns``: transactions (``customer_id``, ``txn_date``, ``txn_type``,
  ``txn_amount``). Identical rows are separate transactions. Deposits add
  the amount, purchases and withdrawals subtract it.

Balances are built from one aggregate per customer and month (a partial
aggregate on every map task), so the windows that carry balances forward
see at most one row per customer and month, never the raw transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.dates import OPEN_END, month_start
from bizlens.functions.numeric import round_mean
from bizlens.operators.percentiles import approx_percentiles, exact_percentiles
from bizlens.operators.windows import previous_value, running_sum

DEPOSIT, PURCHASE, WITHDRAWAL = "deposit", "purchase", "withdrawal"

# Percentile positions reported for stay lengths, with their column names.
STAY_PERCENTILES = {"median": 0.5, "eightieth_percentile": 0.8, "ninety_fifth_percentile": 0.95}


def stay_lengths(nodes: DataFrame) -> DataFrame:
    """Ended stays with their ``length`` in days."""
    ended = nodes.filter(F.col("end_date") != F.lit(OPEN_END))
    return ended.withColumn("length", F.datediff("end_date", "start_date"))


def node_count(nodes: DataFrame) -> DataFrame:
    """Distinct node ids: ``nodes``."""
    return nodes.agg(F.count_distinct("node_id").alias("nodes"))


def nodes_by_region(nodes: DataFrame) -> DataFrame:
    """Distinct nodes per region: ``region_id``, ``nodes``."""
    return nodes.groupBy("region_id").agg(F.count_distinct("node_id").alias("nodes"))


def customers_by_region(nodes: DataFrame) -> DataFrame:
    """Distinct customers allocated per region: ``region_id``, ``customers``."""
    return nodes.groupBy("region_id").agg(F.count_distinct("customer_id").alias("customers"))


def mean_allocation_days(nodes: DataFrame) -> DataFrame:
    """Mean length of ended stays, 2 dp."""
    return stay_lengths(nodes).agg(
        round_mean(F.sum("length"), F.count("length"), scale=2, precision=10).alias("avg_days")
    )


def allocation_percentiles(nodes: DataFrame) -> DataFrame:
    """Exact interpolated median, 80th and 95th percentile of stay lengths per region."""
    ps = exact_percentiles("length", list(STAY_PERCENTILES.values())).alias("_p")
    out = stay_lengths(nodes).groupBy("region_id").agg(ps)
    return out.select(
        "region_id", *[F.col("_p")[i].alias(name) for i, name in enumerate(STAY_PERCENTILES)]
    )


def allocation_percentiles_approx(nodes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of stay lengths per region, rank error at most n / accuracy."""
    ps = approx_percentiles("length", list(STAY_PERCENTILES.values()), accuracy).alias("_p")
    out = stay_lengths(nodes).groupBy("region_id").agg(ps)
    return out.select(
        "region_id",
        *[F.col("_p")[i].cast("int").alias(name) for i, name in enumerate(STAY_PERCENTILES)],
    )


def totals_by_txn_type(txns: DataFrame) -> DataFrame:
    """Rows and total amount per transaction type."""
    return txns.groupBy("txn_type").agg(
        F.count("*").alias("unique_count"), F.sum("txn_amount").cast("bigint").alias("total_amount")
    )


def deposit_profile(txns: DataFrame) -> DataFrame:
    """Mean deposit count and mean total deposited per depositing customer, 2 dp."""
    per_customer = (
        txns.filter(F.col("txn_type") == DEPOSIT)
        .groupBy("customer_id")
        .agg(F.count("*").alias("n"), F.sum("txn_amount").alias("amount"))
    )
    return per_customer.agg(
        round_mean(F.sum("n"), F.count("*"), scale=2, precision=10).alias("avg_deposits"),
        round_mean(F.sum("amount"), F.count("*"), scale=2, precision=18).alias("avg_amount"),
    )


def monthly_type_counts(txns: DataFrame) -> DataFrame:
    """Per customer and month: deposit, purchase and withdrawal counts."""
    return txns.groupBy("customer_id", month_start("txn_date").alias("month")).agg(
        F.count_if(F.col("txn_type") == DEPOSIT).alias("deposits"),
        F.count_if(F.col("txn_type") == PURCHASE).alias("purchases"),
        F.count_if(F.col("txn_type") == WITHDRAWAL).alias("withdrawals"),
    )


def monthly_active_customers(txns: DataFrame, min_deposits: int = 2) -> DataFrame:
    """Per month, customers with at least ``min_deposits`` deposits and exactly one purchase or withdrawal."""
    c = monthly_type_counts(txns)
    active = c.filter(
        (F.col("deposits") >= min_deposits) & ((F.col("purchases") == 1) | (F.col("withdrawals") == 1))
    )
    return active.groupBy("month").agg(F.count("*").alias("customers"))


def active_customers_exclusive(txns: DataFrame, min_deposits: int = 2) -> DataFrame:
    """As :func:`monthly_active_customers`, without customers with one purchase and one withdrawal."""
    one = (F.col("purchases") == 1) != (F.col("withdrawals") == 1)
    active = monthly_type_counts(txns).filter((F.col("deposits") >= min_deposits) & one)
    return active.groupBy("month").agg(F.count("*").alias("customers"))


def signed_amount():
    """+amount for deposits, -amount for purchases and withdrawals, NULL otherwise."""
    t, a = F.col("txn_type"), F.col("txn_amount").cast("bigint")
    return F.when(t == DEPOSIT, a).when(t.isin(PURCHASE, WITHDRAWAL), -a)


def monthly_net(txns: DataFrame) -> DataFrame:
    """Per customer and month with a signed transaction: ``net`` change."""
    signed = txns.select("customer_id", "txn_date", signed_amount().alias("amt")).filter(
        F.col("amt").isNotNull()
    )
    return signed.groupBy("customer_id", month_start("txn_date").alias("txn_month")).agg(
        F.sum("amt").alias("net_deposits")
    )


def monthly_closing_balance(txns: DataFrame) -> DataFrame:
    """Net per active month plus the net of the customer's previous active month."""
    net = monthly_net(txns)
    prev = previous_value("net_deposits", ["customer_id"], [F.col("txn_month")])
    return net.select(
        "customer_id",
        "txn_month",
        "net_deposits",
        (F.col("net_deposits") + F.coalesce(prev, F.lit(0))).alias("closing_balance"),
    )


def running_balance(txns: DataFrame) -> DataFrame:
    """Month-end balance of every customer for every month up to the table's last month.

    Months run from the customer's first transaction month to the latest
    month of any transaction; idle months show a zero change.
    """
    net = monthly_net(txns)
    last = txns.agg(month_start(F.max("txn_date")).alias("_last"))
    firsts = txns.groupBy("customer_id").agg(month_start(F.min("txn_date")).alias("_first"))
    spine = firsts.crossJoin(F.broadcast(last)).select(
        "customer_id",
        F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("txn_month"),
    )
    filled = spine.join(net, ["customer_id", "txn_month"], "left").withColumn(
        "net_change", F.coalesce(F.col("net_deposits"), F.lit(0).cast("bigint"))
    )
    return filled.select(
        "customer_id",
        F.last_day("txn_month").alias("month_end"),
        "net_change",
        running_sum("net_change", ["customer_id"], [F.col("txn_month")]).alias("balance"),
    )
