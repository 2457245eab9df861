"""Basket analyses of a retail store's sales lines.

Inputs:

* ``sales``: one row per line (``txn_id``, ``prod_id``, ``qty``, ``price``
  as a decimal, ``discount`` as an integer percent, ``member``); identical
  rows are separate lines and all lines of a transaction share ``member``.
* ``products``: ``product_id``, ``product_name``.

Money is exact: a line's revenue is ``qty * price``, its discount
``revenue * discount / 100`` and its net revenue the difference, all as
decimals; rounding happens once, on the reported figure.

Per-transaction figures are a partial aggregate on the transaction id, so
the shuffle carries one row per transaction and map task, never the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import percent, round_half_up, round_mean
from bizlens.operators.joins import with_total
from bizlens.operators.ordering import numbered
from bizlens.operators.percentiles import approx_percentiles, bracketed_percentiles
from bizlens.sources.staging import stage

MONEY = "decimal(28,2)"
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def line_amounts(sales: DataFrame) -> DataFrame:
    """Lines with exact ``revenue``, ``line_discount`` and ``net``."""
    revenue = F.col("qty").cast("decimal(10,0)") * F.col("price")
    discount = revenue * F.col("discount").cast("decimal(10,0)") / F.lit(100).cast("decimal(3,0)")
    return sales.select(
        "*",
        revenue.alias("revenue"),
        discount.cast("decimal(38,4)").alias("line_discount"),
        (revenue - discount).cast("decimal(38,4)").alias("net"),
    )


def _per_product(sales: DataFrame, products: DataFrame, measure) -> DataFrame:
    totals = sales.groupBy("prod_id").agg(measure)
    names = products.select(F.col("product_id").alias("prod_id"), "product_name")
    return totals.join(names, "prod_id").withColumnRenamed("prod_id", "product_id")


def quantity_sold(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product."""
    out = _per_product(sales, products, F.sum("qty").cast("bigint").alias("quantity_sold"))
    return out.select("product_id", "product_name", "quantity_sold")


def gross_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue before discounts per product, exact."""
    out = _per_product(line_amounts(sales), products, F.sum("revenue").cast(MONEY).alias("total_revenue"))
    return out.select("product_id", "product_name", "total_revenue")


def discount_total(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Total discount given per product: exact line discounts summed, then rounded to 2 dp."""
    measure = round_half_up(F.sum("line_discount"), 2, 28).alias("total_discount")
    out = _per_product(line_amounts(sales), products, measure)
    return out.select("product_id", "product_name", "total_discount")


def basket_breadth(sales: DataFrame) -> DataFrame:
    """Transactions and mean distinct products per transaction (2 dp)."""
    per_txn = sales.groupBy("txn_id").agg(F.count_distinct("prod_id").alias("products"))
    return per_txn.agg(
        F.count("*").alias("transactions"),
        round_mean(F.sum("products"), F.count("*"), scale=2, precision=10).alias("avg_products"),
    )


def _rounded_net(sales: DataFrame, *keys: str) -> DataFrame:
    per_txn = line_amounts(sales).groupBy("txn_id", *keys).agg(F.sum("net").alias("net"))
    return per_txn.select(*keys, round_half_up(F.col("net"), 2, 28).alias("v"))


def _quartile_columns():
    return [F.max(F.when(F.col("p") == p, F.col("value"))).cast(MONEY).alias(name) for name, p in QUARTILES.items()]


def basket_revenue_quartiles(sales: DataFrame) -> DataFrame:
    """Exact discrete quartiles of the rounded net revenue per transaction (see ``bracketed_percentiles``)."""
    return bracketed_percentiles(_rounded_net(sales), "v", list(QUARTILES.values())).agg(*_quartile_columns())


def basket_revenue_quartiles_approx(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles within a rank error of ``n / accuracy`` from a fixed-size sketch."""
    v = _rounded_net(sales)
    ps = v.agg(approx_percentiles("v", list(QUARTILES.values()), accuracy).alias("_q"))
    return ps.select(*[F.col("_q")[i].cast(MONEY).alias(name) for i, name in enumerate(QUARTILES)])


def mean_discount(sales: DataFrame) -> DataFrame:
    """Mean over transactions of their total exact discount, 2 dp; unknown totals are left out."""
    per_txn = line_amounts(sales).groupBy("txn_id").agg(F.sum("line_discount").alias("d"))
    return per_txn.agg(
        round_mean(F.sum("d"), F.count("d"), total_scale=4, scale=2, precision=28).alias("avg_discount")
    )


def member_split(sales: DataFrame) -> DataFrame:
    """Distinct transactions per membership value and their share of all transactions."""
    counts = sales.groupBy("member").agg(F.count_distinct("txn_id").alias("transactions"))
    everything = F.sum("transactions").over(Window.partitionBy(F.lit(0)))  # over one row per membership value
    return counts.select("member", "transactions", percent(F.col("transactions"), everything).alias("percentage"))


def mean_discount_rate(sales: DataFrame) -> DataFrame:
    """Mean discount percentage, each different percentage of a transaction counted once, 2 dp."""
    rates = sales.where("discount IS NOT NULL").select("txn_id", "discount").distinct()
    return rates.agg(round_mean(F.sum("discount"), F.count("*"), scale=2, precision=5).alias("avg_discount"))


def basket_revenue_quartiles_by_member(sales: DataFrame) -> DataFrame:
    """Exact discrete quartiles of net revenue per transaction for each membership value that occurs."""
    per_p = bracketed_percentiles(_rounded_net(sales, "member"), "v", list(QUARTILES.values()), group="member")
    return per_p.groupBy("member").agg(*_quartile_columns())


def member_revenue(sales: DataFrame) -> DataFrame:
    """Mean exact net revenue per transaction for each membership value, 2 dp; unknown totals are left out."""
    per_txn = line_amounts(sales).groupBy("txn_id", "member").agg(F.sum("net").alias("net"))
    return per_txn.groupBy("member").agg(
        round_mean(F.sum("net"), F.count("net"), total_scale=4, scale=2, precision=28).alias("avg_revenue")
    )


def product_report(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Per product with sales: units, net revenue, share and rank within its category, and how many transactions hold it.

    ``categories`` has ``product_id`` and ``category``; NULL is a category.
    Unknown quantities, prices and discounts add nothing. ``category_rank`` is
    1 plus the products of the category with a higher net revenue; they are
    counted by ranges of revenue, so a category with most products fills many
    tasks. ``category_share`` and ``penetration`` are percentages.
    """
    per_line = line_amounts(sales).groupBy("prod_id", "txn_id").agg(F.sum("qty").alias("qty"), F.sum("net").alias("net"))
    totals = per_line.groupBy("prod_id").agg(F.sum("qty").alias("qty"), F.sum("net").alias("net"), F.count("*").alias("txns"))
    money = round_half_up(F.coalesce("net", F.lit(0).cast("decimal(38,4)")), 2, 28)
    named = totals.join(categories, totals["prod_id"] == categories["product_id"]).select(
        "product_id", "category", F.coalesce("qty", F.lit(0)).cast("bigint").alias("quantity"), money.alias("net_revenue"), "txns"
    )
    placed = stage(numbered(named.withColumn("_lower", -F.col("net_revenue")), "category", ["_lower"]), "product-ranks")
    peers = placed.groupBy("name", "net_revenue").agg((F.min("pos") + 1).alias("category_rank"))
    sums = placed.groupBy("name").agg(F.sum("net_revenue").cast("double").alias("_category"))
    every = sales.agg(F.count_distinct("txn_id").cast("double").alias("_txns"))
    share = F.when(F.col("_category") != 0, 100 * F.col("net_revenue").cast("double") / F.col("_category"))
    return with_total(placed.join(peers, ["name", "net_revenue"]).join(sums, "name"), every).select(
        "product_id", "category", "quantity", "net_revenue", share.alias("category_share"), "category_rank", (100 * F.col("txns") / F.col("_txns")).alias("penetration")
    )
