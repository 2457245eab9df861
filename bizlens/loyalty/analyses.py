"""Loyalty analyses of a restaurant's sales.

Inputs:

* ``sales``: one row per item sold (``customer_id``, ``order_date``,
  ``product_id``); identical rows are separate sales.
* ``menu``: ``product_id``, ``product_name``, ``price`` (decimal). Several
  products may share a name. Sales without a menu row are ignored.
* ``members``: ``customer_id``, ``join_date`` of the loyalty programme.

Every pick of one row per customer is an aggregate over a struct ordering
key (``min_by``/``min``), so it combines partially on each map task and a
customer with a huge number of sales is never sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.joins import asof_backward, asof_forward
from bizlens.operators.select import pick_per_key, top_k

BONUS_PRODUCT = "small ring"
POINTS_PER_UNIT = 10
PROMO_CUTOFF = dt.date(2000, 1, 1)
PROMO_DAYS = 7
MONEY = "decimal(28,2)"


def priced_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales with their menu name and price; sales without a menu row drop out."""
    return sales.join(menu.select("product_id", "product_name", "price"), "product_id")


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu spend per customer: ``customer_id``, ``total_spent``."""
    return priced_sales(sales, menu).groupBy("customer_id").agg(
        F.sum("price").cast(MONEY).alias("total_spent")
    )


def visit_days(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct days with a sale per customer: ``days_visited``."""
    return priced_sales(sales, menu).groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("days_visited")
    )


def first_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The smallest product name among each customer's sales on its first day.

    Unknown dates and names sort after known ones.
    """
    order = [F.col("order_date").isNull(), "order_date", F.col("product_name").isNull(), "product_name"]
    return pick_per_key(priced_sales(sales, menu), ["customer_id"], order, ["product_name"])


def best_seller(sales: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The product name sold most often (ties to the smaller name)."""
    counts = priced_sales(sales, menu).groupBy("product_name").agg(F.count("*").alias("times_ordered"))
    return top_k(counts, [F.col("times_ordered").desc(), F.col("product_name").asc_nulls_last()], k)


def favourite_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought name; ties to the name bought first, then the smaller name.

    Unknown first dates and names sort after known ones.
    """
    per_name = priced_sales(sales, menu).groupBy("customer_id", "product_name").agg(
        F.count("*").alias("times_ordered"), F.min("order_date").alias("first_bought")
    )
    order = [-F.col("times_ordered"), F.col("first_bought").isNull(), "first_bought", F.col("product_name").isNull(), "product_name"]
    return pick_per_key(per_name, ["customer_id"], order, ["product_name", "times_ordered"])


def first_after_joining(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's first item on or after joining (ties to the smallest product id)."""
    with_menu = sales.join(menu.select("product_id"), "product_id", "left_semi")
    picked = asof_forward(
        members, with_menu, ["customer_id"], "join_date", "order_date", ["product_id"], ["product_id"]
    )
    return picked.join(menu.select("product_id", "product_name"), "product_id").select(
        "customer_id", "product_name"
    )


def last_before_joining(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's last item strictly before joining (ties to the smallest product id)."""
    with_menu = sales.join(menu.select("product_id"), "product_id", "left_semi")
    picked = asof_backward(
        members, with_menu, ["customer_id"], "join_date", "order_date", ["product_id"], ["product_id"]
    )
    return picked.join(menu.select("product_id", "product_name"), "product_id").select(
        "customer_id", "product_name"
    )


def spend_before_joining(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items and spend of each member before joining."""
    before = priced_sales(sales, menu).join(members, "customer_id").filter(
        F.col("order_date") < F.col("join_date")
    )
    return before.groupBy("customer_id").agg(
        F.sum("price").cast(MONEY).alias("amount_spent"), F.count("*").alias("total_sales")
    )


def points(sales: DataFrame, menu: DataFrame, bonus_product: str = BONUS_PRODUCT, rate: int = POINTS_PER_UNIT) -> DataFrame:
    """Points of every customer: ``rate`` per unit spent, doubled for the bonus product."""
    p = priced_sales(sales, menu)
    factor = F.when(F.col("product_name") == bonus_product, 2 * rate).otherwise(rate)
    return p.groupBy("customer_id").agg(F.sum(F.col("price") * factor).cast(MONEY).alias("score"))


def promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    cutoff: dt.date = PROMO_CUTOFF,
    bonus_product: str = BONUS_PRODUCT,
    rate: int = POINTS_PER_UNIT,
    promo_days: int = PROMO_DAYS,
) -> DataFrame:
    """Members' points before ``cutoff``; everything doubles in the first ``promo_days`` after joining.

    Doubles do not stack, and sales before joining earn the normal rate.
    """
    p = priced_sales(sales.filter(F.col("order_date") < F.lit(cutoff)), menu).join(members, "customer_id")
    promo = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days - 1))
    factor = F.when(promo | (F.col("product_name") == bonus_product), 2 * rate).otherwise(rate)
    return p.groupBy("customer_id").agg(F.sum(F.col("price") * factor).cast(MONEY).alias("score"))
