"""Scores of delivery customers by how recently, how often and for how much they order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.delivery.analyses import DEFAULT_PRICE, DEFAULT_PRICES, delivered_items, item_price
from bizlens.operators.joins import with_total
from bizlens.operators.percentiles import bracketed_percentiles
from bizlens.sources.staging import stage

FIFTHS = (0.2, 0.4, 0.6, 0.8)


def customer_value_scores(items: DataFrame, orders: DataFrame, prices=DEFAULT_PRICES, default=DEFAULT_PRICE) -> DataFrame:
    """Per customer with delivered items: last order, orders, money spent, and a score from 1 to 5 for each.

    A score says in which fifth of all customers the value lies; equal values
    have equal scores. A value is in a higher fifth if it exceeds the value at
    which the lower one ends, so four exact percentiles per measure replace a
    ranking of all customers.
    """
    per_order = delivered_items(items, orders).groupBy("customer_id", "order_id").agg(
        F.max("order_time").alias("last_order"), F.sum(item_price(prices, default)).alias("spent")
    )
    customers = stage(
        per_order.groupBy("customer_id").agg(
            F.max("last_order").alias("last_order"), F.count("*").alias("orders"), F.sum("spent").cast("bigint").alias("spent")
        ),
        "customer-values",
    )
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("last_order"))
    number = {"recency": since, "frequency": F.col("orders"), "spend": F.col("spent")}
    long = customers.select(F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in number.items()])).alias("m")).select("m.*")
    ends = bracketed_percentiles(long, "value", FIFTHS, group="measure", scale=0)
    limits = ends.agg(*[F.collect_list(F.when(F.col("measure") == k, F.col("value").cast("bigint"))).alias(f"_{k}") for k in number])
    score = lambda k: (1 + F.size(F.filter(F.col(f"_{k}"), lambda end: end < number[k]))).cast("int").alias(f"{k}_score")
    return with_total(customers, limits).select("customer_id", "last_order", "orders", "spent", *[score(k) for k in number])
