"""Which products are bought together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.clickstream.analyses import CART_ADD, PURCHASE
from bizlens.sources.staging import stage


def purchased_baskets(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Per purchasing visit with a product in its cart: ``items``, its different product ids."""
    products = pages.where("product_id IS NOT NULL").select("page_id", "product_id")
    told = events.where(F.col("event_type").isin(CART_ADD, PURCHASE)).select("visit_id", "page_id", "event_type").join(products, "page_id", "left")
    in_cart = F.when(F.col("event_type") == CART_ADD, F.col("product_id"))
    visits = told.groupBy("visit_id").agg(F.collect_set(in_cart).alias("items"), F.bool_or(F.col("event_type") == PURCHASE).alias("bought"))
    return visits.where("bought AND size(items) > 0").select("items")


def association_rules(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Rules from a set of products to one more, for all sets that are frequent enough together.

    ``baskets`` has one array ``items`` without repeats per basket. Sets of
    any size count whose share of all baskets is at least ``min_support``.
    ``baskets`` in the result counts those that hold the whole set.
    """
    held = stage(baskets.select("items"), "baskets")
    total = held.count()
    enough = max(1, math.ceil(round(min_support * total, 6)))
    # the threshold is a count; half of one below it keeps rounding from raising it
    found = FPGrowth(itemsCol="items", minSupport=(enough - 0.5) / max(total, 1)).fit(held).freqItemsets
    sets = stage(found.select(F.array_sort("items").alias("items"), "freq").where(F.col("freq") >= enough), "product-sets")
    rules = sets.where("size(items) > 1").withColumn("consequent", F.explode("items")).withColumn("given", F.array_except("items", F.array("consequent")))
    whole = sets.select(F.col("items").alias("given"), F.col("freq").alias("_given"))
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_single"))
    both = rules.join(whole, "given").join(single, "consequent")
    confidence = F.col("freq") / F.col("_given")
    return both.select(
        F.array_join(F.col("given").cast("array<string>"), ", ").alias("antecedent"),
        "consequent",
        F.col("freq").alias("baskets"),
        (F.col("freq") / F.lit(float(max(total, 1)))).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("_single") / F.lit(float(max(total, 1))))).alias("lift"),
    )
