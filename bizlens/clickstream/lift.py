"""Whether campaigns sell more of the products that they promote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.clickstream.analyses import CART_ADD, PURCHASE
from bizlens.operators.joins import range_join, with_total
from bizlens.sources.staging import stage


def promoted_products(campaigns: DataFrame, pages: DataFrame) -> DataFrame:
    """``campaign_id`` and ``product_id`` of every product page that a campaign's range ``a-b`` holds."""
    ends = F.transform(F.split("products", "-"), lambda x: F.trim(x).try_cast("int"))
    ranges = campaigns.select("campaign_id", ends[0].alias("low"), F.try_element_at(ends, F.lit(-1)).alias("high"))
    products = pages.where("product_id IS NOT NULL").select("product_id").distinct()
    each = ranges.where("low <= high").select("campaign_id", F.explode(F.sequence("low", "high")).alias("product_id"))
    return each.join(products, "product_id", "left_semi")


def visit_groups(events: DataFrame, pages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Visits counted by the ``campaigns`` they fall in and, a second time, by each product bought; NULL counts all visits.

    Few different sets of campaigns run at once, so the result stays small.
    Sets and flags per visit do not change when an event is stored twice.
    """
    products = pages.where("product_id IS NOT NULL").select("page_id", "product_id")
    added = F.when(F.col("event_type") == CART_ADD, F.col("product_id"))
    visits = events.join(products, "page_id", "left").groupBy("visit_id").agg(
        F.min("event_time").alias("started"), F.bool_or(F.col("event_type") == PURCHASE).alias("purchased"), F.collect_set(added).alias("added")
    )
    held = range_join(visits, campaigns.select("campaign_id", "start_date", "end_date"), "started", "start_date", "end_date", "left", span=events.agg(F.min("event_time"), F.max("event_time")))
    each = held.groupBy("visit_id").agg(
        F.sort_array(F.collect_set("campaign_id")).alias("campaigns"), F.any_value(F.when(F.col("purchased"), F.col("added"))).alias("bought")
    )
    all_visits = F.array(F.lit(None).cast("int"))
    counted = F.explode(F.concat(all_visits, F.coalesce("bought", F.array().cast("array<int>")))).alias("product_id")
    return each.select("campaigns", counted).groupBy("campaigns", "product_id").agg(F.count("*").alias("n"))


def campaign_product_lift(events: DataFrame, pages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign and promoted product: how often visits buy it, against visits that no campaign promoting it covers.

    ``lift`` is the ratio of the two shares, NULL where one has no visits or
    no visit bought the product elsewhere. A visit belongs to the campaigns
    running at its first event.
    """
    groups = stage(visit_groups(events, pages, campaigns), "visit-groups")
    promoted = promoted_products(campaigns, pages)
    total = lambda test, name: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias(name)
    every = F.col("product_id").isNull()

    within = groups.select(F.explode("campaigns").alias("campaign_id"), F.col("product_id").alias("bought"), "n")
    own = promoted.join(within, "campaign_id", "left").groupBy("campaign_id", "product_id").agg(
        total(F.col("bought").isNull(), "visits"), total(F.col("bought") == F.col("product_id"), "buying_visits")
    )
    # visits under any campaign that promotes a product, each group of visits once
    covered = groups.select("campaigns", F.col("product_id").alias("bought"), "n", F.explode("campaigns").alias("campaign_id"))
    covered = covered.join(promoted, "campaign_id").select("campaigns", "bought", "n", "product_id").distinct()
    under = covered.groupBy("product_id").agg(total(F.col("bought").isNull(), "_visits"), total(F.col("bought") == F.col("product_id"), "_buying"))
    sold = groups.where("product_id IS NOT NULL").groupBy("product_id").agg(F.sum("n").alias("_sold"))
    out = with_total(own, groups.agg(total(every, "_all"))).join(under, "product_id", "left").join(sold, "product_id", "left")
    out = out.na.fill(0, ["_visits", "_buying", "_sold"]).join(campaigns.select("campaign_id", "campaign_name"), "campaign_id")
    out = out.withColumn("other_visits", F.col("_all") - F.col("_visits")).withColumn("other_buying_visits", F.col("_sold") - F.col("_buying"))
    lift = F.try_divide(F.try_divide("buying_visits", "visits"), F.try_divide("other_buying_visits", "other_visits")).alias("lift")
    return out.select("campaign_id", "product_id", "campaign_name", "visits", "buying_visits", "other_visits", "other_buying_visits", lift)
