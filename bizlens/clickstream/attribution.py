"""Crediting purchases to the buyer's last ad click.

A person is the owner of a cookie, or the cookie itself if nobody owns it. A
click counts for all later purchases of the same person, from any cookie or
visit and however old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.clickstream.analyses import CLICK, PAGE_VIEW, PURCHASE, distinct_events, distinct_users, event_span
from bizlens.operators.asof import latest_mark
from bizlens.operators.joins import range_join


def _with_person(events: DataFrame, users: DataFrame) -> DataFrame:
    owners = distinct_users(users).select("cookie_id", "user_id")
    person = F.coalesce(F.concat(F.lit("u"), F.col("user_id").cast("string")), F.concat(F.lit("c"), F.col("cookie_id")))
    return events.join(owners, "cookie_id", "left").withColumn("person", person)


def credited_purchases(events: DataFrame, users: DataFrame) -> DataFrame:
    """Every purchase event once, with its ``person``, ``user_id``, ``purchase_time`` and ``click_time``.

    ``click_time`` is the latest click at or before the purchase, or NULL.
    """
    purchases = distinct_events(events.where(F.col("event_type") == PURCHASE), "cookie_id", "event_time")
    clicks = events.where(F.col("event_type") == CLICK).select("cookie_id", "event_time")
    bought = _with_person(purchases, users).drop("cookie_id").withColumnRenamed("event_time", "purchase_time")
    clicked = _with_person(clicks, users).select("person", F.col("event_time").alias("click_time"))
    return latest_mark(bought, clicked, "person", "purchase_time", "click_time")


def ad_click_attribution(events: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per purchase event: the buyer's last ad click and the campaign running at that click.

    Of several campaigns the one that started last counts, then the highest id.
    """
    credited = credited_purchases(events, users).drop("person")
    newest = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("start_date", "campaign_id"))  # over the few campaigns
    ranked = campaigns.select("campaign_id", F.col("start_date").alias("_begin"), F.col("end_date").alias("_end"), newest.alias("_newest"))
    during = range_join(credited, ranked.drop("campaign_id"), "click_time", "_begin", "_end", how="left", span=event_span(events))
    best = during.groupBy("visit_id", "sequence_number", "user_id", "purchase_time", "click_time").agg(F.max("_newest").alias("_newest"))
    named = best.join(ranked.select("_newest", "campaign_id"), "_newest", "left")
    return named.select("visit_id", "sequence_number", "user_id", "purchase_time", "click_time", "campaign_id")


def ad_click_attribution_by_page(events: DataFrame, users: DataFrame, pages: DataFrame) -> DataFrame:
    """Credited purchases per page that the click led to: the next page viewed in the click's visit, or NULL.

    Of clicks at the same time, the one with the highest visit and then
    sequence number counts. Purchases without a click are left out.
    """
    credits = credited_purchases(events, users).where("click_time IS NOT NULL").groupBy("person", "click_time").agg(F.count("*").alias("purchases"))
    steps = distinct_events(events.where(F.col("event_type").isin(PAGE_VIEW, CLICK)), "cookie_id", "page_id", "event_type", "event_time")
    onward = Window.partitionBy("visit_id").orderBy("sequence_number").rowsBetween(1, Window.unboundedFollowing)
    viewed = F.first(F.when(F.col("event_type") == PAGE_VIEW, F.col("page_id")), ignorenulls=True).over(onward)
    clicks = _with_person(steps.withColumn("led_to", viewed).where(F.col("event_type") == CLICK), users)
    last = F.row_number().over(Window.partitionBy("person", "event_time").orderBy(F.desc("visit_id"), F.desc("sequence_number")))
    clicks = clicks.withColumn("_last", last).where("_last = 1").select("person", F.col("event_time").alias("click_time"), F.col("led_to").alias("page_id"))
    per_page = credits.join(clicks, ["person", "click_time"]).groupBy("page_id").agg(F.sum("purchases").alias("purchases"))
    return per_page.join(pages.select("page_id", "page_name"), "page_id", "left").select("page_id", "page_name", "purchases")
