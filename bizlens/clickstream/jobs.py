"""Clickstream jobs: each reads the stored raw tables under ``tables_dir`` and runs one analysis.

Jobs that produce a table other reports build on (``product_analytics``,
``category_analytics``, ``visits``) store it under the session's shared
folder, replacing an earlier version, and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.clickstream import analyses as A
from bizlens.clickstream import attribution, baskets, lift, loading
from bizlens.sources.tables import read_table, replace_table


def _events(spark, d):
    return read_table(spark, d, "web_events")


def _users(spark, d):
    return read_table(spark, d, "web_users")


def _pages(spark, d):
    return read_table(spark, d, "page_hierarchy")


def _campaigns(spark, d):
    return read_table(spark, d, "campaign_identifier")


def _funnel(spark, d):
    return A.product_funnel(_events(spark, d), _pages(spark, d))


def _visits(spark, d):
    return A.visit_summary(_events(spark, d), _users(spark, d), _pages(spark, d), _campaigns(spark, d))


def _exposed(spark, d):
    return A.exposed_visits(_events(spark, d), _campaigns(spark, d))


def user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_count(_users(spark, tables_dir))


def cookies_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cookies_per_user(_users(spark, tables_dir))


def monthly_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_visits(_events(spark, tables_dir))


def events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.events_by_type(_events(spark, tables_dir))


def purchase_visit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.purchase_visit_rate(_events(spark, tables_dir))


def checkout_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.checkout_abandonment(_events(spark, tables_dir))


def top_viewed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_viewed_pages(_events(spark, tables_dir), _pages(spark, tables_dir))


def category_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.category_activity(_events(spark, tables_dir), _pages(spark, tables_dir))


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, cart adds, bought and abandoned cart adds per product page; stored as ``product_analytics``."""
    funnel = A.product_analytics_keyed(_funnel(spark, tables_dir))
    return replace_table(funnel, spark, "product_analytics", source=tables_dir)


def category_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product funnel summed per product category; stored as ``category_analytics``."""
    pages = _pages(spark, tables_dir)
    rollup = A.category_funnel(_funnel(spark, tables_dir), pages)
    return replace_table(rollup, spark, "category_analytics", source=tables_dir)


def top_purchased_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_purchased_products(_funnel(spark, tables_dir))


def funnel_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.funnel_leaders(_funnel(spark, tables_dir))


def best_view_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.best_view_to_purchase(_funnel(spark, tables_dir))


def funnel_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.funnel_conversion_rates(_funnel(spark, tables_dir))


def visit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit and matching campaign with owner, counts, purchase flag and cart; stored as ``visits``."""
    return replace_table(_visits(spark, tables_dir), spark, "visits", source=tables_dir)


def impression_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.impression_cohorts(_visits(spark, tables_dir))


def click_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.click_cohorts(spark, _exposed(spark, tables_dir))


def exposure_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.exposure_uplift(_exposed(spark, tables_dir))


def click_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.click_uplift(_exposed(spark, tables_dir))


def cookie_start_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cookie_start_months(_users(spark, tables_dir))


def abandonment_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.abandonment_leader(_funnel(spark, tables_dir))


def visit_campaign_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.campaign_overlap(_events(spark, tables_dir), _campaigns(spark, tables_dir))


def event_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the events in several batches into the stored event table, each event once; parts loaded earlier are skipped."""
    return loading.load_all_events(spark, tables_dir)


def ad_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.ad_click_attribution(_events(spark, tables_dir), _users(spark, tables_dir), _campaigns(spark, tables_dir))


def ad_click_attribution_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.ad_click_attribution_by_page(_events(spark, tables_dir), _users(spark, tables_dir), _pages(spark, tables_dir))


def product_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules between products bought together in at least one basket of a hundred."""
    return baskets.association_rules(baskets.purchased_baskets(_events(spark, tables_dir), _pages(spark, tables_dir)))


def campaign_product_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lift.campaign_product_lift(_events(spark, tables_dir), _pages(spark, tables_dir), _campaigns(spark, tables_dir))
