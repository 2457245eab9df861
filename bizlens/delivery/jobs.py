"""Delivery jobs: each reads the raw tables under ``tables_dir`` and runs one analysis.

Every analysis reads the cleaned items and orders. Cleaning is a projection
fused into the Parquet scan, so jobs clean inline; the two cleaning jobs
also store their result as a table for other consumers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.delivery import analyses as A
from bizlens.delivery import peaks, scores
from bizlens.sources.tables import read_table, replace_table


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned items of ``customer_orders``."""
    return A.clean_customer_orders(read_table(spark, tables_dir, "customer_orders"))


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders of ``runner_orders``."""
    return A.clean_runner_orders(read_table(spark, tables_dir, "runner_orders"))


def _recipes(spark, d):
    return read_table(spark, d, "pizza_recipes")


def _toppings(spark, d):
    return read_table(spark, d, "pizza_toppings")


def clean_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed items with real NULLs and topping id lists; stored as ``customer_orders_clean``."""
    return replace_table(items(spark, tables_dir), spark, "customer_orders_clean", source=tables_dir)


def clean_runner_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders with timestamps, km and minutes; stored as ``runner_orders_clean``."""
    return replace_table(orders(spark, tables_dir), spark, "runner_orders_clean", source=tables_dir)


def load_ratings(spark: SparkSession, raw: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Check raw ratings, store passing rows as ``runner_ratings`` and rejects apart.

    Rejected rows go to ``runner_ratings_rejected`` with the failed rule.
    Both tables replace earlier versions; the stored passing table is returned.
    """
    passing, rejected = A.split_ratings(raw, lo, hi)
    replace_table(rejected, spark, "runner_ratings_rejected")
    return replace_table(passing, spark, "runner_ratings")


def delivery_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.delivery_order_totals(items(spark, tables_dir))


def runner_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.runner_deliveries(orders(spark, tables_dir))


def delivered_by_pizza(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = tables_dir
    return A.delivered_by_pizza(items(spark, d), orders(spark, d), _recipes(spark, d))


def customer_pizza_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_pizza_mix(items(spark, tables_dir))


def largest_delivered_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.largest_delivered_order(items(spark, tables_dir), orders(spark, tables_dir))


def customer_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_change_counts(items(spark, tables_dir), orders(spark, tables_dir))


def orders_with_both_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.orders_with_both_changes(items(spark, tables_dir), orders(spark, tables_dir))


def hourly_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_order_volume(items(spark, tables_dir))


def weekday_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekday_order_volume(spark, items(spark, tables_dir))


def runner_pickup_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.runner_pickup_minutes(items(spark, tables_dir), orders(spark, tables_dir))


def customer_average_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_average_distance(items(spark, tables_dir), orders(spark, tables_dir))


def order_prep_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.order_prep_time(items(spark, tables_dir), orders(spark, tables_dir))


def delivery_duration_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.delivery_duration_spread(orders(spark, tables_dir))


def delivery_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.delivery_speed(orders(spark, tables_dir))


def runner_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.runner_success_rate(orders(spark, tables_dir))


def common_toppings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.common_toppings(_recipes(spark, tables_dir), _toppings(spark, tables_dir))


def top_topping_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_topping_changes(items(spark, tables_dir), _toppings(spark, tables_dir))


def item_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = tables_dir
    return A.item_labels(items(spark, d), _recipes(spark, d), _toppings(spark, d))


def ingredient_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = tables_dir
    return A.ingredient_lists(items(spark, d), _recipes(spark, d), _toppings(spark, d))


def ingredient_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = tables_dir
    return A.ingredient_usage(items(spark, d), orders(spark, d), _recipes(spark, d), _toppings(spark, d))


def delivery_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.delivery_revenue(items(spark, tables_dir), orders(spark, tables_dir))


def revenue_with_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.revenue_with_extras(items(spark, tables_dir), orders(spark, tables_dir))


def net_revenue_after_runner_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.net_revenue_after_runner_fee(items(spark, tables_dir), orders(spark, tables_dir))


def hour_of_day_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hour_of_day_order_volume(items(spark, tables_dir))


def peak_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peaks.peak_deliveries(orders(spark, tables_dir))


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.customer_value_scores(items(spark, tables_dir), orders(spark, tables_dir))
