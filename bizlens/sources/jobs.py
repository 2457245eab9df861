"""Jobs on the raw tables themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.sources.audit import audit
from bizlens.sources.tables import read_table

#: Raw tables of all analyses, by area.
AUDITED = (
    "web_events", "web_users", "page_hierarchy", "campaign_identifier",
    "customer_orders", "runner_orders", "pizza_recipes", "pizza_toppings",
    "subscriptions", "customer_nodes", "customer_transactions", "weekly_sales",
)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, repeated rows and dead references in all raw tables."""
    return audit(spark, {name: read_table(spark, tables_dir, name) for name in AUDITED})
