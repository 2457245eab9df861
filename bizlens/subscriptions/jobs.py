"""Subscription jobs: each reads ``subscriptions`` under ``tables_dir`` and runs one analysis.

Dates and years are the analyses' defaults; call the analyses directly to
ask about other ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.sources.tables import read_table, replace_table
from bizlens.subscriptions import analyses as A
from bizlens.subscriptions import churn, retention, revenue


def _subs(spark, d):
    return read_table(spark, d, "subscriptions")


def subscription_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.journeys(_subs(spark, tables_dir))


def churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.churn_rate(_subs(spark, tables_dir))


def monthly_trial_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_trial_starts(_subs(spark, tables_dir))


def plan_starts_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.plan_starts_since(_subs(spark, tables_dir))


def trial_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.trial_churn(_subs(spark, tables_dir))


def post_trial_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.post_trial_plans(_subs(spark, tables_dir))


def plan_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.plan_snapshot(spark, _subs(spark, tables_dir))


def annual_upgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.annual_upgrades(_subs(spark, tables_dir))


def days_to_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.days_to_annual(_subs(spark, tables_dir))


def days_to_annual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.days_to_annual_histogram(_subs(spark, tables_dir))


def pro_to_basic_downgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.pro_to_basic_downgrades(_subs(spark, tables_dir))


def payment_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated 2020 payments with upgrade credits; stored as ``payments``, replacing any earlier table."""
    return replace_table(A.payment_schedule(_subs(spark, tables_dir)), spark, "payments", source=tables_dir)


def monthly_plan_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_plan_starts(_subs(spark, tables_dir))


def recurring_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.recurring_revenue_bridge(_subs(spark, tables_dir))


def subscriber_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.subscriber_churn_risk(_subs(spark, tables_dir))


def subscription_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.subscription_retention(_subs(spark, tables_dir))
