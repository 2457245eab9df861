"""Weekly sales jobs: each reads ``weekly_sales`` under ``tables_dir``, cleans it and runs one analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.sources.tables import read_table, replace_table
from bizlens.weekly import analyses as A
from bizlens.weekly import impact


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned weekly sales (lazy; see :func:`clean_weekly_sales` for the stored table)."""
    return A.clean_weekly_sales(read_table(spark, tables_dir, "weekly_sales"))


def clean_weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct weekly rows with dates, calendar parts, decoded segments and mean sale; stored as ``clean_weekly_sales``."""
    return replace_table(clean(spark, tables_dir), spark, "clean_weekly_sales", source=tables_dir)


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekday_profile(clean(spark, tables_dir))


def missing_week_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.missing_week_numbers(spark, clean(spark, tables_dir))


def yearly_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.yearly_transactions(clean(spark, tables_dir))


def region_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.region_month_sales(clean(spark, tables_dir))


def platform_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.platform_transactions(clean(spark, tables_dir))


def platform_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.platform_monthly_share(clean(spark, tables_dir))


def demographic_yearly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.demographic_yearly_share(clean(spark, tables_dir))


def retail_age_band_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.platform_share_by(clean(spark, tables_dir), "age_band")


def retail_demographic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.platform_share_by(clean(spark, tables_dir), "demographic")


def period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.period_totals(clean(spark, tables_dir))


def period_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.period_growth(spark, clean(spark, tables_dir))


def yearly_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.yearly_period_totals(clean(spark, tables_dir))


def yearly_period_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.yearly_period_growth(spark, clean(spark, tables_dir))


def period_growth_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.period_growth_by_dimension(clean(spark, tables_dir))


def week_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.week_coverage(clean(spark, tables_dir))


def sales_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact.sales_change_impact(clean(spark, tables_dir))
