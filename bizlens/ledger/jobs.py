"""Ledger jobs: each reads ``customer_nodes`` or ``customer_transactions`` and runs one analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.ledger import analyses as A
from bizlens.ledger import node_storage as nodes
from bizlens.ledger import storage
from bizlens.sources.tables import read_table


def _nodes(spark, d):
    return read_table(spark, d, "customer_nodes")


def _txns(spark, d):
    return read_table(spark, d, "customer_transactions")


def node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.node_count(_nodes(spark, tables_dir))


def nodes_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.nodes_by_region(_nodes(spark, tables_dir))


def customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customers_by_region(_nodes(spark, tables_dir))


def mean_allocation_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.mean_allocation_days(_nodes(spark, tables_dir))


def allocation_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.allocation_percentiles(_nodes(spark, tables_dir))


def allocation_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.allocation_percentiles_approx(_nodes(spark, tables_dir))


def totals_by_txn_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.totals_by_txn_type(_txns(spark, tables_dir))


def deposit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.deposit_profile(_txns(spark, tables_dir))


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_active_customers(_txns(spark, tables_dir))


def monthly_closing_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_closing_balance(_txns(spark, tables_dir))


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.running_balance(_txns(spark, tables_dir))


def active_customers_exclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.active_customers_exclusive(_txns(spark, tables_dir))


def storage_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.storage_demand(read_table(spark, tables_dir, "customer_transactions"))


def node_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nodes.node_storage(_nodes(spark, tables_dir), _txns(spark, tables_dir))
