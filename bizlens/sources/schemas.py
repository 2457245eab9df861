"""Declared schemas of the raw tables, as Spark DDL strings.

Reading with a declared schema skips inference, fixes the types the analyses
expect and makes a drifted file fail at the scan instead of deep in a job.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    # clickstream
    "web_events": (
        "visit_id STRING, cookie_id STRING, page_id INT, event_type INT, "
        "sequence_number INT, event_time TIMESTAMP_NTZ"
    ),
    "web_users": "user_id BIGINT, cookie_id STRING, start_date TIMESTAMP_NTZ",
    "page_hierarchy": (
        "page_id INT, page_name STRING, product_category STRING, product_id INT"
    ),
    "campaign_identifier": (
        "campaign_id INT, products STRING, campaign_name STRING, "
        "start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ"
    ),
    # delivery
    "customer_orders": (
        "order_id BIGINT, customer_id BIGINT, pizza_id INT, exclusions STRING, "
        "extras STRING, order_time TIMESTAMP_NTZ"
    ),
    "runner_orders": (
        "order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, "
        "duration STRING, cancellation STRING"
    ),
    "pizza_recipes": "pizza_id INT, pizza_name STRING, toppings STRING",
    "pizza_toppings": "topping_id INT, topping_name STRING",
    # subscriptions
    "subscriptions": "customer_id BIGINT, plan_id INT, start_date DATE",
    # ledger
    "customer_nodes": (
        "customer_id BIGINT, region_id INT, node_id INT, start_date DATE, end_date DATE"
    ),
    "customer_transactions": (
        "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT"
    ),
    # weekly sales
    "weekly_sales": (
        "week_date STRING, region STRING, platform STRING, segment STRING, "
        "customer_type STRING, transactions BIGINT, sales BIGINT"
    ),
    # shared order tables the loyalty and retail stand-ins are built from
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
        "c_mktsegment STRING"
    ),
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
        "p_retailprice DOUBLE"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a raw table."""
    return StructType.fromDDL(RAW_SCHEMAS[name])
