"""Streaming jobs: keep summaries current while raw rows arrive, late and repeated ones included.

Each job reads a raw table as a stream, writes the changed keys of every
micro-batch to a change log (see :mod:`bizlens.streaming.changelog`) and
returns the current table. Run again, a job resumes from its checkpoint and processes only new
files. Once all input has been read the result equals the batch analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from bizlens.clickstream import analyses as click
from bizlens.functions.dates import hour_start
from bizlens.ledger.analyses import signed_amount
from bizlens.sources.schemas import schema_of
from bizlens.sources.tables import read_table, replace_table, stored_table
from bizlens.streaming.changelog import ChangeLog
from bizlens.streaming.sources import FILES_PER_BATCH, source_path, stream_table


def hourly_order_volume_stream(
    spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Items per calendar hour, counted as ``customer_orders`` rows arrive.

    ``root`` is the folder for the checkpoint and change log (default: the
    session's shared checkpoint folder), as for the other stream jobs.
    """
    items = stream_table(spark, tables_dir, "customer_orders", files_per_batch)
    counts = items.groupBy(hour_start("order_time").alias("hour")).agg(F.count("*").alias("pizzas_ordered"))
    log = ChangeLog(spark, "hourly_order_volume", source_path(tables_dir, "customer_orders"), root)
    log.run(counts, "hourly_order_volume_stream")
    return log.current(["hour"], "hour timestamp_ntz, pizzas_ordered bigint")


def closing_balance_stream(
    spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Monthly net deposits and closing figures per customer, kept current as transactions arrive.

    The state holds one sum per customer and month, and every transaction
    counts however late it arrives.
    """
    txns = stream_table(spark, tables_dir, "customer_transactions", files_per_batch)
    signed = txns.select("customer_id", F.trunc("txn_date", "month").alias("txn_month"), signed_amount().alias("amt")).filter("amt IS NOT NULL")
    sums = signed.groupBy("customer_id", "txn_month").agg(F.sum("amt").alias("net_deposits"))
    log = ChangeLog(spark, "monthly_net_by_customer", source_path(tables_dir, "customer_transactions"), root)
    log.run(sums, "closing_balance_stream")
    net = log.current(
        ["customer_id", "txn_month"],
        "customer_id bigint, txn_month date, net_deposits bigint",
    )
    prev = F.lag("net_deposits").over(Window.partitionBy("customer_id").orderBy("txn_month"))
    return net.select(
        "customer_id",
        "txn_month",
        "net_deposits",
        (F.col("net_deposits") + F.coalesce(prev, F.lit(0))).alias("closing_balance"),
    )


VISIT_ROW = (
    "visit_id string, cookie_id string, visit_start_time timestamp_ntz, page_views bigint, cart_adds bigint, "
    "purchase int, impression bigint, click bigint, cart_products string"
)
EVENT_BUCKETS = 64


def visit_summary_stream(
    spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Per-visit summary kept current while clickstream events arrive, stored as ``visits``.

    Each micro-batch adds its events to a store cut into buckets of visits,
    then sums up anew the visits that it touched, copies and late events
    included, and stores the next version of ``visits``. The stream itself
    keeps no state, so nothing has to be dropped to bound it. Owners and
    campaigns are attached whenever a version is stored; without new events,
    a run stores one too, because they may have changed.
    """
    log = ChangeLog(spark, "visits_by_batch", source_path(tables_dir, "web_events"), root)
    pages = read_table(spark, tables_dir, "page_hierarchy")
    versions: list[StructType] = []

    def store_visits() -> DataFrame:
        users = read_table(spark, tables_dir, "web_users")
        campaigns = read_table(spark, tables_dir, "campaign_identifier")
        visits = click.attach_owner_and_campaign(log.current(["visit_id"], VISIT_ROW), users, campaigns)
        return replace_table(visits, spark, "visits", root, source=tables_dir)

    schema = StructType([*schema_of("web_events").fields, StructField("bucket", IntegerType()), StructField("batch_id", LongType())])

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        dealt = batch.withColumn("bucket", F.pmod(F.xxhash64("visit_id"), F.lit(EVENT_BUCKETS)).cast("int"))
        path = f"{log.base}/events/batch_id={batch_id}"
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(path)
        session = batch.sparkSession
        stored = session.read.schema(schema).parquet(f"{log.base}/events").where(F.col("batch_id") <= batch_id)
        touched = stored.where(F.col("batch_id") == batch_id).select("bucket", "visit_id").distinct()
        log.write_batch(click.visit_rollup(stored.join(touched, ["bucket", "visit_id"], "left_semi"), pages), batch_id)
        versions.append(store_visits().schema)

    log.run(stream_table(spark, tables_dir, "web_events", files_per_batch), "visit_summary_stream", rebuild)
    return stored_table(spark, "visits", versions[-1], root, source=tables_dir) if versions else store_visits()
