"""Stored tables round-trip, replace, append and check rows as documented."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from bizlens.delivery import analyses as delivery
from bizlens.sources.checks import split_by_rules, violations
from bizlens.sources.tables import (
    append_table,
    create_table_if_absent,
    read_table,
    replace_table,
)


def test_replace_create_and_append_round_trip(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    stored = replace_table(first, spark, "t", root)
    assert sorted(tuple(r) for r in stored.collect()) == [(1, "a"), (2, "b")]
    stored = replace_table(second, spark, "t", root)
    assert [tuple(r) for r in stored.collect()] == [(3, "c")]
    kept = create_table_if_absent(first, spark, "t", root)
    assert [tuple(r) for r in kept.collect()] == [(3, "c")]
    more = append_table(spark.createDataFrame([("d", 4)], "v string, k long"), spark, "t", first.schema, root)
    assert sorted(tuple(r) for r in more.collect()) == [(3, "c"), (4, "d")]
    assert [tuple(r) for r in stored.collect()] == [(3, "c")]


def test_a_stored_result_outlives_later_runs_on_other_tables(spark, data_root):
    from bizlens.clickstream import jobs

    small = jobs.product_funnel(spark, f"{data_root}/sf0.001")
    before = sorted(tuple(r) for r in small.collect())
    other = jobs.product_funnel(spark, f"{data_root}/sf0.01")
    assert sorted(tuple(r) for r in small.collect()) == before
    assert sorted(tuple(r) for r in other.collect()) != before


def test_checks_pass_unknown_and_quarantine_failures(spark):
    # made-up ratings, including out-of-range and missing ones
    raw = spark.createDataFrame([(1, 10, 5), (2, 10, 0), (3, 11, None), (4, 11, 6)], "order_id long, runner_id long, rating int")
    passing, rejected = delivery.split_ratings(raw)
    assert sorted(r.order_id for r in passing.collect()) == [1, 3]
    rej = {r.order_id: r.failed_rules for r in rejected.collect()}
    assert rej == {2: ["rating_between_1_and_5"], 4: ["rating_between_1_and_5"]}
    assert violations(raw, F.col("rating") <= 5).count() == 1
    _, failed = split_by_rules(raw, {"small": F.col("order_id") < 3, "rated": F.col("rating") > 0})
    assert {r.order_id: r.failed_rules for r in failed.collect()} == {2: ["rated"], 3: ["small"], 4: ["small"]}


def test_cleaning_is_idempotent_and_keeps_identical_items(spark, tables_dir):
    raw = read_table(spark, tables_dir, "customer_orders")
    once = delivery.clean_customer_orders(raw)
    assert once.count() == raw.count()
    # cleaning text lists again: turn the arrays back into text and clean them
    as_text = once.select(
        "order_id", "customer_id", "pizza_id",
        F.array_join(F.col("exclusions").cast("array<string>"), ", ").alias("exclusions"),
        F.array_join(F.col("extras").cast("array<string>"), ", ").alias("extras"),
        "order_time",
    )
    twice = delivery.clean_customer_orders(as_text)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_runner_orders_clean_twice_is_stable(spark, tables_dir):
    once = delivery.clean_runner_orders(read_table(spark, tables_dir, "runner_orders"))
    again = delivery.clean_runner_orders(
        once.select(
            "order_id", "runner_id",
            F.date_format("pickup_time", "yyyy-MM-dd HH:mm:ss").alias("pickup_time"),
            F.col("distance").cast("string").alias("distance"),
            F.col("duration").cast("string").alias("duration"),
            "cancellation",
        )
    )
    assert once.exceptAll(again).count() == 0


def test_tables_are_read_from_a_file_or_a_folder(spark, tables_dir):
    from bizlens.sources.tables import table_path

    folder = tempfile.mkdtemp(prefix="tables-")
    read_table(spark, tables_dir, "pizza_toppings").write.parquet(f"{folder}/pizza_toppings")
    assert table_path(folder, "pizza_toppings") == f"{folder}/pizza_toppings"
    assert table_path(tables_dir, "pizza_toppings").endswith("pizza_toppings.parquet")
    a = read_table(spark, folder, "pizza_toppings")
    b = read_table(spark, tables_dir, "pizza_toppings")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.schema == b.schema


def test_stored_tables_are_identical_on_rerun(spark, tables_dir):
    from bizlens.delivery import jobs as delivery_jobs
    from bizlens.subscriptions import jobs as subscription_jobs

    for job in (delivery_jobs.clean_customer_orders, subscription_jobs.payment_schedule):
        first = [tuple(r) for r in job(spark, tables_dir).collect()]
        second = [tuple(r) for r in job(spark, tables_dir).collect()]
        assert sorted(first, key=repr) == sorted(second, key=repr)
