"""Retention, scores, node storage, campaign lift, lost sales and the audit of raw tables, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from bizlens.clickstream.lift import campaign_product_lift
from bizlens.delivery.scores import customer_value_scores
from bizlens.ledger.node_storage import node_storage
from bizlens.sources.audit import audit
from bizlens.subscriptions.retention import subscription_retention
from bizlens.weekly import jobs as weekly_jobs
from bizlens.weekly.impact import SLICE, sales_change_impact

day = dt.date


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_customers_who_come_back_count_again(spark):
    changes = [
        (1, 0, day(2020, 1, 1)), (1, 1, day(2020, 1, 8)), (1, 4, day(2020, 2, 3)), (1, 2, day(2020, 4, 1)), (1, 2, day(2020, 4, 1)),
        (2, 1, day(2020, 1, 31)), (3, 3, day(2020, 3, 1)), (3, 4, day(2020, 3, 1)), (4, 0, day(2020, 1, 1)), (4, 4, day(2020, 1, 9)),
    ]
    df = spark.createDataFrame(changes, "customer_id long, plan_id int, start_date date")
    got = [(c.month, m.month, n, p, float(r)) for c, m, n, p, r in rows(subscription_retention(df))]
    assert got == [(1, 1, 2, 2, 100.0), (1, 2, 2, 1, 50.0), (1, 3, 2, 1, 50.0), (1, 4, 2, 2, 100.0), (3, 3, 1, 0, 0.0), (3, 4, 1, 0, 0.0)]
    assert rows(subscription_retention(df.limit(0))) == []


def test_equal_customers_have_equal_scores(spark):
    at = lambda k: dt.datetime(2021, 1, 1, 12, 0, k)
    items = [(k, k, 2, at(k)) for k in range(1, 6)] + [(6, 5, 1, at(9)), (7, 6, 1, at(59))]
    item = spark.createDataFrame(items, "order_id long, customer_id long, pizza_id int, order_time timestamp_ntz")
    order = spark.createDataFrame([(k, "closed" if k == 7 else None) for k in range(1, 8)], "order_id long, cancellation string")
    scored = rows(customer_value_scores(item, order))
    assert [(r[0], *r[2:]) for r in scored] == [(1, 1, 10, 1, 1, 1), (2, 1, 10, 2, 1, 1), (3, 1, 10, 3, 1, 1), (4, 1, 10, 4, 1, 1), (5, 2, 22, 5, 5, 5)]
    assert rows(customer_value_scores(item.limit(0), order)) == []


def test_node_storage_follows_balances_and_moves(spark):
    nodes = [
        (1, 1, 1, day(2020, 1, 1), day(2020, 1, 3)), (1, 1, 1, day(2020, 1, 2), day(2020, 1, 2)), (1, 1, 2, day(2020, 1, 4), day(9999, 12, 31)),
        (2, 1, 2, day(2020, 1, 5), day(2020, 1, 4)), (3, 1, 1, day(2020, 1, 4), day(2020, 1, 4)),
    ]
    txns = [(1, day(2020, 1, 2), "deposit", 10), (1, day(2020, 1, 5), "purchase", 30), (1, day(2020, 1, 6), "deposit", 25), (3, day(2020, 1, 1), "fee", 5)]
    node = spark.createDataFrame(nodes, "customer_id long, region_id int, node_id int, start_date date, end_date date")
    txn = spark.createDataFrame(txns, "customer_id long, txn_date date, txn_type string, txn_amount int")
    got = [(d.day, *r) for d, *r in rows(node_storage(node, txn))]
    assert got == [(2, 1, 1, 1, 10), (3, 1, 1, 1, 10), (4, 1, 1, 1, 0), (4, 1, 2, 1, 10), (5, 1, 2, 1, 0), (6, 1, 2, 1, 5)]
    assert rows(node_storage(node, txn.limit(0))) == rows(node_storage(node.limit(0), txn)) == []


def test_lift_where_campaigns_overlap(spark):
    start = dt.datetime(2020, 1, 1)
    at = lambda d: start + dt.timedelta(days=d)
    pages = spark.createDataFrame([(3, 1), (4, 2), (9, None)], "page_id int, product_id int")
    campaigns = spark.createDataFrame([(1, "1-1", "a", at(0), at(10)), (2, "1-7", "b", at(5), at(15))], "campaign_id int, products string, campaign_name string, start_date timestamp_ntz, end_date timestamp_ntz")
    visits = {"v1": (1, 3, True), "v2": (6, 3, True), "v3": (6, 4, False), "v4": (12, 4, True), "v5": (20, 3, True), "v6": (21, 9, True)}
    events = [e for v, (d, page, buys) in visits.items() for e in [(v, page, 2, at(d)), (v, page, 2, at(d)), (v, 13, 3 if buys else 1, at(d + 30))]]
    event = spark.createDataFrame(events, "visit_id string, page_id int, event_type int, event_time timestamp_ntz")
    got = rows(campaign_product_lift(event, pages, campaigns))
    # the first product is promoted by both campaigns, so only the last two visits are free of it
    assert got == [(1, 1, "a", 3, 2, 2, 1, pytest.approx(4 / 3)), (2, 1, "b", 3, 1, 2, 1, pytest.approx(2 / 3)), (2, 2, "b", 3, 1, 3, 0, None)]


def test_expected_sales_use_only_weeks_before_the_change(spark):
    weeks = [(day(2020, 1, 6) + dt.timedelta(weeks=k), "r", "p", "s", "c", 100) for k in range(30)]
    weeks += [(day(2020, 6, 15), "r", "p", "s", "new", 7), (day(2020, 6, 22), "r", "p", "s", "c", 50)]
    df = spark.createDataFrame(weeks, "week_date date, region string, platform string, segment string, customer_type string, sales long")
    got = sales_change_impact(df, [day(2020, 6, 15)]).collect()
    assert {(r.customer_type, r.sales, r.expected_sales, r.impact) for r in got} == {("c", 100, 100.0, 0.0), ("c", 150, 100.0, 50.0), ("new", 7, 100.0, -93.0)}
    assert {r.expected_sales for r in sales_change_impact(df, [day(2020, 1, 6)]).collect()} == {0.0}
    assert rows(sales_change_impact(df.limit(0))) == []


def test_expected_sales_beat_those_of_the_year_before(spark, data_root):
    clean = weekly_jobs.clean(spark, os.path.join(data_root, "sf0.1"))
    got = sales_change_impact(clean).where("year(week_date) = 2019").toPandas()
    sums = clean.groupBy("week_date", *SLICE).sum("sales").toPandas().rename(columns={"sum(sales)": "earlier"})
    sums["week_date"] = [d + dt.timedelta(days=364) for d in sums["week_date"]]
    both = got.merge(sums, on=["week_date", *SLICE])
    assert len(got) > 1000 and abs(got.expected_sales.sum() / got.sales.sum() - 1) < 0.1
    assert both.impact.abs().sum() <= 0.85 * (both.sales - both.earlier).abs().sum()


def test_audit_of_odd_tables(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (None, "null"), (3, ""), (3, " ")], "id int, n string")
    b = spark.createDataFrame([(1,), (5,)], "id int")
    got = rows(audit(spark, {"a": a, "b": b, "c": b.limit(0)}, [("a", "id", "b"), ("b", "id", "c"), ("c", "id", "a")]))
    assert got == [
        ("a", "id", 6, 1, 1, 0, 3, 3), ("a", "n", 6, 1, 1, 2, 4, None), ("b", "id", 2, 0, 0, 0, 2, 2), ("c", "id", 0, 0, 0, 0, 0, 0),
    ]
