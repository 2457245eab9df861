"""Small made-up cases at the edges of single analyses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bizlens.clickstream import analyses as click
from bizlens.delivery import analyses as delivery
from bizlens.ledger import analyses as ledger


def test_an_hour_that_clocks_skip_stays_itself(spark):
    items = spark.createDataFrame([(dt.datetime(2020, 3, 8, 2, 30),), (dt.datetime(2020, 3, 8, 2, 59, 59),)], "order_time timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert [tuple(r) for r in delivery.hourly_order_volume(items).collect()] == [(dt.datetime(2020, 3, 8, 2), 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


EVENTS = "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz"


def test_unviewed_pages_fill_the_top_pages(spark):
    at = dt.datetime(2020, 1, 1)
    events = spark.createDataFrame([("v", "c", 2, 1, 1, at), ("v", "c", 2, 1, 1, at)], EVENTS)
    pages = spark.createDataFrame([(1, "home"), (2, "shop"), (3, "tea")], "page_id int, page_name string")
    assert [tuple(r) for r in click.top_viewed_pages(events, pages).collect()] == [("shop", 1), ("home", 0), ("tea", 0)]


def test_a_balance_starts_with_the_first_transaction_of_any_type(spark):
    rows = [(1, dt.date(2020, 1, 5), "fee", 3), (1, dt.date(2020, 2, 5), "deposit", 10)]
    txns = spark.createDataFrame(rows, "customer_id long, txn_date date, txn_type string, txn_amount int")
    assert [r.balance for r in ledger.running_balance(txns).orderBy("month_end").collect()] == [0, 10]


def test_active_customers_with_one_purchase_or_one_withdrawal_but_not_both(spark):
    d = dt.date(2020, 1, 5)
    kinds = {1: ["purchase"], 2: ["purchase", "withdrawal"], 3: ["purchase"] + ["withdrawal"] * 3, 4: []}
    rows = [(c, d, t, 1) for c, ts in kinds.items() for t in ["deposit", "deposit", *ts]]
    txns = spark.createDataFrame(rows, "customer_id long, txn_date date, txn_type string, txn_amount int")
    assert [tuple(r) for r in ledger.active_customers_exclusive(txns).collect()] == [(dt.date(2020, 1, 1), 2)]


def test_visits_divided_by_a_campaign(spark):
    at = lambda h: dt.datetime(2020, 1, 1, h)
    events = spark.createDataFrame(
        [("a", "c", 1, 1, 1, at(1)), ("a", "c", 1, 1, 2, at(3)), ("a", "c", 1, 1, 2, at(3)), ("b", "c", 1, 1, 1, at(3))], EVENTS
    )
    campaigns = spark.createDataFrame([(7, "late", at(2), at(5)), (8, "all day", at(0), at(9))], "campaign_id int, campaign_name string, start_date timestamp_ntz, end_date timestamp_ntz")
    got = sorted(tuple(r) for r in click.campaign_overlap(events, campaigns).collect())
    assert got == [("a", 7, "late", 2, 1, Decimal("50.00")), ("a", 8, "all day", 2, 2, Decimal("100.00"))]


def test_visit_and_funnel_queries_shuffle_events_once(spark, data_root):
    from bizlens.clickstream import jobs
    from bizlens.plans.inspect import plan_text

    tables = f"{data_root}/sf0.001"
    for fn in (jobs._funnel, jobs._visits):
        by_event = [x for x in plan_text(fn(spark, tables)).splitlines() if "hashpartitioning(visit_id" in x and "sequence_number" in x]
        assert by_event == []
    for fn in (jobs.click_cohorts, jobs.click_uplift, jobs.exposure_uplift):
        assert "sequence_number" not in plan_text(fn(spark, tables))
