"""Domain analyses on small hand-made tables with the awkward cases spelled out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bizlens.clickstream import analyses as click
from bizlens.delivery import analyses as delivery
from bizlens.ledger import analyses as ledger
from bizlens.subscriptions import analyses as subs
from bizlens.weekly import analyses as weekly

D = dt.date


def test_payment_schedule_credits_and_month_ends(spark):
    rows = [
        # basic from a 31st, then pro monthly: the pro payment is reduced by the basic one
        (1, 0, D(2020, 1, 24)), (1, 1, D(2020, 1, 31)), (1, 2, D(2020, 4, 15)),
        # basic then annual in mid-period pays 199.00 - 9.90
        (2, 0, D(2020, 5, 1)), (2, 1, D(2020, 5, 8)), (2, 3, D(2020, 6, 20)),
        # pro monthly then churn: billing stops the day before churn
        (3, 0, D(2020, 2, 1)), (3, 2, D(2020, 2, 8)), (3, 4, D(2020, 4, 1)),
        # a repeated row counts once
        (3, 2, D(2020, 2, 8)),
    ]
    df = spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date")
    got = {(r.customer_id, r.payment_order): (r.plan_id, r.payment_date, r.amount) for r in subs.payment_schedule(df).collect()}
    assert got[(1, 1)] == (1, D(2020, 1, 31), Decimal("9.90"))
    assert got[(1, 2)] == (1, D(2020, 2, 29), Decimal("9.90"))
    assert got[(1, 3)] == (1, D(2020, 3, 31), Decimal("9.90"))
    assert got[(1, 4)] == (2, D(2020, 4, 15), Decimal("10.00"))
    assert got[(1, 5)] == (2, D(2020, 5, 15), Decimal("19.90"))
    assert max(k[1] for k in got if k[0] == 1) == 12
    assert got[(2, 3)] == (3, D(2020, 6, 20), Decimal("189.10"))
    assert [v[1] for k, v in sorted(got.items()) if k[0] == 3] == [D(2020, 2, 8), D(2020, 3, 8)]


def test_funnel_law_and_late_purchase(spark):
    # one visit buys after its cart adds, one abandons, one copies an event
    events = [
        ("v1", "c1", 3, 2, 1, dt.datetime(2020, 1, 1, 10)),
        ("v1", "c1", 4, 2, 2, dt.datetime(2020, 1, 1, 10, 1)),
        ("v1", "c1", 13, 3, 3, dt.datetime(2020, 1, 1, 10, 2)),
        ("v2", "c2", 3, 1, 1, dt.datetime(2020, 1, 2, 10)),
        ("v2", "c2", 3, 2, 2, dt.datetime(2020, 1, 2, 10, 1)),
        ("v2", "c2", 3, 2, 2, dt.datetime(2020, 1, 2, 10, 1)),
    ]
    pages = [(3, "A", "X", 1), (4, "B", "X", 2), (12, "Checkout", None, None), (13, "Confirmation", None, None)]
    ev = spark.createDataFrame(events, "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz")
    pg = spark.createDataFrame(pages, "page_id int, page_name string, product_category string, product_id int")
    funnel = {r.product: r for r in click.product_funnel(ev, pg).collect()}
    assert (funnel["A"].views, funnel["A"].carted, funnel["A"].purchases, funnel["A"].abandoned) == (1, 2, 1, 1)
    assert (funnel["B"].carted, funnel["B"].purchases) == (1, 1)
    for r in funnel.values():
        assert r.carted == r.abandoned + r.purchases


def test_ingredient_lists_count_copies_and_drop_exclusions(spark):
    items = spark.createDataFrame(
        [(1, 1, 1, [2], [1, 3], dt.datetime(2020, 1, 1)), (2, 1, 1, [1, 2, 3], None, dt.datetime(2020, 1, 1))],
        "order_id long, customer_id long, pizza_id int, exclusions array<int>, extras array<int>, order_time timestamp_ntz",
    )
    recipes = spark.createDataFrame([(1, "P", "1, 2, 3")], "pizza_id int, pizza_name string, toppings string")
    toppings = spark.createDataFrame([(1, "Basil"), (2, "Cheese"), (3, "Ánchovy")], "topping_id int, topping_name string")
    got = {r.order_id: r.ingredient_list for r in delivery.ingredient_lists(items, recipes, toppings).collect()}
    assert got == {1: "P: 2xBasil, 2xÁnchovy", 2: "P: "}


def test_closing_balance_uses_previous_active_month(spark):
    rows = [
        (1, D(2020, 1, 5), "deposit", 100),
        (1, D(2020, 3, 5), "purchase", 30),
        (1, D(2020, 3, 6), "withdrawal", 20),
        (1, D(2020, 3, 6), "withdrawal", 20),
        (1, D(2020, 3, 7), "refund", 999),
    ]
    df = spark.createDataFrame(rows, "customer_id long, txn_date date, txn_type string, txn_amount int")
    got = [(r.txn_month, r.net_deposits, r.closing_balance) for r in ledger.monthly_closing_balance(df).orderBy("txn_month").collect()]
    assert got == [(D(2020, 1, 1), 100, 100), (D(2020, 3, 1), -70, 30)]
    running = [(r.month_end, r.net_change, r.balance) for r in ledger.running_balance(df).orderBy("month_end").collect()]
    assert running == [(D(2020, 1, 31), 100, 100), (D(2020, 2, 29), 0, 100), (D(2020, 3, 31), -70, 30)]


def test_weekly_cleaning_decodes_segments(spark):
    rows = [
        ("15/6/20", "R", "Retail", "C1", "New", 10, 100),
        ("15/6/20", "R", "Retail", "null", "New", 0, 0),
        ("15/6/20", "R", "Retail", None, "New", 3, 10),
        ("8/6/20", "R", "Online", "F4", "Guest", 3, 10),
        ("8/6/20", "R", "Online", "F4", "Guest", 3, 10),
    ]
    df = spark.createDataFrame(rows, "week_date string, region string, platform string, segment string, customer_type string, transactions long, sales long")
    clean = weekly.clean_weekly_sales(df)
    got = sorted(((r.segment, r.age_band, r.demographic, r.avg_transaction) for r in clean.collect()), key=repr)
    assert got == [
        ("C1", "Young Adults", "Couples", Decimal("10.00")),
        ("F4", "Retirees", "Families", Decimal("3.33")),
        ("unknown", "unknown", "unknown", Decimal("3.33")),
        ("unknown", "unknown", "unknown", None),
    ]
    growth = weekly.period_growth(spark, clean, weeks=[1]).first()
    assert (growth.before_sales, growth.after_sales, growth.percentage_growth) == (10, 110, Decimal("1000.00"))


def test_range_join_holds_bounds_gaps_and_odd_intervals(spark):
    from bizlens.operators.joins import range_join

    # made-up campaign windows: overlapping, a gap, a midday boundary, one that ends before it starts, one without end
    iv = spark.createDataFrame(
        [
            ("a", dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 10, 12)),
            ("b", dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 20)),
            ("c", dt.datetime(2020, 2, 1), dt.datetime(2020, 2, 2)),
            ("d", dt.datetime(2020, 1, 30), dt.datetime(2020, 1, 1)),
            ("e", dt.datetime(2020, 1, 26), dt.datetime(9999, 12, 31)),
        ],
        "name string, s timestamp_ntz, e timestamp_ntz",
    )
    pts = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 10, 11)), (2, dt.datetime(2020, 1, 10, 13)), (3, dt.datetime(2020, 1, 25)), (4, None), (5, dt.datetime(2021, 1, 1))],
        "id int, t timestamp_ntz",
    )
    pairs = lambda how, p: sorted((tuple(r) for r in range_join(p, iv, "t", "s", "e", how=how).select("id", "name").collect()), key=str)
    assert pairs("inner", pts) == [(1, "a"), (1, "b"), (2, "b"), (5, "e")]
    assert pairs("left", pts) == [(1, "a"), (1, "b"), (2, "b"), (3, None), (4, None), (5, "e")]
    assert pairs("inner", pts.where("id = 4")) == []


def test_first_per_key_matches_pick_per_key(spark):
    from pyspark.sql import functions as F

    from bizlens.operators.select import first_per_key, pick_per_key

    # made-up sales with a tie on date broken by product id
    rows = [(1, D(2020, 1, 2), 7), (1, D(2020, 1, 1), 9), (1, D(2020, 1, 1), 3), (2, D(2020, 5, 5), 1)]
    df = spark.createDataFrame(rows, "c int, d date, p int")
    by_window = first_per_key(df, ["c"], [F.col("d"), F.col("p")]).select("c", "p")
    by_agg = pick_per_key(df, ["c"], [F.col("d"), F.col("p")], ["p"])
    assert sorted(tuple(r) for r in by_window.collect()) == sorted(tuple(r) for r in by_agg.collect()) == [(1, 3), (2, 1)]


def test_asof_picks_with_extreme_ids(spark):
    from bizlens.operators.joins import asof_backward, asof_forward

    members = spark.createDataFrame([(1, D(2020, 1, 10)), (2, D(2020, 1, 10))], "c long, j date")
    # made-up sales: extreme and negative product ids, ties on the date
    sales = spark.createDataFrame(
        [
            (1, D(2020, 1, 10), 9223372036854775807),
            (1, D(2020, 1, 10), -9223372036854775808),
            (1, D(2020, 1, 12), 5),
            (1, D(2020, 1, 9), 7),
            (1, D(2020, 1, 9), -2),
            (1, D(2019, 12, 1), -100),
            (2, D(2020, 1, 11), 3),
        ],
        "c long, d date, p long",
    )
    fwd = {r.c: r.p for r in asof_forward(members, sales, ["c"], "j", "d", ["p"], ["p"]).collect()}
    back = {r.c: r.p for r in asof_backward(members, sales, ["c"], "j", "d", ["p"], ["p"]).collect()}
    assert fwd == {1: -9223372036854775808, 2: 3}
    assert back == {1: -2}
