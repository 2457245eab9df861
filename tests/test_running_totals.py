"""Reports that carry totals over time, on small made-up rows worked out by hand or checked by their laws."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

from bizlens.delivery.peaks import peak_deliveries
from bizlens.ledger.storage import storage_demand
from bizlens.retail.analyses import product_report
from bizlens.sources.tables import read_table
from bizlens.subscriptions.churn import subscriber_churn_risk
from bizlens.subscriptions.revenue import recurring_revenue_bridge


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_storage_with_idle_months_and_negative_balances(spark):
    day = dt.date
    txns = [
        (1, day(2020, 1, 31), "deposit", 300), (1, day(2020, 4, 1), "withdrawal", 100),
        (2, day(2020, 1, 10), "withdrawal", 50), (2, day(2020, 4, 20), "deposit", 70), (2, day(2020, 4, 21), "purchase", 10),
        (3, day(2020, 1, 1), "fee", 999),
    ]
    df = spark.createDataFrame(txns, "customer_id long, txn_date date, txn_type string, txn_amount int")
    d = Decimal
    assert rows(storage_demand(df)) == [
        (day(2020, 1, 1), 0, d("0.00"), 300),
        (day(2020, 2, 1), 300, d("10.00"), 300),  # the deposit held on one of the thirty days before
        (day(2020, 3, 1), 300, d("300.00"), 300),  # 31 January lies within those of March, too
        (day(2020, 4, 1), 300, d("300.00"), 220),  # 200 after the first day's withdrawal, and 20 of the other customer
    ]
    assert rows(storage_demand(df.limit(0))) == []


def test_peaks_at_touching_ends_and_midnight(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2020-05-{text}")
    orders = [
        (1, at("01 10:00"), 30, None), (2, at("01 10:30"), 10, None), (3, at("01 11:00"), 0, None),
        (4, at("01 12:00"), 99, "closed"), (5, None, 10, None), (6, at("01 13:00"), None, None),
        (7, at("02 23:50"), 20, None), (8, at("02 23:55"), 5, None), (9, at("03 00:05"), 3, None),
        (10, at("05 23:00"), 3 * 1440, None),
    ]
    df = spark.createDataFrame(orders, "order_id long, pickup_time timestamp_ntz, duration int, cancellation string")
    day = lambda k: dt.date(2020, 5, k)
    assert rows(peak_deliveries(df)) == [
        (day(1), 1, at("01 10:00")), (day(2), 2, at("02 23:55")), (day(3), 2, at("03 00:05")),
        (day(5), 1, at("05 23:00")), (day(6), 1, at("06 00:00")), (day(7), 1, at("07 00:00")), (day(8), 1, at("08 00:00")),
    ]
    assert rows(peak_deliveries(df.limit(0))) == []


def test_revenue_bridge_by_hand_and_by_its_laws(spark, data_root):
    day = dt.date
    subs = [
        (1, 0, day(2020, 1, 1)), (1, 1, day(2020, 1, 8)), (1, 1, day(2020, 1, 8)), (1, 2, day(2020, 3, 5)), (1, 4, day(2020, 4, 1)),
        (2, 3, day(2020, 1, 9)), (2, 1, day(2020, 4, 2)),
    ]
    df = spark.createDataFrame(subs, "customer_id long, plan_id int, start_date date")
    money = lambda *x: tuple(map(Decimal, x))
    assert rows(recurring_revenue_bridge(df)) == [
        (day(2020, 1, 1), *money("0.00", "317.80", "0.00", "0.00", "0.00", "317.80")),
        (day(2020, 2, 1), *money("317.80", "0.00", "0.00", "0.00", "0.00", "317.80")),
        (day(2020, 3, 1), *money("317.80", "0.00", "120.00", "0.00", "0.00", "437.80")),
        (day(2020, 4, 1), *money("437.80", "0.00", "0.00", "80.20", "238.80", "118.80")),
    ]
    closing = 0
    for r in sorted(recurring_revenue_bridge(read_table(spark, f"{data_root}/sf0.01", "subscriptions")).collect()):
        assert r.opening == closing and r.closing == r.opening + r.gained + r.expansion - r.contraction - r.lost
        closing = r.closing


def test_churn_risk_ranks_and_is_learned_from_the_past_only(spark, data_root):
    subs = read_table(spark, os.path.join(data_root, "sf0.1"), "subscriptions")
    as_of = dt.date(2020, 12, 31)
    chances = {r.customer_id: r.churn_probability for r in subscriber_churn_risk(subs).collect()}
    assert {r.customer_id: r.churn_probability for r in subscriber_churn_risk(subs.where("start_date <= '2020-12-31'")).collect()} == chances
    late = subs.where("plan_id = 4").where(f"start_date > '{as_of}' AND start_date <= '{as_of + dt.timedelta(days=90)}'")
    left = {r.customer_id for r in late.select("customer_id").distinct().collect()}
    gone, here = ([p for c, p in chances.items() if (c in left) == side] for side in (True, False))
    # of equal chances the one of the customer who left comes first, which counts against the estimate
    below, won = 0, 0
    for _, stayed in sorted([(p, 1) for p in here] + [(p, 0) for p in gone]):
        below += stayed
        won += 0 if stayed else below
    assert won / (len(gone) * len(here)) >= 0.6
    share = len(gone) / len(chances)
    loss = -sum(map(math.log, gone)) - sum(math.log(1 - p) for p in here)
    assert loss < -len(gone) * math.log(share) - len(here) * math.log(1 - share)


def test_product_report_ranks_within_categories(spark):
    price = Decimal("10.00")
    lines = [("a", 1, 2, price, 10), ("a", 1, 1, price, 10), ("a", 2, 1, price, 0), ("b", 3, 1, price, 0), ("b", 4, None, price, 0), ("c", 5, 1, price, 100)]
    sales = spark.createDataFrame(lines, "txn_id string, prod_id long, qty int, price decimal(18,2), discount int")
    kinds = spark.createDataFrame([(1, "x"), (2, "x"), (3, "x"), (4, "x"), (5, None), (6, "x")], "product_id long, category string")
    d, third = Decimal, 100 / 3
    got = {r[0]: r[1:] for r in rows(product_report(sales, kinds))}
    share = lambda net: 100 * net / 47
    assert got == {
        1: ("x", 3, d("27.00"), share(27.0), 1, third), 2: ("x", 1, d("10.00"), share(10.0), 2, third), 3: ("x", 1, d("10.00"), share(10.0), 2, third),
        4: ("x", 0, d("0.00"), 0.0, 4, third), 5: (None, 1, d("0.00"), None, 1, third),
    }
