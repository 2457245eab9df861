"""Loyalty and retail analyses on made-up sales with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bizlens.loyalty import analyses as loyalty
from bizlens.retail import analyses as retail

JOINED = dt.date(1999, 5, 10)


def day(n: int) -> dt.date:
    return JOINED + dt.timedelta(days=n)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def shop(spark):
    menu = spark.createDataFrame(
        [(1, "tea", Decimal("2.00")), (2, "cake", Decimal("5.00")), (3, "small ring", Decimal("10.00")), (4, "tea", None)],
        "product_id long, product_name string, price decimal(18,2)",
    )
    sales = spark.createDataFrame(
        [
            (1, day(-1), 2), (1, day(-1), 1),  # two items on the first day
            (1, day(0), 3), (1, day(0), 2),  # the joining day itself: the smaller product id goes first
            (1, day(6), 1), (1, day(7), 1),  # the last day of the promotion and the day after
            (2, day(3), 1), (2, day(4), 2), (2, None, 2), (2, day(5), 1),  # a tie of two names; tea came first
            (3, day(1), 4),  # price unknown
            (1, day(2), 99),  # not on the menu
        ],
        "customer_id long, order_date date, product_id long",
    )
    members = spark.createDataFrame([(1, JOINED), (3, JOINED)], "customer_id long, join_date date")
    return sales, menu, members


def test_loyalty_answers(shop):
    sales, menu, members = shop
    assert rows(loyalty.customer_spend(sales, menu)) == [(1, Decimal("26.00")), (2, Decimal("14.00")), (3, None)]
    assert rows(loyalty.visit_days(sales, menu)) == [(1, 4), (2, 3), (3, 1)]
    assert rows(loyalty.first_item(sales, menu)) == [(1, "cake"), (2, "tea"), (3, "tea")]
    assert rows(loyalty.best_seller(sales, menu)) == [("tea", 6)]
    assert rows(loyalty.favourite_item(sales, menu)) == [(1, "tea", 3), (2, "tea", 2), (3, "tea", 1)]
    assert rows(loyalty.first_after_joining(sales, menu, members)) == [(1, "cake"), (3, "tea")]
    assert rows(loyalty.last_before_joining(sales, menu, members)) == [(1, "tea")]
    assert rows(loyalty.spend_before_joining(sales, menu, members)) == [(1, Decimal("7.00"), 2)]
    assert rows(loyalty.points(sales, menu)) == [(1, Decimal("360.00")), (2, Decimal("140.00")), (3, None)]
    # 7 * 10 before joining, (10 + 5 + 2) * 20 in the first seven days, 2 * 10 after
    assert rows(loyalty.promo_points(sales, menu, members)) == [(1, Decimal("430.00")), (3, None)]


@pytest.fixture(scope="module")
def baskets(spark):
    price = Decimal("10.00")
    lines = [
        ("a", 1, 2, price, 10, True), ("a", 2, 1, price, 10, True), ("a", 2, 1, price, 0, True),
        ("b", 1, 1, price, 50, False),
        ("c", 1, 1, price, None, True),  # its discount, and so its totals, are unknown
        ("d", 2, 4, price, 25, None),
    ]
    sales = spark.createDataFrame(lines, "txn_id string, prod_id long, qty int, price decimal(18,2), discount int, member boolean")
    return sales, spark.createDataFrame([(1, "jacket"), (2, "socks")], "product_id long, product_name string")


def test_retail_answers(baskets):
    sales, products = baskets
    assert rows(retail.quantity_sold(sales, products)) == [(1, "jacket", 4), (2, "socks", 6)]
    assert rows(retail.gross_revenue(sales, products)) == [(1, "jacket", Decimal("40.00")), (2, "socks", Decimal("60.00"))]
    assert rows(retail.discount_total(sales, products)) == [(1, "jacket", Decimal("7.00")), (2, "socks", Decimal("11.00"))]
    assert rows(retail.basket_breadth(sales)) == [(4, Decimal("1.25"))]
    assert rows(retail.mean_discount(sales)) == [(Decimal("6.00"),)]  # (3 + 5 + 10) / 3
    assert rows(retail.mean_discount_rate(sales)) == [(Decimal("21.25"),)]  # (10 + 0 + 50 + 25) / 4
    assert rows(retail.member_split(sales)) == [(False, 1, Decimal("25.00")), (None, 1, Decimal("25.00")), (True, 2, Decimal("50.00"))]
    assert rows(retail.member_revenue(sales)) == [(False, Decimal("5.00")), (None, Decimal("30.00")), (True, Decimal("37.00"))]
    assert rows(retail.basket_revenue_quartiles(sales)) == [(Decimal("5.00"), Decimal("30.00"), Decimal("37.00"))]
    alone = lambda member, value: (member, *[Decimal(value)] * 3)
    assert rows(retail.basket_revenue_quartiles_by_member(sales)) == [alone(False, "5.00"), alone(None, "30.00"), alone(True, "37.00")]
