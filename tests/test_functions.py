"""Column helpers on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bizlens.functions.dates import monthly_dates, weekday_name, weekday_number
from bizlens.functions.numeric import percent, round_mean, round_ratio
from bizlens.functions.text import id_list, null_tokens, number_with_unit


def test_round_ratio_rounds_halves_away_from_zero(spark):
    rows = [(1, 200), (-1, 200), (2, 3), (-2, 3), (5, 0), (None, 4), (123456789012345678, 7), (1, 8)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2, precision=38)).collect()]
    assert got == [
        Decimal("0.01"),
        Decimal("-0.01"),
        Decimal("0.67"),
        Decimal("-0.67"),
        None,
        None,
        Decimal("17636684144620811.14"),
        Decimal("0.13"),
    ]


def test_percent_and_mean(spark):
    df = spark.createDataFrame([(1, 3, "10.05", 2)], "n long, d long, total string, c long")
    r = df.select(
        percent(F.col("n"), F.col("d")).alias("p"),
        round_mean(F.col("total").cast("decimal(10,2)"), F.col("c"), total_scale=2).alias("m"),
    ).first()
    assert r.p == Decimal("33.33")
    assert r.m == Decimal("5.03")


def test_null_tokens_and_id_lists(spark):
    # made-up topping lists covering every way a missing value is written
    rows = [(None,), ("",), ("null",), ("NULL",), ("4",), ("4, 1",), (" 6 ,11, 2",), ("3, 3",)]
    df = spark.createDataFrame(rows, "x string")
    cleaned = df.select(null_tokens("x").alias("t"))
    assert [r.t for r in cleaned.collect()][:4] == [None, None, None, "NULL"]
    lists = df.filter(F.col("x") != "NULL").select(id_list(null_tokens("x")).alias("ids"))
    assert [r.ids for r in lists.collect()] == [None, None, [4], [4, 1], [6, 11, 2], [3, 3]]


def test_number_with_unit(spark):
    rows = [("12.4km",), ("12.4 km",), ("12.4",), ("20 minutes",), ("20mins",), ("0",), (None,), ("km",)]
    df = spark.createDataFrame(rows, "x string")
    got = [r[0] for r in df.select(number_with_unit("x", "decimal(10,2)")).collect()]
    assert got == [Decimal("12.40")] * 3 + [Decimal("20.00"), Decimal("20.00"), Decimal("0.00"), None, None]


def test_monthly_dates_are_anchored_and_guarded(spark):
    rows = [
        (dt.date(2020, 1, 31), dt.date(2020, 4, 30)),
        (dt.date(2020, 3, 5), dt.date(2020, 3, 4)),
        (dt.date(2020, 3, 5), dt.date(2020, 3, 5)),
    ]
    df = spark.createDataFrame(rows, "s date, e date")
    got = [r[0] for r in df.select(monthly_dates("s", "e")).collect()]
    assert got[0] == [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31), dt.date(2020, 4, 30)]
    assert got[1] == []
    assert got[2] == [dt.date(2020, 3, 5)]


def test_weekdays_start_on_sunday(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2021, 1, 9),)], "d date")
    got = df.select(weekday_number("d"), weekday_name("d")).collect()
    assert [tuple(r) for r in got] == [(0, "sunday"), (6, "saturday")]


def test_date_int_key_orders_like_the_pair(spark):
    from bizlens.functions.dates import date_int_key, int_of_key

    rows = [(dt.date(1969, 12, 31), 5), (dt.date(1970, 1, 1), -3), (dt.date(2020, 2, 29), 0), (dt.date(2020, 2, 29), 4)]
    df = spark.createDataFrame(rows, "d date, i int").withColumn("k", date_int_key("d", "i"))
    got = [(r.d, r.i, r.back) for r in df.withColumn("back", int_of_key("k")).orderBy("k").collect()]
    assert [(d, i) for d, i, _ in got] == sorted(rows)
    assert all(i == back for _, i, back in got)


def test_malformed_text_gives_null_not_a_failure(spark):
    # made-up damaged values as they might arrive from a careless export
    df = spark.createDataFrame([("4, x",), ("km",), ("2020-13-45 10:00:00",)], "t string")
    got = df.select(
        id_list("t").alias("ids"),
        number_with_unit("t", "int").alias("n"),
        F.col("t").try_cast("timestamp_ntz").alias("ts"),
    ).collect()
    assert got[0].ids == [4, None]
    assert got[1].n is None
    assert got[2].ts is None


def _half_away(n: int, d: int, scale: int) -> Decimal:
    from fractions import Fraction

    q = Fraction(n, d) * 10**scale
    whole = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
    return Decimal(whole if q >= 0 else -whole).scaleb(-scale)


def test_round_ratio_matches_exact_fractions(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**9)), min_size=1, max_size=200
    )

    @settings(max_examples=5, deadline=None)
    @given(pairs, st.integers(0, 4))
    def check(rows, scale):
        df = spark.createDataFrame(rows, "n long, d long")
        got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), scale, precision=38)).collect()]
        assert got == [_half_away(n, d, scale) for n, d in rows]

    check()
