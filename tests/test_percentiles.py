"""Exact discrete percentiles by brackets agree with a brute-force definition."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest

from bizlens.operators.percentiles import bracketed_percentiles


def brute(values, p):
    ordered = sorted(values)
    k = max(1, math.ceil(p * len(ordered)))
    return ordered[k - 1]


@pytest.mark.parametrize("accuracy", [2, 20, 10_000])
def test_matches_brute_force(spark, accuracy):
    rng = random.Random(7)
    # made-up amounts: repeats, negatives, one value holding a third of the rows
    values = [Decimal(rng.randint(-5000, 90000)) / 100 for _ in range(600)] + [Decimal("12.34")] * 300
    df = spark.createDataFrame([(v,) for v in values], "v decimal(28,2)")
    ps = [0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {r.p: r.value for r in bracketed_percentiles(df, "v", ps, accuracy=accuracy).collect()}
    assert got == {p: brute(values, p) for p in ps}


def test_groups_of_any_size_and_a_huge_value(spark):
    # made-up amounts: one group holds nearly all rows and one value a million times larger than the rest
    groups = {"a": [Decimal(k % 997) / 100 for k in range(5000)] + [Decimal(10**12)], None: [Decimal("1.10"), Decimal("2.20")], "b": [Decimal("-5.00")]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [("c", None)], "g string, v decimal(28,2)")
    ps = [0.25, 0.5, 0.75]
    got = {(r.g, r.p): r.value for r in bracketed_percentiles(df, "v", ps, group="g", accuracy=100).collect()}
    assert got == {(g, p): brute(values, p) for g, values in groups.items() for p in ps}


def test_empty_input_gives_nulls(spark):
    df = spark.createDataFrame([], "v decimal(28,2)")
    got = {r.p: r.value for r in bracketed_percentiles(df, "v", [0.5]).collect()}
    assert got == {0.5: None}


def test_aggregate_form_agrees_on_small_groups(spark):
    from bizlens.operators.percentiles import discrete_percentile

    # made-up basket values in two groups, with ties
    rows = [("a", Decimal(v)) for v in ("1.10", "2.20", "2.20", "9.99")] + [("b", Decimal("5.00"))]
    df = spark.createDataFrame(rows, "g string, v decimal(28,2)")
    got = {r.g: r.p for r in df.groupBy("g").agg(discrete_percentile("v", 0.5).cast("decimal(28,2)").alias("p")).collect()}
    assert got == {"a": Decimal("2.20"), "b": Decimal("5.00")}
