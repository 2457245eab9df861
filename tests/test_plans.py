"""Every job plans to JVM operators only, without Cartesian products, pruned and filtered at the scan."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

from bizlens.plans.inspect import has_cartesian_product, plan_text, python_nodes, scans

DOMAINS = ["clickstream", "delivery", "subscriptions", "ledger", "weekly", "sources"]
HELPERS = {"items", "orders", "clean", "load_ratings"}


def _jobs():
    out = []
    for d in DOMAINS:
        mod = importlib.import_module(f"bizlens.{d}.jobs")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in HELPERS:
                out.append((d, name, fn))
    return out


JOBS = _jobs()


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


# Picks over a handful of product rows ordered by a text column; everything
# else aggregates by hashing.
SORT_AGGREGATE_ALLOWED = {"funnel_leaders", "best_view_to_purchase", "abandonment_leader"}


@pytest.mark.parametrize("domain,name,fn", JOBS, ids=[f"{d}.{n}" for d, n, _ in JOBS])
def test_plan_stays_on_the_jvm(spark, small_dir, domain, name, fn):
    df = fn(spark, small_dir)
    assert python_nodes(df) == []
    assert not has_cartesian_product(df)
    if name not in SORT_AGGREGATE_ALLOWED:
        assert "SortAggregate" not in plan_text(df)


def test_funnel_scan_reads_only_needed_columns(spark, small_dir):
    from bizlens.clickstream import analyses as A
    from bizlens.sources.tables import read_table

    df = A.product_funnel(read_table(spark, small_dir, "web_events"), read_table(spark, small_dir, "page_hierarchy"))
    schemas = [s["ReadSchema"] for s in scans(df) if "web_events" in s.get("Location", "")]
    assert schemas
    for schema in schemas:
        assert "cookie_id" not in schema and "event_time" not in schema


def test_date_filter_reaches_the_scan(spark, small_dir):
    from bizlens.subscriptions import jobs

    df = jobs.plan_starts_since(spark, small_dir)
    pushed = [s.get("PushedFilters", "") for s in scans(df)]
    assert any("GreaterThanOrEqual(start_date" in p for p in pushed), pushed


def test_year_filter_is_a_range_on_the_column(spark, small_dir):
    from bizlens.subscriptions import jobs

    df = jobs.annual_upgrades(spark, small_dir)
    pushed = " ".join(s.get("PushedFilters", "") for s in scans(df))
    assert "GreaterThanOrEqual(start_date" in pushed and "LessThanOrEqual(start_date" in pushed
