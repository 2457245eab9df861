"""Every query that has expected SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, job, expected_sql

DOMAINS = ["clickstream", "delivery", "subscriptions", "ledger", "weekly", "sources"]

CASES = [(d, name, sql) for d in DOMAINS for name, sql in expected_sql(d).items()]


@pytest.mark.parametrize("domain,name,sql", CASES, ids=[f"{d}.{n}" for d, n, _ in CASES])
def test_matches_expected_sql(spark, tables_dir, domain, name, sql):
    df = job(domain, name)(spark, tables_dir)
    assert_same(df, sql, tables_dir)


@pytest.mark.parametrize("domain,name,sql", CASES, ids=[f"odd.{d}.{n}" for d, n, _ in CASES])
def test_matches_expected_sql_on_odd_rows(spark, data_root, domain, name, sql):
    odd = f"{data_root}/odd"
    df = job(domain, name)(spark, odd)
    assert_same(df, sql, odd)
