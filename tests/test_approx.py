"""Approximate percentiles stay within their stated rank error."""

from __future__ import annotations

import duckdb

from bizlens.ledger import jobs


def _rank_ok(values: list, v, p: float) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    if upto == below:
        return False
    lo, hi = below + 1, upto
    target = p * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= 0.01 * n + 1


def test_allocation_percentiles_approx_rank_error(spark, tables_dir):
    got = jobs.allocation_percentiles_approx(spark, tables_dir).collect()
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT region_id, end_date - start_date FROM '{tables_dir}/customer_nodes.parquet' "
        "WHERE end_date <> DATE '9999-12-31'"
    ).fetchall()
    by_region: dict = {}
    for region, length in rows:
        by_region.setdefault(region, []).append(length)
    assert {r.region_id for r in got} == set(by_region)
    for r in got:
        values = by_region[r.region_id]
        for col, p in (("median", 0.5), ("eightieth_percentile", 0.8), ("ninety_fifth_percentile", 0.95)):
            assert _rank_ok(values, getattr(r, col), p), (r.region_id, col)
