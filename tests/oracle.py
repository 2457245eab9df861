"""Compare a Spark result with expected SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import importlib
import os

import duckdb

import bizlens

PACKAGE_DIR = os.path.dirname(bizlens.__file__)


def expected_sql(domain: str) -> dict[str, str]:
    """``{query name: SQL}`` of the ``.sql`` files beside a domain's jobs."""
    out = {}
    for path in sorted(glob.glob(os.path.join(PACKAGE_DIR, domain, "sql", "*.sql"))):
        with open(path) as fh:
            out[os.path.splitext(os.path.basename(path))[0]] = fh.read()
    return out


def job(domain: str, name: str):
    return getattr(importlib.import_module(f"bizlens.{domain}.jobs"), name)


def run_duckdb(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(df, sql: str, tables_dir: str, ordered: bool = False):
    """Equal column names and equal rows (as multisets unless ``ordered``)."""
    cols, expected = run_duckdb(sql, tables_dir)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [
            tuple(_norm(x) for x in r) for r in expected
        ]
    else:
        g, e = normalise(got), normalise(expected)
        diff = [(a, b) for a, b in zip(g, e) if a != b][:5]
        assert g == e, diff
