"""Read facts off a DataFrame's physical plan.

Used by tests and by anyone tuning a job: whether any Python runs inside
the plan, whether a Cartesian product appeared, which filters reached the
Parquet scan and which columns it reads.
"""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def python_nodes(df: DataFrame) -> list[str]:
    """Plan nodes that evaluate Python code (empty when the plan stays on the JVM)."""
    text = plan_text(df)
    return [n for n in PYTHON_NODES if n in text]


def has_cartesian_product(df: DataFrame) -> bool:
    return "CartesianProduct" in plan_text(df)


def scans(df: DataFrame) -> list[dict[str, str]]:
    """Per Parquet scan in the plan: its ``Location``, ``PushedFilters`` and ``ReadSchema``."""
    text = plan_text(df)
    out = []
    for block in re.split(r"\n\(\d+\) ", text):
        if not block.startswith("Scan parquet"):
            continue
        entry = {}
        for key in ("Location", "PushedFilters", "ReadSchema"):
            m = re.search(rf"^{key}: (.*)$", block, re.MULTILINE)
            if m:
                entry[key] = m.group(1)
        out.append(entry)
    return out
