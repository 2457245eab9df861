"""Dealing a large table to tasks in shares of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that a task gets on average, so that what it keeps in memory stays the same for larger tables.
ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks ``rows`` need. The rows are counted, which reads few columns or none."""
    return max(1, -(-rows.count() // ROWS_PER_TASK))


def deal(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """``rows`` partitioned by ``keys`` over as many tasks as they need, or over ``tasks``.

    The number is fixed: without one, small shuffled files would be put
    together into few partitions, whose rows take many times that size in memory.
    """
    return rows.repartition(tasks or tasks_for(rows), *keys)
