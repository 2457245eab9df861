"""Picking rows: first per key, top k, ties at the maximum.

Where a pick can be written as an aggregate, it is: ``min_by`` over a struct
key runs a partial aggregate on each map task, so a key holding a third of
all rows is reduced before the shuffle instead of sorting in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the ``values`` of the row that sorts first by ``order``.

    ``order`` columns sort ascending with NULL first, as struct comparison
    does; negate a column to sort it descending. The caller makes the order
    total (a unique tie-break last) so that the result is deterministic.
    """
    picked = F.min_by(
        F.struct(*[F.col(v) for v in values]), F.struct(*_cols(order))
    ).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, "_picked.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows ranked first within each key by ``order`` (``DISTINCT ON``).

    A window form for orders that mix directions; Spark cuts each partition
    to its first row early (``WindowGroupLimit``) before the full sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; each task keeps only its own top k."""
    return df.orderBy(*order).limit(k)


def top_with_ties(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their ``by`` group (all groups if empty).

    Meant for already aggregated inputs, such as counts per item.
    """
    if by:
        best = df.groupBy(*by).agg(F.max(value).alias("_best"))
        return df.join(F.broadcast(best), list(by)).filter(F.col(value) == F.col("_best")).drop("_best")
    best = df.agg(F.max(value).alias("_best"))
    return df.crossJoin(F.broadcast(best)).filter(F.col(value) == F.col("_best")).drop("_best")
