"""Shares of a total, previous values and running sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import percent


def share_of_total(
    df: DataFrame,
    value: str,
    parents: Sequence[str],
    total_name: str,
    share_name: str,
    scale: int = 2,
    precision: int = 5,
) -> DataFrame:
    """Add the parent total of ``value`` and ``100 * value / total``.

    ``df`` is already aggregated (one row per child). With parent keys the
    total is a window sum partitioned by them; without, it is a one-row
    aggregate attached by a broadcast join, never an unpartitioned window.
    """
    if parents:
        total = F.sum(value).over(Window.partitionBy(*parents))
        out = df.withColumn(total_name, total)
    else:
        grand = df.agg(F.sum(value).alias(total_name))
        out = df.crossJoin(F.broadcast(grand))
    return out.withColumn(share_name, percent(F.col(value), F.col(total_name), scale, precision))


def previous_value(c: Column | str, keys: Sequence[str], order: Sequence[Column]) -> Column:
    """The value of ``c`` on the previous row of the same key, NULL on the first."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lag(c).over(Window.partitionBy(*keys).orderBy(*order))


def running_sum(c: Column | str, keys: Sequence[str], order: Sequence[Column]) -> Column:
    """Sum of ``c`` over the key's rows up to and including the current one."""
    c = F.col(c) if isinstance(c, str) else c
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(c).over(w)
