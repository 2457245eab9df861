"""Join shapes that Spark has no single operator for.

* as-of joins: earliest right row at or after, or latest strictly before, a
  left row's anchor, per key;
* range joins of points into closed intervals without an equality key;
* zero-filling a spine of keys from sparse counts;
* attaching a one-row total to every row.

Only one-row tables are broadcast by name. All other joins have an equality
key, so the planner can broadcast a side that it measures as small and
shuffles both sides otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.operators.select import pick_per_key

def range_join(
    points: DataFrame, intervals: DataFrame, point: str, lo: str, hi: str, how: str = "inner", span: DataFrame | None = None
) -> DataFrame:
    """Pair each point in time with every interval whose closed range ``[lo, hi]`` holds it.

    Each interval becomes one row per day that it shares with the points, and
    rows meet on the day with the exact bounds as a further condition.
    Intervals that end before they start hold nothing; an open end costs no
    more than the points' own days. ``span`` is one row with the first and
    last point, for when it can be had more cheaply than from ``points``.
    ``how`` is ``inner`` or ``left`` (points matching nothing kept once, with
    NULL interval columns).
    """
    ends = (points.agg(F.min(point), F.max(point)) if span is None else span).toDF("_from", "_to")
    first = F.greatest(F.to_date(lo), F.to_date("_from"))
    last = F.least(F.to_date(hi), F.to_date("_to"))
    held = intervals.where((F.col(lo) <= F.col(hi))).crossJoin(F.broadcast(ends)).where(F.col("_from").isNotNull() & (first <= last))
    days = held.withColumn("_day", F.explode(F.sequence(first, last))).drop("_from", "_to")
    holds = (F.to_date(F.col(point)) == F.col("_day")) & (F.col(point) >= F.col(lo)) & (F.col(point) <= F.col(hi))
    return points.join(days, holds, how).drop("_day")


def _big(n: int):
    return F.lit(str(n)).cast("decimal(38,0)")


def _date_id_key(at: str, tie: str, latest: bool):
    """DECIMAL(38,0) key ordering like (date, id) ascending, or (date desc, id asc).

    A fixed-width key lets the pick run as a hash aggregate (``min``) rather
    than a sort aggregate over a struct. Ids of any 64-bit value fit.
    """
    day = F.unix_date(F.col(at)).cast("decimal(38,0)")
    if latest:
        day = -day
    offset = F.col(tie).cast("decimal(38,0)") + _big(2**63)
    return day * _big(10**20) + offset


def _id_of_key(key):
    rest = F.pmod(key, _big(10**20))
    return (rest - _big(2**63)).cast("bigint")


def _asof_pick(joined, keys, at, tie, values, latest):
    if len(tie) == 1 and isinstance(tie[0], str) and list(values) == [tie[0]]:
        picked = joined.groupBy(*keys).agg(F.min(_date_id_key(at, tie[0], latest)).alias("_k"))
        return picked.select(*keys, _id_of_key(F.col("_k")).alias(tie[0]))
    first = -F.unix_date(F.col(at)) if latest else F.col(at)
    return pick_per_key(joined, keys, [first, *tie], values)


def asof_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    anchor: str,
    at: str,
    tie: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """Per key, the right row with the earliest ``at >= anchor``; ties by ``tie``.

    Keys without such a row are absent. The pick is an aggregate (partial
    aggregation per task), so a key with very many rows is not sorted in one
    task; picking just an id column by date runs as a hash aggregate.
    """
    joined = left.select(*keys, anchor).join(right, list(keys)).filter(F.col(at) >= F.col(anchor))
    return _asof_pick(joined, keys, at, tie, values, latest=False)


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    anchor: str,
    at: str,
    tie: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """Per key, the right row with the latest ``at < anchor``; ties by ``tie``.

    ``at`` must be a date: it is ordered descending through its day number.
    """
    joined = left.select(*keys, anchor).join(right, list(keys)).filter(F.col(at) < F.col(anchor))
    return _asof_pick(joined, keys, at, tie, values, latest=True)


def zero_fill(spine: DataFrame, counts: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Every row of ``spine`` with its ``measures`` from ``counts``, 0 where absent."""
    joined = spine.join(counts, list(keys), "left")
    return joined.select(
        *[F.col(k) for k in keys],
        *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in measures],
    )


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``."""
    return df.crossJoin(F.broadcast(total))
