"""Percentiles of a column per group: exact interpolated, exact discrete, approximate.

The exact aggregate forms keep one counter per distinct value of the group
(partial aggregates on each map task are merged after the shuffle), so their
memory grows with the number of distinct values, not rows: fine for day
counts and other low-cardinality measures. For a high-cardinality money
column, :func:`bracketed_percentiles` is exact and puts few values in order,
and the approximate form keeps a fixed-size sketch with a stated rank error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.sources.staging import stage

# Sketch accuracy: the rank error is at most n / ACCURACY.
DEFAULT_ACCURACY = 10_000


def exact_percentiles(c: str, ps: Sequence[float]) -> Column:
    """Linear-interpolated percentiles at positions ``p * (n - 1)``, as ``array<double>``."""
    return F.percentile(F.col(c), F.array(*[F.lit(p) for p in ps]))


def discrete_percentile(c: str, p: float) -> Column:
    """The smallest value whose cumulative share of rows reaches ``p``.

    Returned as a double; cast it back to the column's type.
    """
    return F.expr(f"percentile_disc({float(p)}) WITHIN GROUP (ORDER BY `{c}`)")


def approx_percentiles(c: str, ps: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Values of the column whose rank is within ``n / accuracy`` of ``p * n``."""
    return F.percentile_approx(F.col(c), [float(p) for p in ps], accuracy)


def bracketed_percentiles(
    df: DataFrame, c: str, ps: Sequence[float], group: str | None = None, scale: int = 2, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Exact discrete percentiles of a decimal column for all groups at once, whatever the values.

    One row per group and ``p`` with the smallest value whose cumulative
    share of the group's rows reaches ``p``. Without ``group`` there is one
    row per ``p``, NULL if the table is empty; a null group is a group.

    Values are taken as whole units of ``10^-scale`` and stored once. A
    sketch finds two values for each percentile that enclose it and few
    others. Rows below are counted, and only the values between the two, about
    four in ``accuracy`` rows, are put in order. If a count shows that a
    percentile lies outside, the sketch is tried again with wider margins.
    """
    own = F.col(group) if group else F.lit(0)
    values = df.select(own.alias("_group"), (F.col(c) * F.lit(10**scale)).cast("long").alias("u")).where("u IS NOT NULL")
    values = stage(values, "values")
    margin = 2 / accuracy
    while True:
        brackets = stage(_brackets(values, ps, margin, accuracy), "brackets")
        beside = values.join(brackets, F.col("_group").eqNullSafe(F.col("_own")) & (F.col("u") <= F.col("high")))
        below = beside.groupBy("_own", "p").agg(F.count_if(F.col("u") < F.col("low")).alias("below"), F.count("*").alias("upto"))
        same = F.col("_own").eqNullSafe(F.col("_key")) & (F.col("p") == F.col("_p"))
        told = stage(brackets.join(below.withColumnsRenamed({"_own": "_key", "p": "_p"}), same).drop("_key", "_p"), "brackets")
        if margin >= 1 or told.where("rank <= below OR rank > upto").isEmpty():
            break
        margin *= 8
    inside = values.join(told, F.col("_group").eqNullSafe(F.col("_own")) & F.col("u").between(F.col("low"), F.col("high")))
    counts = inside.groupBy("_own", "p", "rank", "below", "u").agg(F.count("*").alias("n"))
    order = Window.partitionBy("_own", "p").orderBy("u").rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("upto", F.col("below") + F.sum("n").over(order)).where("upto >= rank")
    value = (F.min("u").cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(28,{scale})").alias("value")
    found = reached.groupBy("_own", "p").agg(value)
    if group:
        return found.withColumnRenamed("_own", group)
    return df.sparkSession.createDataFrame([(float(p),) for p in ps], "p double").join(found.drop("_own"), "p", "left")


def _brackets(values: DataFrame, ps: Sequence[float], margin: float, accuracy: int) -> DataFrame:
    """Per group and ``p``: the rank sought, and two values that should enclose it."""
    cuts = [min(1.0, max(0.0, p + side)) for p in ps for side in (-margin, margin)]
    sketch = values.groupBy(F.col("_group").alias("_own")).agg(
        F.percentile_approx("u", cuts, accuracy).alias("_at"), F.min("u").alias("_least"), F.max("u").alias("_most"), F.count("*").alias("_n")
    )
    edge = lambda k: F.col("_least") if cuts[k] == 0 else F.col("_most") if cuts[k] == 1 else F.col("_at")[k]
    rank = lambda p: F.greatest(F.lit(1).cast("long"), F.ceil(F.lit(float(p)).cast("decimal(20,18)") * F.col("_n")).cast("long"))
    rows = [F.struct(F.lit(float(p)).alias("p"), rank(p).alias("rank"), edge(2 * k).alias("low"), edge(2 * k + 1).alias("high")) for k, p in enumerate(ps)]
    return sketch.select("_own", F.inline(F.array(*rows)))
