"""Weekly sales analyses: calendar parts, shares of totals and before/after periods.

Input ``weekly_sales`` holds pre-aggregated sales per week and slice
(``week_date`` as ``d/M/yy`` text, ``region``, ``platform``, ``segment``,
``customer_type``, ``transactions``, ``sales``). Exactly repeated rows are
kept once. Every analysis reads the cleaned table of
:func:`clean_weekly_sales`.

Periods around a pivot date are tagged inside each row: the row's week date
is tested against a short literal list of periods, and the matching periods
are generated next to it. That needs no join and no shuffle before the
final, partially aggregated ``groupBy``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import parse_short_date, weekday_number
from bizlens.functions.numeric import percent, round_ratio
from bizlens.operators.windows import share_of_total

# Age band by the last character of the segment code.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
# Demographic by the first character of the segment code.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "unknown"

PIVOT = dt.date(2020, 6, 15)
DIMENSIONS = ("region", "platform", "age_band", "demographic", "customer_type")


def _decode(c, table: dict[str, str]):
    expr = F.lit(UNKNOWN)
    for k, v in table.items():
        expr = F.when(c == k, F.lit(v)).otherwise(expr)
    return F.when(c.isNull(), F.lit(UNKNOWN)).otherwise(expr)


def clean_weekly_sales(raw: DataFrame, date_format: str = "d/M/yy") -> DataFrame:
    """Distinct rows with a real date, ISO week, month, year, decoded segment and mean sale."""
    seg = F.col("segment")
    week_date = parse_short_date(F.col("week_date"), date_format)
    return raw.distinct().select(
        week_date.alias("week_date"),
        F.weekofyear(week_date).alias("week_number"),
        F.month(week_date).alias("month_number"),
        F.year(week_date).alias("calendar_year"),
        "region",
        "platform",
        F.when(F.length(seg) == 2, seg).otherwise(F.lit(UNKNOWN)).alias("segment"),
        _decode(F.substring(seg, -1, 1), AGE_BANDS).alias("age_band"),
        _decode(F.substring(seg, 1, 1), DEMOGRAPHICS).alias("demographic"),
        "customer_type",
        "transactions",
        "sales",
        round_ratio(F.col("sales"), F.col("transactions"), scale=2, precision=18).alias("avg_transaction"),
    )


def weekday_profile(clean: DataFrame) -> DataFrame:
    """Rows per weekday of the week date, Sunday 0: ``week_day``, ``count``."""
    return clean.groupBy(weekday_number("week_date").alias("week_day")).agg(F.count("*").alias("count"))


def missing_week_numbers(spark: SparkSession, clean: DataFrame, weeks: int = 52) -> DataFrame:
    """Week numbers 1 to ``weeks`` without any row."""
    spine = spark.range(1, weeks + 1).select(F.col("id").cast("int").alias("week_number"))
    present = clean.select("week_number").distinct()
    return spine.join(present, "week_number", "left_anti")


def yearly_transactions(clean: DataFrame) -> DataFrame:
    """Transactions per calendar year."""
    return clean.groupBy("calendar_year").agg(F.sum("transactions").alias("total_transactions"))


def region_month_sales(clean: DataFrame) -> DataFrame:
    """Sales per region and month number, years pooled."""
    return clean.groupBy("region", "month_number").agg(F.sum("sales").alias("total_sales"))


def platform_transactions(clean: DataFrame) -> DataFrame:
    """Transactions per platform."""
    return clean.groupBy("platform").agg(F.sum("transactions").alias("total_transactions"))


def platform_monthly_share(clean: DataFrame) -> DataFrame:
    """Each platform's share of sales per month number, years pooled."""
    totals = clean.groupBy("platform", "month_number").agg(F.sum("sales").alias("total_sales"))
    return share_of_total(totals, "total_sales", ["month_number"], "monthly_sales", "percentage_sales")


def demographic_yearly_share(clean: DataFrame) -> DataFrame:
    """Each demographic's share of sales per calendar year."""
    totals = clean.groupBy("demographic", "calendar_year").agg(F.sum("sales").alias("total_sales"))
    return share_of_total(totals, "total_sales", ["calendar_year"], "annual_sales", "percentage_sales")


def platform_share_by(clean: DataFrame, column: str, platform: str = "Retail") -> DataFrame:
    """Share of one platform's sales by ``column`` (age band, demographic, ...)."""
    totals = (
        clean.filter(F.col("platform") == platform)
        .groupBy(column)
        .agg(F.sum("sales").alias("total_sales"))
    )
    return share_of_total(totals, "total_sales", [], "platform_sales", "percentage_sales")


# ---------------------------------------------------------------- before / after


def periods_around(pivot: dt.date, weeks: int) -> list[tuple[str, dt.date, dt.date]]:
    """``[('before', P - 7n, P - 1), ('after', P, P + 7n - 1)]`` for ``n`` weeks."""
    days = 7 * weeks
    return [
        ("before", pivot - dt.timedelta(days=days), pivot - dt.timedelta(days=1)),
        ("after", pivot, pivot + dt.timedelta(days=days - 1)),
    ]


def tag_periods(clean: DataFrame, periods: Sequence[tuple], key_names: Sequence[str]) -> DataFrame:
    """One row per input row and matching period.

    ``periods`` are tuples ``(*keys, lo, hi)`` with inclusive date bounds;
    the key values become columns named ``key_names``.
    """
    structs = F.array(
        *[
            F.struct(
                *[F.lit(k).alias(n) for k, n in zip(p[:-2], key_names)],
                F.lit(p[-2]).alias("_lo"),
                F.lit(p[-1]).alias("_hi"),
            )
            for p in periods
        ]
    )
    hits = F.filter(structs, lambda s: F.col("week_date").between(s["_lo"], s["_hi"]))
    # a plain range on the date is applied before the rows are deduplicated
    near = clean.where(F.col("week_date").between(min(p[-2] for p in periods), max(p[-1] for p in periods)))
    return near.withColumn("_p", F.explode(hits)).select(
        "*", *[F.col("_p")[n].alias(n) for n in key_names]
    ).drop("_p")


def _growth_pct(before, after):
    return round_ratio(after - before, before, scale=2, factor=100, precision=7)


def period_totals(clean: DataFrame, pivot: dt.date = PIVOT, weeks: Sequence[int] = (4, 12)) -> DataFrame:
    """Sales and first/last week of the n weeks before and from the pivot, per n."""
    periods = [(n, name, lo, hi) for n in weeks for name, lo, hi in periods_around(pivot, n)]
    tagged = tag_periods(clean, periods, ["weeks", "period"])
    return tagged.groupBy("weeks", "period").agg(
        F.min("week_date").alias("first_week"),
        F.max("week_date").alias("last_week"),
        F.sum("sales").alias("total_sales"),
    )


def _before_after(tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    return tagged.groupBy(*keys).agg(
        F.sum(F.when(F.col("period") == "before", F.col("sales")).otherwise(0)).cast("bigint").alias("before_sales"),
        F.sum(F.when(F.col("period") == "after", F.col("sales")).otherwise(0)).cast("bigint").alias("after_sales"),
    )


def period_growth(
    spark: SparkSession, clean: DataFrame, pivot: dt.date = PIVOT, weeks: Sequence[int] = (4, 12)
) -> DataFrame:
    """Before and after sales, their change and percentage change, one row per n."""
    periods = [(n, name, lo, hi) for n in weeks for name, lo, hi in periods_around(pivot, n)]
    sums = _before_after(tag_periods(clean, periods, ["weeks", "period"]), ["weeks"])
    spine = spark.createDataFrame([(n,) for n in weeks], "weeks int")
    out = spine.join(sums, "weeks", "left")
    before = F.coalesce(F.col("before_sales"), F.lit(0).cast("bigint"))
    after = F.coalesce(F.col("after_sales"), F.lit(0).cast("bigint"))
    return out.select(
        "weeks",
        before.alias("before_sales"),
        after.alias("after_sales"),
        (after - before).alias("growth"),
        _growth_pct(before, after).alias("percentage_growth"),
    )


def _yearly_periods(years: Sequence[int], month: int, day: int, weeks: int):
    return [
        (y, name, lo, hi)
        for y in years
        for name, lo, hi in periods_around(dt.date(y, month, day), weeks)
    ]


def yearly_period_totals(
    clean: DataFrame, years: Sequence[int] = (2018, 2019, 2020), month: int = 6, day: int = 15, weeks: int = 12
) -> DataFrame:
    """Sales before and from the same day in each year: first/last week and total."""
    tagged = tag_periods(clean, _yearly_periods(years, month, day, weeks), ["year", "period"])
    return tagged.groupBy("year", "period").agg(
        F.min("week_date").alias("first_week"),
        F.max("week_date").alias("last_week"),
        F.sum("sales").alias("total_sales"),
    )


def yearly_period_growth(
    spark: SparkSession,
    clean: DataFrame,
    years: Sequence[int] = (2018, 2019, 2020),
    month: int = 6,
    day: int = 15,
    weeks: int = 12,
) -> DataFrame:
    """Growth from the weeks before to the weeks from the same day, per year."""
    tagged = tag_periods(clean, _yearly_periods(years, month, day, weeks), ["year", "period"])
    sums = _before_after(tagged, ["year"])
    spine = spark.createDataFrame([(y,) for y in years], "year int")
    out = spine.join(sums, "year", "left")
    before = F.coalesce(F.col("before_sales"), F.lit(0).cast("bigint"))
    after = F.coalesce(F.col("after_sales"), F.lit(0).cast("bigint"))
    return out.select(
        "year",
        (after - before).alias("sales_growth"),
        _growth_pct(before, after).alias("sales_growth_percentage"),
    )


def period_growth_by_dimension(
    clean: DataFrame, pivot: dt.date = PIVOT, weeks: int = 12, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Before and after sales and percentage change for every value of each dimension.

    Each tagged row is repeated once per dimension (a generator, no join),
    so all dimensions are summed in one aggregate over one scan.
    """
    periods = [(name, lo, hi) for name, lo, hi in periods_around(pivot, weeks)]
    tagged = tag_periods(clean, periods, ["period"])
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions]
    )
    long = tagged.select("period", "sales", F.inline(pairs))
    sums = _before_after(long, ["dimension", "value"])
    return sums.select(
        "dimension",
        "value",
        "before_sales",
        "after_sales",
        _growth_pct(F.col("before_sales"), F.col("after_sales")).alias("percentage_growth"),
    )


def week_coverage(clean: DataFrame) -> DataFrame:
    """ISO week numbers that have at least one row."""
    return clean.select("week_number").distinct()
