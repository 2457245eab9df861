"""What sales would have been without a change, and what the change cost."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.weekly.analyses import PIVOT

SLICE = ["region", "platform", "segment", "customer_type"]
#: The day of the change, and a Monday a year earlier on which nothing changed, as a trial of the estimate.
CHANGES = (PIVOT, dt.date(2019, 6, 17))
#: A year of whole weeks, so that a day and the one a year earlier are the same weekday.
YEAR_DAYS = 364
#: Weeks of average sales added to each slice's own, so that one odd week doesn't decide for a rare slice.
PRIOR_WEEKS = 2


def sales_change_impact(sales: DataFrame, changes: Sequence[dt.date] = CHANGES, days: int = 84) -> DataFrame:
    """Per slice and week from each change on: ``sales``, ``expected_sales`` had nothing changed, and their difference.

    A slice is expected to sell its weekly mean of the year before the change,
    times how much the same week of that year stood above or below the year's
    mean over all slices. Only weeks before the change count. Slices without
    any take the mean of all; without earlier sales at all, nothing is expected.
    """
    weekly = sales.groupBy("week_date", *SLICE).agg(F.sum("sales").alias("sales"))
    change = F.explode(F.array(*[F.lit(day) for day in changes])).alias("change")
    tagged = weekly.select("*", change).withColumn("after", F.datediff("week_date", "change"))
    past = tagged.where((F.col("after") < 0) & (F.col("after") >= -YEAR_DAYS))
    asked = tagged.where((F.col("after") >= 0) & (F.col("after") < days))

    overall = past.groupBy("change").agg(F.avg("sales").alias("mean"))
    season = past.groupBy("change", F.date_add("week_date", YEAR_DAYS).alias("week_date")).agg(F.avg("sales").alias("then"))
    own = past.groupBy("change", *SLICE).agg(F.sum("sales").alias("sold"), F.count("*").alias("weeks"))
    known = asked.join(own, ["change", *SLICE], "left").join(season, ["change", "week_date"], "left").join(overall, "change", "left")
    known = known.na.fill(0, ["sold", "weeks", "mean"])
    level = (F.col("sold") + PRIOR_WEEKS * F.col("mean")) / (F.col("weeks") + PRIOR_WEEKS)
    expected = F.greatest(F.lit(0.0), level * F.coalesce(F.try_divide("then", "mean"), F.lit(1.0)))
    return known.withColumn("expected_sales", expected).select(
        "week_date", *SLICE, "sales", "expected_sales", (F.col("sales") - F.col("expected_sales")).alias("impact")
    )
