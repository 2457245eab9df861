"""Storage that each node must hold day by day when customers' limits follow their balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.ledger.storage import daily_balances
from bizlens.operators.joins import with_total
from bizlens.operators.windows import running_sum

NODE = ["region_id", "node_id"]


def merged_stays(nodes: DataFrame) -> DataFrame:
    """Stays of a customer on one node, those that overlap joined into one; stays that end before they start hold no day."""
    stays = nodes.where("start_date <= end_date").groupBy("customer_id", *NODE, "start_date").agg(F.max("end_date").alias("end_date"))
    order = Window.partitionBy("customer_id", *NODE).orderBy("start_date")
    reached = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start_date") > reached).cast("int"), F.lit(1))
    numbered = stays.withColumn("_begins", begins).withColumn("_stay", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("customer_id", *NODE, "_stay").agg(F.min("start_date").alias("start"), F.max("end_date").alias("end")).drop("_stay")


def node_storage(nodes: DataFrame, txns: DataFrame) -> DataFrame:
    """Per day and node with customers: how many, and the sum of their balances, negative ones as 0.

    Days run from the first to the last transaction. A balance holds from one
    transaction to the next, so customers add rows only for days on which they
    arrive, leave or have transactions. Running sums per node give the days
    between. Without transactions the result is empty.
    """
    daily = daily_balances(txns)
    days = daily.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low IS NOT NULL")
    stays = with_total(merged_stays(nodes), days)
    stays = stays.withColumn("start", F.greatest("start", "low")).withColumn("end", F.least("end", "high")).where("start <= end")

    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    held = daily.select("customer_id", F.col("day").alias("since"), following.alias("until"), F.greatest("after", F.lit(0).cast("bigint")).alias("held"))
    overlap = (F.col("since") <= F.col("end")) & (F.col("until").isNull() | (F.col("until") > F.col("start")))
    kept = stays.join(held.where("held > 0"), "customer_id").where(overlap)
    leaves = F.date_add("end", 1)
    step = lambda day, people, amount: F.struct(day.alias("day"), people.cast("bigint").alias("people"), amount.cast("bigint").alias("amount"))
    people = stays.select(*NODE, F.inline(F.array(step(F.col("start"), F.lit(1), F.lit(0)), step(leaves, F.lit(-1), F.lit(0)))))
    amounts = kept.select(
        *NODE, F.inline(F.array(step(F.greatest("start", "since"), F.lit(0), F.col("held")), step(F.least(leaves, "until"), F.lit(0), -F.col("held"))))
    )
    steps = people.union(amounts).groupBy(*NODE, "day").agg(F.sum("people").alias("people"), F.sum("amount").alias("amount"))
    order = [F.col("day")]
    levels = steps.select(
        *NODE,
        "day",
        F.lead("day").over(Window.partitionBy(*NODE).orderBy("day")).alias("next"),
        running_sum("people", NODE, order).alias("customers"),
        running_sum("amount", NODE, order).alias("storage"),
    ).where("customers > 0")
    return levels.select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), *NODE, "customers", "storage")
