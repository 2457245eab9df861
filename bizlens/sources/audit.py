"""Counts that show what is wrong with raw tables, column by column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.text import MISSING_TOKENS
from bizlens.sources.staging import stage

#: Columns whose values should occur in the column of the same name of another table: table, column, other table.
REFERENCES = (
    ("web_events", "cookie_id", "web_users"),
    ("web_events", "page_id", "page_hierarchy"),
    ("customer_orders", "order_id", "runner_orders"),
    ("runner_orders", "order_id", "customer_orders"),
    ("customer_orders", "pizza_id", "pizza_recipes"),
    ("customer_transactions", "customer_id", "customer_nodes"),
)


def _values(table: DataFrame, first: int) -> DataFrame:
    """Every cell of the table's different rows as text, with the number ``n`` of rows equal to its own.

    ``place`` numbers the columns from ``first``: a number takes less room and
    time than names, of which there would be two in every cell.
    """
    rows = table.groupBy(*table.columns).agg(F.count("*").alias("_rows"))
    cells = F.array(*[F.struct(F.lit(first + k).alias("place"), F.col(c).cast("string").alias("value")) for k, c in enumerate(table.columns)])
    return rows.select(F.col("_rows").alias("n"), F.inline(cells))


def _unmatched(values: DataFrame, places: Mapping[tuple[str, str], int], references: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per column that refers to another table (``place``): the rows whose value the other table lacks.

    The values of both sides meet in one aggregate, without a join.
    """
    sides: dict[int, list] = {}
    for table, column, other in references:
        for side, refers in ((table, True), (other, False)):
            link = F.struct(F.lit(places[table, column]).alias("link"), F.lit(refers).alias("refers"))
            sides.setdefault(places[side, column], []).append(link)
    links = F.create_map(*[x for key, found in sides.items() for x in (F.lit(key), F.array(*found))])
    met = values.where("value IS NOT NULL").select("value", "n", F.inline(F.try_element_at(links, "place")))
    met = met.groupBy("link", "value").agg(F.sum(F.when(F.col("refers"), F.col("n"))).alias("n"), F.bool_and("refers").alias("alone"))
    return met.groupBy(F.col("link").alias("place")).agg(F.coalesce(F.sum(F.when(F.col("alone"), F.col("n"))), F.lit(0)).alias("unmatched_rows"))


def audit(spark: SparkSession, tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str]] = REFERENCES) -> DataFrame:
    """One row per column of each table: rows, repeats, missing values in every spelling, different values and dead references.

    ``unmatched_rows`` is NULL for columns that refer to no table. All counts
    are exact, and an empty table has zeros. Equal rows are counted first and
    equal values next, so a value in a third of all rows is one row by then.
    """
    places = {place: k for k, place in enumerate((name, c) for name, table in tables.items() for c in table.columns)}
    cells = reduce(DataFrame.union, [_values(table, places[name, table.columns[0]]) for name, table in tables.items()])
    values = cells.groupBy("place", "value").agg(F.sum("n").alias("n"), F.count("*").alias("different"))
    values = stage(values, "audited-values")
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    counts = values.groupBy("place").agg(
        F.sum("n").alias("row_count"),
        (F.sum("n") - F.sum("different")).alias("repeated_rows"),
        total(F.col("value").isNull()).alias("null_values"),
        total(F.col("value").isin(*MISSING_TOKENS)).alias("blank_values"),
        F.count("value").alias("distinct_values"),
    )
    refer = {(table, column) for table, column, _ in references}
    columns = [(k, name, c, (name, c) in refer) for (name, c), k in places.items()]
    spine = spark.createDataFrame(columns, "place int, table_name string, column_name string, refers boolean")
    out = spine.join(counts, "place", "left").join(_unmatched(values, places, references), "place", "left").na.fill(
        0, ["row_count", "repeated_rows", "null_values", "blank_values", "distinct_values"]
    )
    return out.withColumn("unmatched_rows", F.when(F.col("refers"), F.coalesce("unmatched_rows", F.lit(0)))).drop("place", "refers")
