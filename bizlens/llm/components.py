"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node passes its smallest
neighbour on to its larger neighbours, then to its smaller ones. Chains halve
with each round, so a long one needs few rounds. Each step is a grouped
minimum and a join, which Spark combines early and splits when one node has
very many links. No part of the graph is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.stages import stage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` for every linked node except each component's smallest.

    ``component`` is the smallest node that can be reached. Direction,
    repeats, self links and links with a null end do not matter. Without
    links the result is empty.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = stage(edges.where("u <> v").distinct(), "links")
    state = _summary(edges)
    while state[0]:
        edges = stage(_to_smaller(_to_larger(edges)), "links")
        before, state = state, _summary(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    up = edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
    return up.join(least, "u").select(F.col("w").alias("u"), F.col("m").alias("v"))


def _to_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    across = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return across.union(least.select("u", F.col("m").alias("v"))).distinct()


def _summary(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
