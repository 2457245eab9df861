"""Comparing all rows of a bucket with each other, however large the bucket.

A bucket of more than ``block`` rows is cut into blocks, and each pair of
blocks becomes a cell of its own, so no task ever holds more than two blocks
and one bucket can occupy many tasks. No pairs of rows are made by Spark: the
caller's function sees a cell's rows and returns what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.stages import stage


def cells(rows: DataFrame, key: str, row_id: str = "id", block: int = 1024) -> DataFrame:
    """``rows`` sorted into cells, with columns ``own`` (the row's block), ``lo`` and ``hi``.

    Rows of one block meet in the cell where ``lo`` equals ``hi``; rows of
    two blocks meet in exactly one other cell.
    """
    large = stage(rows.groupBy(key).agg(F.count("*").alias("rows_in_key")).where(F.col("rows_in_key") > block), "large-buckets")
    parts = F.coalesce(F.ceil(F.col("rows_in_key") / block), F.lit(1)).cast("int")
    dealt = rows.join(large, key, "left").withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64(row_id), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    dealt = dealt.withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other"))
    return dealt.drop("rows_in_key", "parts", "other").repartition(key, "lo", "hi").sortWithinPartitions(key, "lo", "hi")


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each cell, from sorted record batches that may divide it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        names = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in (key, "lo", "hi")], axis=1)
        cuts = np.concatenate([[0], np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1, [len(names)]])
        for start, end in zip(cuts[:-1], cuts[1:]):
            name = tuple(names[start])
            if held and name != last:
                yield _joined(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = name
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
