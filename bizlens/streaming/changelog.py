"""Exactly-once upserts from a streaming aggregate into a stored table.

A streaming aggregate in update mode emits, per micro-batch, the new value
of every key it changed. :class:`ChangeLog` writes each micro-batch to its
own folder named by the batch id, overwriting only that folder, so a batch
replayed after a failure rewrites identical files instead of adding copies.
The current table is the latest value per key over all batches, a partial
aggregate (``max_by`` on the batch id) that Spark runs on the executors.

Progress lives in the query's checkpoint folder, so a stopped job resumes
at the first unfinished batch without losing or doubling input rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bizlens.session import checkpoint_root
from bizlens.sources.tables import read_if_written


class ChangeLog:
    """Per-batch folders of updated keys under ``<root>/streams/<name>-<source tag>``.

    ``name`` identifies the aggregate and its row layout; give a changed
    layout a new name, since a checkpoint only resumes the query it was
    written by.
    """

    def __init__(self, spark: SparkSession, name: str, source: str, root: str | None = None):
        tag = hashlib.sha1(source.encode()).hexdigest()[:12]
        base = f"{(root or checkpoint_root(spark)).rstrip('/')}/streams/{name}-{tag}"
        self.spark = spark
        self.base = base
        self.updates = f"{base}/updates"
        self.checkpoint = f"{base}/checkpoint"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.updates}/batch_id={batch_id}")

    def run(self, updates: DataFrame, query_name: str, write: Callable[[DataFrame, int], None] | None = None) -> None:
        """Process everything available now, then stop (resumable from the checkpoint).

        ``write`` takes each micro-batch and its id in place of :meth:`write_batch`.
        """
        query = (
            updates.writeStream.queryName(query_name)
            .outputMode("update")
            .foreachBatch(write or self.write_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def current(self, keys: Sequence[str], ddl: str) -> DataFrame:
        """The latest value of every key across all written batches (``ddl``: the row schema)."""
        schema = StructType.fromDDL(ddl)
        fields = [f.name for f in schema.fields if f.name not in keys]
        log = read_if_written(self.spark, self.updates, StructType([*schema.fields, StructField("batch_id", LongType())]))
        if log is None:  # no batch was ever written
            return self.spark.createDataFrame([], schema)
        latest = log.groupBy(*keys).agg(
            F.max_by(F.struct(*fields), F.col("batch_id")).alias("_v")
        )
        return latest.select(*keys, *[F.col(f"_v.{f}").alias(f) for f in fields])
