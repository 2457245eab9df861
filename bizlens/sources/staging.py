"""Intermediate tables of a job, stored where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bizlens.session import checkpoint_root


def stage_path(spark: SparkSession, name: str) -> str:
    """A new folder for one intermediate table under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/stages/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    What follows starts from the stored files, so an executor lost later
    costs no earlier work, and the planner knows the table's true size.
    """
    spark = df.sparkSession
    path = stage_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
