"""Raw tables read as streams, files taken in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.sources.files import is_folder
from bizlens.sources.schemas import schema_of
from bizlens.sources.tables import table_path


# Files taken in by one micro-batch unless a job says otherwise.
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream table ``name`` from ``<base>/<name>.parquet`` or a folder ``<base>/<name>``.

    New files landing in the folder are picked up in the order they arrive,
    ``files_per_batch`` per micro-batch.
    """
    base = base_dir.rstrip("/")
    reader = spark.readStream.schema(schema_of(name)).option("maxFilesPerTrigger", files_per_batch)
    path = table_path(base, name)
    if not is_folder(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def source_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}"
