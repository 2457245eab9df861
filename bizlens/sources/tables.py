"""Reading raw tables and storing derived ones.

Raw tables are Parquet, one folder or file per table under a base path. They
are read with their declared schema, so Catalyst prunes columns and pushes
filters into the Parquet scan.

Derived tables (cleaned inputs, funnels, visit summaries, payments) are
written as Parquet under a root folder, by default the session's shared
checkpoint folder. Writing and reading back also cuts the lineage, so later
reports start from the stored files rather than recomputing the whole plan,
and a lost executor costs at most the stage that was running.

A derived table has versions. Each is a small file that lists the folders of
data files which make up the table, so adding rows writes the new rows and
that file only, and an empty version is a version like any other. A table has
one writer at a time; of two that finish together the second fails.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bizlens.session import checkpoint_root
from bizlens.sources.files import exists, names_in, read_text, write_new_text
from bizlens.sources.schemas import schema_of


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table: ``<base>/<name>.parquet`` or ``<base>/<name>``."""
    base = base_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    return single if exists(SparkSession.active(), single) else f"{base}/{name}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema (no inference)."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


def output_path(spark: SparkSession, name: str, root: str | None = None, source: str = "") -> str:
    """Folder of a derived table: one for each name and folder of raw tables it was made from."""
    tag = f"-{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}" if source else ""
    return f"{(root or checkpoint_root(spark)).rstrip('/')}/tables/{name}{tag}"


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet files under ``path``, or None if the folder does not exist; other errors get through."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _latest(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Number and contents of a table's latest version; 0 and nothing if it has none."""
    versions = [x for x in names_in(spark, f"{folder}/versions") if x[0].isdigit()]
    if not versions:
        return 0, {"parts": [], "loads": []}
    return int(versions[-1].split(".")[0]), json.loads(read_text(spark, f"{folder}/versions/{versions[-1]}"))


def _read_parts(spark: SparkSession, folder: str, parts: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{folder}/data/{x}" for x in parts]) if parts else spark.createDataFrame([], schema)


def _write_version(df: DataFrame, spark: SparkSession, folder: str, number: int, before: dict, load: str | None) -> list[str]:
    part = uuid.uuid4().hex
    df.write.option("compression", "zstd").parquet(f"{folder}/data/{part}")
    now = {"parts": [*before["parts"], part], "loads": [*before["loads"], *([load] if load else [])]}
    write_new_text(spark, f"{folder}/versions/{number + 1:012d}.json", json.dumps(now))
    return now["parts"]


def stored_table(spark: SparkSession, name: str, schema: StructType, root: str | None = None, source: str = "") -> DataFrame | None:
    """The latest version of a derived table, or None if it was never stored."""
    folder = output_path(spark, name, root, source)
    number, latest = _latest(spark, folder)
    return _read_parts(spark, folder, latest["parts"], schema) if number else None


def holds_load(spark: SparkSession, name: str, load: str, root: str | None = None, source: str = "") -> bool:
    """Whether the latest version of a table lists a load of this name."""
    return load in _latest(spark, output_path(spark, name, root, source))[1]["loads"]


def replace_table(df: DataFrame, spark: SparkSession, name: str, root: str | None = None, source: str = "") -> DataFrame:
    """Store ``df`` as the latest version of table ``name`` and read it back.

    Results read from an earlier version stay readable, and a run that stops
    halfway leaves that version in force. The returned DataFrame reads the
    stored files, which cuts the lineage of what follows. Old versions are
    left for the owner of the folder to delete.
    """
    folder = output_path(spark, name, root, source)
    parts = _write_version(df, spark, folder, _latest(spark, folder)[0], {"parts": [], "loads": []}, None)
    return _read_parts(spark, folder, parts, df.schema)


def create_table_if_absent(
    df: DataFrame, spark: SparkSession, name: str, root: str | None = None, source: str = ""
) -> DataFrame:
    """Store ``df`` as table ``name`` unless it was stored before, even if empty; return the stored table."""
    there = stored_table(spark, name, df.schema, root, source)
    return replace_table(df, spark, name, root, source) if there is None else there


def append_table(
    df: DataFrame, spark: SparkSession, name: str, schema: StructType, root: str | None = None, source: str = "", load: str | None = None
) -> DataFrame:
    """Add rows to table ``name``, cast to its schema by name, and return the new version.

    Only the new rows are written. The table is created if it is absent.
    ``load`` names what was added, for :func:`holds_load`.
    """
    folder = output_path(spark, name, root, source)
    number, before = _latest(spark, folder)
    return _read_parts(spark, folder, _write_version(df.to(schema), spark, folder, number, before, load), schema)
