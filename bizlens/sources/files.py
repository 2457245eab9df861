"""Small files and folders on any file system that Spark can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _place(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, place = _place(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder in ascending order; none if it does not exist."""
    files, place = _place(spark, folder)
    return sorted(x.getPath().getName() for x in files.listStatus(place)) if files.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    files, place = _place(spark, path)
    stream = files.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that must not exist yet; readers see the whole file or none."""
    folder, name = path.rsplit("/", 1)
    files, place = _place(spark, path)
    if files.exists(place):
        raise FileExistsError(path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_{name}-{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not files.rename(draft, place):
        raise FileExistsError(path)
