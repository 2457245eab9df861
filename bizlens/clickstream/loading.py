"""Loading the clickstream batch by batch into one stored event table.

The table holds every event once, with its owner, page and name. A batch adds
only events that the table lacks, whichever batch brought their first copy,
and writes nothing else again. The table's version lists the batches it
holds, and becomes visible with the rows of the last one: a load that stops
halfway leaves the version before it, and running it again completes it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizlens.clickstream.analyses import EVENT_NAMES, distinct_events, distinct_users
from bizlens.sources.tables import append_table, holds_load, read_table, stored_table

EVENT_TABLE = "event_table"
COLUMNS = (
    "visit_id string, sequence_number int, cookie_id string, user_id bigint, page_id int, page_name string, "
    "product_id int, event_type int, event_name string, event_time timestamp_ntz"
)
KEYS = ["visit_id", "sequence_number"]


def event_schema() -> StructType:
    """The event table's columns."""
    return StructType.fromDDL(COLUMNS)


def described_events(events: DataFrame, users: DataFrame, pages: DataFrame) -> DataFrame:
    """Events with the owner of their cookie, their page's name and product, and their type's name; NULL where unknown."""
    owners = distinct_users(users).select("cookie_id", "user_id")
    places = pages.select("page_id", "page_name", "product_id")
    names = F.create_map(*[F.lit(x) for pair in EVENT_NAMES.items() for x in pair])
    named = events.join(owners, "cookie_id", "left").join(places, "page_id", "left").withColumn("event_name", F.try_element_at(names, "event_type"))
    return named.select(*event_schema().names)


def unseen_events(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Each event of the batch once, without those that the table holds.

    Copies of an event are equal, its time included, so only stored events
    from the batch's own time span are looked at.
    """
    events = distinct_events(batch, "cookie_id", "page_id", "event_type", "event_time")
    if stored is None:
        return events
    low, high = batch.agg(F.min("event_time"), F.max("event_time")).first()
    if low is None:
        return events
    return events.join(stored.where(F.col("event_time").between(low, high)).select(*KEYS), KEYS, "left_anti")


def load_events(
    spark: SparkSession, batch: DataFrame, users: DataFrame, pages: DataFrame, load: str, root: str | None = None, source: str = ""
) -> DataFrame:
    """Add a batch of raw events to the event table, creating it if absent, and return the table.

    ``load`` names the batch. A batch that the table already lists is skipped;
    loaded under another name it would add nothing either.
    """
    stored = stored_table(spark, EVENT_TABLE, event_schema(), root, source)
    if stored is not None and holds_load(spark, EVENT_TABLE, load, root, source):
        return stored
    rows = described_events(unseen_events(batch, stored), users, pages)
    rows = rows.sortWithinPartitions(*KEYS)  # a visit's events side by side take less room in files and when they are shuffled
    return append_table(rows, spark, EVENT_TABLE, event_schema(), root, source, load=load)


def event_batches(spark: SparkSession, tables_dir: str, batches: int) -> Iterator[tuple[str, DataFrame]]:
    """``web_events`` in stored order as about ``batches`` named parts: whole files, or rows of a file if there are fewer.

    A part's name changes with its files' names, sizes and times, so a file
    that was written anew counts as new.
    """
    events = read_table(spark, tables_dir, "web_events")
    about = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_size", "file_modification_time", "row_index")]
    per_file = events.select(*about).groupBy("file_path", "file_size", "file_modification_time").agg(F.max("row_index").alias("last"))
    files = sorted(per_file.collect())  # one row per file
    cuts = -(-batches // max(len(files), 1))
    together = max(1, -(-len(files) // batches))
    for k in range(0, len(files), together):
        group = files[k : k + together]
        within = F.col("_metadata.file_path").isin([f.file_path for f in group])
        rows = -(-(max(f.last for f in group) + 1) // cuts)
        for cut in range(cuts):
            name = hashlib.sha256(repr([[tuple(f) for f in group], cut, cuts]).encode()).hexdigest()[:24]
            part = within if cuts == 1 else within & F.col("_metadata.row_index").between(cut * rows, (cut + 1) * rows - 1)
            yield name, events.where(part)


def load_all_events(spark: SparkSession, tables_dir: str, root: str | None = None, batches: int = 4) -> DataFrame:
    """Load all of ``web_events`` in several batches; parts loaded by an earlier run are skipped."""
    users = read_table(spark, tables_dir, "web_users")
    pages = read_table(spark, tables_dir, "page_hierarchy")
    stored = None
    for load, batch in event_batches(spark, tables_dir, batches):
        stored = load_events(spark, batch, users, pages, load, root, source=tables_dir)
    return spark.createDataFrame([], event_schema()) if stored is None else stored
