"""Near-duplicate vectors by quantised random projections.

Vectors are scaled to length one. Several tables each hash a vector by a few
random directions: its position along each, shifted and cut into steps. Near
vectors fall into the same bucket of some table with high probability, and
everything in a bucket is compared by its exact cosine. Large buckets are cut
into cells, each of which one task multiplies as two matrices. A task returns
one row per vector with its links counted, never the links themselves; a link
that several tables find counts in the first of them only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.cells import cells, runs
from bizlens.llm.components import connected_components
from bizlens.llm.stages import stage
from bizlens.llm.words import mix

STEP = 2.0
#: Unrelated vectors that may share a bucket on average; sets the number of directions.
BUCKET_TARGET = 500
#: Chance that a pair at the threshold shares no bucket; sets the number of tables.
MISS = 1e-4


def same_step(distance: float) -> float:
    """Probability that two points this far apart fall into the same step along a random direction."""
    r = STEP / distance
    outside = math.erfc(r / math.sqrt(2))
    return 1 - outside - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def tables_for(vectors: int, cosine: float) -> tuple[int, int]:
    """Directions per table and number of tables for so many vectors."""
    near, far = same_step(math.sqrt(2 - 2 * cosine)), same_step(math.sqrt(2))
    directions = max(2, math.ceil(math.log(max(vectors, 1) / BUCKET_TARGET) / -math.log(far)))
    return directions, math.ceil(math.log(MISS) / math.log(1 - near**directions))


def bucket_keys(unit: np.ndarray, directions: int, tables: int) -> np.ndarray:
    """One bucket key per vector and table."""
    random = np.random.default_rng(unit.shape[1])
    lines = random.standard_normal((unit.shape[1], tables * directions))
    shifts = random.random(tables * directions) * STEP
    steps = np.floor((unit @ lines + shifts) / STEP).astype(np.int64).reshape(len(unit), tables, directions)
    keys = mix(np.arange(1, tables + 1, dtype=np.uint64) + np.uint64(unit.shape[1] << 20)) * np.ones((len(unit), 1), np.uint64)
    for k in range(directions):
        keys = mix(keys * np.uint64(31) + steps[:, :, k].view(np.uint64))
    return keys.view(np.int64)


def _valid(batches):
    """Vectors of length one as bytes; others get none."""
    for batch in batches:
        out = []
        for x in batch.column("vector").to_pylist():
            v = np.array([np.nan if y is None else y for y in x or []], np.float64)
            size = np.abs(v).max() if len(v) and np.isfinite(v).all() else 0.0
            out.append(v.tobytes() if size > 0 else None)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.binary())], ["id", "vector"])


def _units(column) -> np.ndarray:
    raw = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    scaled = raw / np.abs(raw).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _hashed(directions: int, tables: int):
    def run(batches):
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column("vector").to_pylist()])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                for at in range(0, part.num_rows, 512):
                    piece = part.slice(at, 512)
                    keys = bucket_keys(_units(piece.column("vector")), directions, tables)
                    again = pa.array(np.repeat(np.arange(piece.num_rows), tables))
                    columns = [piece.column(c).take(again) for c in ("id", "copies", "vector")]
                    yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.tile(np.arange(tables, dtype=np.int32), piece.num_rows)), *columns], ["bucket", "place", "id", "copies", "vector"])

    return run


def _compared(cosine: float, directions: int, tables: int):
    def run(batches):
        for cell in runs(batches, "bucket"):
            if cell.num_rows < 2:
                continue
            ids, copies, own = (cell.column(c).to_numpy() for c in ("id", "copies", "own"))
            unit = _units(cell.column("vector"))
            close = unit @ unit.T >= cosine
            np.fill_diagonal(close, False)
            if cell.column("lo")[0].as_py() != cell.column("hi")[0].as_py():
                close &= own[:, None] != own[None, :]
            linked = np.flatnonzero(close.any(axis=1))
            if not len(linked):
                continue
            close, ids, copies = close[np.ix_(linked, linked)], ids[linked], copies[linked]
            root = ids.copy()
            while True:
                least = np.minimum(root, np.where(close, root[None, :], root.max()).min(axis=1))
                if (least == root).all():
                    break
                root = least
            keys = bucket_keys(unit[linked], directions, tables)
            for earlier in range(cell.column("place")[0].as_py()):
                close &= keys[:, None, earlier] != keys[None, :, earlier]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(close @ copies), pa.array(root)], ["id", "links", "root"])

    return run


def near_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """One row per vector: ``id_column``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other vectors whose cosine is at least ``cosine``,
    copies included. ``component_id`` is the smallest id that can be reached
    over links and ``kept`` marks the vector with that id. Vectors that are
    missing, empty or zero, or hold a missing or non-finite number, have no
    links. Vectors of different lengths are never linked. Ids are whole
    numbers and unique; an empty table gives an empty result.
    """
    picked = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    valid = stage(picked.mapInArrow(_valid, "id long, vector binary"), "vectors")
    classes = stage(valid.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    directions, tables = tables_for(classes.count(), cosine)
    hashed = classes.mapInArrow(_hashed(directions, tables), "bucket long, place int, id long, copies long, vector binary")
    found = stage(cells(hashed, "bucket").mapInArrow(_compared(cosine, directions, tables), "id long, links long, root long"), "vector-links")
    components = connected_components(found.where("id <> root"), "id", "root").withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(links, "id", "left").join(components, "id", "left").where("copies > 1 OR links IS NOT NULL")
    known = known.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    out = valid.join(known, "vector", "left").withColumn("component", F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
