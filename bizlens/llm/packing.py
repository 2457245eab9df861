"""Packing token sequences along a space-filling curve.

Each text becomes a vector of hashed word counts, projected to three
dimensions. A Hilbert curve through that space gives one key per text, and
texts with similar words get neighbouring keys. The curve is cut into ranges
that hold about the same length of text, and each range fills its sequences
with the texts as they come along the curve, cutting a text where a sequence
is full. What is left at a partition's end becomes
sequences whose lengths are powers of two, so nothing needs padding.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.encoder import encoder
from bizlens.llm.words import Words, blocks

DIMENSIONS = 3
BITS = 10
BUCKETS = 4096
#: Texts with equal keys are spread over so many places by their ids, so that copies can fill several ranges.
SPOTS = 1 << 20
#: One text in this many decides where the curve is cut; texts weigh by this many characters.
SAMPLED = 16
WEIGHT = 2000

_PROJECTION = np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS))


def project(texts: pa.Array) -> np.ndarray:
    """Coordinates in [0, 2**BITS) of each text; a text without words lies at the centre."""
    words = Words(texts)
    slots = (words.hashes(lower=True) >> np.uint64(52)).astype(np.int64)
    sums = np.concatenate([np.zeros((1, DIMENSIONS)), np.cumsum(_PROJECTION[slots], axis=0)])
    along = np.diff(sums[words.word_offsets], axis=0) / np.sqrt(np.maximum(words.counts, 1))[:, None]
    unit = along / (1 + np.abs(along))
    return np.clip((unit + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each integer point along the Hilbert curve that fills the cube."""
    x = points.T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(high, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] = x[i] ^ swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip = np.where((x[-1] & q) != 0, flip ^ (q - 1), flip)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


def _keys(batches):
    for batch in blocks(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch.column("spot"), pa.array(hilbert_keys(project(batch.column("text")))), batch.column("weight")], ["spot", "curve", "weight"])


def _ranges(cuts: np.ndarray):
    """Add each text's key and the number of the range that it lies in."""

    def run(batches):
        for batch in blocks(batches, "text"):
            curve = hilbert_keys(project(batch.column("text")))
            part = np.searchsorted(cuts, curve * SPOTS + batch.column("spot").to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text"), pa.array(curve), pa.array(part.astype(np.int32))], ["id", "text", "curve", "part"])

    return run


def curve_cuts(texts: DataFrame, parts: int) -> np.ndarray:
    """Where to cut the curve so that each of ``parts`` ranges holds about the same length of text.

    One text in ``SAMPLED`` is looked at, picked by its id, and counts once
    for every ``WEIGHT`` characters. The cuts decide which task packs a text,
    not what is packed.
    """
    picked = texts.where(F.pmod(F.xxhash64(F.lit("cut"), "id"), F.lit(SAMPLED)) == 0)
    weighed = picked.withColumn("weight", F.coalesce(F.length("text"), F.lit(0)) / WEIGHT + 1).select("spot", "text", F.col("weight").cast("int").alias("weight"))
    keys = weighed.mapInArrow(_keys, "spot long, curve long, weight int")
    places = keys.select((F.col("curve") * SPOTS + F.col("spot")).alias("place"), F.explode(F.sequence(F.lit(1), "weight")))
    cuts = places.agg(F.percentile_approx("place", [k / parts for k in range(1, parts)] or [0.5], 20 * parts + 1000)).first()[0]
    return np.array(cuts if parts > 1 and cuts else [], np.int64)


def tail_lengths(tokens: int) -> list[int]:
    """``tokens`` as falling powers of two."""
    return [1 << k for k in range(tokens.bit_length() - 1, -1, -1) if tokens >> k & 1]


class _Sequences:
    """Fills sequences one after the other and cuts the last one into powers of two."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.open: list[tuple] = []
        self.filled = 0

    def add(self, name, ids: np.ndarray):
        at = 0
        while at < len(ids):
            part = ids[at : at + self.length - self.filled]
            self.open.append((name, at, part, len(ids)))
            self.filled += len(part)
            at += len(part)
            if self.filled == self.length:
                yield from self._close([self.length])

    def _close(self, lengths: list[int]):
        parts = iter(self.open)
        name, start, ids, total = next(parts)
        for length in lengths:
            offset = 0
            while offset < length:
                if not len(ids):
                    name, start, ids, total = next(parts)
                piece = ids[: length - offset]
                yield name, start, piece, total, self.next_id, offset
                offset, start, ids = offset + len(piece), start + len(piece), ids[len(piece) :]
            self.next_id += 1
        self.open, self.filled = [], 0

    def end(self):
        if self.open:
            yield from self._close(tail_lengths(self.filled))


def _packed(path: str, length: int, end_id: int, kind: pa.DataType, with_ids: bool):
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def rows(pieces):
        columns = list(zip(*[(name, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset, ids) for name, start, ids, total, sequence, offset in pieces]))
        arrays = [pa.array(columns[0], kind)] + [pa.array(c, pa.int64()) for c in columns[1:7]]
        return pa.RecordBatch.from_arrays(arrays + [pa.array(columns[7], pa.list_(pa.int32()))] * with_ids, names)

    def run(batches):
        from pyspark import TaskContext

        words = encoder(path, keeps_spaces=False)
        sequences = _Sequences(length, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4").tobytes()
        for batch in blocks(batches, "text"):
            pieces = []
            for name, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                pieces += sequences.add(name, np.frombuffer(words.encode(text or "") + end, "<u4"))
            if pieces:
                yield rows(pieces)
        if pieces := list(sequences.end()):
            yield rows(pieces)

    return run


def pack(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer: str | None = None,
    length: int = 2048,
    end_id: int = 1,
    partitions: int | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a text: where it lies in the text and in its sequence.

    ``start`` and ``length`` locate the piece in the text's ids, which end
    with ``end_id``; ``sequence_id`` and ``offset`` locate it in the packed
    sequences. Sequences hold ``length`` tokens or a smaller power of two and
    are never padded. A missing or empty text is its end id alone. Copies get
    the same key and lie side by side, in order of their ids within a range. ``with_ids``
    adds the token ids themselves. ``tokenizer`` is the path of a tokenizer
    file on the executors, by default ``word_bpe_49k.json`` in the folder
    that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.pmod(F.xxhash64(id_column), F.lit(SPOTS)).alias("spot"))
    keyed = texts.mapInArrow(_ranges(curve_cuts(texts, parts)), f"id {kind}, text string, curve long, part int")
    ordered = keyed.repartitionById(parts, "part").sortWithinPartitions("curve", "id").select("id", "text")
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    arrow_kind = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    return ordered.mapInArrow(_packed(path, length, end_id, arrow_kind, with_ids), schema).withColumnRenamed("id", id_column)
