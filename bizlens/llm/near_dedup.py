"""Near-duplicate texts by word shingles and HyperMinHash sketches.

Two texts are linked when their sets of distinct word shingles overlap with a
Jaccard similarity of at least ``percent`` / 100. Links are found in steps:

1. Each text gets a sketch: its shingle fingerprints fall into 256 buckets,
   and each bucket keeps only the leading-zero count and ten mantissa bits of
   its smallest value, in two bytes.
2. Texts with the same shingle set form one class and go on as one.
3. Bands of five registers are hashed. In each band bucket every class is
   compared with the bucket's smallest one only, so a bucket of n classes
   gives n - 1 pairs.
4. A pair is dropped if the Jaccard similarity estimated from the registers,
   corrected for registers that agree by chance, lies 4.5 standard errors
   below the threshold; all other pairs are confirmed on the full sets.
5. Buckets whose classes are not all connected by then are compared again,
   everything outside the bucket's largest component against the rest.

A pair at the threshold itself shares a band with probability above 0.999999.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.cells import cells, runs
from bizlens.llm.components import connected_components
from bizlens.llm.stages import stage
from bizlens.llm.words import Words, blocks, mix, windows

REGISTERS = 256
MANTISSA_BITS = 10
BAND_ROWS = 5
BANDS = REGISTERS // BAND_ROWS
#: Two unrelated registers agree this often: the width of a register's cell
#: relative to its value, averaged over the distribution of the minimum.
CHANCE = 0.17 / (1 << MANTISSA_BITS)
#: Standard errors by which an estimate must lie below the threshold for its pair to be dropped.
MARGIN = 4.5

_EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56)
_BORROW_RANK = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=1).astype(np.uint8)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle fingerprints of each text.

    A-Z count as lower case. A text of fewer than ``size`` words has its
    whole word sequence as the only shingle; one without words has none.
    """
    words = Words(texts)
    hashes = words.hashes(lower=True)
    for start, end in zip(words.word_offsets[:-1], words.word_offsets[1:]):
        own = hashes[start:end]
        yield np.unique(windows(own, min(size, len(own)))) if len(own) else own


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted, non-empty fingerprint set; 0 marks an empty bucket.

    The top byte of a fingerprint picks the bucket and the rest is the value.
    As a floating-point number its exponent is the leading-zero count and its
    first fraction bits are the mantissa bits kept.
    """
    first = np.searchsorted(shingles, _EDGES)
    out = np.zeros(REGISTERS, np.uint16)
    there = first < len(shingles)
    least = shingles[first[there]]
    own = (least >> np.uint64(56)) == np.flatnonzero(there).astype(np.uint64)
    values = ((least & np.uint64((1 << 56) - 1)) | np.uint64(1)).astype(np.float64).view(np.uint64)
    compressed = (values >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS) + np.uint64(1)
    out[np.flatnonzero(there)[own]] = compressed[own].astype(np.uint16)
    return out


def bands_of(registers: np.ndarray) -> np.ndarray:
    """One hash per band; an empty bucket borrows the register that its own random order puts first."""
    filled = np.flatnonzero(registers)
    empty = np.flatnonzero(registers == 0)
    full = registers.astype(np.uint64)
    if len(empty):
        ranks = _BORROW_RANK[empty][:, filled]
        full[empty] = full[filled[np.argmin(ranks, axis=1)]]
    rows = full[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    out = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for k in range(BAND_ROWS):
        out = mix(out * np.uint64(31) + rows[:, k])
    return out


def estimate(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of register rows, and how many buckets it rests on."""
    used = np.maximum(((a | b) != 0).sum(axis=1), 1)
    same = ((a == b) & (a != 0)).sum(axis=1) / used
    return (same - CHANCE) / (1 - CHANCE), used


def standard_error(share: float, used: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Of the estimate for sets of ``sizes`` shingles in all whose true similarity is ``share``.

    The buckets' smallest values are a random part of the union, drawn
    without replacement, so small sets are estimated almost exactly.
    """
    union = np.maximum(sizes / (1 + share), used + 1)
    return np.sqrt(share * (1 - share) / used * (union - used) / (union - 1))


def _sketch(id_column: str, size: int):
    def run(batches):
        for batch in blocks(batches, "text"):
            counts, low, high, rows = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                scrambled = mix(shingles + np.uint64(1))
                low.append(int(np.sum(scrambled).view(np.int64)))
                high.append(int(np.sum(mix(scrambled)).view(np.int64)))
                rows.append(registers_of(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(rows, pa.binary())],
                ["id", "n_shingles", "set_a", "set_b", "registers"],
            )

    return run


def _bands(batches):
    for batch in batches:
        if batch.num_rows:
            keys = np.stack([bands_of(np.frombuffer(x, np.uint16)) for x in batch.column("registers").to_pylist()])
            repeat = lambda name: pa.array(np.repeat(batch.column(name).to_numpy(), BANDS))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), repeat("id"), repeat("n_shingles")], ["band", "id", "n_shingles"])


def _likely(percent: int):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in ("registers_a", "registers_b"))
                near, used = estimate(a, b)
                share, sizes = percent / 100, batch.column("n_shingles_a").to_numpy() + batch.column("n_shingles_b").to_numpy()
                keep = near + MARGIN * standard_error(share, used, sizes) >= share
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _shingles(size: int):
    def run(batches):
        for batch in blocks(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


def _confirmed(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _both_ends(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    ends = [rows.select(F.col("id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in columns]) for x in "ab"]
    return pairs.join(ends[1], "b").join(ends[0], "a")


def _links(likely: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that are similar enough on their full shingle sets."""
    ends = likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()
    sets = stage(texts.join(ends, "id", "left_semi").mapInArrow(_shingles(size), "id long, shingles binary"), "shingles")
    return stage(_both_ends(likely, sets, "shingles").mapInArrow(_confirmed(percent), "a long, b long"), "confirmed")


def _still_apart(percent: int):
    """Likely pairs of different components in one bucket, each in the first band that it shares."""

    def run(batches):
        share = percent / 100
        for cell in runs(batches, "band"):
            ids, sizes, component, top, own = (cell.column(c).to_numpy(zero_copy_only=False) for c in ("id", "n_shingles", "component", "top", "own"))
            registers = np.frombuffer(b"".join(cell.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            band = np.int64(cell.column("band")[0].as_py()).view(np.uint64)
            one_block = cell.column("lo")[0].as_py() == cell.column("hi")[0].as_py()
            bands: dict[int, np.ndarray] = {}
            a, b = [], []
            for x in np.flatnonzero(component != top):
                others = (component != component[x]) & ((component == top) | (ids > ids[x]))
                others &= 100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x])
                if not one_block:
                    others &= own != own[x]
                others = np.flatnonzero(others)
                near, used = estimate(registers[others], registers[x][None, :])
                for y in others[near + MARGIN * standard_error(share, used, sizes[others] + sizes[x]) >= share]:
                    for k in (x, y):
                        if k not in bands:
                            bands[k] = bands_of(registers[k])
                    if bands[x][np.argmax(bands[x] == bands[y])] == band:
                        a.append(ids[x])
                        b.append(ids[y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _open_pairs(members: DataFrame, found: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Likely pairs that share a band bucket but lie in different components so far.

    One side is always outside the bucket's largest component, so a bucket
    whose members are connected gives no pair at all.
    """
    labelled = members.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = labelled.groupBy("band", "component").agg(F.count("*").alias("n"))
    split = sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
    rows = labelled.select("band", "id", "component").join(split.select("band", F.col("top.component").alias("top")), "band")
    rows = rows.join(sketches.select("id", "n_shingles", "registers"), "id")
    return cells(rows, "band", block=512).mapInArrow(_still_apart(percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """One row per text: ``id_column``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id that can be reached over links, the
    text's own id included, and ``kept`` marks the text with that id. Ids are
    whole numbers and unique. Missing and empty texts and texts without words
    have no shingles and stay alone. Other columns of ``docs`` are ignored,
    whatever their names. An empty table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stage(texts.mapInArrow(_sketch("id", shingle_words), "id long, n_shingles long, set_a long, set_b long, registers binary"), "sketches")
    classes = stage(
        sketches.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes"
    )
    apart = sketches.select("id", "n_shingles", "registers").join(classes.select("id"), "id", "left_semi")
    bands = apart.mapInArrow(_bands, "band long, id long, n_shingles long")
    hubs = stage(bands.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n"), "hubs")
    members = stage(bands.join(hubs, "band"), "members")
    near = 100 * F.least("n_shingles", "n_hub") >= percent * F.greatest("n_shingles", "n_hub")
    hub_sizes = members.where("id = hub").select("band", F.col("n_shingles").alias("n_hub"))
    pairs = members.where("id <> hub").join(hub_sizes, "band").where(near).select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    likely = stage(_both_ends(pairs, sketches, "n_shingles", "registers").mapInArrow(_likely(percent), "a long, b long"), "likely")
    links = _links(likely, texts, shingle_words, percent)
    found = stage(connected_components(links), "components")
    more = _links(stage(_open_pairs(members, found, sketches, percent), "likely"), texts, shingle_words, percent)
    if not more.isEmpty():
        found = stage(connected_components(links.union(more)), "components")
    keys = ["n_shingles", "set_a", "set_b"]
    grouped = classes.join(found.withColumnRenamed("node", "id"), "id", "left").where("copies > 1 OR component IS NOT NULL")
    grouped = grouped.select(*keys, F.coalesce("component", "id").alias("component"))
    rows = sketches.drop("registers").join(grouped, keys, "left").withColumn("component", F.coalesce("component", "id"))
    return rows.select(F.col("id").alias(id_column), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, all columns, without texts that repeat an earlier one nearly or wholly.

    Of repeated rows one stays. A text without an id, or whose id stands for
    another text as well, is numbered by its hash, after the usual ids.
    """
    text_column = options.get("text_column", "text")
    own, digest = F.col(id_column).cast("long"), F.xxhash64(F.coalesce(text_column, F.lit("")))
    ids = docs.select(own.alias("shared_id"), digest.alias("digest")).where("shared_id IS NOT NULL")
    shared = stage(ids.groupBy("shared_id").agg(F.min("digest").alias("first_digest"), F.max("digest").alias("last")).where("first_digest < last").drop("last"), "shared-ids")
    late = F.lit(1 << 62) + F.pmod(digest, F.lit(1 << 62))
    key = F.when(own.isNull() | (digest != F.col("first_digest")), late).otherwise(own)
    rows = docs.join(shared, own == F.col("shared_id"), "left").select(key.alias("key"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    rows = stage(rows.dropDuplicates(["key"]), "distinct-rows")
    texts = rows.select("key", F.col("row")[text_column].alias(text_column))
    kept = near_duplicates(texts, "key", **options).where("kept").select("key")
    return rows.join(kept, "key", "left_semi").select("row.*")
