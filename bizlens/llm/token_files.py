"""Token ids in files of which single documents can be read.

A file is a series of zstandard frames, one per document, each holding the
document's ids as little-endian unsigned 32-bit integers. Two skippable
frames follow. The first lists the document ids; the second is the seek table
of the zstandard seekable format: per frame its compressed size, its size and
a checksum, then the number of frames and a magic number. Any zstandard tool
decompresses such a file to the ids of all its documents; a reader that wants
one document reads the table from the end and decompresses that frame only.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.encoder import encoder
from bizlens.llm.stages import stage, stage_path
from bizlens.llm.words import blocks

SKIPPABLE_MAGIC = 0x184D2A5E
DOCUMENTS_MAGIC = 0x184D2A5D
SEEKABLE_MAGIC = 0x8F92EAB1
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
HEADER = struct.Struct("<II")
#: Stands for a missing document id in files.
NO_ID = -(1 << 63)


def checksum(ids: bytes) -> int:
    """Checksum of a frame's content in the seek table: the low half of its XXH64."""
    return xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it of a path or URI."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class TokenFileWriter:
    """Appends documents to an open binary stream; ``close`` adds the tables."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.entries, self.documents = stream, [], []
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True, write_content_size=True)

    def add(self, document: int, ids: bytes) -> None:
        """``ids``: the document's ids, four bytes each."""
        frame = self.compressor.compress(ids)
        self.stream.write(frame)
        self.entries.append((len(frame), len(ids), checksum(ids)))
        self.documents.append(document)

    def close(self) -> None:
        names = np.array(self.documents, "<i8").tobytes()
        table = np.array(self.entries, ENTRY).tobytes() + FOOTER.pack(len(self.entries), 0x80, SEEKABLE_MAGIC)
        for magic, part in ((DOCUMENTS_MAGIC, names), (SKIPPABLE_MAGIC, table)):
            self.stream.write(HEADER.pack(magic, len(part)) + part)


class TokenFile:
    """Reads documents of one file by their position or id."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        count, _, magic = FOOTER.unpack(self._read(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a token file: it has no seek table")
        table = end - FOOTER.size - count * ENTRY.itemsize
        self.entries = np.frombuffer(self._read(table, count * ENTRY.itemsize), ENTRY)
        self.documents = np.frombuffer(self._read(table - HEADER.size - 8 * count, 8 * count), "<i8")
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["compressed"], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def frame(self, k: int) -> bytes:
        """Ids of the document at position ``k``; raises ValueError if its checksum is wrong."""
        ids = self.decompressor.decompress(self._read(int(self.offsets[k]), int(self.entries["compressed"][k]))) if self.entries["size"][k] else b""
        if checksum(ids) != self.entries["checksum"][k]:
            raise ValueError(f"document {self.documents[k]} is damaged")
        return ids

    def find(self, document: int) -> np.ndarray:
        """Ids of a document by its id; documents lie in ascending order."""
        k = int(np.searchsorted(self.documents, document))
        if k == len(self.documents) or self.documents[k] != document:
            raise KeyError(document)
        return np.frombuffer(self.frame(k), "<u4")


def _written(folder: str, path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        words, end = encoder(path, keeps_spaces=True), np.array([end_id], "<u4").tobytes()
        store, inside = open_store(folder)
        name, tokens = f"ids-{part:06d}-{uuid.uuid4().hex}.zst", 0
        out = None
        for batch in blocks(batches, "text"):
            if out is None:
                stream = store.open_output_stream(f"{inside}/{name}", compression=None)
                out = TokenFileWriter(stream)
            for document, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = words.encode(text or "") + end
                tokens += len(ids) // 4
                out.add(document, ids)
        if out is not None:
            out.close()
            stream.close()
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([name]), pa.array([len(out.documents)]), pa.array([tokens])], ["part", "file", "documents", "tokens"])

    return run


def write_token_files(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None, end_id: int = 2, partitions: int | None = None) -> DataFrame:
    """Write the ids of all texts, ascending by document id, and return the list of files.

    One row per file: ``part`` (files follow each other in this order),
    ``file``, ``documents``, ``tokens`` and ``start``, the ids in all files
    before it. A missing or empty text is its end id alone. Ids of documents
    are whole numbers; equal ones lie side by side, and documents without one
    come first. A task that runs twice
    writes two files, and only the finished one is listed, so a lost executor
    does no harm. Without rows the list is empty.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store, inside = open_store(folder)
    store.create_dir(inside, recursive=True)
    ordered = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text")).repartitionByRange(parts, "id").sortWithinPartitions("id")
    files = stage(ordered.mapInArrow(_written(folder, path, end_id), "part long, file string, documents long, tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read_back(folder: str):
    def run(batches):
        store, inside = open_store(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{inside}/{name}") as source:
                    file = TokenFile(source)
                    counts, sums = [], []
                    for k in range(len(file.documents)):
                        ids = file.frame(k)
                        counts.append(len(ids) // 4)
                        sums.append(zlib.crc32(ids))
                    starts = start + np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
                    names = file.documents.astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(names, mask=names == NO_ID), pa.array(starts), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])

    return run


def read_token_index(spark: SparkSession, folder: str, files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document, read from the files: first position, number of ids and their checksum."""
    spread = files.select("file", "start").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(_read_back(folder), "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)


def new_token_folder(spark: SparkSession) -> str:
    """A fresh folder for token files in the session's shared folder."""
    return stage_path(spark, "token-ids")
