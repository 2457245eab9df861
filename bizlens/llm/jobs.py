"""The operators over a folder of tables, each as a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.main_text import extract_main_text
from bizlens.llm.near_dedup import near_duplicates
from bizlens.llm.packing import pack
from bizlens.llm.pieces import encode_pieces
from bizlens.llm.quality_classifier import quality_scores
from bizlens.llm.quality_rules import quality_rules
from bizlens.llm.secrets import find_secrets
from bizlens.llm.token_counts import token_counts
from bizlens.llm.token_files import new_token_folder, read_token_index, write_token_files
from bizlens.llm.vectors import near_vectors


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: size of its shingle set, its group of near duplicates and whether it stays."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: weak label, quality score and whether it stays."""
    return quality_scores(table(spark, tables_dir, "documents"))


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: number of near vectors, its group and whether it stays."""
    return near_vectors(table(spark, tables_dir, "embeddings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind, all spans, and a digest of the fixed patterns' spans."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("secrets", lambda s: s.kind != "random")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
        count("random").alias("n_random"),
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its main text and that text's length."""
    pages = table(spark, tables_dir, "pages")
    texts = extract_main_text(pages.withColumn("page", F.struct("page_id", "url")), "page")
    return texts.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files and list each document as read back from them."""
    folder = new_token_folder(spark)
    return read_token_index(spark, folder, write_token_files(table(spark, tables_dir, "documents"), folder))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its counts, whether a fixed limit rejects it and whether it stays."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return quality_rules(table(spark, tables_dir, "documents")).select(*columns)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the piece ids of its text and their number."""
    return encode_pieces(table(spark, tables_dir, "documents")).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: where it lies in the document and in its packed sequence."""
    return pack(table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Per document: its bytes, its tokens and whether they exceed a context of ``limit``."""
    counts = token_counts(table(spark, tables_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
