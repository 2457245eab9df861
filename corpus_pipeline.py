"""A text corpus from raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents
that the step before kept, and the tables folder; all but the last return
documents with their columns. ``run`` stores the result of each step in the
shared checkpoint folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.jobs import table
from bizlens.llm.near_dedup import drop_near_duplicates
from bizlens.llm.packing import pack
from bizlens.llm.quality_classifier import drop_low_quality
from bizlens.llm.quality_rules import drop_rejected
from bizlens.llm.secrets import redact_secrets
from bizlens.llm.stages import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the weakly trained classifier keeps."""
    return drop_low_quality(docs)


def keep_within_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers in their source."""
    return drop_rejected(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and their lengths counted again."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in packed sequences, with their token ids."""
    return pack(docs, with_ids=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_within_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name)
    return docs
