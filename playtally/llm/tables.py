"""Schemas and readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with one row per document."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels (0 or 1), which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, with one row per turn."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        f"{data_dir}/conversations.parquet"
    )
