"""Corpus preparation pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All stages except the last preserve the
``documents`` schema, so they can be skipped or run independently.

Every stage processes texts of any length without truncation and returns empty output for empty input. All stages
except the last pass through extra columns, regardless of name, and preserve nulls in columns they do not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from playtally.llm import bpe
from playtally.llm.columns import null_to_empty
from playtally.llm.exact_dedup import drop_exact_duplicates
from playtally.llm.mixing import mix_sources
from playtally.llm.near_dedup import drop_near_duplicates
from playtally.llm.quality_rules import drop_low_quality
from playtally.llm.queries import SOURCE_WEIGHTS, load_multilingual_ranks
from playtally.llm.tables import read_documents
from playtally.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including those with null or empty text.

    Rows are evaluated independently, so duplicates are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace differences and keeping the row with the lowest id.

    Null text is treated as empty and null ids sort last. Ties are broken by a hash of the row's values.
    """
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the lowest id in each cluster.

    Rows with no words or a null id never match and are kept. Rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep the original document id.

    A null source sorts last, and null text counts as zero words. Duplicate rows are all counted and copied equally.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips. Null or empty text yields no tokens.

    Duplicate rows are encoded separately. Only ``doc_id``, ``lang`` and ``source`` are kept from the input.
    """
    return bpe.encode_and_decode(
        docs.select("doc_id", "lang", "source", "text"), load_multilingual_ranks()
    ).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == null_to_empty("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("mix_sources", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
