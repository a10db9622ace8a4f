"""Predefined corpus queries. Each takes a Spark session and a data directory and returns per-document results.

Large operator outputs, such as token lists, are reported as SHA-256 digests so that two runs or two
implementations can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from playtally.llm import bpe
from playtally.llm.exact_dedup import find_exact_duplicates
from playtally.llm.language import fit_language_model, identify_languages
from playtally.llm.line_dedup import remove_repeated_runs
from playtally.llm.mixing import cyclic_weights, explode_copies, plan_mix
from playtally.llm.near_dedup import find_near_duplicates
from playtally.llm.quality_model import (
    fit_quality_model,
    score_quality,
    with_statistics,
)
from playtally.llm.quality_rules import apply_quality_rules
from playtally.llm.tables import read_documents, read_labels
from playtally.scratch import materialize

SOURCE_WEIGHTS = cyclic_weights(1, 2, 3)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the ``RANK_FILE`` vocabulary from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def texts_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across the corpus, considering runs of at least three lines or 50 words."""
    cleaned = remove_repeated_runs(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "text", "n_lines", size("removed_lines").alias("n_removed_lines")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, training on two thirds of the corpus."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    model = fit_language_model(docs.filter("not held_out"))
    predictions = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    mixture = transform(
        "languages",
        lambda entry: format_string("%s:%.3f", entry["lang"], entry["share"]),
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        array_join(mixture, ",").alias("mixture"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Predict each document's probability of being high quality, training on three quarters of the labels."""
    held_out = _in_fold(2, of=4)
    doc_stats = materialize(
        with_statistics(read_documents(spark, data_dir)).select("doc_id", "statistics")
    )
    scored = score_quality(
        doc_stats,
        fit_quality_model(doc_stats, read_labels(spark, data_dir).filter(~held_out)),
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    mix_plan = plan_mix(
        read_documents(spark, data_dir).select("doc_id", "source", "text"),
        SOURCE_WEIGHTS,
    )
    # Derive the copy count from each row's last copy. Grouping the copies would merge duplicate input rows.
    n_emitted = coalesce(col("copy") + 1, lit(0))
    last_copies = explode_copies(mix_plan, keep_unused=True).filter(
        n_emitted == col("copies")
    )
    return last_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * n_emitted).alias("taken"),
        "source",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains the document."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("n_chunks")


def near_copies(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains the document."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words, threshold
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode_and_decode(texts, load_multilingual_ranks(tokenizer_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes the quality rules."""
    evaluated = apply_quality_rules(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        evaluated.colRegex("`.*coverage.*`"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of ``doc_id``, so other tools can reproduce the split. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
