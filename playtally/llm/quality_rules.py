"""Rule-based quality filters for short or repetitive documents.

Repetition is measured as *coverage*: the fraction of a text's word characters that fall in a line or word
n-gram seen earlier in the same text. Each character counts once, even if several n-grams overlap it.
N-grams are compared by 64-bit rolling hashes, extended one word at a time. Every prefix of a repeated n-gram
is also repeated, so candidate positions are pruned as the length grows. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from playtally.llm.blocks import (
    ROLLING_HASH_MULTIPLIER,
    TextBlock,
    byte_lookup_table,
    to_code_point_offsets,
    factorize,
    group_sums,
    map_blocks,
    offsets_to_group_ids,
    to_struct_array,
    splitmix64_finalise,
    duplicate_mask,
)
from playtally.llm.columns import unique_column_name, with_struct_fields

SYMBOLS = byte_lookup_table("#*$%&|<>")
# Maximum coverage per n-gram length, from Rae et al., "Scaling Language Models" (2021), table A1.
NGRAM_COVERAGE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. The first three define the base rule."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=NGRAM_COVERAGE_LIMITS.copy
    )
    # Allow about one repeated sentence, even if it is a large fraction of a short text.
    tolerated_chars: int = 100


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every row.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words in any repeated window of ``repeat_window`` words, including its first occurrence;
    - ``line_coverage`` and one ``ngram_coverage_<n>`` per limit;
    - ``base_failed``: too few words, or too many repeated words;
    - ``kept``: the base rule passes and no coverage exceeds both its limit and ``tolerated_chars``.

    All metrics are zero for null or empty text. Texts are not truncated and rows are evaluated independently, so
    duplicate rows get identical results. Other columns pass through; any named like an output column is overwritten.
    """
    count_fields = [
        f"{name} long"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    limits = {"line_coverage": rules.max_line_coverage}
    limits |= {
        f"ngram_coverage_{length}": limit
        for length, limit in sorted(rules.max_ngram_coverage.items())
    }
    result_type = ", ".join(count_fields + [f"{name} double" for name in limits])
    metrics = with_struct_fields(
        docs,
        map_blocks(
            text_col,
            result_type,
            lambda texts: _compute_quality_metrics(TextBlock(texts), rules),
        ),
    )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_rules = ~base_failed
    for name, limit in limits.items():
        passes_rules &= (col(name) <= limit) | (
            F.round(col(name) * col("word_chars")) <= rules.tolerated_chars
        )
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_rules})


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, preserving all input columns regardless of name."""
    row_col = unique_column_name(docs, "row")
    evaluated = apply_quality_rules(
        docs.select(struct("*").alias(row_col), text_col), rules, text_col
    )
    return evaluated.filter("kept").select(f"{row_col}.*")


def _compute_quality_metrics(block: TextBlock, rules: QualityRules) -> pa.StructArray:
    starts, ends = block.words()
    word_bounds = block.per_text(starts)
    word_lengths = to_code_point_offsets(block.data, ends) - to_code_point_offsets(
        block.data, starts
    )
    word_chars = group_sums(word_lengths, word_bounds)
    n_dup_lines, dup_line_chars = _count_duplicate_lines(block, starts, word_lengths)
    covered_chars = {"line_coverage": dup_line_chars}

    ngram_lengths = {rules.repeat_window, *rules.max_ngram_coverage}
    for length, repeat_starts, is_dup in _find_repeated_ngrams(
        block.hashes(starts, ends), word_bounds, ngram_lengths
    ):
        if length == rules.repeat_window:
            n_repeat_words = _compute_ngram_coverage(
                repeat_starts, length, np.ones_like(word_lengths), word_bounds
            )
        if length in rules.max_ngram_coverage:
            covered_chars[f"ngram_coverage_{length}"] = _compute_ngram_coverage(
                repeat_starts[is_dup], length, word_lengths, word_bounds
            )
    return to_struct_array(
        n_words=np.diff(word_bounds),
        word_chars=word_chars,
        n_symbols=block.count(SYMBOLS[block.data]),
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        **{
            name: covered / np.maximum(word_chars, 1)
            for name, covered in covered_chars.items()
        },
    )


def _count_duplicate_lines(
    block: TextBlock, word_starts: np.ndarray, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate lines and their word characters per text, ignoring lines with no words."""
    starts, ends = block.lines()
    line_bounds = block.per_text(starts)
    line_chars = group_sums(
        word_lengths, np.searchsorted(word_starts, np.append(starts, len(block.data)))
    )
    is_dup = duplicate_mask(
        factorize(
            block.hashes(starts, ends)
            + splitmix64_finalise(offsets_to_group_ids(line_bounds))
        )
    ) & (line_chars > 0)
    return group_sums(is_dup, line_bounds), group_sums(line_chars * is_dup, line_bounds)


def _find_repeated_ngrams(
    word_hashes: np.ndarray, word_bounds: np.ndarray, ngram_lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length, the start indices of n-grams repeated within a text, and a mask of non-first occurrences."""
    text_ids = offsets_to_group_ids(word_bounds)
    starts = np.arange(len(word_hashes))
    remaining_words = word_bounds[1:][text_ids] - starts
    padded = np.concatenate([word_hashes, np.zeros(max(ngram_lengths), np.uint64)])
    ngram_hashes = splitmix64_finalise(text_ids)
    hashed_length = 0
    for length in sorted(ngram_lengths):
        for offset in range(hashed_length, length):
            ngram_hashes = (
                ngram_hashes * ROLLING_HASH_MULTIPLIER + padded[starts + offset]
            )
        hashed_length = length
        in_bounds = remaining_words[starts] >= length
        starts = starts[in_bounds]
        ngram_hashes = ngram_hashes[in_bounds]
        codes = factorize(ngram_hashes)
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        ngram_hashes = ngram_hashes[is_repeated]
        yield length, starts, duplicate_mask(codes)[is_repeated]


def _compute_ngram_coverage(
    starts: np.ndarray, length: int, weights: np.ndarray, word_bounds: np.ndarray
) -> np.ndarray:
    """Sum, per text, the weights of the words covered by any n-gram beginning at ``starts``."""
    is_covered = np.zeros(len(weights), bool)
    for offset in range(length):
        is_covered[starts + offset] = True
    word_indices = np.flatnonzero(is_covered)
    return group_sums(weights[word_indices], np.searchsorted(word_indices, word_bounds))
