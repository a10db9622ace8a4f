"""Identify the languages of a text and their proportions using a mixture model.

Each language is a distribution over hashed byte n-grams, estimated from all labelled documents. A word's
likelihood under a language is that of the n-grams starting in it. Each word is modelled as drawn from one
of the text's languages, and the proportions are fitted by expectation-maximisation (EM). Languages are
then added in descending order of proportion, and the set with the best penalised likelihood is reported,
similar to Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents"
(2014). Prediction requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from playtally.llm.blocks import (
    TextBlock,
    sizes_to_offsets,
    byte_lookup_table,
    split_into_blocks,
    to_list_array,
    map_blocks,
    concat_ranges,
    to_struct_array,
    find_true_runs,
)
from playtally.llm.columns import with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_SIZES = (2, 3, 4)
_BUCKET_BITS = 16
_SMOOTHING = 0.5
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-3
# Keep letters and non-ASCII bytes; map everything else to 0, the word separator.
_LETTER_LOOKUP = np.arange(256, dtype=np.uint8) * (
    byte_lookup_table(string.ascii_lowercase) | (np.arange(256) > 127)
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities, with one 256 KiB column per language and at most ``MAX_LANGUAGES`` columns."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Fit a model from the n-gram counts of rows with non-null text and language. Duplicate rows all count."""
    labelled_df = docs.select(
        make_valid_utf8(text).alias("text"), col(lang).alias("lang")
    ).dropna()
    language_rows = labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"more than {MAX_LANGUAGES} different values in the column {lang}"
        )
    languages = tuple(sorted(row["lang"] for row in language_rows))
    shape = (1 << _BUCKET_BITS, len(languages))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape[0] * shape[1], np.int64)
        for batch in batches:
            for rows in split_into_blocks(pc.binary_length(batch["text"])):
                block = _normalise_texts(batch["text"][rows])
                language_ids = pc.index_in(
                    batch["lang"][rows], pa.array(languages)
                ).to_numpy()
                byte_language_ids = np.repeat(language_ids, np.diff(block.bounds))
                for buckets in _hash_ngrams(block):
                    np.add.at(counts, buckets * shape[1] + byte_language_ids, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    totals = (
        labelled_df.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    counts[0] = 0
    smoothed = counts + _SMOOTHING
    # Multiples of 1/256 sum exactly, so a text's result does not depend on its position in a block.
    log_probabilities = (
        np.round(256 * np.log(smoothed / smoothed.sum(axis=0))) / 256
    ).astype(np.float32)
    log_probabilities[0] = 0
    return LanguageModel(languages, log_probabilities)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` (structs of ``lang`` and ``share``, by descending share).

    ``lang_pred`` is the top language, with ties broken by name. ``score`` is its share, smoothed towards
    uniform with a pseudocount of one word so that short texts score lower. An additional language is selected
    if it increases the log-likelihood by more than ``penalty * log(1 + n_words)``.

    Text that is null or has no letters gets ``und``, score 0 and no languages, as does all text if the model
    was fitted on empty input. Rows are scored independently and without truncation, so duplicate rows get the
    same results. Other columns are preserved; existing columns with an output name are overwritten.
    """
    languages = model.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict_block(texts: pa.Array) -> pa.StructArray:
        shares = np.zeros((len(texts), len(languages) + 1))
        n_words = np.zeros(len(texts))
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(languages)
        if is_scorable.any():
            likelihoods, n_words[is_scorable] = _compute_word_likelihoods(
                _normalise_texts(texts.filter(is_scorable)), broadcast_log_probs.value
            )
            shares[is_scorable, 1:] = _select_languages(
                likelihoods, n_words[is_scorable].astype(np.int64), penalty
            ).T
        labels = pa.array([UNDETERMINED, *languages])
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        is_selected = shares > 0
        return to_struct_array(
            lang_pred=labels.take(order[:, 0]),
            score=is_scorable
            * (shares[:, 0] * n_words + 1 / max(len(languages), 1))
            / (n_words + 1),
            languages=to_list_array(
                to_struct_array(
                    lang=labels.take(order[is_selected]), share=shares[is_selected]
                ),
                sizes_to_offsets(is_selected.sum(1)),
            ),
        )

    result_schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return with_struct_fields(docs, map_blocks(text, result_schema, predict_block))


def _normalise_texts(texts: pa.Array) -> TextBlock:
    """Lowercase the texts, zero out word separators, and left-pad with zeros so that no n-gram spans two texts."""
    padding = " " * (max(_NGRAM_SIZES) - 1)
    block = TextBlock(
        pc.binary_join_element_wise(padding, pc.utf8_lower(texts).cast(pa.string()), "")
    )
    block.data = _LETTER_LOOKUP[block.data]
    return block


def _hash_ngrams(block: TextBlock) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash bucket at every byte offset. N-grams without letters map to bucket 0."""
    padded = np.concatenate([block.data, np.zeros(3, np.uint8)])
    four_grams = np.ndarray(len(block.data), "<u4", padded, strides=(1,)).copy()
    for length in _NGRAM_SIZES:
        ngrams = four_grams & np.uint32(256**length - 1)
        yield (
            (ngrams * np.uint32(0x9E3779B1**length % 2**32))
            >> np.uint32(32 - _BUCKET_BITS)
        ).astype(np.intp)


def _compute_word_likelihoods(
    block: TextBlock, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the likelihoods (languages x words), scaled to a maximum of 1 per word, and each text's word count."""
    # Include the preceding separator to capture word-initial n-grams. A text's first word includes all the padding.
    starts = find_true_runs(block.data != 0)[0] - 1
    word_offsets = block.per_text(starts)
    starts[word_offsets[:-1]] = block.bounds[:-1]
    buckets_by_size = list(_hash_ngrams(block))
    language_log_probs = np.ascontiguousarray(log_probabilities.T)
    log_likelihoods = np.stack(
        [
            np.add.reduceat(sum(row[buckets] for buckets in buckets_by_size), starts)
            for row in language_log_probs
        ]
    )
    # Each byte appears in this many n-grams; rescale so that it counts only once.
    log_likelihoods /= sum(_NGRAM_SIZES)
    return np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -30)
    ), np.diff(word_offsets)


def _fit_mixture(
    likelihoods: np.ndarray, n_words: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the ``allowed`` languages. Return their shares (languages x texts) and per-text log-likelihoods."""
    shares = allowed / allowed.sum(axis=0)
    active_texts = np.arange(len(n_words))
    active_likelihoods = likelihoods
    for _ in range(_MAX_ITERATIONS):
        sizes = n_words[active_texts]
        responsibilities = active_likelihoods * np.repeat(
            shares[:, active_texts].astype(np.float32), sizes, axis=1
        )
        responsibilities /= responsibilities.sum(axis=0)
        new_shares = np.add.reduceat(
            responsibilities, sizes_to_offsets(sizes)[:-1], axis=1
        ).astype(np.float64)
        new_shares /= new_shares.sum(axis=0)
        unconverged = (
            np.abs(new_shares - shares[:, active_texts]).max(axis=0)
            > _CONVERGENCE_TOLERANCE
        )
        shares[:, active_texts] = new_shares
        if not unconverged.any():
            break
        if not unconverged.all():
            active_texts = active_texts[unconverged]
            active_likelihoods = active_likelihoods.compress(
                np.repeat(unconverged, sizes), axis=1
            )
    mixture_likelihoods = (likelihoods * np.repeat(shares, n_words, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(
        np.log(mixture_likelihoods), sizes_to_offsets(n_words)[:-1]
    )


def _select_languages(
    likelihoods: np.ndarray, n_words: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's shares for the language set with the highest penalised likelihood."""
    n_languages = len(likelihoods)
    word_starts = sizes_to_offsets(n_words)[:-1]
    unconstrained_shares, upper_bound = _fit_mixture(
        likelihoods, n_words, np.ones((n_languages, len(n_words)), bool)
    )
    rank = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)
    language_penalty = penalty * np.log1p(n_words)
    best_scores = np.full(len(n_words), -np.inf)
    best_shares = np.zeros_like(unconstrained_shares)
    for size in range(1, n_languages + 1):
        # The full mixture is an upper bound on any subset's likelihood, so most larger sets are pruned before fitting.
        active_texts = np.flatnonzero(
            upper_bound - size * language_penalty > best_scores
        )
        if not len(active_texts):
            break
        active_likelihoods = likelihoods.take(
            concat_ranges(word_starts[active_texts], n_words[active_texts]), axis=1
        )
        shares, log_likelihoods = _fit_mixture(
            active_likelihoods, n_words[active_texts], rank[:, active_texts] < size
        )
        improved = (
            scores := log_likelihoods - size * language_penalty[active_texts]
        ) > best_scores[active_texts]
        best_scores[active_texts[improved]], best_shares[:, active_texts[improved]] = (
            scores[improved],
            shares[:, improved],
        )
    return best_shares
