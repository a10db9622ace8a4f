"""Shingle sets, b-bit MinHash signatures, and multi-index hashing for finding similar signatures.

A signature has one 8-bit *symbol* per hash function (Li and König, "b-Bit Minwise Hashing", 2010), and the
Hamming distance between two signatures is the number of differing symbols. Eight symbols form a *chunk*.
By the pigeonhole principle, signatures of ``m`` chunks at a distance below ``2m`` have a chunk with at most one
mismatch (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). The index
enumerates every possible mismatch position, so all such pairs are guaranteed to share a key.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, xxhash64

from playtally.llm.blocks import (
    ROLLING_HASH_MULTIPLIER,
    TextBlock,
    sizes_to_offsets,
    group_sums,
    offsets_to_group_ids,
    splitmix64_finalise,
)

CHUNK_SYMBOLS = 8
SYMBOL_BITS = 8
_MAX_PRODUCTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash parameters: shingle size, Jaccard threshold and the signature length they require."""

    shingle_words: int
    threshold: Fraction
    chunks: int
    # Pairs above this Hamming distance are pruned without comparing their shingle sets.
    max_distance: int

    @classmethod
    def for_similarity(
        cls, shingle_words: int, threshold: float, miss_rate: float
    ) -> MinHashScheme:
        """Return the shortest scheme whose false negative rate at the threshold is at most ``miss_rate``."""
        if shingle_words < 1 or not 0.5 <= threshold <= 1 or not 0 < miss_rate < 1:
            raise ValueError(
                "need shingle_words >= 1, a threshold from 0.5 to 1 and a miss rate between 0 and 1"
            )
        mismatch_prob = (1 - threshold) * (1 - 2**-SYMBOL_BITS)
        chunk_miss_prob = _binomial_tail_probabilities(CHUNK_SYMBOLS, mismatch_prob)[1]
        n_chunks = next(
            count
            for count in itertools.count(1)
            if chunk_miss_prob**count <= 0.99 * miss_rate
        )
        distance_cutoff = int(
            np.argmax(
                _binomial_tail_probabilities(n_chunks * CHUNK_SYMBOLS, mismatch_prob)
                <= 0.01 * miss_rate
            )
        )
        return cls(
            shingle_words,
            Fraction(threshold).limit_denominator(10**6),
            n_chunks,
            max(distance_cutoff, 2 * n_chunks - 1),
        )

    @property
    def guaranteed_distance(self) -> int:
        """The distance within which signatures always share an index key. Most slightly beyond it do too."""
        return 2 * self.chunks - 1

    def similar(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair of sets meets the Jaccard threshold, using exact arithmetic."""
        return (
            intersection_sizes * self.threshold.denominator
            >= (size_sums - intersection_sizes) * self.threshold.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text offsets.

        ASCII letters are lowercased. A text shorter than a shingle yields one shingle, or none if it has no words.
        """
        block = TextBlock(pc.ascii_lower(texts))
        starts, ends = block.words()
        word_offsets = block.per_text(starts)
        text_ids = offsets_to_group_ids(word_offsets)
        positions = np.arange(len(starts))
        remaining_words = word_offsets[1:][text_ids] - positions
        word_hashes = np.concatenate(
            [block.hashes(starts, ends), np.zeros(self.shingle_words, np.uint64)]
        )
        shingles = np.zeros(len(positions), np.uint64)
        for shift in range(self.shingle_words):
            shingles = shingles * ROLLING_HASH_MULTIPLIER + word_hashes[
                shift : shift + len(positions)
            ] * (remaining_words > shift)
        is_shingle_start = (remaining_words >= self.shingle_words) | (
            positions == word_offsets[text_ids]
        )
        shingles = shingles[is_shingle_start]
        offsets = sizes_to_offsets(group_sums(is_shingle_start, word_offsets))
        for start, end in itertools.pairwise(offsets):
            shingles[start:end].sort()
        is_distinct = np.ones(len(shingles), bool)
        is_distinct[1:] = (np.diff(shingles) != 0) | (
            np.diff(text_ids[is_shingle_start]) != 0
        )
        return shingles[is_distinct], sizes_to_offsets(group_sums(is_distinct, offsets))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of signature symbols per shingle set. Empty sets get all zeros."""
        hashes = splitmix64_finalise(shingles).astype(np.uint32) | 1
        multipliers = (
            splitmix64_finalise(np.arange(1, self.chunks * CHUNK_SYMBOLS + 1)).astype(
                np.uint32
            )
            | 1
        )
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        symbols = np.zeros((len(offsets) - 1, len(multipliers)), np.uint8)
        batch_size = 1 + _MAX_PRODUCTS_PER_BATCH // max(len(hashes), 1)
        for start in range(0, len(multipliers), batch_size):
            permuted = multipliers[start : start + batch_size, None] * hashes
            min_hashes = np.minimum.reduceat(permuted, offsets[non_empty_rows], axis=1)
            symbols[non_empty_rows, start : start + batch_size] = splitmix64_finalise(
                min_hashes.T
            ).astype(np.uint8)
        return symbols

    def index_keys(self, chunk_index: Column, chunk: Column) -> Column:
        """Return a chunk's index keys: one per possible mismatch position, with that symbol masked out."""
        masks = (
            ~(np.int64(2**SYMBOL_BITS - 1) << np.arange(CHUNK_SYMBOLS) * SYMBOL_BITS)
        ).tolist()
        return array(
            *(
                xxhash64(chunk_index, lit(mask), chunk.bitwiseAND(mask))
                for mask in masks
            )
        )


def _binomial_tail_probabilities(n_symbols: int, mismatch_prob: float) -> np.ndarray:
    """Return, at each index ``k``, the probability that more than ``k`` of ``n_symbols`` independent symbols differ."""
    pmf = np.ones(1)
    for _ in range(n_symbols):
        pmf = np.convolve(pmf, [1 - mismatch_prob, mismatch_prob])
    return np.append(np.cumsum(pmf[::-1])[::-1][1:], 0.0)
