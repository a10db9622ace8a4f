"""Vectorised processing of many texts within a task, using a single UTF-8 byte buffer.

A ragged array is a flat array plus its *offsets*: group ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from playtally.llm.columns import null_to_empty

# Target block size. Intermediate arrays use a few dozen times this much memory. Longer texts are never split.
BLOCK_BYTES = 1 << 19
# Odd multiplier for rolling hashes: 2^64 divided by the golden ratio.
ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextBlock:
    """Concatenated texts, each terminated by a newline so that no word or line spans two of them."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = to_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Return the offsets that group sorted byte positions by text."""
        return np.searchsorted(positions, self.bounds)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(self.per_text(np.flatnonzero(mask)))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word."""
        return find_true_runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each line, excluding the newline."""
        ends = np.flatnonzero(self.data == 0x0A)
        return np.concatenate([[0], ends + 1])[:-1], ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (ends - starts + 7) >> 3
        relative_offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
        chunk_starts = np.repeat(starts, chunk_counts) + relative_offsets
        excess_bits = np.maximum(
            chunk_starts + 8 - np.repeat(ends, chunk_counts), 0
        ).astype(np.uint64) << np.uint64(3)
        chunk_hashes = splitmix64_finalise(
            (uint64_view[chunk_starts] << excess_bits)
            + (relative_offsets + 1).astype(np.uint64) * ROLLING_HASH_MULTIPLIER
        )
        return splitmix64_finalise(
            group_sums(chunk_hashes, sizes_to_offsets(chunk_counts))
            + (ends - starts).astype(np.uint64)
        )


def map_blocks(
    text: Column | str,
    result_type: str,
    block_fn: Callable[[pa.Array], pa.Array],
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``block_fn`` to blocks of whole texts, returning one value per text. Nulls are passed as empty strings."""

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                block_fn(texts[row_slice])
                for row_slice in split_into_blocks(pc.binary_length(texts), block_bytes)
            )

    # The UDF is deterministic. Marking it nondeterministic only stops Spark from re-evaluating it in a filter.
    return process_batches.asNondeterministic()(make_valid_utf8(null_to_empty(text)))


def split_into_blocks(
    sizes: np.ndarray | pa.Array, block_bytes: int = BLOCK_BYTES
) -> list[slice]:
    """Split rows of the given sizes into contiguous slices of about ``block_bytes`` each."""
    block_ids = np.cumsum(sizes, dtype=np.int64) // block_bytes
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return list(
        itertools.starmap(slice, itertools.pairwise([*block_starts, len(sizes)]))
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


def to_code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero((data & 0xC0) == 0x80), byte_offsets
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    cumulative_sizes = np.cumsum(sizes)
    return np.concatenate([np.zeros(1, cumulative_sizes.dtype), cumulative_sizes])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group of integers or booleans. Empty groups sum to zero."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``sizes[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as dense, zero-based integer codes in order of first appearance."""
    return pc.dictionary_encode(pa.array(keys)).indices.to_numpy()


def duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Flag every occurrence of a code after its first. ``codes`` must come from ``factorize``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
