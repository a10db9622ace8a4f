"""Byte-level BPE encoding and decoding, implemented as a tree reduction.

Encodings form a monoid: the encodings of two byte strings can be joined into the encoding of their
concatenation. Each piece of text is split in half, the halves are encoded recursively, and the results are joined.

The join relies on one invariant. A token pair is *stable* if re-encoding its bytes gives the same two tokens.
A sequence is the encoding of its bytes if and only if every adjacent pair is stable: the first merge to cross
a token boundary would also occur when encoding those two tokens alone. A join therefore re-encodes a window
around the boundary and doubles it until both edges are stable, which guarantees that the tokens outside the
window are final.

Halves, windows and token pairs repeat far more often than words do, so each worker caches them. No shuffle is
needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Callable, Hashable, Iterable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from playtally.llm.blocks import (
    sizes_to_offsets,
    to_list_array,
    map_blocks,
    to_struct_array,
)
from playtally.llm.columns import with_struct_fields

# The pre-tokenisation pattern that the public 50k rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCAB_SIZE = sys.maxunicode

_LEAF_BYTES = 4
_MAX_CACHE_ENTRIES = 170_000
_MAX_CACHE_KEY_LENGTH = 64
_DECODE_BATCH_SIZE = 1 << 18

# One character per token, whose code point is the token's rank. Strings are cheap to slice, join and look up.
Tokens = str


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a vocabulary from a local rank file with one base64-encoded token and its rank per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column. Each match of ``pattern`` is encoded separately, with no special tokens.

    Null or empty text produces no tokens. Rows are encoded independently and without truncation, so duplicate
    rows get the same ids. Other columns are preserved; an existing ``token_ids`` column is overwritten.
    """
    return docs.withColumn(
        "token_ids",
        map_blocks(
            text, "array<int>", _make_encoder(docs.sparkSession, ranks, pattern)
        ),
    )


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a binary ``decoded`` column.

    A null or empty array decodes to empty bytes. An array with a null or out-of-vocabulary id decodes to null.
    Other columns are preserved; an existing ``decoded`` column is overwritten.
    """
    return df.withColumn(
        "decoded", arrow_udf(_make_decoder(df.sparkSession, ranks), "binary")(token_ids)
    )


def encode_and_decode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
) -> DataFrame:
    """Compute ``decode(encode(docs))`` with one Python worker per task instead of two, for round-trip checks."""
    encoder = _make_encoder(docs.sparkSession, ranks, pattern)
    decoder = _make_decoder(docs.sparkSession, ranks)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encoder(texts)
        return to_struct_array(token_ids=ids, decoded=decoder(ids))

    return with_struct_fields(
        docs, map_blocks(text, "token_ids array<int>, decoded binary", round_trip)
    )


class TreeEncoder:
    """Divide-and-conquer BPE encoder with bounded caches for short inputs."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        token_to_bytes = {chr(rank): token for token, rank in ranks.items()}
        self._merged_again = _BoundedCache(
            lambda tokens: merge_by_rank(
                b"".join(map(token_to_bytes.get, tokens)), ranks
            )
        )
        self._reduced = _BoundedCache(self.reduce)
        self._pieces = _BoundedCache(self._encode_piece)

    def encode(self, pieces: Iterable[str]) -> Tokens:
        """Encode each piece and concatenate the tokens in order."""
        return "".join(map(self._pieces.__getitem__, pieces))

    def reduce(self, data: bytes) -> Tokens:
        """Encode ``data`` recursively, giving the same result as ``merge_by_rank``."""
        if len(data) <= _LEAF_BYTES:
            return merge_by_rank(data, self._ranks)
        middle = len(data) // 2
        return self.join(self._reduced[data[:middle]], self._reduced[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        merge_cache = self._merged_again
        if merge_cache[boundary_pair := left[-1:] + right[:1]] == boundary_pair:
            return left + right
        lookbehind = lookahead = 1
        while True:
            prefix = left[:-lookbehind]
            window = merge_cache[left[-lookbehind:] + right[:lookahead]]
            suffix = right[lookahead:]
            if prefix and merge_cache[edge_pair := prefix[-1] + window[0]] != edge_pair:
                lookbehind *= 2
            elif (
                suffix and merge_cache[edge_pair := window[-1] + suffix[0]] != edge_pair
            ):
                lookahead *= 2
            else:
                return prefix + window + suffix

    def _encode_piece(self, piece: str) -> Tokens:
        """Encode one piece. An exact vocabulary match is used directly, even if merging would not produce it."""
        data = piece.encode()
        return chr(self._ranks[data]) if data in self._ranks else self.reduce(data)


def merge_by_rank(data: bytes, ranks: Mapping[bytes, int]) -> Tokens:
    """Starting from single bytes, repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties."""
    size = len(data)
    end_by_start = {start: start + 1 for start in range(size)}
    start_by_end = list(range(-1, size))
    candidates = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := data[i : i + 2]) in ranks
    ]
    heapq.heapify(candidates)
    while candidates:
        _, start, boundary, end = heapq.heappop(candidates)
        if end_by_start.get(start) != boundary or end_by_start.get(boundary) != end:
            continue
        del end_by_start[boundary]
        end_by_start[start], start_by_end[end] = end, start
        if (
            start > 0
            and (rank := ranks.get(data[start_by_end[start] : end])) is not None
        ):
            heapq.heappush(candidates, (rank, start_by_end[start], start, end))
        if (
            end < size
            and (rank := ranks.get(data[start : end_by_start[end]])) is not None
        ):
            heapq.heappush(candidates, (rank, start, end, end_by_start[end]))
    return "".join([chr(ranks[data[start:end]]) for start, end in end_by_start.items()])


class _BoundedCache(dict):
    """Cache that computes values on a miss, stores them only for short keys, and is cleared when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


def _make_encoder(
    spark: SparkSession, ranks: Mapping[bytes, int], pattern: str
) -> Callable[[pa.Array], pa.Array]:
    _validate_ranks(ranks)
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("the split pattern must not have capturing groups")
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its caches.
    broadcast_state = spark.sparkContext.broadcast({"ranks": dict(ranks)})

    def encode_block(texts: pa.Array) -> pa.Array:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TreeEncoder(
                broadcast_state.value["ranks"]
            )
        pieces = (
            splitter.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        encoded = list(map(broadcast_state.value["encoder"].encode, pieces))
        ids = np.frombuffer(
            "".join(encoded).encode("utf-32-le", "surrogatepass"), "<i4"
        )
        return to_list_array(ids, sizes_to_offsets(list(map(len, encoded))))

    return encode_block


def _make_decoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[pa.Array], pa.Array]:
    _validate_ranks(ranks)
    id_to_bytes = {rank: token for token, rank in ranks.items()}
    unknown_id = max(ranks.values()) + 1
    broadcast_vocab = spark.sparkContext.broadcast(
        pa.array(map(id_to_bytes.get, range(unknown_id + 1)), pa.binary())
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        """Decode a batch, recursively halving it to limit the number of tokens decoded at once."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        if len(ids) > 1 and sizes.sum() > _DECODE_BATCH_SIZE:
            return pa.concat_arrays(
                [decode_batch(ids[: len(ids) // 2]), decode_batch(ids[len(ids) // 2 :])]
            )
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = broadcast_vocab.value.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        return pc.binary_join(to_list_array(token_bytes, sizes_to_offsets(sizes)), b"")

    return decode_batch


def _validate_ranks(ranks: Mapping[bytes, int]) -> None:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must have a token for every byte")
    if not 0 <= min(ranks.values()) <= max(ranks.values()) < MAX_VOCAB_SIZE:
        raise ValueError(f"ranks must be from 0 to {MAX_VOCAB_SIZE - 1}")
