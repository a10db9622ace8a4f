"""Word-shape features for tokens: case, digits, length, preceding whitespace and cue words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.llm.blocks import (
    TextBlock,
    byte_lookup_table,
    to_code_point_offsets,
    offsets_to_group_ids,
)
from playtally.llm.crf import FEATURE_BITS

# Words that often indicate PII. Words in the same entry share a shape.
CUE_WORDS = (
    "token key secret password passwd bearer",
    "phone tel telephone mobile cell fax call",
    "mr mrs ms dr prof herr frau mme sr sra",
    "ssn passport",
    "at",
    "dot",
)

# Each template combines the shapes at these offsets from the current token.
_FEATURE_TEMPLATES = (
    (),
    (0,),
    (-1, 0),
    (0, 1),
    (-2, -1, 0),
    (-1, 0, 1),
    (0, 1, 2),
    (-3, 0),
    (-2, 0),
    (0, 2),
)
_CONTEXT_RADIUS = max(
    abs(offset) for template in _FEATURE_TEMPLATES for offset in template
)
_UPPER = 1
_DIGIT = 2
_HEX_LETTER = 4
_OTHER_LETTER = 8
_LOWER = 16
_CHAR_CLASS_FLAGS = (
    _UPPER * byte_lookup_table(string.ascii_uppercase)
    + _DIGIT * byte_lookup_table(string.digits)
    + _HEX_LETTER * byte_lookup_table("abcdefABCDEF")
    + _OTHER_LETTER
    * (
        byte_lookup_table(string.ascii_letters) & ~byte_lookup_table(string.hexdigits)
        | (np.arange(256) > 127)
    )
    + _LOWER * byte_lookup_table(string.ascii_lowercase)
).astype(np.uint8)
# Lower bounds of the token length buckets. Numbers use finer buckets than other words.
_NUMBER_LENGTHS = (2, 3, 4, 5, 6, 9, 12, 20)
_WORD_LENGTHS = (2, 20)
# Punctuation uses its ASCII code as its shape id.
_FIRST_CUE_SHAPE, _FIRST_WORD_SHAPE = 128, 256


class TokenFeatures:
    """Tokens (alphanumeric runs or single punctuation marks) and features for a text batch. Each line is a sequence."""

    def __init__(self, texts: pa.Array) -> None:
        self.block = TextBlock(texts)
        data = self.block.data
        byte_flags = _CHAR_CLASS_FLAGS[data]
        in_word, is_visible = byte_flags > 0, data > 0x20
        continues_word = np.append(False, in_word[1:] & in_word[:-1])[: len(data)]
        self.starts = np.flatnonzero(is_visible & ~continues_word)
        self.ends = np.flatnonzero(is_visible & ~np.roll(continues_word, -1)) + 1
        self.line_bounds = np.searchsorted(
            self.starts, np.append(self.block.lines()[0], len(data))
        )
        no_space_before = is_visible[self.starts - 1]
        self.features = self._features(2 * self._shapes(byte_flags) + no_space_before)

    def in_text(self, byte_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte offsets in the block to row indices and code point offsets within each row's text."""
        row_indices = np.searchsorted(self.block.bounds, byte_offsets, side="right") - 1
        char_offsets, text_starts = to_code_point_offsets(
            self.block.data, np.stack([byte_offsets, self.block.bounds[row_indices]])
        )
        return row_indices, char_offsets - text_starts

    def _shapes(self, byte_flags: np.ndarray) -> np.ndarray:
        """Compute shape ids. Punctuation and cue words have dedicated ids; other words use character classes and length."""
        lengths = self.ends - self.starts
        token_flags = np.bitwise_or.reduceat(byte_flags, self.starts).astype(np.uint32)
        has_digit = (token_flags & _DIGIT) > 0
        length_range = np.arange(max(*_NUMBER_LENGTHS, *_WORD_LENGTHS) + 1)
        bucket_lookup = np.stack(
            [
                np.digitize(length_range, _WORD_LENGTHS),
                np.digitize(length_range, _NUMBER_LENGTHS),
            ]
        ).astype(np.uint32)
        length_buckets = bucket_lookup[
            has_digit.view(np.uint8), np.minimum(lengths, length_range[-1])
        ]
        case_flags = np.where(
            token_flags & _LOWER,
            byte_flags[self.starts] & _UPPER | _LOWER,
            token_flags & _UPPER,
        )
        word_shapes = (
            _FIRST_WORD_SHAPE
            + 2 * _LOWER * length_buckets
            + np.where(has_digit, token_flags, case_flags)
        )
        shapes = np.where(token_flags, word_shapes, self.block.data[self.starts])
        cue_groups = self._cues()
        return np.where(cue_groups < 0, shapes, _FIRST_CUE_SHAPE + cue_groups)

    def _cues(self) -> np.ndarray:
        """Return each token's group index in ``CUE_WORDS``, or -1 if it is not a cue word."""
        # View the lowercased bytes as an array of alternating separators and tokens.
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.block.data | 0x20)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        cue_to_group = {
            word.encode(): group
            for group, words in enumerate(CUE_WORDS)
            for word in words.split()
        }
        cue_indices = (
            pc.index_in(segments, pa.array(cue_to_group, pa.large_binary()))
            .fill_null(len(cue_to_group))
            .to_numpy()[1::2]
        )
        return np.array([*cue_to_group.values(), -1], np.int32)[cue_indices]

    def _features(self, shapes: np.ndarray) -> np.ndarray:
        """Compute one hashed feature per template and token, padding both ends of each line with shape 0."""
        token_positions = np.arange(
            len(shapes)
        ) + _CONTEXT_RADIUS * offsets_to_group_ids(self.line_bounds)
        width = len(shapes) + _CONTEXT_RADIUS * len(self.line_bounds)
        padded = np.zeros(width + 2 * _CONTEXT_RADIUS, np.uint32)
        padded[token_positions + _CONTEXT_RADIUS] = shapes
        features = np.empty((len(_FEATURE_TEMPLATES), len(shapes)), np.uint32)
        for template_index, template in enumerate(_FEATURE_TEMPLATES):
            hashes = np.full(width, template_index + 1, np.uint32)
            for offset in template:
                hashes = (
                    (hashes << 11 ^ hashes >> 15)
                    + padded[_CONTEXT_RADIUS + offset :][:width]
                ) * np.uint32(0x9E3779B1)
            features[template_index] = (hashes >> (32 - FEATURE_BITS))[token_positions]
        return features
