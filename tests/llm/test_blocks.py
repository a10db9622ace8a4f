"""Test the array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.blocks import TextBlock, to_code_point_offsets, split_into_blocks
from tests.llm.support import split_words

TEXTS = st.lists(
    st.text("ab é😀\x00\t\n\x0b\r\x1c", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_offsets_match_regex(texts):
    block = TextBlock(pa.array(["sliced off", *texts])[1:])
    starts, ends = block.words()
    words = [word for text in texts for word in split_words(text)]
    assert [
        block.data[start:end].tobytes().decode() for start, end in zip(starts, ends)
    ] == words
    assert np.diff(block.per_text(starts)).tolist() == [
        len(split_words(text)) for text in texts
    ]
    assert list(
        to_code_point_offsets(block.data, ends)
        - to_code_point_offsets(block.data, starts)
    ) == list(map(len, words))


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_match_iff_spans_are_equal(texts):
    block = TextBlock(pa.array(texts))
    lines = "\n".join(texts).split("\n")
    hashes = block.hashes(*block.lines()).tolist()
    assert (
        len(set(zip(lines, hashes, strict=True))) == len(set(lines)) == len(set(hashes))
    )


def test_blocks_cover_each_row_once_regardless_of_length():
    assert split_into_blocks(np.array([0, 3, 50, 0, 4, 4]), 10) == [
        slice(0, 2),
        slice(2, 5),
        slice(5, 6),
    ]
    assert split_into_blocks(np.array([], np.int64)) == []
