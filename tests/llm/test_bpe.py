"""Test the BPE tree encoder against tiktoken and a naive implementation, and test encode/decode round trips."""

import itertools
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import bpe
from playtally.llm.queries import load_multilingual_ranks, token_round_trips
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    sha256,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

SHORT_STRINGS = [
    bytes(letters)
    for size in range(2, 6)
    for letters in itertools.product(b"ab", repeat=size)
]


@pytest.fixture(scope="module")
def ranks():
    return load_multilingual_ranks()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_bpe_merge(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(itertools.pairwise(parts))
        if a + b in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return "".join(chr(ranks[part]) for part in parts)


@given(
    st.lists(st.sampled_from(SHORT_STRINGS), unique=True, min_size=8),
    st.text("ab", max_size=60),
)
@settings(deadline=None, database=None, max_examples=500)
def test_tree_encoder_matches_reference_for_any_ranks(tokens, text):
    ranks = {token: rank for rank, token in enumerate([b"a", b"b", *tokens])}
    assert bpe.TreeEncoder(ranks).reduce(text.encode()) == reference_bpe_merge(
        text.encode(), ranks
    )


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, ranks, expected_ids
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's  I'LL  \n\n x \x1f\x1f y",
        "a" * 30_001,
        " " * 5001,
        "=-" * 5000,
    ]
    texts += ["".join(rng.choices("etaoinshrü", k=20_000)), "some words, " * 60_000]
    texts += [
        "".join(chr(rng.choice([32, rng.randrange(0x500)])) for _ in range(200))
        for _ in range(100)
    ]
    result_df = bpe.decode(bpe.encode(make_documents(spark, texts), ranks), ranks)
    assert collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_query_encodes_full_table(spark, small_data, expected_ids):
    encoded = [
        (row["doc_id"], row["text"], expected_ids(row["text"]))
        for row in read_stored_rows(small_data)
    ]
    assert collect_sorted_rows(token_round_trips(spark, small_data)) == sort_rows(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    )


def test_unknown_ids_decode_to_null_and_empty_input_to_empty_bytes(spark, ranks):
    input_ids = [None, [], [ranks[b"a"]], [0, -1], [10**6], [None]]
    decoded_df = bpe.decode(
        spark.createDataFrame(enumerate(input_ids), "row int, token_ids array<int>"),
        ranks,
    )
    assert [data for _, data in collect_sorted_rows(decoded_df, "row", "decoded")] == [
        b"",
        b"",
        b"a",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_duplicate_rows_conflicting_columns_and_empty_input(
    spark, ranks, copies
):
    docs_df = with_conflicting_columns(
        make_documents(spark, [{"doc_id": None, "text": "a"}] * copies),
        "token_ids",
        "decoded",
    )
    result_df = bpe.decode(bpe.encode(docs_df, ranks), ranks)
    assert result_df.columns == docs_df.columns
    assert (
        collect_sorted_rows(result_df, "token_ids", "decoded")
        == [([ranks[b"a"]], b"a")] * copies
    )


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(make_documents(spark, []), {b"a": 0})
