"""Test exact deduplication against a reference that groups by whitespace-normalized text."""

import random
import re
from collections import defaultdict

import pytest

from playtally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    sha256,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sort_rows(
        (member_id, ids[0], len(ids), member_id == ids[0], sha256(text))
        for text, ids in groups.items()
        for member_id in ids
    )


@pytest.mark.parametrize(
    ("chunk_words", "hash_bits"), [(128, 64), (2, 2)], ids=["usual", "colliding"]
)
def test_groups_equal_texts_despite_hash_collisions(
    spark, either_scale, chunk_words, hash_bits
):
    rng = random.Random(1)
    texts = (
        EDGE_CASE_TEXTS * 2
        + ["".join(rng.choices("ab  \n", k=rng.randrange(9))) for _ in range(300)]
        + ["hot"] * 150
    )
    result_df = find_exact_duplicates(
        make_documents(spark, texts), chunk_words, hash_bits
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_exact_dedup(texts)


def test_compares_long_texts_in_full_and_in_order(spark):
    words = generate_words(60_000, 2)
    texts = [
        " ".join(words),
        "\n".join(words),
        " ".join([*words[:-1], "other"]),
        " ".join(words[500:] + words[:500]),
    ]
    result_df = find_exact_duplicates(make_documents(spark, texts))
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_exact_dedup(texts)
    assert all(
        300 < n_chunks < 700
        for (n_chunks,) in collect_sorted_rows(result_df, "n_chunks")
    )


def test_duplicate_rows_count_once_and_null_ids_sort_last(spark):
    rows = [
        (None, "a"),
        (7, "a"),
        (7, "a"),
        (7, "b"),
        (3, "b"),
        (None, "c"),
        (None, "c"),
    ]
    docs_df = make_documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(
        [
            (None, 7, 2, False),
            (7, 7, 2, True),
            (7, 3, 2, False),
            (3, 3, 2, True),
            (None, None, 1, True),
        ]
    )
    conflicting_df = with_conflicting_columns(
        docs_df, "kept", "text_sha256", "hash", "chunk"
    )
    deduped_df = drop_exact_duplicates(conflicting_df)
    assert deduped_df.columns == conflicting_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == [
        (None, "c", "mine"),
        (3, "b", "mine"),
        (7, "a", "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
