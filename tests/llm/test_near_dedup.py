"""Test near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm.minhash import MinHashScheme
from playtally.llm.near_dedup import (
    find_candidate_clusters,
    drop_near_duplicates,
    find_near_duplicates,
)
from playtally.llm.queries import near_copies
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

SCHEME = MinHashScheme.for_similarity(3, 0.85, 1e-6)


def reference_near_dedup(texts, shingle_size=3, threshold_pct=85):
    shingles = {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        )
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {""}
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in itertools.combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            min_root, max_root = sorted([component[left], component[right]])
            component = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in component.items()
    ]


def replace_random_words(words, num_edits, rng):
    positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"x{rng.randrange(3)}" if i in positions else word
        for i, word in enumerate(words)
    )


def test_query_finds_connected_components_of_full_table(spark, tiny_data):
    expected = reference_near_dedup(
        {row["doc_id"]: row["text"] for row in read_stored_rows(tiny_data)}
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert collect_sorted_rows(near_copies(spark, tiny_data)) == expected


def test_handles_transitive_matches_threshold_boundary_and_edge_case_texts(spark):
    words = generate_words(400, 1)
    long_doc_words = generate_words(90_000, 2)
    chained_texts = [
        " ".join(words[start : start + 102]) for start in range(100, 290, 8)
    ]
    boundary_texts = [
        " ".join(words[:102]),
        " ".join(words[:87]),
        " ".join(long_doc_words[:102]),
        " ".join(long_doc_words[:86]),
    ]
    long_texts = [
        " ".join(long_doc_words),
        " ".join(long_doc_words[1000:]),
        " ".join(long_doc_words[:70_000] + generate_words(20_000, 3)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE TWO",
        "É",
        "é",
        *reversed(chained_texts),
        *boundary_texts,
        *long_texts,
    ]
    assert collect_sorted_rows(
        find_near_duplicates(make_documents(spark, texts), 3, 0.85)
    ) == reference_near_dedup(dict(enumerate(texts)))


def test_finds_all_matches_in_cluster_spanning_many_tiles(spark, as_if_huge):
    rng = random.Random(4)
    words = generate_words(150, 4)
    texts = [
        replace_random_words(words, rng.randint(1, 6), rng) for _ in range(150)
    ] + ["the same few words"] * 80
    expected = reference_near_dedup(dict(enumerate(texts)))
    assert 20 < sum(is_kept for *_, is_kept in expected) < 120
    assert (
        collect_sorted_rows(
            find_near_duplicates(
                make_documents(spark, texts), 3, 0.85, tile_shingles=4000
            )
        )
        == expected
    )


def test_finds_near_duplicates_among_texts_sharing_boilerplate(spark):
    boilerplate = generate_words(100, 7)
    texts = [
        " ".join(boilerplate + generate_words(22, 100 + seed % 55)[: 22 - seed // 55])
        for seed in range(60)
    ]
    expected = reference_near_dedup(dict(enumerate(texts)))
    assert sum(is_kept for *_, is_kept in expected) == 55
    assert (
        collect_sorted_rows(
            find_near_duplicates(
                make_documents(spark, texts), 3, 0.85, tile_shingles=300
            )
        )
        == expected
    )


def test_index_clusters_all_signatures_within_guaranteed_distance(spark):
    rng, rows = np.random.default_rng(5), []
    for pair in range(100):
        signature = rng.integers(0, 256, (SCHEME.chunks, 8), np.uint8)
        # Worst case: two mismatches in every chunk but one.
        mismatches = rng.permuted(
            np.tile(np.uint8([1, 1, 0, 0, 0, 0, 0, 0]), (SCHEME.chunks, 1)), axis=1
        )
        mismatches[pair % SCHEME.chunks, mismatches[pair % SCHEME.chunks].argmax()] = 0
        assert mismatches.sum() == SCHEME.guaranteed_distance
        rows += [
            (
                2 * pair + side,
                (signature ^ mismatches * side * 129).view("<i8").ravel().tolist(),
            )
            for side in (0, 1)
        ]
    members = defaultdict(set)
    for cluster_id, node in find_candidate_clusters(
        spark.createDataFrame(rows, "node long, signature array<long>"), SCHEME
    ).collect():
        members[cluster_id].add(node)
    assert members == {2 * pair: {2 * pair, 2 * pair + 1} for pair in range(100)}


def test_signature_distances_are_binomial_as_miss_rate_assumes():
    texts = [
        " ".join(generate_words(202, seed)[:size])
        for seed in range(1500)
        for size in (202, 172)
    ]
    signatures = SCHEME.signatures(*SCHEME.shingle_sets(pa.array(texts)))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    mismatch_prob = 0.15 * 255 / 256
    assert distances.mean() == pytest.approx(
        signatures.shape[1] * mismatch_prob, rel=0.03
    )
    assert distances.var() == pytest.approx(
        signatures.shape[1] * mismatch_prob * (1 - mismatch_prob), rel=0.12
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    words = generate_words(100, 6)
    rows = [(None, words), (2, words), (2, words), (9, words[1:]), (9, words[1:])]
    docs_df = make_documents(
        spark,
        [{"doc_id": doc_id, "text": " ".join(doc_words)} for doc_id, doc_words in rows],
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "node", "n_shingles")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "node") == [
        (None, "mine"),
        (2, "mine"),
        (2, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
