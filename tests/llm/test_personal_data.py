"""Test PII pattern matching against reference regexes, and the tagger against brute-force enumeration and unseen values.

All addresses, numbers, names and keys in this module are synthetic test data.
"""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from playtally.llm.blocks import sizes_to_offsets
from playtally.llm.crf import LinearChainCRF, forward_backward
from playtally.llm.personal_data import find_personal_data, fit_tagger, redact_spans
from playtally.llm.reports import compute_span_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    sha256,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_matches(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            luhn_sum = sum(
                int(part)
                for i, digit in enumerate(digits[::-1])
                for part in str(int(digit) * (1 + i % 2))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def make_labelled_example(rng):
    def make_filler_text():
        return " ".join(
            rng.choices("The über word, of text. a Page 12".split(), k=rng.randrange(6))
        )

    kind, prefix, value, suffix = rng.choice(
        [
            ("secret", 'token = "', rng.randbytes(20).hex(), '"'),
            ("phone", "", f"({rng.randint(200, 999)}) 555-01{rng.randint(10, 99)}", ""),
            ("name", "Dr. ", rng.choice(["Aldane", "Birkow", "Corvey"]), " said"),
            (None, "commit ", rng.randbytes(20).hex(), ""),
        ]
    )
    head = f"{make_filler_text()} {prefix}"
    return f"{head}{value}{suffix} {make_filler_text()}", (
        [(kind, len(head), len(head + value))] if kind else []
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    examples = [make_labelled_example(rng) for _ in range(400)] + [
        (None, None),
        ("", None),
    ]
    return fit_tagger(spark.createDataFrame(examples, LABELLED_SCHEMA))


def test_pattern_matches_agree_with_reference_regexes(spark, small_data, tagger):
    rng = random.Random(2)
    fragments = [*"a@..- +_(1", "25", "256", "007", "é", "4111 1111 1111 1111", "b@c.d"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ]
    texts += ["1.2.3.4.5.6.7.8 1.2.3.999.4", "😀 " * 1_200_000 + "a@b.c"]
    texts += [row["text"] for row in read_stored_rows(small_data)]
    result = index_by_id(
        compute_span_digests(find_personal_data(make_documents(spark, texts), tagger))
    )
    for doc_id, text in enumerate(texts):
        expected, row = [
            ":".join(map(str, match)) for match in find_reference_matches(text)
        ], result[doc_id]
        assert row.base_sha256 == sha256(",".join(expected)), text
        assert set(expected) <= set(row.spans.split(","))
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PATTERNS
        )


def test_long_character_runs_are_scanned_in_linear_time(spark, tagger):
    texts = ["a" * 500_000 + " @", "1" * 500_000 + ".2", "0" * 9000 + ".1.1.1"]
    digests_df = compute_span_digests(
        find_personal_data(make_documents(spark, texts), tagger)
    )
    assert collect_sorted_rows(digests_df, "doc_id", "n_email", "n_ip") == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 1),
    ]


def test_tagger_detects_unseen_values_and_ignores_hard_negatives(spark, tagger):
    rng = random.Random(3)
    texts, spans = zip(*(make_labelled_example(rng) for _ in range(300)))
    result = index_by_id(find_personal_data(make_documents(spark, texts), tagger))
    assert (
        sum(
            [span[:3] for span in result[doc_id].spans] == expected
            for doc_id, expected in enumerate(spans)
        )
        >= 297
    )


def test_preserves_pattern_matches_and_redacts_all_spans(spark, tagger):
    docs_df = make_documents(
        spark,
        [
            "é Dr. Birkow said +1 (212) 555-0100, a@1.2.3.4\n(212) 555-0101 of",
            "clean",
            None,
        ],
    )
    redacted_df = find_personal_data(docs_df, tagger).select(
        "doc_id", redact_spans(col("text"), col("spans"))
    )
    assert collect_sorted_rows(redacted_df) == [
        (0, "é Dr. [name] said [phone], [email]\n[phone] of"),
        (1, "clean"),
        (2, None),
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_no_training_data_duplicates_conflicting_columns_and_empty_input(
    spark, copies
):
    docs_df = with_conflicting_columns(
        make_documents(spark, [{"doc_id": None, "text": "a@b.c"}, None] * copies),
        "spans",
    )
    tagged_df = find_personal_data(
        docs_df.repartition(4), fit_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    )
    assert tagged_df.columns == docs_df.columns
    assert (
        collect_sorted_rows(tagged_df, "spans")
        == [([],)] * copies + [([("email", 0, 5, True)],)] * copies
    )


def path_score(path, scores, transitions):
    label_pairs = zip((0, *path), path)
    return sum(
        scores[i, label] + transitions[prev_label, label]
        for i, (prev_label, label) in enumerate(label_pairs)
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(4)
    model = LinearChainCRF(rng.normal(size=(50, 3)), rng.normal(size=(3, 3)))
    offsets = sizes_to_offsets(rng.integers(0, 7, 40))
    features = rng.integers(0, 50, (2, offsets[-1]))
    labels = model.decode(features, offsets)
    scores = model.emissions[features].sum(axis=0)
    for start, end in itertools.pairwise(offsets):
        paths = itertools.product(range(3), repeat=end - start)
        best_path = max(
            paths, key=lambda path: path_score(path, scores[start:], model.transitions)
        )
        assert tuple(labels[start:end]) == best_path


def test_forward_backward_matches_brute_force_expectations():
    rng = np.random.default_rng(5)
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    weights = {
        path: np.exp(path_score(path, scores, transitions))
        for path in itertools.product(range(3), repeat=4)
    }
    marginals = np.zeros((4, 3))
    transition_counts = np.zeros((3, 3))
    for path, weight in weights.items():
        marginals[range(4), path] += weight / sum(weights.values())
        np.add.at(
            transition_counts, ((0, *path[:-1]), path), weight / sum(weights.values())
        )
    actual = forward_backward(
        scores, transitions, [slice(step, step + 1) for step in range(4)]
    )
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )
