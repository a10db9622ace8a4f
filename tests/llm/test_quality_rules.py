"""Test the quality rules against a brute-force reference implementation."""

import random
from collections import Counter

import pytest

from playtally.llm.quality_rules import (
    NGRAM_COVERAGE_LIMITS,
    QualityRules,
    apply_quality_rules,
    drop_low_quality,
)
from playtally.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    generate_words,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_quality_metrics(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    word_chars = sum(map(len, words))
    first_line_index = {line: i for i, line in reversed(list(enumerate(lines)))}
    duplicate_lines = [
        line
        for i, line in enumerate(lines)
        if split_words(line) and first_line_index[line] < i
    ]

    def find_repeated_positions(ngram_size, include_first):
        ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
        counts = Counter(ngrams)
        first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1 and (include_first or first_index[ngram] < i)
        ]
        return {start + offset for start in starts for offset in range(ngram_size)}

    n_repeat_words = len(find_repeated_positions(8, include_first=True))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    line_coverage = sum(
        len(word) for line in duplicate_lines for word in split_words(line)
    ) / max(word_chars, 1)
    coverage = {
        n: sum(len(words[i]) for i in find_repeated_positions(n, False))
        / max(word_chars, 1)
        for n in NGRAM_COVERAGE_LIMITS
    }
    coverage_checks = [
        (line_coverage, 0.2),
        *((coverage[n], limit) for n, limit in NGRAM_COVERAGE_LIMITS.items()),
    ]
    within_limits = all(
        ratio <= max(limit, 100 / max(word_chars, 1))
        for ratio, limit in coverage_checks
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": n_repeat_words,
        "line_coverage": line_coverage,
        **{f"ngram_coverage_{n}": ratio for n, ratio in coverage.items()},
        "base_failed": base_failed,
        "kept": not base_failed and within_limits,
    }


def assert_matches_reference(result_df, texts):
    rows = index_by_id(result_df)
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = reference_quality_metrics(text)
        assert {name: rows[doc_id][name] for name in expected} == expected


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a ", "é# ", "b\n"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    words = generate_words(100_000, 1)
    texts += ["x " * 8, "x " * 9, " ".join(words + words[:9]), "y" * 700_000]
    assert_matches_reference(
        apply_quality_rules(make_documents(spark, texts)), dict(enumerate(texts))
    )


def test_quality_verdicts_match_reference_for_all_documents(spark, tiny_data):
    assert_matches_reference(
        quality_verdicts(spark, tiny_data),
        {row["doc_id"]: row["text"] for row in read_stored_rows(tiny_data)},
    )


def test_keeps_high_quality_documents_that_pass_base_rule(spark, small_data):
    verdicts = index_by_id(quality_verdicts(spark, small_data))
    high_quality_rows = [
        verdicts[row["doc_id"]]
        for row in read_stored_rows(small_data, "labels")
        if row["quality"] == 1
    ]
    assert sum(row.kept for row in high_quality_rows) >= 0.98 * sum(
        not row.base_failed for row in high_quality_rows
    )


def test_ngram_coverage_rejects_repetitive_text_that_passes_base_rule(spark):
    repetitive_text = " ".join(
        f"{word} buy cheap things here now" for word in generate_words(20, 2)
    )
    (row,) = apply_quality_rules(make_documents(spark, [repetitive_text])).collect()
    assert not row.base_failed and not row.kept
    assert (
        apply_quality_rules(
            make_documents(spark, [repetitive_text]),
            QualityRules(max_ngram_coverage={}),
        )
        .first()
        .kept
    )


def test_keeps_short_text_with_one_duplicate_line(spark):
    line = "seven words that are simply said twice"
    (row,) = apply_quality_rules(
        make_documents(spark, [f"{line}\n{' '.join(generate_words(9, 4))}\n{line}"])
    ).collect()
    assert row.line_coverage > 0.2 and row.kept


@pytest.mark.parametrize("copies", [0, 2])
def test_filtering_preserves_duplicate_rows_and_conflicting_columns(spark, copies):
    high_quality_doc = {"doc_id": None, "text": " ".join(generate_words(30, 3))}
    docs_df = with_conflicting_columns(
        make_documents(spark, [high_quality_doc, None] * copies), "kept", "n_words"
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter("text IS NOT NULL")
    )
