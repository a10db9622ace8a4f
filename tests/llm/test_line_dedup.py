"""Test winnowing-based line deduplication against a brute-force comparison of all runs of lines."""

import random

import pytest

from playtally.llm.line_dedup import remove_repeated_runs
from playtally.llm.queries import texts_without_repeated_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_line_dedup(texts, min_run=3, min_words=50):
    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        non_blank_lines = [
            (line_no, stripped)
            for line_no, line in enumerate(lines)
            if (stripped := line.strip(" \t\x0b\x0c\r"))
        ]
        removed = set()
        for length in range(1, min_run + 1):
            for start in range(len(non_blank_lines) - length + 1):
                line_numbers, run = zip(*non_blank_lines[start : start + length])
                if run in seen and (
                    length == min_run or len(split_words(" ".join(run))) >= min_words
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(run)
        cleaned_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result.append((doc_id, text and cleaned_text, len(lines), sorted(removed)))
    return result


@pytest.mark.parametrize(("min_run", "gram_lines"), [(3, 1), (5, 2), (1, 1)])
def test_winnowing_finds_all_repeated_runs(spark, either_scale, min_run, gram_lines):
    rng = random.Random(min_run)
    lines = ["a", "b", "c", "d", " a\r", "", "é"]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(lines, k=rng.randrange(16))) for _ in range(150)
    ]
    texts += [f"own {i}\nall\nrights\nare\nhereby\nreserved" for i in range(80)]
    cleaned_df = remove_repeated_runs(make_documents(spark, texts), min_run, gram_lines)
    expected = reference_line_dedup(dict(enumerate(texts)), min_run)
    assert (
        collect_sorted_rows(cleaned_df, "doc_id", "text", "n_lines", "removed_lines")
        == expected
    )


def test_removes_long_repeated_passages_of_one_or_two_lines(spark, either_scale):
    # All passages are synthetic.
    long_line, short_line, first_line, second_line = (
        " ".join(generate_words(count, count)) for count in (50, 49, 20, 30)
    )
    cases = [
        (
            f"title\n{long_line}\nfirst\n{short_line}\nsecond\n{first_line}\n{second_line}",
            [],
        ),
        (f"before\n{long_line}\nafter", [1]),
        (long_line, [0]),
        (f"title\n {long_line}\r\nown", [0, 1]),
        (f"{first_line}\n{second_line}", [0, 1]),
        (f"above\n{first_line}\n\n{second_line}\nbelow", [1, 2, 3]),
        (short_line, []),
        (f"{second_line}\n{first_line}", []),
        (f"{second_line}\n{first_line}", [0, 1]),
        (f"{long_line} more\nbetween\n{long_line} more", [2]),
    ]
    cleaned_df = remove_repeated_runs(
        make_documents(spark, [text for text, _ in cases])
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "removed_lines") == [
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if line_no not in removed_lines
            ),
            removed_lines,
        )
        for doc_id, (text, removed_lines) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    ("min_run", "gram_lines", "min_words"), [(3, 1, 6), (5, 2, 11)]
)
def test_finds_all_repeated_runs_meeting_min_words(
    spark, min_run, gram_lines, min_words
):
    rng = random.Random(min_run)
    lines = [" ".join(generate_words(count, count)) for count in range(9)]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(lines, k=rng.randrange(10))) for _ in range(150)
    ]
    cleaned_df = remove_repeated_runs(
        make_documents(spark, texts), min_run, gram_lines, min_words=min_words
    )
    expected = reference_line_dedup(dict(enumerate(texts)), min_run, min_words)
    assert (
        collect_sorted_rows(cleaned_df, "doc_id", "text", "n_lines", "removed_lines")
        == expected
    )


def test_removes_repeated_run_at_end_of_long_text(spark):
    lines = generate_words(30_000, 1)
    texts = ["\n".join(lines[-4000:]), "\n".join(lines)]
    assert collect_sorted_rows(
        remove_repeated_runs(make_documents(spark, texts)), "doc_id", "text"
    )[1] == (1, "\n".join(lines[:-4000]))


def test_query_cleans_full_table(spark, small_data):
    expected = reference_line_dedup(
        {row["doc_id"]: row["text"] for row in read_stored_rows(small_data)}
    )
    assert any(removed for *_, removed in expected)
    assert collect_sorted_rows(texts_without_repeated_runs(spark, small_data)) == [
        (*row, len(removed_lines)) for *row, removed_lines in expected
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [{"doc_id": doc_id, "text": "a\nb\nc"} for doc_id in (None, 5, 5)]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "n_lines", "document", "fingerprint"
    )
    cleaned_df = remove_repeated_runs(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "removed_lines"]
    expected = [(None, "", 3, "mine")] + [(5, "a\nb\nc", 3, "mine")] * 2
    assert (
        collect_sorted_rows(cleaned_df, "doc_id", "text", "n_lines", "document")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(make_documents(spark, [])).isEmpty()
