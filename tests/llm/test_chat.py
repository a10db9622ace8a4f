"""Test chat formatting and its round trip. All turns here are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from playtally.llm.chat import ChatTemplate, format_conversations
from playtally.llm.reports import compute_conversation_digests
from playtally.llm.tables import CONVERSATIONS_SCHEMA, read_conversations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sha256,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

DIGESTS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_escapes_markers_and_measures_loss_spans_in_code_points(spark):
    rows = [(1, 1, "assistant", "[/INST] é"), (1, 0, "user", r"😀</s><\/s> a\b")]
    (row,) = format_conversations(
        spark.createDataFrame(rows, CONVERSATIONS_SCHEMA)
    ).collect()
    assert (
        row.formatted
        == r"[INST]user[/INST]😀<\/s><\\/s> a\b</s>[INST]assistant[/INST][\/INST] é</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"[\/INST] é"
    ]


@pytest.mark.parametrize(
    ("template", "part_turns"),
    [(ChatTemplate(), 1024), (ChatTemplate("<|who|>", "<|says|>\n", "<|end|>"), 3)],
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template, part_turns):
    rng = random.Random(1)
    fragments = [
        *template.markers,
        *(marker[1:] for marker in template.markers),
        "<",
        "[",
        "\\",
        "$1",
        "é",
        "\n",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(400)
    ]
    texts.append("</s>é" * 150_000)
    roles = ["user", "assistant", "assistant", None, template.end_turn]
    turns = [None, -1, 0, 0, 1, 2, 5000]
    rows = [
        (rng.choice([None, *range(30)]), rng.choice(turns), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:20]
    input_df = with_conflicting_columns(
        spark.createDataFrame(rows, CONVERSATIONS_SCHEMA),
        "formatted",
        "part",
        "place",
        "turns",
    )
    parts_df = format_conversations(input_df, template, part_turns=part_turns)
    assert parts_df.agg(F.max("n_turns")).first()[0] <= part_turns
    assert collect_sorted_rows(
        compute_conversation_digests(parts_df, template), *DIGESTS
    ) == sort_rows(expected_digests(rows))


def test_each_part_reports_conversation_part_count(spark, either_scale):
    turns = {1: [0, 1], 2: [0, 1, 2, 9], 3: [0] * 3, 4: [None], None: [0, None]}
    rows = [
        (conv_id, turn, "assistant", "é😀</s>")
        for conv_id, turn_numbers in turns.items()
        for turn in turn_numbers
    ]
    parts_df = format_conversations(
        spark.createDataFrame(rows, CONVERSATIONS_SCHEMA), part_turns=2
    )
    part_counts = {1: 1, 2: 3, 3: 2, 4: 1, None: 2}
    assert collect_sorted_rows(parts_df, "conv_id", "n_parts") == sort_rows(
        entry for entry in part_counts.items() for _ in range(entry[1])
    )
    digests_df = compute_conversation_digests(parts_df)
    assert collect_sorted_rows(digests_df, *DIGESTS) == sort_rows(
        expected_digests(rows)
    )
    assert {dtype for _, dtype in digests_df.dtypes} == {"bigint", "string"}


def test_full_table_round_trips(spark, small_data):
    rows = [
        tuple(row.values()) for row in read_stored_rows(small_data, "conversations")
    ]
    digests_df = compute_conversation_digests(
        format_conversations(read_conversations(spark, small_data))
    )
    assert collect_sorted_rows(digests_df, *DIGESTS) == sort_rows(
        expected_digests(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(
        format_conversations(spark.createDataFrame([], CONVERSATIONS_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize(
    "markers", ["<a> <a> <c>", "<a> : <c>", "<<a <b> <c>", "<a <ab <c"]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers.split())
