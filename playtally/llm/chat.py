"""Render conversations as training text with a loss mask, using vectorised byte operations.

Spark escapes the turns and collects them in order. Each task then renders a whole batch of conversations at
once: it computes the length of every segment, converts the lengths to offsets, and copies markers, roles
and contents into one preallocated Arrow buffer. This avoids creating a Python string per turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
)

from playtally.llm.blocks import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    group_sums,
    split_into_blocks,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from playtally.llm.columns import null_to_empty, with_struct_fields
from playtally.operators.joins import lookup_join
from playtally.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``open_role``, the role, ``close_role``, the text and ``end_turn``.

    Markers inside a role or text are escaped with a backslash after their first character. Sequences that
    already look like escaped markers are escaped again, so escaping is reversible. All other text is unchanged.
    """

    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    end_turn: str = "</s>"

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.markers}
        suffixes = [marker[1:] for marker in self.markers]
        has_prefix_conflict = sum(
            marker.startswith(other)
            for marker in self.markers
            for other in self.markers
        ) > len(self.markers)
        if (
            not all(suffixes)
            or has_prefix_conflict
            or "\\" in "".join(self.markers)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "markers need two characters or more, no backslash, and must not be able to overlap"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The control strings that delimit roles and turns."""
        return self.open_role, self.close_role, self.end_turn

    def escape(self, text: Column) -> Column:
        """Escape every marker in ``text``."""
        return regexp_replace(text, f"({self._marker_starts})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, rf"({self._marker_starts})\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into one struct of ``role`` and ``text`` per turn."""

        def parse_turn(rendered: Column) -> Column:
            fields = split(
                substr(rendered, lit(len(self.open_role) + 1)),
                re.escape(self.close_role),
            )
            return struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end_turn)), ""), parse_turn
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text of each loss span."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["end"] - span["start"])
            ),
        )

    @property
    def _marker_starts(self) -> str:
        """Regex matching the first character of a marker that has been escaped zero or more times."""
        return "|".join(
            rf"{re.escape(marker[0])}(?=\\*+{re.escape(marker[1:])})"
            for marker in self.markers
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = 1024,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as ``conv_id, part, n_parts, n_turns, formatted, loss_spans``.

    ``loss_spans`` holds the ``start`` and ``end`` offsets, in code points, of each text from ``trained_roles``.
    A conversation produces one row unless its turn numbers cross a multiple of ``part_turns`` or it has more
    turns than that. It is then split into ``n_parts`` rows of at most ``part_turns`` turns, which can be
    concatenated in ``part`` order to restore it. A filter on ``n_parts`` is applied before any text is shuffled.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are all
    rendered. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    section = coalesce(floor(col("turn") / part_turns), lit(np.iinfo(np.int64).max))
    normalised_df = turns.select(
        "conv_id",
        section.alias("section"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    section_keys = ["conv_id", "n_parts", "section"]
    turn_index = (
        row_number().over(
            Window.partitionBy(*section_keys).orderBy("turn", "role", "text")
        )
        - 1
    )
    escaped_turn = struct(
        "place",
        template.escape(col("role")).alias("role"),
        template.escape(col("text")).alias("text"),
        col("role").isin(list(trained_roles)).alias("trained"),
    )
    parts_df = (
        _with_part_counts(normalised_df, part_turns)
        .withColumn("place", turn_index)
        .groupBy(*section_keys, floor(col("place") / part_turns).alias("overflow"))
        .agg(sort_array(collect_list(escaped_turn)).alias("turns"))
        .withColumns({"part": array("section", "overflow"), "n_turns": size("turns")})
        .select("conv_id", "part", "n_parts", "n_turns", "turns")
    )

    @arrow_udf("formatted string, loss_spans array<struct<start: long, end: long>>")
    def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            text_lengths = pc.binary_length(batch.flatten().field("text")).to_numpy()
            sizes = group_sums(
                text_lengths, sizes_to_offsets(batch.value_lengths().to_numpy())
            )
            yield from (
                _render_conversations(batch[rows], template)
                for rows in split_into_blocks(sizes)
            )

    return with_struct_fields(parts_df, render_batches("turns")).drop("turns")


def _with_part_counts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``n_parts``. The count does not read the text, and the lookup holds only multi-part conversations."""
    keyed_df = turns.withColumn("conversation", struct("conv_id"))
    sections_df = keyed_df.groupBy("conversation", "section").agg(
        ceil(count("*") / part_turns).alias("n_parts")
    )
    multipart_df = (
        sections_df.groupBy("conversation")
        .agg(F.sum("n_parts").alias("n_parts"))
        .filter("n_parts > 1")
    )
    return (
        lookup_join(keyed_df, materialize(multipart_df), ["conversation"])
        .fillna({"n_parts": 1})
        .drop("conversation")
    )


def _render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> pa.StructArray:
    turns = conversations.flatten()
    turn_offsets = sizes_to_offsets(conversations.value_lengths().to_numpy())
    open_role, close_role, end_turn = (
        pa.repeat(marker, len(turns)) for marker in template.markers
    )
    segments = [
        open_role,
        turns.field("role"),
        close_role,
        turns.field("text"),
        end_turn,
    ]
    segments_per_turn, text_index = len(segments), 3

    def compute_offsets(length_function: str) -> np.ndarray:
        """Return the offset of each segment within the batch, in turn order."""
        return sizes_to_offsets(
            np.column_stack(
                [pc.call_function(length_function, [segment]) for segment in segments]
            ).ravel()
        )

    byte_offsets = compute_offsets("binary_length")
    char_offsets = compute_offsets("utf8_length")
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        data, offsets = to_bytes_and_offsets(segment)
        output[
            concat_ranges(byte_offsets[i:-1:segments_per_turn], np.diff(offsets))
        ] = data
    first_segments = turn_offsets * segments_per_turn
    formatted = pa.LargeStringArray.from_buffers(
        len(conversations), pa.py_buffer(byte_offsets[first_segments]), buffer
    )

    is_trained = turns.field("trained").to_numpy(zero_copy_only=False)
    conversation_starts = np.repeat(
        char_offsets[first_segments[:-1]], np.diff(turn_offsets)
    )
    start, end = (
        (char_offsets[i::segments_per_turn] - conversation_starts)[is_trained]
        for i in (text_index, text_index + 1)
    )
    spans = to_list_array(
        to_struct_array(start=start, end=end),
        sizes_to_offsets(group_sums(is_trained, turn_offsets)),
    )
    return to_struct_array(formatted=formatted.cast(pa.string()), loss_spans=spans)
