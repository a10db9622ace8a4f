"""Detect and redact personal data (PII) using regexes and a conditional random field (CRF) over word shapes.

Regexes detect fixed-format entities: e-mail and IP addresses, card numbers and international phone numbers.
The tagger adds entities learned from a small labelled dataset, such as keys, names after a title or spelled-out
addresses. It uses only word *shapes* (case, digits, length, the preceding gap and a few cue words) rather than
the words themselves, so it memorises no PII and transfers to any language. Detection requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    concat,
    greatest,
    length,
    lit,
    sign,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from playtally.llm.blocks import map_blocks
from playtally.llm.columns import bind_once
from playtally.llm.crf import LinearChainCRF
from playtally.llm.word_shapes import TokenFeatures

MAX_ENTITY_TYPES = 32

# Viterbi takes one step per token of the longest line, so large blocks amortise that cost over many lines.
_DECODE_BLOCK_BYTES = 1 << 21


class Span(NamedTuple):
    """A detected entity, with end-exclusive code point offsets. ``by_pattern`` is false for tagger predictions."""

    kind: str
    start: int
    end: int
    by_pattern: bool


class PiiPattern(NamedTuple):
    """A regex detector. Only texts matching the ``hint`` prefilter are searched, and matches must pass ``valid``."""

    hint: str
    form: regex.Pattern
    valid: Callable[[str], bool]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _is_valid_ipv4(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_valid_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


# A match is attempted only at the start of a run of its leading characters or at the end of the previous match.
# This finds the same leftmost matches as trying every position, but in linear time.
PII_PATTERNS = {
    "email": PiiPattern(
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda text: True,
    ),
    "ip": PiiPattern(
        r"[0-9]\.[0-9]",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_valid_ipv4,
    ),
    "card": PiiPattern(
        r"[0-9]([ -]?[0-9]){12}",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        _is_valid_card_number,
    ),
    "phone": PiiPattern(
        r"\+[0-9]",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


@dataclass(frozen=True)
class Tagger:
    """A linear-chain CRF whose label ``i + 1`` is ``kinds[i]``. Uses 1 MiB per type, for up to ``MAX_ENTITY_TYPES``."""

    kinds: tuple[str, ...]
    chain: LinearChainCRF


def fit_tagger(
    labelled_docs: DataFrame, max_examples: int = 5000, max_example_chars: int = 2000
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans``, an array of ``kind, start, end`` with code point offsets.

    Training uses the ``max_examples`` lowest-hashing distinct rows of at most ``max_example_chars`` characters.
    Rows with null text are ignored, null spans count as no spans, and a tagger trained on no rows detects nothing.
    """
    normalised_spans = transform(
        "spans",
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    short_docs = (
        labelled_docs.filter(length("text") <= max_example_chars)
        .select("text", normalised_spans.alias("spans"))
        .distinct()
    )
    examples = short_docs.orderBy(xxhash64("text", "spans"), "text").take(max_examples)
    spans_by_row = [
        [span for span in row["spans"] or [] if None not in span] for row in examples
    ]
    entity_types = tuple(
        sorted({span["kind"] for spans in spans_by_row for span in spans})
    )
    if len(entity_types) > MAX_ENTITY_TYPES:
        raise ValueError(f"more than {MAX_ENTITY_TYPES} kinds of span")

    tokens = TokenFeatures(pa.array([row["text"] for row in examples], pa.string()))
    starts = tokens.in_text(tokens.starts)[1]
    labels = np.zeros(len(starts), np.intp)
    token_offsets = tokens.block.per_text(tokens.starts)
    for row_start, row_end, spans in zip(
        token_offsets, token_offsets[1:], spans_by_row
    ):
        for entity_type, start, end in spans:
            labels[row_start:row_end][
                (starts[row_start:row_end] >= start) & (starts[row_start:row_end] < end)
            ] = (entity_types.index(entity_type) + 1)
    return Tagger(
        entity_types,
        LinearChainCRF.fit(
            tokens.features, labels, tokens.line_bounds, len(entity_types) + 1
        ),
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII, as an array of ``kind, start, end, by_pattern``.

    Spans are sorted by entity type (``PII_PATTERNS`` first, then the tagger's types) and then by start offset.
    Every valid pattern match is included. Tagger spans are included unless they overlap a pattern match.

    Null or empty texts have no spans. Each text is processed in full and independently, so duplicate rows get
    identical spans. Other columns pass through, and an existing ``spans`` column is replaced.
    """
    entity_types = tagger.kinds
    transitions = tagger.chain.transitions
    emissions = docs.sparkSession.sparkContext.broadcast(tagger.chain.emissions)
    type_order = [*PII_PATTERNS, *entity_types]
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        lengths = pc.utf8_length(texts).to_numpy()
        text_offsets = np.cumsum(lengths) - lengths
        pattern_mask = np.zeros(lengths.sum(), bool)
        for row, span in _find_pattern_spans(texts):
            pattern_mask[
                text_offsets[row] + span.start : text_offsets[row] + span.end
            ] = True
            spans_by_row[row].append(span)
        for row, span in _find_tagger_spans(
            texts, Tagger(entity_types, LinearChainCRF(emissions.value, transitions))
        ):
            if not pattern_mask[
                text_offsets[row] + span.start : text_offsets[row] + span.end
            ].any():
                spans_by_row[row].append(span)
        sorted_spans = [
            sorted(spans, key=lambda span: (type_order.index(span.kind), span.start))
            for spans in spans_by_row
        ]
        return pa.array(sorted_spans, pa.list_(span_type))

    result_type = (
        "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    return docs.withColumn(
        "spans", map_blocks(text, result_type, detect_spans, _DECODE_BLOCK_BYTES)
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its entity type in brackets. Overlapping spans get one replacement."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substr(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = when(
            span["start"] >= acc["end"],
            concat(preceding_text, lit("["), span["kind"], lit("]")),
        ).otherwise("")
        return struct(
            concat(acc["text"], segment).alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    sorted_spans = array_sort(
        spans, lambda left, right: sign(left["start"] - right["start"]).cast("int")
    )
    redacted_prefix = aggregate(
        sorted_spans,
        struct(lit("").alias("text"), lit(0).cast("long").alias("end")),
        redact_span,
    )
    return bind_once(
        redacted_prefix,
        lambda prefix: concat(prefix["text"], substr(text, prefix["end"] + 1)),
    )


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    for entity_type, pattern in PII_PATTERNS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern.hint)):
            for match in pattern.form.finditer(texts[row].as_py()):
                if pattern.valid(match[0]):
                    yield row, Span(entity_type, *match.span(), by_pattern=True)


def _find_tagger_spans(texts: pa.Array, tagger: Tagger) -> Iterator[tuple[int, Span]]:
    """Yield ``(row, span)`` for each maximal run of tokens with the same entity label within a line."""
    tokens = TokenFeatures(texts)
    labels = tagger.chain.decode(tokens.features, tokens.line_bounds)
    is_boundary = np.diff(labels, prepend=-1, append=-1) != 0
    is_boundary[tokens.line_bounds] = True
    first_tokens = np.flatnonzero(is_boundary[:-1] & (labels > 0))
    last_tokens = np.flatnonzero(is_boundary[1:] & (labels > 0))
    (rows, starts), (_, ends) = tokens.in_text(
        tokens.starts[first_tokens]
    ), tokens.in_text(tokens.ends[last_tokens])
    for row, label, start, end in zip(rows, labels[first_tokens], starts, ends):
        yield row, Span(tagger.kinds[label - 1], start, end, by_pattern=False)
