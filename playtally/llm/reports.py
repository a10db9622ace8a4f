"""Compact summaries of large outputs, for audits that must not copy the raw text."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, lit, sha2, size, transform
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.chat import ChatTemplate
from playtally.llm.personal_data import PII_PATTERNS

_DIGESTS_PER_BATCH = 4096


def compute_span_digests(detections: DataFrame) -> DataFrame:
    """Summarise each ``find_personal_data`` row: count pattern matches by kind, hash them, and serialise all spans."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return detections.select(
        "doc_id",
        *map(count_matches, PII_PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(pattern_spans)).cast("long").alias("n_tagged"),
    )


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute counts and digests per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed, and ``loss_sha256`` hashes the
    text under the loss mask. Single-part conversations are hashed without a shuffle. Multi-part conversations are
    repartitioned and sorted because the hash is order-dependent, then hashed incrementally, one part at a time.
    """
    turns = template.read_turns(col("formatted"))
    serialised_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = parts.withColumn("turns", turns).select(
        "conv_id",
        "part",
        "n_parts",
        size("turns").alias("n_turns"),
        concat_ws("", serialised_turns).alias("said"),
        concat_ws("", template.read_masked(col("formatted"), col("loss_spans"))).alias(
            "masked"
        ),
        length("formatted").alias("formatted_chars"),
    )
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "n_turns": pa.int64(),
            "turns_sha256": pa.string(),
            "loss_chars": pa.int64(),
            "loss_sha256": pa.string(),
            "formatted_chars": pa.int64(),
        }
    )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = itertools.starmap(
            _digest_conversation, itertools.groupby(rows, itemgetter("conv_id"))
        )
        while digest_batch := list(itertools.islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digest_batch, schema)

    single_part_digests = parsed.where("n_parts = 1").select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        length("masked").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    sorted_parts = (
        parsed.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_digests.unionByName(
        sorted_parts.mapInArrow(digest_partition, from_arrow_schema(schema))
    )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns_hash.update(part["said"].encode())
        loss_hash.update(part["masked"].encode())
        totals["n_turns"] += part["n_turns"]
        totals["loss_chars"] += len(part["masked"])
        totals["formatted_chars"] += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
