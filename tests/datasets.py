"""Edge-case datasets derived from an existing dataset. Their rows are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playtally.schemas import LOG_ORDER, MESSAGE
from playtally.sources.tables import TABLES
from tests.support import append_messages

_NULLABLE = "content_id user_id event_type duration_ms device raw_payload content_type length_seconds msg_key".split()
# Per-table columns that are not overwritten by the template row. Catalog rows stay unique.
_PRESERVED_COLUMNS = {
    "content_catalog": ("id", "slug"),
    "engagement_events": ("id",),
    "content_staging": ("line_no", "id"),
    "event_staging": ("line_no",),
}


def derive_dataset(
    source_dir: str, target_dir: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    """Apply ``transform`` to each table in ``source_dir`` and write the results to ``target_dir``."""
    for name in TABLES:
        pq.write_table(
            transform(name, pq.read_table(f"{source_dir}/{name}.parquet")),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def emptied(name: str, table: pa.Table) -> pa.Table:
    return table.slice(0, 0)


def lopsided(name: str, table: pa.Table) -> pa.Table:
    """Skew a table: copy one row over about a third of the rows, inject nulls, and create log timestamp ties."""
    rows = table.to_pylist()
    preserved_columns = _PRESERVED_COLUMNS.get(
        name, ("log_ts", "log_partition", "log_offset")
    )
    template_row = dict(
        next(
            row
            for row in rows
            if None not in row.values() and row.get("event_type", "play") == "play"
        )
    )
    for index, row in enumerate(rows):
        # Seed by line number so that duplicate lines are modified identically.
        rng = random.Random(row.get("line_no", index))
        if rng.random() < 1 / 3:
            row.update(
                {
                    column: value
                    for column, value in template_row.items()
                    if column not in preserved_columns
                }
            )
        else:
            row.update(
                {
                    column: None
                    for column in _NULLABLE
                    if column in row and rng.random() < 0.1
                }
            )
        if "log_ts" in row:
            row["log_ts"] = row["log_ts"].replace(
                minute=row["log_ts"].minute // 10 * 10, second=0, microsecond=0
            )
    return pa.Table.from_pylist(rows, table.schema)


def split_topics(
    source_dir: str, target_dir: Path, splitter: Callable[[pa.Table], list[pa.Table]]
) -> str:
    """Copy a dataset, writing each topic as one file per chunk returned by ``splitter``."""
    for name, schema in TABLES.items():
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        path = target_dir / f"{name}.parquet"
        if schema is not MESSAGE:
            pq.write_table(table, path)
            continue
        for messages in splitter(
            table.sort_by([(column, "ascending") for column in LOG_ORDER])
        ):
            append_messages(path, messages)
    return str(target_dir)


def split_into_chunks(messages: pa.Table, num_chunks: int) -> list[pa.Table]:
    """Split ``messages`` into ``num_chunks`` consecutive chunks of roughly equal size."""
    chunk_size = len(messages) // num_chunks + 1
    return [
        messages.slice(index * chunk_size, chunk_size) for index in range(num_chunks)
    ]
