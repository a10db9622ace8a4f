"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from playtally.llm.columns import WORD_PATTERN
from playtally.llm.tables import DOCUMENTS_SCHEMA
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "One  two\n",
    "no break em\x1cseparator\x85next",
    "nul\x00byte and 😀 beyond the basic plane 𝒳",
    "日本語のテキスト。",
    "a\na\n a\n\n\na",
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None | dict]
) -> DataFrame:
    """Build a documents DataFrame from texts or dicts of column values. Default IDs start at 0."""
    rows = (text if isinstance(text, dict) else {"text": text} for text in texts)
    return make_df(
        spark,
        ({"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)),
        StructType.fromDDL(DOCUMENTS_SCHEMA),
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns with the given names and with the names that operators use internally."""
    internal_names = "_row0 _record0 _document0 _node0 _source0 _plan0 _rank0 _removed0 _lane lane least".split()
    return df.withColumns({name: lit("mine") for name in (*names, *internal_names)})


def read_stored_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_words(count: int, seed: int, vocab_size: int = 1_000_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
