"""Deterministic pseudorandom column expressions.

Each value is derived from a hash of a seed, a row key and a label. Unlike ``rand``, the result is
stable across clusters, partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    md5,
    pmod,
    regexp_replace,
    substring,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)


@dataclass(frozen=True)
class RowRandomGenerator:
    """Per-row generator of deterministic random values. Different labels give independent values."""

    seed: int
    row_key: Column

    def bits(self, label: str) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return xxhash64(lit(f"{self.seed}/{label}"), self.row_key)

    def integer(self, label: str, low: int, high: int | Column) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return pmod(self.bits(label), lit(high - low + 1)) + low

    def choice(self, label: str, options: Sequence) -> Column:
        """Sample one of ``options`` uniformly."""
        return get(
            lit(list(options)), self.integer(label, 0, len(options) - 1).cast("int")
        )

    def weighted_choice(self, label: str, weights: Mapping[str, int]) -> Column:
        """Sample a key with probability proportional to its integer weight."""
        sample = self.integer(label, 1, sum(weights.values()))
        cumulative_weight, branches = 0, []
        for option, weight in weights.items():
            cumulative_weight += weight
            branches.append(when(sample <= cumulative_weight, option))
        return coalesce(*branches)

    def moment(self, label: str, end_time: datetime, lookback: timedelta) -> Column:
        """Sample a timestamp uniformly from the ``lookback`` interval ending at ``end_time``."""
        offset_micros = self.integer(
            label, 0, lookback // timedelta(microseconds=1) - 1
        )
        return timestamp_micros(unix_micros(lit(end_time)) - offset_micros)

    def hex_digits(self, label: str, length: int) -> Column:
        """Generate a lowercase hexadecimal string of up to 32 digits."""
        hash_input = concat(lit(f"{self.seed}/{label}/"), self.row_key.cast("string"))
        return substring(md5(hash_input), 1, length)

    def uuid(self, label: str) -> Column:
        """Generate a lowercase version 4 UUID."""
        pattern = "(.{8})(.{4})(.{3})(.{3})(.{12})"
        return regexp_replace(self.hex_digits(label, 30), pattern, "$1-$2-4$3-8$4-$5")
