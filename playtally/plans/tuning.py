"""Profile a topic to tune two streaming settings: the watermark delay and the redelivery period."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    unix_micros,
)

from playtally.functions.times import DAY, HOUR, MICROS_PER_SECOND, MINUTE
from playtally.operators.joins import lookup_join
from playtally.operators.ordered import Scan, apply_ordered_scans, max_before
from playtally.operators.sizes import materialize_if_needed
from playtally.schemas import LOG_ORDER
from playtally.scratch import materialize

CANDIDATE_SECONDS = (
    1,
    5,
    30,
    MINUTE,
    5 * MINUTE,
    20 * MINUTE,
    HOUR,
    6 * HOUR,
    DAY,
    7 * DAY,
)


def lateness_by_delay(
    events: DataFrame, candidates: Sequence[int] = CANDIDATE_SECONDS
) -> DataFrame:
    """Count the events that would fall behind their partition's watermark for each candidate ``delay_seconds``.

    ``late_if_capped`` is the count when no event can advance the watermark past its own log timestamp. The
    difference from ``late_events`` measures the effect of clock skew from clients that run ahead.
    """
    event_micros = unix_micros("event_ts")

    def with_running_max(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan(df, "newest", max_before(event_micros))
        return scan(
            df, "newest_capped", max_before(least(event_micros, unix_micros("log_ts")))
        )

    def build_aggs(delay: int) -> dict[str, Column]:
        return {
            "events": count("*"),
            "late_events": count_if(event_micros < col("newest") - delay),
            "late_if_capped": count_if(event_micros < col("newest_capped") - delay),
        }

    event_times = materialize_if_needed(events.select(*LOG_ORDER, "event_ts").dropna())
    return _aggregate_per_candidate(
        apply_ordered_scans(
            event_times, ["log_partition"], LOG_ORDER, with_running_max
        ),
        "delay",
        candidates,
        build_aggs,
    )


def redeliveries_by_period(
    messages: DataFrame, candidates: Sequence[int] = CANDIDATE_SECONDS
) -> DataFrame:
    """Count redeliveries within and beyond each candidate ``period_seconds`` after an id's first delivery."""
    sort_key = struct(*LOG_ORDER)
    deliveries = materialize(messages.select("id", *LOG_ORDER).dropna())
    stats = deliveries.groupBy("id").agg(
        F.min(sort_key).alias("first"), count("*").alias("deliveries")
    )
    duplicates = lookup_join(
        deliveries, stats.filter("deliveries > 1"), ["id"], "inner"
    ).filter(sort_key != col("first"))
    lag = unix_micros("log_ts") - unix_micros("first.log_ts")

    def build_aggs(period: int) -> dict[str, Column]:
        return {
            "repeats": count("*"),
            "caught": count_if(lag < period),
            "missed": count_if(lag >= period),
        }

    return _aggregate_per_candidate(duplicates, "period", candidates, build_aggs)


def _aggregate_per_candidate(
    df: DataFrame,
    setting: str,
    candidates: Sequence[int],
    build_aggs: Callable[[int], dict[str, Column]],
) -> DataFrame:
    """Aggregate to one row per candidate in a single pass. ``build_aggs`` takes the candidate in microseconds."""

    def build_candidate_struct(seconds: int) -> Column:
        aggs = [
            agg.alias(name)
            for name, agg in build_aggs(seconds * MICROS_PER_SECOND).items()
        ]
        return struct(lit(seconds).alias(f"{setting}_seconds"), *aggs)

    return df.agg(
        array(*map(build_candidate_struct, candidates)).alias("trials")
    ).select(inline("trials"))
