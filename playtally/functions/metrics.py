"""Engagement metrics.

Enrichment and fan-out both round seconds to two decimals but break ties differently, and downstream
consumers rely on each behaviour: 2675 ms is 2.68 in an enriched row and 2.67 in a POST body.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# At or above this magnitude, adjacent doubles are more than 0.01 apart, so rounding is unnecessary.
_MAX_ROUNDABLE_MAGNITUDE = 2**46


def engagement_seconds(duration_ms: str) -> Column:
    """Convert a duration to seconds, rounded to two decimals with ties away from zero."""
    return _round_to_two_decimals(f"{duration_ms} / 1000D")


def engagement_pct(duration_ms: str, length_seconds: str) -> Column:
    """Divide unrounded seconds by the item's length and round to two decimals; null for a null or zero length.

    Despite its name this is a ratio. It is neither multiplied by 100 nor capped at 1.
    """
    return _round_to_two_decimals(
        f"try_divide({duration_ms} / 1000D, {length_seconds})"
    )


def posted_seconds(duration_ms: str) -> Column:
    """Convert a duration to seconds, rounding the double's exact binary value half-even to two decimals.

    Floating-point multiplication by 100 can produce a false tie. Because 100 = 128 - 32 + 4 and each
    of those steps is exact, the rounding error can be recovered and used to break the tie.
    """
    seconds = f"({duration_ms} / 1000D)"
    hundredths = f"({seconds} * 100)"
    error = f"{seconds} * 128 - {hundredths} - {seconds} * 32 + {seconds} * 4"
    correction = (
        f"if(abs({hundredths} - rint({hundredths})) = 0.5D, signum({error}) / 2, 0)"
    )
    return expr(
        f"if(abs({seconds}) < {_MAX_ROUNDABLE_MAGNITUDE}, rint({hundredths} + {correction}) / 100, {seconds})"
    )


def is_event_type(event_type: str) -> Column:
    """Check whether an event has the given type. Null-safe: a null ``event_type`` column yields false."""
    return col("event_type").eqNullSafe(event_type)


def play_ms() -> Column:
    """Return ``duration_ms`` for play events with a positive duration, and 0 otherwise."""
    return expr("if(event_type = 'play' AND duration_ms > 0, bigint(duration_ms), 0)")


def _round_to_two_decimals(number: str) -> Column:
    """Round like ``round(number, 2)`` for magnitudes below 10^12, avoiding its per-value string conversion.

    A double's shortest decimal representation is at or above a rounding midpoint if and only if
    the double is at or above the double nearest to that midpoint.
    """
    floored = f"floor(abs({number}) * 100)"
    hundredths = f"{floored} + int(abs({number}) >= ({floored} + 0.5D) / 100)"
    return expr(f"bigint(signum({number})) * ({hundredths}) / 100D")
