"""Check column expressions against Python's arithmetic, datetime and JSON parsing. Malformed inputs are synthetic."""

import json
import math
import random
import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playtally.functions import json_fields, metrics, times
from playtally.functions.draws import RowRandomGenerator
from playtally.schemas import build_schema
from tests.support import make_df


def evaluate(spark, build_expr, values, type_name="string"):
    df = make_df(
        spark, ({"value": value} for value in values), build_schema(value=type_name)
    )
    expr = build_expr("value")
    return [
        row[0]
        for row in df.select(F.expr(expr) if isinstance(expr, str) else expr).collect()
    ]


def round_half_away_from_zero(number):
    return float(Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize(
    ("duration", "length", "seconds", "ratio"),
    [
        (90000, 1800, 90.0, 0.05),
        (900000, 600, 900.0, 1.5),
        (5100, 60, 5.1, 0.08),
        (2675, 600, 2.68, 0.0),
        (-125, -1, -0.13, 0.13),
        (30000, 0, 30.0, None),
        (30000, None, 30.0, None),
        (None, 600, None, None),
        (2147483647, 1, 2147483.65, 2147483.65),
        (-2147483648, 1, -2147483.65, -2147483.65),
    ],
)
def test_engagement_metrics(spark, duration, length, seconds, ratio):
    df = make_df(
        spark,
        [{"ms": duration, "length": length}],
        build_schema(ms="integer", length="integer"),
    )
    row = df.select(
        metrics.engagement_seconds("ms"), metrics.engagement_pct("ms", "length")
    ).first()
    assert tuple(row) == (seconds, ratio)


def test_engagement_metrics_round_shortest_decimal_representation(spark):
    rng = random.Random(1)
    durations = [
        *range(-3000, 3000),
        *(rng.randrange(2**31 // 50) * 50 for _ in range(20_000)),
    ]
    assert evaluate(spark, metrics.engagement_seconds, durations, "integer") == [
        round_half_away_from_zero(ms / 1000) for ms in durations
    ]
    for length in (1, 10, 60, -30, 1800):
        actual = evaluate(
            spark,
            lambda ms: metrics.engagement_pct(ms, str(length)),
            durations,
            "integer",
        )
        assert actual == [
            round_half_away_from_zero(ms / 1000 / length) for ms in durations
        ]


def test_posted_seconds_matches_python_float_rounding(spark):
    rng = random.Random(2)
    durations = [float(ms) for ms in range(-5000, 25_000)]
    durations += [rng.uniform(-1, 1) * 10 ** rng.randrange(25) for _ in range(5000)]
    durations += [float(rng.randrange(10**13) * 10 + 5) for _ in range(5000)] + [1e308]
    assert evaluate(spark, metrics.posted_seconds, durations, "double") == [
        round(ms / 1000, 2) for ms in durations
    ]


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    # The first timestamp falls in a DST gap in the session time zone, and the last is before the Unix epoch.
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 9, 120999),
        datetime(2025, 3, 10),
        datetime(1969, 12, 31, 23, 59, 59, 5500),
    ]

    def apply(build_expr):
        return evaluate(spark, build_expr, timestamps, "timestamp")

    assert apply(times.utc_text) == [
        "2025-03-09 02:30:09.120",
        "2025-03-10 00:00:00.000",
        "1969-12-31 23:59:59.005",
    ]
    assert apply(times.utc_iso_text)[0] == "2025-03-09T02:30:09.120Z"
    assert apply(times.utc_date) == [ts.date() for ts in timestamps]
    assert apply(times.utc_week) == [
        date(2025, 3, 3),
        date(2025, 3, 10),
        date(1969, 12, 29),
    ]
    assert [ts.microsecond for ts in apply(times.cut_to_millis)] == [120000, 0, 5000]
    assert apply(lambda value: times.period_start(value, times.HOUR))[2] == datetime(
        1969, 12, 31, 23
    )


def test_parses_integer_fields(spark):
    cases = {"12": 12, "-007": -7, "2147483647": 2147483647}
    cases |= dict.fromkeys(
        ["2147483648", "+1", " 1", "1\n", "1.0", "1e3", "12s", "", "-", "١٢", None]
    )
    assert evaluate(
        spark, lambda text: json_fields.parse_integer_field(text, "int"), cases
    ) == list(cases.values())


def test_parses_number_fields(spark):
    cases = {"12": 12.0, "-1.25": -1.25, "1.5E7": 1.5e7} | dict.fromkeys(
        ["NaN", "Infinity", "1d", "0x10", " 1", ""]
    )
    assert evaluate(spark, json_fields.number_field, cases) == list(cases.values())


def test_parses_timestamp_fields(spark):
    cases = {
        "2025-03-28T07:05:09Z": datetime(2025, 3, 28, 7, 5, 9),
        "2025-03-28 07:05:09.1239999999": datetime(2025, 3, 28, 7, 5, 9, 123000),
        "2025-03-28T00:05:09.5+05:30": datetime(2025, 3, 27, 18, 35, 9, 500000),
        "2024-02-29T23:00:00-01:00": datetime(2024, 3, 1),
    }
    invalid = [
        "2025",
        "2025-03-28",
        "2025-02-30T00:00:00Z",
        "2025-03-28T24:00:00Z",
        "2025-03-28T07:05:60Z",
        "soon",
        "",
    ]
    cases |= dict.fromkeys(
        [
            *invalid,
            "0000-01-01T00:00:00Z",
            "2025-03-28T07:05:09 UTC",
            "2025-03-28T07:05:09Z\n",
        ]
    )
    assert evaluate(spark, json_fields.time_field, cases) == list(cases.values())


def test_is_json_requires_single_complete_value(spark):
    valid = ["1", '""', "null", " [1, {}] ", '{"a":1,"a":2}', "-0.5e+3"]
    invalid = [
        "",
        " ",
        "1 2",
        "1,2",
        '1,"x":2',
        '1,"closed":true} ',
        "1] ",
        "{} x",
        "{'a':1}",
        "NaN",
        "[1,]",
        "01",
    ]
    assert evaluate(spark, json_fields.is_json, valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_payload_field_reads_only_top_level_keys(spark):
    payloads = {
        '{"ab": "A"}': "A",
        '{"ab": 2}': "2",
        '{"ab":"A","ab":"B"}': "B",
        '{"ab": [1, 2]}': "[1,2]",
    }
    payloads |= dict.fromkeys(
        ['[{"ab": "A"}]', '{"x": {"ab": "A"}}', '{"AB": "A"}', '"ab"', "null", None]
    )
    df = make_df(
        spark,
        ({"raw_payload": payload} for payload in payloads),
        build_schema(raw_payload="string"),
    )
    assert [
        row[0] for row in df.select(json_fields.payload_field("ab")).collect()
    ] == list(payloads.values())


def test_to_json_object_includes_nulls_and_uses_utc(spark):
    timestamp_col = lit(datetime(2025, 3, 9, 2, 30, tzinfo=UTC)).alias("at")
    (text,) = (
        spark.range(1)
        .select(json_fields.to_json_object("id", lit(None).alias("gap"), timestamp_col))
        .first()
    )
    assert json.loads(text) == {"id": 0, "gap": None, "at": "2025-03-09T02:30:00.000Z"}


def test_random_values_are_uniform_independent_and_deterministic(spark):
    num_rows = 20_000
    rng = RowRandomGenerator(7, col("id"))
    end = datetime(2025, 3, 31, tzinfo=UTC)
    columns = [
        rng.choice("a", "xyz"),
        rng.integer("b", 1, 3),
        rng.weighted_choice("c", {"often": 9, "seldom": 1}),
        rng.uuid("d"),
        rng.moment("e", end, timedelta(days=1)),
    ]
    rows = spark.range(0, num_rows, 1, 3).select(*columns).collect()
    assert rows == spark.range(0, num_rows, 1, 7).select(*columns).collect()

    def is_within_five_sigma(count, probability):
        return abs(count - num_rows * probability) <= 5 * math.sqrt(
            num_rows * probability * (1 - probability)
        )

    pair_counts = Counter(row[:2] for row in rows)
    assert len(pair_counts) == 9 and all(
        is_within_five_sigma(count, 1 / 9) for count in pair_counts.values()
    )
    assert is_within_five_sigma(sum(row[2] == "seldom" for row in rows), 0.1)
    assert len({row[3] for row in rows}) == num_rows
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row[3])
        for row in rows
    )
    assert all(datetime(2025, 3, 30) < row[4] <= datetime(2025, 3, 31) for row in rows)
