"""Test the decoders on handcrafted messages. All malformed bytes and strings here are synthetic test data."""

import json
import random

import pytest
from pyspark.errors import PySparkException

from playtally.schemas import CONTENT, EVENT, MESSAGE, build_schema
from playtally.sources.decoding import (
    classify_flat,
    classify_upserts,
    decode_changes,
    decode_flat,
)
from playtally.sources.envelopes import classify_envelopes
from playtally.sources.inspection import as_searchable_text, field_census
from playtally.sources.queries import searchable_topic
from tests.support import (
    timestamp_at,
    make_cdc_envelope,
    connect_duckdb,
    make_df,
    iso_timestamp_at,
    message,
    make_messages_df,
    collect_sorted_rows,
)


def parse_strict_json(raw):
    """Parse bytes with Python's JSON parser and return ``[value]``, or ``[]`` if they are not strictly valid JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(raw.decode(), parse_constant=reject_constant)]
    except ValueError:
        return []


def generate_mutations(documents, count, seed):
    rng = random.Random(seed)
    fragments = [bytes([byte]) for byte in b"{}[]\",:'\\ \n0-.ex\xff"] + [
        b"",
        b"null",
        b"NaN",
        b'"a":1',
        b"{}",
    ]
    for _ in range(count):
        raw = bytearray(json.dumps(rng.choice(documents)).encode())
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(raw) + 1)
            raw[position : position + rng.randint(0, 2)] = rng.choice(fragments)
        yield bytes(raw)


def test_decode_flat_accepts_same_objects_as_strict_json_parser(spark):
    documents = [
        {"a": "x y", "b": [1, {"c": None}], "d": 12},
        {"d": {"e": "f"}, "a": 'q"r'},
        {},
    ]
    values = list(generate_mutations(documents, 6000, seed=3))
    expected = [
        offset
        for offset, raw in enumerate(values)
        if [type(v) for v in parse_strict_json(raw)] == [dict]
    ]
    decoded_df = decode_flat(
        make_messages_df(spark, values), build_schema(a="string", d="long")
    )
    assert [
        offset for (offset,) in collect_sorted_rows(decoded_df, "log_offset")
    ] == expected


def test_envelope_parsing_matches_strict_json_parser(spark):
    row = {"content_id": "c", "id": 5}
    documents = [
        row,
        {"after": row},
        {"payload": row},
        {"payload": {"after": row}},
        {"payload": None, **row},
    ]
    values = list(generate_mutations(documents, 6000, seed=4))

    def extract_content_id(raw):
        payload = next(iter(parse_strict_json(raw)), None)
        if isinstance(payload, dict):
            payload = payload.get("payload", payload)
        if not isinstance(payload, dict):
            return None
        content_id = (
            payload["after"] if isinstance(payload.get("after"), dict) else payload
        ).get("content_id")
        return content_id if isinstance(content_id, str) and content_id else None

    expected = [
        (offset, content_id)
        for offset, raw in enumerate(values)
        if (content_id := extract_content_id(raw))
    ]
    valid_df = classify_envelopes(make_messages_df(spark, values)).filter(
        "reason IS NULL"
    )
    assert collect_sorted_rows(valid_df, "log_offset", "content_id") == expected


def test_wrapper_injection_is_rejected_as_bad_json(spark):
    values = [
        '{"id":1}]}',
        '{"id":1}],"seal":"x"}',
        '{"id":1},{"id":2}',
        '{"id":1}],"more":[1',
    ]
    values += [
        '1],"documents":[{"id":1}',
        '{"id":1},{"seal":true}]}',
        '{"id":1},null],"more":[1',
    ]
    assert collect_sorted_rows(
        classify_flat(make_messages_df(spark, values), EVENT), "reason"
    ) == [("bad_json",)] * len(values)


def test_invalid_field_does_not_affect_other_fields(spark):
    value = (
        '{"id":"7","Device":"x","device":"a","device":" b ","duration_ms":99999999999,"event_ts":"2025",'
        '"user_id":12,"event_type":"","raw_payload":{"z": 1, "a": [true, "é"]}}'
    )
    decoded_df = decode_flat(make_messages_df(spark, [value]), EVENT)
    assert collect_sorted_rows(decoded_df, *EVENT.names) == [
        (7, None, "12", "", None, None, " b ", '{"z":1,"a":[true,"é"]}')
    ]


def test_flat_messages_are_classified_by_rejection_reason(spark):
    values = [
        {"event_ts": iso_timestamp_at(1)},
        {"event_ts": "soon"},
        None,
        b"\xff",
        "",
        "[{}]",
        "null",
    ]
    classified_df = classify_flat(
        make_messages_df(spark, values), EVENT, required=["event_ts"]
    )
    reasons = [
        None,
        "no_event_ts",
        "tombstone",
        "bad_utf8",
        "bad_json",
        "not_object",
        "not_object",
    ]
    assert collect_sorted_rows(classified_df, "log_offset", "reason") == list(
        enumerate(reasons)
    )


def test_malformed_upsert_is_not_treated_as_delete(spark):
    key = {"id": "a"}
    records = [
        (key, {"id": "other", "length_seconds": "60"}),
        (key, None),
        (key, ""),
        (key, '{"title":"cut'),
        (None, {"id": "a"}),
        ({"id": None}, None),
        ('{"id":"a', None),
    ]
    messages_df = make_df(
        spark,
        (message(offset, value, key) for offset, (key, value) in enumerate(records)),
        MESSAGE,
    )
    classified_df = classify_upserts(messages_df, CONTENT)
    assert collect_sorted_rows(
        classified_df.filter("reason IS NULL"), "id", "deleted", "length_seconds"
    ) == [
        ("a", False, 60),
        ("a", True, None),
    ]
    assert (
        collect_sorted_rows(classified_df.dropna(subset=["reason"]), "reason")
        == [("bad_json",)] * 2 + [("bad_key",)] * 3
    )


def test_deletes_use_before_image_and_tombstones_are_skipped(spark):
    values = [
        {
            **make_cdc_envelope("u", id=1, device="new"),
            "before": {"id": 1, "device": "old"},
        },
        make_cdc_envelope("d", id=1),
        None,
    ]
    changes_df = decode_changes(make_messages_df(spark, values), EVENT)
    assert collect_sorted_rows(changes_df, "op", "deleted", "id", "device") == [
        ("d", True, 1, None),
        ("u", False, 1, "new"),
    ]


@pytest.mark.parametrize(
    "value",
    [
        '{"op":"c"',
        "",
        "[]",
        make_cdc_envelope("x", id=1),
        make_cdc_envelope("c"),
        {"op": "d", "after": {"id": 1}},
    ],
)
def test_malformed_envelope_raises_regardless_of_filter_and_projection(spark, value):
    changes_df = decode_changes(
        make_messages_df(spark, [make_cdc_envelope("c", id=1), value]), EVENT
    )
    with pytest.raises(
        PySparkException, match="malformed change envelope at partition 0, offset 1"
    ):
        changes_df.filter("op = 'c' AND id = 1").select("log_offset").collect()


def test_envelope_precedence(spark):
    item = {"content_id": "a"}
    cases = [
        (item, "flat", None),
        ({"op": "d", "after": item}, "after", None),
        ({"payload": {"content_id": "b", "after": item}}, "payload_after", None),
        (
            {"payload": {**item, "after": None}, "after": {"content_id": "b"}},
            "payload",
            None,
        ),
        ({**item, "__deleted": "true"}, "flat", None),
        ({**item, "after": "intro"}, "flat", None),
        ({**item, "after": json.dumps({"content_id": "b"})}, "flat", None),
        ({**item, "nested": {"payload": None}}, "flat", None),
        ({"payload": {**item, "__deleted": "TRUE"}}, None, "deleted"),
        ({"payload": {"after": item, "__deleted": True}}, None, "deleted"),
        ({**item, "payload": None}, None, "bad_payload"),
        ({"payload": json.dumps(item)}, None, "bad_payload"),
        ({"payload": [item]}, None, "bad_payload"),
        ('{"content_id":"a","p\\u0061yload":7}', None, "bad_payload"),
        ({**item, "payload": {}}, "payload", "no_content_id"),
        ({**item, "after": {}}, "after", "no_content_id"),
        ({"op": "d", "before": item, "after": None}, "flat", "no_content_id"),
        ({"content_id": ""}, "flat", "no_content_id"),
        ({"content_id": 12}, "flat", "no_content_id"),
        ({"content_id": ["a"]}, "flat", "no_content_id"),
    ]
    classified_df = classify_envelopes(
        make_messages_df(spark, [value for value, _, _ in cases])
    )
    expected = [
        (offset, shape, reason) for offset, (_, shape, reason) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(classified_df, "log_offset", "shape", "reason") == expected
    )
    assert set(
        collect_sorted_rows(classified_df.filter("reason IS NULL"), "content_id")
    ) == {("a",)}


def test_derives_event_time_and_engagement_seconds(spark):
    values = [
        {
            "content_id": "a",
            "event_ts": iso_timestamp_at(100.9),
            "duration_ms": "2675",
            "engagement_seconds": 1,
        },
        {
            "content_id": "12",
            "event_ts": 5,
            "duration_ms": "x",
            "engagement_seconds": 1.5,
            "__deleted": True,
        },
    ]
    base_epoch = int(timestamp_at(0).timestamp())
    messages_df = make_messages_df(spark, values)
    assert collect_sorted_rows(
        classify_envelopes(messages_df),
        "event_ts",
        "ts_epoch",
        "engagement_seconds",
        "reason",
    ) == [
        (iso_timestamp_at(100.9), base_epoch + 100, 2.67, None),
        ("5", base_epoch + 1, None, None),
    ]
    passthrough_df = classify_envelopes(messages_df, pass_seconds=True).select(
        "engagement_seconds"
    )
    assert collect_sorted_rows(passthrough_df) == [(1.5,), (2.67,)]
    assert collect_sorted_rows(
        classify_envelopes(messages_df, flat_deletes=True), "reason"
    ) == [(None,), ("deleted",)]


def test_field_census_distinguishes_strings_from_other_json_types(spark):
    value = '{"after":{"a":"{}","b":{"k":1,"k":2},"c":"x\\":","d":-1,"e":[],"f":null,"g":1,"g":false,"h":"7"}}'
    expected_kinds = [
        "string",
        "object",
        "string",
        "number",
        "array",
        "null",
        "boolean",
        "string",
    ]
    profile_df = field_census(make_messages_df(spark, [value]))
    assert collect_sorted_rows(profile_df, "field_name", "json_kind") == list(
        zip("abcdefgh", expected_kinds)
    )


def assert_rendered_payload(raw, kind, text):
    if raw is None:
        assert (kind, text) == ("null", "null")
    elif parsed := parse_strict_json(raw):
        assert (
            kind == "json"
            and [json.loads(text)] == parsed
            and "\n" not in text
            and "\\u00e9" not in text
        )
    elif raw.decode(errors="ignore").encode() == raw:
        assert (kind, text) == ("text", raw.decode())
    else:
        assert kind == "binary" and bytes.fromhex(text) == raw


def test_arbitrary_bytes_render_as_searchable_text(spark):
    values = [
        None,
        b"\xff\x00a",
        b"",
        b"oops",
        b"{} x",
        b'{\n "a": "\\u00e9\\n"}',
        b'"s"',
        b'""',
        b"null",
        b"[]",
    ]
    values += [
        b"[[1],[2]]",
        b"[null]",
        b"1.5",
        b"123456789012345678901234567890",
        b'{"a":1,"a":2}',
        b"true",
    ]
    rendered_rows = collect_sorted_rows(
        as_searchable_text(make_messages_df(spark, values)),
        "log_offset",
        "value_kind",
        "value_text",
    )
    for raw, (_, kind, text) in zip(values, rendered_rows, strict=True):
        assert_rendered_payload(raw, kind, text)


def test_searchable_text_preserves_numeric_literals(spark):
    values = [
        '{"a":1e400}',
        "0.12345678901234567890123",
        r'[-0.0,"7\"8",{"9":1E+2},true]',
    ]
    rendered_df = as_searchable_text(make_messages_df(spark, values))
    assert collect_sorted_rows(rendered_df, "log_offset", "value_text") == list(
        enumerate(values)
    )


def test_duplicate_envelope_keys_use_last_value_regardless_of_type(spark):
    cases = {
        '{"payload":{"content_id":"a"},"payload":5}': ("bad_payload", None),
        '{"payload":{"content_id":"a"},"payload":"{}"}': ("bad_payload", None),
        '{"payload":5,"payload":{"content_id":"a"}}': (None, "a"),
        '{"after":{"content_id":"a"},"after":5,"content_id":"b"}': (None, "b"),
        '{"payload":{"after":{"content_id":"a"},"after":[{}],"content_id":"b"}}': (
            None,
            "b",
        ),
    }
    classified_rows = collect_sorted_rows(
        classify_envelopes(make_messages_df(spark, cases)),
        "log_offset",
        "reason",
        "content_id",
    )
    assert [row[1:] for row in classified_rows] == list(cases.values())


def test_searchable_topic_renders_every_message_in_mixed_topic(spark, small_data):
    statement = "SELECT msg_key, msg_value FROM event_mixed_log ORDER BY log_partition, log_offset"
    raw_messages = connect_duckdb(small_data).sql(statement)
    for (key, value), row in zip(
        raw_messages.fetchall(),
        collect_sorted_rows(searchable_topic(spark, small_data)),
        strict=True,
    ):
        assert_rendered_payload(key, *row[2:4])
        assert_rendered_payload(value, *row[4:6])
        assert row[6] == (None if value is None else len(value))
