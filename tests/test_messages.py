import json
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from random import Random

from hypothesis import given
from hypothesis import strategies as st

from clickledger.jobs.ingest import ingest_messages
from clickledger.operators.messages import decode_messages, encode_events, parse_events
from clickledger.operators.topic_health import profile_payload_fields
from clickledger.plans.topic import republish_archived_events
from clickledger.schemas import EVENT_COLUMNS
from clickledger.sources.tables import read_table
from tests.support import (
    timestamp_at,
    event,
    make_df,
    make_messages_df,
    make_raw_message,
    rows,
)

MAX_PRICE = Decimal("999999999999.999999")
NUMERIC_FIELDS = ("timestamp", "cost_per_click")


def parsed(spark, payloads, column: str) -> list:
    events = parse_events(
        make_messages_df(spark, [make_raw_message(payload) for payload in payloads])
    )
    return [value for _, value in rows(events, "msg_offset", column)]


def test_only_single_well_formed_json_object_is_parseable(spark):
    # Intentionally malformed test payloads.
    malformed = [
        None,
        "",
        "null",
        '"text"',
        '[{"event_id": "e"}]',
        '{"event_id": "e"',
        '{"event_id": "e", "ad_id": ',
        '{"event_id": "e",}',
        '{"event_id": "e"} and more',
        '{"event_id": "e"}{"event_id": "f"}',
        '{"event_id": "e"},{"event_id": "f"}',
        '{"event_id": "e"}]}',
        '{"event_id": "e"}],"x":[1',
        '{"event_id": "e"}],"closed":true}',
        '{"event_id": "e"},{"x":""}]}',
        "{'event_id': 'e'}",
        '{"event_id": "e", "x": NaN}',
        '{"event_id": "e", "x": 01}',
        '{"event_id": "e", "x": "raw\ttab"}',
        b'{"event_id": "e", "x": "\xff"}',
    ]
    assert parsed(spark, malformed, "event_id") == [None] * len(malformed)
    assert not any(parsed(spark, malformed, "parseable"))
    assert all(parsed(spark, ["{}", ' {"a": 1, "a": {"b": 1, "b": 2}}\n'], "parseable"))


def parse_strict_json_object(payload: bytes) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload.decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parsing_fuzzed_payloads_matches_strict_json_parser(spark):
    # Fuzz a synthetic message by replacing, inserting or deleting a few bytes in each copy.
    valid_payload = b'{"event_id": "e\\n1", "timestamp": 17.5, "x": [{"y": null}], "cost_per_click": "1"}'
    rng, payloads = Random(0), []
    for _ in range(20_000):
        payload = bytearray(valid_payload)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(payload) + 1)
            noise = rng.choices(
                b"{}[]\",:\\ \t\n\0\x0c\xc3\xa9/'01e.-+", k=rng.randint(0, 2)
            )
            payload[start : start + rng.choice([0, 1, 2, 12])] = noise
        payloads.append(bytes(payload))
    events = parse_events(
        make_messages_df(spark, [make_raw_message(payload) for payload in payloads])
    )
    for payload, parseable, event_id in rows(
        events, "msg_value", "parseable", "event_id"
    ):
        body = parse_strict_json_object(payload)
        assert parseable == (body is not None), payload
        if isinstance(expected_id := (body or {}).get("event_id"), str | None):
            assert event_id == expected_id, payload


def test_deeply_nested_and_oversized_payloads_do_not_raise(spark):
    # Synthetic payloads with deep nesting or values that exceed Spark's JSON reader limits.
    values = [
        "[" * 900 + "]" * 900,
        "[" * 50_000 + "]" * 50_000,
        "9" * 5000,
        f'"{"x" * 2**25}"',
    ]
    payloads = [
        f'{{"{name}": {value}}}' for value in values for name in ("timestamp", "ad_id")
    ]
    assert parsed(spark, payloads, "event_time") == [None] * len(payloads)


def test_string_fields_are_read_verbatim_from_top_level_keys(spark):
    cases = {
        r'{"user_id": " Aé\"\n"}': ' Aé"\n',
        '{"user_id": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"user_id": ""}': "",
        '{"user_id": null}': None,
        '{"User_ID": "u", "context": {"user_id": "u"}}': None,
    }
    assert parsed(spark, cases, "user_id") == list(cases.values())


def test_price_parsing(spark):
    cases = {
        "0.35": Decimal("0.35"),
        '"+.5"': Decimal("0.5"),
        '"-12E-1"': Decimal("-1.2"),
        "0.0000005": Decimal("0.000001"),
        "0.00000049999999999999999": Decimal(0),
        '"1e-400000000"': Decimal(0),
        str(MAX_PRICE): MAX_PRICE,
        **dict.fromkeys(["1e12", "999999999999.9999995", '"1e400000000"', "1e999"]),
        **dict.fromkeys(['"1e2147483647"', '"1e99999999999"', f'"{"9" * 1_000_000}"']),
        **dict.fromkeys(['"NaN"', '"1d"', '"0x1"', '"0,45"', '" 1"', '"1\\n"', '""']),
        **dict.fromkeys(['"."', '"1.2.3"', "true", "[1]"]),
    }
    payloads = [f'{{"cost_per_click": {text}}}' for text in cases]
    assert parsed(spark, payloads, "cost_per_click") == list(cases.values())


def test_invalid_numeric_field_does_not_affect_other_fields(spark):
    payloads = [
        f'{{"ad_id": "a", "{name}": {{"n": 1, "n": 2}}}}' for name in NUMERIC_FIELDS
    ]
    assert parsed(spark, payloads, "ad_id") == ["a", "a"]


def test_unquoted_numbers_keep_full_precision_and_strings_are_unchanged(spark):
    names = ["cost_per_click", r"cost\u005fper_click"]
    payloads = [f'{{"{name}" : 1.23456789012345678e11 }}' for name in names]
    assert (
        parsed(spark, payloads, "cost_per_click")
        == [Decimal("123456789012.345678")] * 2
    )
    text = '{"timestamp": 1, "cost_per_click": 2}'
    assert parsed(spark, [json.dumps({"user_id": text})], "user_id") == [text]


def test_field_profile_ignores_payload_with_unbalanced_brackets(spark):
    messages = make_messages_df(spark, [make_raw_message('{"a": 1}],"x":[1')])
    assert profile_payload_fields(messages).isEmpty()


def test_event_time_parsing(spark):
    cases = {
        "1704067200.4999999999": timestamp_at(0),
        "1704067200.5": timestamp_at(1),
        '"1.7040672016e9"': timestamp_at(2),
        "0": datetime(1970, 1, 1, tzinfo=UTC),
        "253402300799.4": datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
        **dict.fromkeys(
            ["-1", "253402300799.5", "1704067200000", '"2024-01-01T00:00:00Z"']
        ),
    }
    payloads = [f'{{"timestamp": {text}}}' for text in cases]
    assert parsed(spark, payloads, "event_time") == list(cases.values())


@given(
    st.lists(
        st.builds(
            event,
            price=st.none() | st.decimals(-MAX_PRICE, MAX_PRICE, places=6),
            event_time=st.none()
            | st.datetimes(datetime(1901, 1, 1), timezones=st.just(UTC)),
            user_id=st.none() | st.text(),
            campaign_id=st.none() | st.text(),
        ),
        min_size=40,
    )
)
def test_encode_and_parse_round_trip(spark, events):
    events = make_df(spark, events)
    decoded = parse_events(encode_events(events), exact_time=True)
    assert rows(decoded, *EVENT_COLUMNS) == rows(events)


def test_encoded_message_has_explicit_nulls_and_fixed_point_numbers(spark):
    encoded = encode_events(make_df(spark, [event(0.25, user_id=None)]))
    assert rows(decode_messages(encoded)) == [
        (
            "c",
            '{"event_id":null,"timestamp":1704067200.250000,"event_type":"click","user_id":null,'
            '"ad_id":"a","campaign_id":"c","cost_per_click":0.500000}',
        )
    ]


def test_republished_events_match_source(spark, data_dir):
    republished = republish_archived_events(spark, data_dir)
    assert rows(republished, *EVENT_COLUMNS) == rows(
        read_table(spark, data_dir, "ad_events")
    )
    assert republished.filter("NOT msg_key <=> campaign_id").isEmpty()


def test_each_message_is_either_accepted_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    messages = read_table(spark, awkward_dir, "ad_messages")
    tables = ingest_messages(messages, str(tmp_path / "screened"))
    output_offsets = rows(tables.accepted(), "msg_offset") + rows(
        tables.rejected(), "msg_offset"
    )
    assert Counter(output_offsets) == Counter(rows(messages, "msg_offset"))
    assert set(rows(tables.rejected(), *messages.columns)) < set(rows(messages))


def test_field_profile_detects_json_types_and_counts_duplicate_keys_once(spark):
    payload = (
        r'{"n": 1, "n": 2, "big": 1e999, "q": "1", "t": "true", "b": false, "o": {"inner": 1},'
        r' "l": [], "text": "{\"", "z": null, "A": "\\", "": ""}'
    )
    profile = profile_payload_fields(
        make_messages_df(spark, [make_raw_message(payload)])
    )
    assert set(rows(profile, "messages")) == {(1,)}
    assert dict(rows(profile, "field_name", "json_type")) == {
        **dict.fromkeys(["q", "t", "text", "A", ""], "string"),
        **dict.fromkeys(["n", "big"], "number"),
        "b": "boolean",
        "o": "object",
        "l": "array",
        "z": "null",
    }
