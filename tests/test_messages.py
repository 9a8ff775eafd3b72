"""Tests for message decoding, cleaning and encoding. All malformed payloads are synthetic."""

import json
import random

import pytest

from gatehouse.operators.cleaning import validate_messages, clean_records
from gatehouse.operators.messages import decode
from gatehouse.plans.records import encode_log, split_messages
from gatehouse.schemas import FIELD_COLUMNS, FIELDS, BOOLEAN, INT, MESSAGE_SCHEMA
from gatehouse.sinks.split import CountMismatchError, require_equal_counts
from tests.comparing import collect_column, rows_of
from tests.made_up import (
    INVALID_PAYLOADS,
    frame,
    make_login,
    message,
    wire,
    write_tables,
)

DECIMALS = [
    "84.0",
    "12345678.5",
    "1.50",
    "1e2",
    "-1.0E+400",
    "0.00012",
    "-0.0",
    "0.10000000000000001",
]


def topic(spark, *payloads):
    return frame(
        spark,
        [message(*offset_and_payload) for offset_and_payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def parse_non_null_fields(spark, *payloads):
    rows = rows_of(decode(topic(spark, *payloads)).select(*FIELD_COLUMNS))
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_fields = [
        ("ASN", value)
        for value in ("7.0", '"3"', "NaN", "4200000000", "[1]", '{"ASN": 1}')
    ]
    mistyped_fields += [
        ("Is Attack IP", value) for value in ("1", '"true"', "NaN", '""')
    ]
    payloads = [
        f'{{"index": 1, "{key}": {value}, "City": "x"}}'.encode()
        for key, value in mistyped_fields
    ]
    assert parse_non_null_fields(spark, *payloads) == [
        {"row_index": 1, "city": "x"}
    ] * len(mistyped_fields)


def test_string_fields_accept_any_value_as_json_text(spark):
    cases = {
        **{text.encode(): text for text in DECIMALS},
        b'{"a": [1.50, "2.50"]}': '{"a":[1.50,"2.50"]}',
        b'"a: 1.50, \\"b"': 'a: 1.50, "b',
        b"123456789012345678901234567890": "123456789012345678901234567890",
        b"NaN": '"NaN"',
        b'"NaN"': "NaN",
        b"true": "true",
        b"[1, 2]": "[1,2]",
        b'"Bod\\u00f8 \xff"': "Bodø \ufffd",
    }
    decoded = parse_non_null_fields(
        spark, *(b'{"City": %s}' % value for value in cases)
    )
    assert decoded == [{"city": text} for text in cases.values()]


def test_keys_match_exactly_and_duplicate_keys_use_last_value(spark):
    cases = {
        b'{"asn": 1, "nested": {"ASN": 2}}': {},
        b'{"\\u0041SN": 3}': {"asn": 3},
        b'{"ASN": "x", "ASN": 4}': {"asn": 4},
        b'{"ASN": 5, "ASN": "5"}': {},
        b'{"City": "x", "City": null}': {},
        b' {"ASN": 6}\r\n': {"asn": 6},
    }
    assert parse_non_null_fields(spark, *cases) == list(cases.values())


def test_malformed_payload_decodes_to_all_nulls(spark):
    record = b'{"ASN": 1}'
    payloads = [
        record + suffix for suffix in (b" x", b"}", b"]", b",", record, b"," + record)
    ]
    payloads += [
        b"retry: " + record,
        b"[%s]" % record,
        b"{'ASN': 1}",
        b'{"City": "\t, "ASN": 1}',
    ]
    unbalanced_suffixes = (
        b",null]} junk",
        b",{}]}",
        b"]}}",
        b'],"x":[1',
        b']},"x":{"y":[',
        b'],"":[' + record,
    )
    payloads += [record + suffix for suffix in unbalanced_suffixes]
    payloads += [
        b'{"ASN": 1, 1.50: 2}',
        b'{"ASN": 1, "City": 01.50}',
        b'{"ASN": 1, "a": [1.50, 1.]}',
    ]
    payloads += INVALID_PAYLOADS
    assert parse_non_null_fields(spark, *payloads) == [{}] * len(payloads)


def generate_corrupted_payloads(count: int) -> list[bytes]:
    """Generate payloads with a few random bytes replaced by JSON fragments."""
    rng = random.Random(19)
    fragments = [
        b"",
        b"NaN",
        b"null",
        b"true",
        b'"ASN": 7,',
        *(bytes([b]) for b in b'{}[]",:\\ -0\t'),
    ]
    payloads = []
    for _ in range(count):
        payload = json.dumps(wire(make_login(round_trip_ms=None))).encode()
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(payload) + 1)
            end = start + rng.choice([0, 1, 1, 4, 5])
            payload = payload[:start] + rng.choice(fragments) + payload[end:]
        payloads.append(payload)
    return payloads


def expected_non_null_fields(payload: bytes) -> dict:
    try:
        record = json.loads(payload, parse_constant=json.dumps)
    except ValueError:
        return {}

    def coerce_value(value, data_type):
        if data_type == INT:
            return value if type(value) is int and -(2**31) <= value < 2**31 else None
        if data_type == BOOLEAN:
            return value if type(value) is bool else None
        return value if value is None or isinstance(value, str) else json.dumps(value)

    record = record if isinstance(record, dict) else {}
    values = {
        f.column: coerce_value(record.get(f.wire_name), f.wire_type) for f in FIELDS
    }
    return {name: value for name, value in values.items() if value is not None}


def test_decoding_corrupted_payloads_matches_stdlib_json(spark):
    payloads = generate_corrupted_payloads(20_000)
    expected = [expected_non_null_fields(payload) for payload in payloads]
    assert 5000 < expected.count({}) < 15_000
    assert parse_non_null_fields(spark, *payloads) == expected


def test_clean_records_returns_expected_columns_and_values(spark):
    assert rows_of(
        clean_records(validate_messages(topic(spark, make_login(user_id=-(2**62) - 1))))
    ) == [
        {
            "user_id": -(2**62) - 1,
            "login_hour": 9,
            "ip_address": -1073741311,
            "country": "FI",
            "asn": 64512,
            "user_agent_string": "Agent/1.0",
            "device_type": "mobile",
            "login_successful": True,
            "is_attack_ip": False,
            "is_account_takeover": 0,
            "browser_name": "Quill",
            "os_name": "Pane",
        }
    ]


def test_missing_flags_use_configurable_defaults(spark):
    validated_df = validate_messages(topic(spark, b"{}"))
    flags = ("login_successful", "is_attack_ip", "is_account_takeover")
    overridden_df = clean_records(
        validated_df, flag_defaults={"is_account_takeover": False}
    )
    assert tuple(clean_records(validated_df).select(*flags).first()) == (True, False, 1)
    assert tuple(overridden_df.select(*flags).first()) == (True, False, 0)


def test_each_message_is_accepted_or_rejected_with_first_failure_reason(
    spark, tmp_path
):
    messages_df = topic(
        spark,
        make_login(user_id=None, login_timestamp="", ip_text=""),
        make_login(login_timestamp="", ip_text=""),
        make_login(ip_text=""),
        make_login(ip_text="2001:db8::1", country=None),
    )
    accepted_df, rejected_df = split_messages(messages_df, str(tmp_path / "split"))
    reasons = collect_column(rejected_df.orderBy("msg_offset"), "reject_reason")
    assert reasons == ["bad_user_id", "bad_timestamp", "bad_ip"]
    assert accepted_df.select("msg_offset", "ip_address").collect() == [(3, None)]
    assert (tmp_path / "split" / "outcome=bad_ip").is_dir()


def test_count_mismatch_raises():
    require_equal_counts(read=3, written=3)
    with pytest.raises(CountMismatchError, match="written"):
        require_equal_counts(read=3, written=2)


def test_encoding_preserves_keys_and_numeric_precision(spark, tmp_path):
    rows = [
        make_login(
            0,
            user_id=2**63 - 1,
            country="NA",
            city=' "a",\\ \u00f8\t',
            device_type=None,
        ),
        make_login(2**40, round_trip_ms=float("nan")),
        make_login(2**41, round_trip_ms=float("-inf")),
    ]
    encoded_df = encode_log(spark, write_tables(tmp_path, login_log=rows)).orderBy(
        "row_index"
    )
    expected = [
        wire(rows[0]),
        *(wire(row | {"round_trip_ms": None}) for row in rows[1:]),
    ]
    assert [
        json.loads(text) for text in collect_column(encoded_df, "msg_json")
    ] == expected
