"""Tests for scalar column functions. All malformed values are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, struct, unix_millis

from gatehouse.functions import addresses, fields, times
from gatehouse.schemas import DOUBLE, STRING, build_schema
from tests.comparing import collect_column, parse_address, parse_time
from tests.made_up import frame


def apply_column_function(spark, column_fn, values):
    df = frame(spark, [{"text": value} for value in values], build_schema(text=STRING))
    return collect_column(df.select(column_fn(col("text"))))


def generate_ip_candidates(count: int) -> list[str]:
    choice = random.Random(3).choice
    hextets = ["0"] * 12 + ["0000", "1", "7fff", "8000", "FFFF", "aB", "", "g", "12345"]
    octets = ["0", "1", "9", "10", "127", "128", "199", "249", "255"] * 3 + [
        "256",
        "01",
        "",
        "１",
    ]

    def generate_ipv4() -> str:
        return ".".join(choice(octets) for _ in range(choice([4] * 8 + [3, 5])))

    def generate_ipv6() -> str:
        parts = [choice(hextets) for _ in range(choice(range(10)))] + choice(
            [[], [], [generate_ipv4()]]
        )
        split_index = choice([None, *range(len(parts) + 1)])
        segments = (
            [parts]
            if split_index is None
            else [parts[:split_index], parts[split_index:]]
        )
        address = "::".join(":".join(segment) for segment in segments)
        return address + choice([""] * 6 + ["%eth0", "%1.2", "%", "%a%b", "/64"])

    return [
        choice([generate_ipv4, generate_ipv6, generate_ipv6])() for _ in range(count)
    ]


def test_ip_parsing_matches_standard_library(spark):
    candidates = generate_ip_candidates(20_000)
    parsed = [parse_address(candidate) for candidate in candidates]
    expected_versions = [address and address.version for address in parsed]
    expected_longs = [
        int(address) if address and int(address) < 2**63 else None for address in parsed
    ]
    assert min(expected_versions.count(version) for version in (None, 4, 6)) > 2000
    assert (
        apply_column_function(spark, addresses.ip_version, candidates)
        == expected_versions
    )
    assert (
        apply_column_function(spark, addresses.ip_to_long, candidates) == expected_longs
    )


def test_ip_parsing_rejects_padding_ports_and_brackets(spark):
    values = [
        None,
        "",
        "1.2.3.4\n",
        " 1.2.3.4",
        "1.2.3.4:80",
        "[::1]",
        "16909060",
        "fe80::1 %lan0",
    ]
    assert apply_column_function(spark, addresses.ip_version, values) == [None] * len(
        values
    )


def test_ipv6_zone_id_allows_whitespace(spark):
    values = ["fe80::1%eth0 ", "::1%\n", "::ffff:192.0.2.1%a b:c"]
    assert apply_column_function(spark, addresses.ip_version, values) == [6] * 3
    assert apply_column_function(spark, addresses.ip_to_long, values) == [
        None,
        1,
        281473902969345,
    ]


def test_stored_addresses_wrap_to_signed_32_bits(spark):
    cases = {
        "0.0.0.0": 0,
        "127.255.255.255": 2147483647,
        "128.0.0.0": -2147483648,
        "255.255.255.255": -1,
        "::ffff:192.0.2.1": -1073741311,
        "::7fff:ffff:ffff:ffff": -1,
        "::8000:0:0:0": None,
    }

    def encode_ip(column):
        return addresses.to_int32(addresses.ip_to_long(column))

    def round_trip_ip(column):
        return addresses.to_dotted(addresses.to_unsigned(encode_ip(column)))

    assert apply_column_function(spark, encode_ip, cases) == list(cases.values())
    expected_ips = [*list(cases)[:4], "192.0.2.1", "255.255.255.255", None]
    assert apply_column_function(spark, round_trip_ip, cases) == expected_ips


def test_login_timestamps_are_parsed_strictly_as_utc(spark):
    valid = [
        "2025-03-09 02:30:00.5",
        "2024-02-29 23:59:59.99",
        "1969-12-31 23:59:59.999",
        "1582-10-10 00:00:00.000",
        "9999-12-31 12:00:00.000",
    ]
    invalid = [
        None,
        "2025-02-29 10:00:00.000",
        "2025-03-09 24:00:00.000",
        "2025-03-09 10:00:60.000",
        "2025-03-09 10:00:00",
        "2025-03-09 10:00:00.123456",
        "2025-03-09T10:00:00.000",
        "2025-3-9 10:00:00.000",
        "2025-03-09 10:00:00.000\n",
        "0000-01-01 00:00:00.000",
    ]

    def extract_time_parts(column):
        timestamp = times.parse_login_time(column)
        return struct(
            unix_millis(timestamp),
            times.hour_of_day(timestamp),
            times.date_of(timestamp),
        )

    expected = [
        (round(t.timestamp() * 1000), t.hour, t.date()) for t in map(parse_time, valid)
    ]
    assert [
        tuple(row.values())
        for row in apply_column_function(spark, extract_time_parts, valid)
    ] == expected
    assert apply_column_function(spark, times.parse_login_time, invalid) == [
        None
    ] * len(invalid)


def test_weeks_start_on_monday(spark):
    days = ["2025-03-03", "2025-03-09", "2025-03-10"]
    week_starts = apply_column_function(
        spark, lambda column: times.start_of_week(column.cast("date")), days
    )
    assert week_starts == [date(2025, 3, 3), date(2025, 3, 3), date(2025, 3, 10)]


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            fields.user_id_to_long,
            {
                "-9223372036854775808": -(2**63),
                "4000000000000000001": 4000000000000000001,
                " \t+007\n": 7,
                "9223372036854775808": None,
                "12.0": None,
                "1.2E18": None,
                "\x017": None,
                "７": None,
                "": None,
                None: None,
            },
        ),
        (
            fields.product_name,
            {
                "Quill Mobile 13.1": "Quill",
                "Edge": "Edge",
                " Quill 9": "",
                "": "",
                "pane\u00a0OS 9": "pane\u00a0OS",
                None: "Other",
            },
        ),
    ],
)
def test_string_parsing_functions(spark, rule, cases):
    assert apply_column_function(spark, rule, cases) == list(cases.values())


def test_measured_round_trip_keeps_only_finite_positive_values(spark):
    latencies = [0.5, 1e300, 0.0, -1.0, float("nan"), float("inf"), None]
    df = frame(
        spark,
        [{"round_trip_ms": latency} for latency in latencies],
        build_schema(round_trip_ms=DOUBLE),
    )
    assert (
        collect_column(df.select(fields.measured_round_trip()))
        == [0.5, 1e300] + [None] * 5
    )
