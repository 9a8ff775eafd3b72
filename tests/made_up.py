"""Test data builders. All logins, IP addresses and malformed payloads are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gatehouse.schemas import CLEAN_COLUMNS, CSV_HEADER, FIELDS, MESSAGE_SCHEMA
from gatehouse.sources.tables import TABLES

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
BUSY_USER = 2**62 + 1
BUSY_ADDRESS = "198.51.100.1"
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00.000",
    "2025-03-04T10:00:00.5",
    "2025-03-04 10:00:00",
]
INVALID_IP_ADDRESSES = [
    None,
    "",
    "01.2.3.4",
    " 192.0.2.1",
    "192.0.2.1:443",
    "[2001:db8::1]",
    "1::2::3",
]
INVALID_PAYLOADS = [
    None,
    b"",
    b'"message"',
    b"{}",
    b"[]",
    b"null",
    b"\xff\xfe",
    b'{"index": 1, "User',
]


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def make_login(row_index: int = 0, **overrides) -> dict:
    """Build a log row for a successful login, with ``overrides`` applied to the defaults."""
    defaults = {
        "row_index": row_index,
        "login_timestamp": "2025-03-03 09:08:07.123",
        "user_id": 1,
        "round_trip_ms": 84.0,
        "ip_text": "192.0.2.1",
        "country": "FI",
        "region_name": "-",
        "city": "-",
        "asn": 64512,
        "user_agent_string": "Agent/1.0",
        "browser_and_version": "Quill Mobile 13.1",
        "os_and_version": "Pane OS 10",
        "device_type": "mobile",
        "login_successful": True,
        "is_attack_ip": False,
        "is_account_takeover": False,
    }
    return defaults | overrides


def wire(row: dict) -> dict:
    return {field.wire_name: row[field.column] for field in FIELDS}


def message(
    offset: int, content: dict | bytes | None, sent_at: datetime = START_TIME
) -> dict:
    """Build a message whose payload is a JSON-encoded log row or the given raw bytes."""
    payload = (
        json.dumps(wire(content)).encode() if isinstance(content, dict) else content
    )
    metadata = {"topic": "users_created", "partition_no": 0, "timestamp_type": 0}
    return {"msg_offset": offset, "msg_value": payload, "sent_at": sent_at} | metadata


def csv_line(row: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(wire(row).values())
    return buffer.getvalue()


def make_csv_lines(lines: list[str]) -> list[dict]:
    return [
        {"line_id": index, "file_name": "export.csv", "line_text": line}
        for index, line in enumerate([CSV_HEADER, *lines])
    ]


def frame(spark, rows: list[dict], schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def append_parquet_file(
    directory: Path, rows: list[dict], schema=MESSAGE_SCHEMA
) -> str:
    """Write rows to a new Parquet file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / f"part-{len(list(directory.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(directory)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table in reverse row order across two files. Omitted tables are empty."""
    for name, schema in TABLES.items():
        for part in range(2):
            append_parquet_file(
                data_dir / f"{name}.parquet",
                tables.get(name, [])[::-1][part::2],
                schema,
            )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _generate_edge_case_login(rng: random.Random, row_index: int) -> dict:
    choice = rng.choice

    def sample_value(default, edge_cases: list):
        return choice(edge_cases) if rng.random() < 0.1 else default

    # Timestamps fall on or 1 ms past the jobs' time boundaries, with frequent ties.
    timestamp = START_TIME + timedelta(
        days=choice([0, 0, 1, 6, 7, 9, 9, 9, 28, 35, 43, 43]),
        minutes=choice([0, 0, 1, 5, 5, 10, 15, 30, 60, 120, 150, 1439]),
        milliseconds=choice([0, 0, 0, 1, 500]),
    )
    users = [BUSY_USER] * 5 + [-(2**63), 2**63 - 1, BUSY_USER + 1, *range(-3, 9)]
    addresses = [BUSY_ADDRESS] * 6 + [
        f"192.0.2.{octet}" for octet in (1, 17, 34, 40, 250)
    ]
    addresses += ["192.0.3.10", "2001:db8::1", "::ffff:192.0.2.1", "10.0.0.1"]
    address = sample_value(choice(addresses), INVALID_IP_ADDRESSES)
    return make_login(
        row_index,
        login_timestamp=sample_value(
            format_timestamp(timestamp).replace(".500", ".5"), INVALID_TIMESTAMPS
        ),
        user_id=sample_value(choice(users), [None, 100, 101, 102]),
        round_trip_ms=sample_value(
            choice([None, 1.5, 20.0, 300.0]), [float("nan"), 0.0, -1.0, 9e5]
        ),
        ip_text=address,
        country=sample_value(
            choice(["FI", "FI", "FI", "NA", "US"]),
            [None, "", "fi", " FI", "É", "\U0001f30d"],
        ),
        city=sample_value(
            "-", [None, 'The "Old", Town', "back\\slash", "Bodø ", "\uff21"]
        ),
        asn=sample_value(
            choice([64512, 64513, 64514]), [None, -1, 64515, 64516, 64517]
        ),
        user_agent_string=sample_value(
            f"Agent/{choice(range(4))}", [None, "", "a\tb", "x" * 9000]
        ),
        browser_and_version=sample_value(
            choice(["Quill 9.1", "Quill 10", "Quill Mobile 13.1.x"]),
            [None, "", " 7", "Edge", "Quill v2"],
        ),
        os_and_version=sample_value("Pane OS 10", [None, "", "Tux", "pane\u00a0OS"]),
        device_type=sample_value(choice(["mobile", "desktop"]), [None, ""]),
        login_successful=sample_value(
            choice([False] * (7 if address == BUSY_ADDRESS else 1) + [True]), [None]
        ),
        is_attack_ip=address != "192.0.2.40"
        and sample_value(choice([True, False]), [None]),
        is_account_takeover=sample_value(False, [None, True]),
    )


def generate_edge_case_tables(seed: int, n_logins: int = 900) -> dict[str, list[dict]]:
    """Generate small tables with ties, nulls, duplicates, malformed values and ID gaps."""
    rng = random.Random(seed)
    choice = rng.choice
    log = [_generate_edge_case_login(rng, 3 * index - 30) for index in range(n_logins)]
    log += [row | {"row_index": row["row_index"] + 1} for row in log[::40]]

    def add_payload_noise(row: dict) -> dict:
        null_value = choice([None, float("nan")])
        overrides = choice(
            [{}] * 12 + [{"user_id": " 5 "}, {"user_id": 12.0}, {"row_index": 10**6}]
        )
        return {
            name: null_value if value is None else value for name, value in row.items()
        } | overrides

    payloads = [
        add_payload_noise(row) for index, row in enumerate(log) if index % 50 > 5
    ] + INVALID_PAYLOADS
    payloads += rng.sample(payloads, len(payloads) // 10) + INVALID_PAYLOADS
    messages = [
        message(
            2 * index,
            payload,
            START_TIME + timedelta(minutes=10 * index + choice([0, -2000])),
        )
        for index, payload in enumerate(payloads)
    ]

    export_rows = [
        _generate_edge_case_login(rng, choice([None, *range(60)])) for _ in range(150)
    ]
    lines = [csv_line(row) for row in export_rows]
    lines += [
        "",
        CSV_HEADER,
        "7,short",
        lines[0] + ",extra",
        '8,"cut',
        "x,,12.0,slow",
        lines[1],
    ]

    full_body = json.dumps([wire(add_payload_noise(row)) for row in log[:30]])
    bodies = [
        full_body,
        None,
        "[]",
        '{"message": "done"}',
        "<html>",
        full_body[:-9],
        '[1, "a", null]',
        full_body,
    ]
    pages = [
        {
            "page_no": 5 * index,
            "fetched_at": START_TIME - timedelta(hours=9 * index),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]

    stored_logins = [
        dict.fromkeys(CLEAN_COLUMNS)
        | {
            "user_id": user,
            "login_hour": hour,
            "ip_address": choice(
                [None, 0, 167772161, *range(-1073741313, -1073741270, 2)]
            ),
            "asn": choice([None, 64512, 64513]),
            "country": [None, '"NaN"', "NaN", "SE"][hour % 4],
            "login_successful": choice([True, True, None, False]),
            "is_attack_ip": choice([False, False, None, True]),
            "is_account_takeover": choice([0, 0, 0, None, 1]),
        }
        for user in (BUSY_USER, -(2**63), 0, 1, 2, 999)
        for hour in rng.sample(range(-1, 26), choice([1, 9, 27]))
    ]
    timestamps = [
        START_TIME,
        START_TIME + timedelta(seconds=1),
        START_TIME - timedelta(hours=1),
    ]
    partitioned_messages = [
        row
        | {
            "partition_no": index % 3,
            "msg_offset": index // 3 * 2,
            "sent_at": choice(timestamps),
        }
        for index, row in enumerate(messages)
    ]
    erasure_cases = [
        (BUSY_USER, START_TIME),
        (BUSY_USER, None),
        (None, START_TIME),
        (1, None),
        (5, START_TIME),
        (7777, START_TIME),
    ]
    erasure_cases += [(5, START_TIME - timedelta(days=1)), (999, START_TIME)]
    erasure_requests = [
        {"request_id": index, "user_id": user, "requested_at": requested_at}
        for index, (user, requested_at) in enumerate(erasure_cases)
    ]
    return {
        "login_log": log,
        "login_messages": messages,
        "login_csv_lines": make_csv_lines(lines),
        "login_pages": pages,
        "stored_logins": stored_logins,
        "partitioned_messages": partitioned_messages,
        "erasure_requests": erasure_requests,
    }
