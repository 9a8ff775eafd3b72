"""Tests for reading and parsing CSV exports. All malformed lines are synthetic."""

import csv
import io
import random

from gatehouse.operators.csv_records import parse_lines
from gatehouse.plans.records import load_csv_records
from gatehouse.schemas import CSV_HEADER, CSV_LINE_SCHEMA
from gatehouse.sources.csv_export import read_csv_lines
from tests.comparing import collect_column, rows_of
from tests.made_up import make_csv_lines, frame, make_login


def parse_csv_texts(spark, lines):
    return parse_lines(frame(spark, make_csv_lines(list(lines)), CSV_LINE_SCHEMA))


def test_strings_round_trip_with_minimal_or_full_quoting(spark):
    choice = random.Random(5).choice
    string_columns = (
        "login_timestamp",
        "ip_text",
        "country",
        "city",
        "user_agent_string",
        "device_type",
    )

    def generate_string() -> str:
        return "".join(choice('"""",,\\\\ \ta#ø\'') for _ in range(choice(range(7))))

    def serialize_row(row: dict) -> str:
        buffer = io.StringIO()
        quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(row.values())
        return buffer.getvalue()

    rows = [
        make_login(index, **{name: generate_string() for name in string_columns})
        for index in range(5000)
    ]
    rows.append(make_login(5000, country="NA", city='a,"b" ' * 20_000))
    parsed_df = parse_csv_texts(spark, map(serialize_row, rows)).select(*rows[0])
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]
    assert rows_of(parsed_df) == expected


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    cases = {
        "+7,t,-9223372036854775808,1e2": (7, -(2**63), 100.0),
        "2147483648,t,9223372036854775808,1e999": (None, None, None),
        " 7,t,12.0,NaN": (None, None, None),
        '"7",t,７,1d': (7, None, None),
        "#,t,1,-.5": (None, 1, -0.5),
        "7,t": (7, None, None),
    }
    parsed_df = parse_csv_texts(spark, cases)
    assert parsed_df.select("row_index", "user_id", "round_trip_ms").collect() == list(
        cases.values()
    )
    assert set(collect_column(parsed_df, "login_timestamp")) == {"t"}


def test_booleans_accept_only_true_or_false_ignoring_case(spark):
    values = ["True", "FALSE", "tRuE", "yes", "1", " true", ""]
    flags = collect_column(
        parse_csv_texts(spark, ["," * 15 + value for value in values]),
        "is_account_takeover",
    )
    assert flags == [True, False, True, None, None, None, None]


def test_quote_in_unquoted_field_is_literal(spark):
    parsed_df = parse_csv_texts(spark, ['1,5" disk,3']).select(
        "login_timestamp", "user_id", "reject_reason"
    )
    assert parsed_df.collect() == [('5" disk', 3, None)]


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    reject_reasons = {
        "," * 16: "too_many_cells",
        '1,"cut': "unclosed_quote",
        '1,"a""': "unclosed_quote",
    }
    lines_df = frame(
        spark, make_csv_lines(["", CSV_HEADER, *reject_reasons, "9"]), CSV_LINE_SCHEMA
    )
    assert collect_column(
        load_csv_records(lines_df, str(tmp_path / "csv")), "row_index"
    ) == [9]
    quarantine_df = spark.read.parquet(str(tmp_path / "csv")).where(
        "outcome != 'accepted'"
    )
    assert (
        dict(quarantine_df.select("line_text", "outcome").collect()) == reject_reasons
    )


def test_line_ids_preserve_order_across_file_splits(spark, tmp_path):
    lines = [f"{number},line" for number in range(700)]
    (tmp_path / "b.csv").write_text("\r\n".join(lines[100:]))
    (tmp_path / "a.csv").write_text("\n".join(lines[:100]) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    lines_df = read_csv_lines(session, str(tmp_path)).select("line_id", "line_text")
    assert sorted(lines_df.collect()) == list(enumerate(lines))
