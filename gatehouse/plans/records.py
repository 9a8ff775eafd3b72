"""Reading, decoding, cleaning and routing of login records in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatehouse.functions.addresses import ip_to_long, ip_version, to_int32
from gatehouse.operators.cleaning import (
    accepted,
    validate_messages,
    clean_records,
    filter_rejected,
    select_sink_columns,
)
from gatehouse.operators.csv_records import parse_lines
from gatehouse.operators.messages import decode, record_to_json
from gatehouse.schemas import CLEAN_COLUMNS, FIELD_COLUMNS
from gatehouse.scratch import create_scratch_folder
from gatehouse.sinks.split import require_equal_counts, write_by_outcome
from gatehouse.sources.tables import read_log, read_messages, read_table


def load_csv_records(lines: DataFrame, folder: str) -> DataFrame:
    """Parse CSV lines into records with their ``line_id``, and quarantine malformed lines."""
    return accepted(write_by_outcome(parse_lines(lines), folder)).select(
        "line_id", *FIELD_COLUMNS
    )


def read_login_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the CSV export as sixteen typed columns, and quarantine malformed lines.

    No schema inference or trimming is applied: the country ``NA`` is preserved, ids keep full
    precision, and a value that cannot be cast becomes null while the rest of its row is kept.
    """
    lines = read_table(spark, data_dir, "login_csv_lines")
    return load_csv_records(
        lines, f"{output_dir or create_scratch_folder(spark)}/csv"
    ).drop("line_id")


def encode_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every log row to the JSON payload that a producer would send."""
    return read_log(spark, data_dir).select(
        "row_index", record_to_json().alias("msg_json")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sixteen raw fields of every message, with null for unparseable values.

    No cleaning rules are applied. JSON keys must match exactly, unknown keys are ignored, and an
    unquoted NaN in a string field is read as ``"NaN"``, quotes included.
    """
    return decode(read_messages(spark, data_dir)).select("msg_offset", *FIELD_COLUMNS)


def clean_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve clean columns of every message, including those that fail validation.

    This applies the ingest job's cleaning rules in batch. An invalid id, timestamp or address
    becomes null.
    """
    cleaned = clean_records(
        validate_messages(read_messages(spark, data_dir)), keep=["msg_offset"]
    )
    return cleaned.select("msg_offset", *CLEAN_COLUMNS)


def split_messages(messages: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and rejected rows separately, and check their total against the input count."""
    written = write_by_outcome(select_sink_columns(validate_messages(messages)), folder)
    require_equal_counts(
        messages=messages.count(), accepted_or_rejected=written.count()
    )
    return (
        accepted(written).select(*CLEAN_COLUMNS, "msg_offset"),
        filter_rejected(written).select(
            "msg_offset", "sent_at", "reject_reason", "msg_value"
        ),
    )


def route_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return messages lacking a valid id, timestamp or address, with reject reason and payload.

    A bad message must not stop the stream or be silently dropped. Its raw payload is preserved so
    that it can be repaired later.
    """
    folder = f"{output_dir or create_scratch_folder(spark)}/messages"
    return split_messages(read_messages(spark, data_dir), folder)[1]


def with_address_numbers(log: DataFrame) -> DataFrame:
    """Derive ``ip_version``, ``ip_number`` and ``ip_address``, all null for an invalid address."""
    ip_text = col("ip_text")
    ip_number = col("ip_number")
    with_version = log.withColumn("ip_version", ip_version(ip_text))
    with_number = with_version.withColumn(
        "ip_number", ip_to_long(ip_text, col("ip_version"))
    )
    return with_number.select(
        "row_index", "ip_version", ip_number, to_int32(ip_number).alias("ip_address")
    )


def address_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP version, full integer value and stored 32-bit value of each log row's address.

    ``192.0.2.1`` is 3221225985 and is stored as -1073741311. Most IPv6 addresses are valid but
    too large for either integer representation.
    """
    return with_address_numbers(read_log(spark, data_dir))
