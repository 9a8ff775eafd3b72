"""Conversion between login records and JSON message payloads."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, struct, when

from gatehouse.functions.json_text import decode_json, encode_json
from gatehouse.operators.columns import flatten_record
from gatehouse.schemas import DOUBLE, FIELD_COLUMNS, FIELDS, build_schema


def parse_payload(payload: Column, columns: Collection[str] = FIELD_COLUMNS) -> Column:
    """Parse a payload into a struct with wire-format names, skipping fields not in ``columns``."""
    wire_types = {
        field.wire_name: field.wire_type for field in FIELDS if field.column in columns
    }
    return decode_json(payload, build_schema(**wire_types))


def rename_fields(df: DataFrame) -> DataFrame:
    """Rename wire-format fields to their column names."""
    return df.withColumnsRenamed({field.wire_name: field.column for field in FIELDS})


def decode(messages: DataFrame, columns: Collection[str] = FIELD_COLUMNS) -> DataFrame:
    """Add the raw fields of each ``msg_value`` as columns, parsing on a best-effort basis."""
    return rename_fields(
        flatten_record(messages, parse_payload(col("msg_value"), columns))
    )


def record_to_json() -> Column:
    """Serialize a row's sixteen fields to a JSON object with wire-format names.

    JSON has no NaN or infinity, so they are serialized as null like any missing value.
    """
    values = []
    for field in FIELDS:
        value = col(field.column)
        if field.csv_type == DOUBLE:
            value = when(F.abs(value) < float("inf"), value)
        values.append(value.alias(field.wire_name))
    return encode_json(struct(*values))


def to_messages(
    df: DataFrame, payload: Column, position_col: str, headers: Collection[str] = ()
) -> DataFrame:
    """Build one keyless message per row, to be published in ``position_col`` order.

    The columns named in ``headers`` are sent as message headers.
    """
    entries = (
        part for name in headers for part in (lit(name), col(name).cast("string"))
    )
    return df.select(
        payload.cast("binary").alias("msg_value"),
        create_map(*entries).cast("map<string,string>").alias("headers"),
        col(position_col).alias("position"),
    )


def get_header(name: str, data_type: str) -> Column:
    """Extract a header written by ``to_messages`` and cast it to ``data_type``."""
    return col("headers")[name].cast(data_type).alias(name)
