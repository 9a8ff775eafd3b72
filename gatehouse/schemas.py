"""Schemas for login records at each stage, from the export to the keyed table."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas``, then append ``columns``. A duplicate name overrides only the type."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


class Field(NamedTuple):
    """One field of a login record."""

    column: str
    wire_name: str
    csv_type: DataType
    wire_type: DataType


# The sixteen fields of a login record, with the order and wire names used by producers.
FIELDS = (
    Field("row_index", "index", INT, INT),
    Field("login_timestamp", "Login Timestamp", STRING, STRING),
    Field("user_id", "User ID", LONG, STRING),
    Field("round_trip_ms", "Round-Trip Time [ms]", DOUBLE, STRING),
    Field("ip_text", "IP Address", STRING, STRING),
    Field("country", "Country", STRING, STRING),
    Field("region_name", "Region", STRING, STRING),
    Field("city", "City", STRING, STRING),
    Field("asn", "ASN", INT, INT),
    Field("user_agent_string", "User Agent String", STRING, STRING),
    Field("browser_and_version", "Browser Name and Version", STRING, STRING),
    Field("os_and_version", "OS Name and Version", STRING, STRING),
    Field("device_type", "Device Type", STRING, STRING),
    Field("login_successful", "Login Successful", BOOLEAN, BOOLEAN),
    Field("is_attack_ip", "Is Attack IP", BOOLEAN, BOOLEAN),
    Field("is_account_takeover", "Is Account Takeover", BOOLEAN, BOOLEAN),
)
FIELD_COLUMNS = tuple(field.column for field in FIELDS)
WIRE_NAMES = tuple(field.wire_name for field in FIELDS)
CSV_HEADER = ",".join(WIRE_NAMES)

CSV_LINE_SCHEMA = build_schema(line_id=LONG, file_name=STRING, line_text=STRING)
CSV_RECORD_SCHEMA = build_schema(**{field.column: field.csv_type for field in FIELDS})
LOG_RECORD_SCHEMA = build_schema(CSV_RECORD_SCHEMA, row_index=LONG)
FETCHED_PAGE_SCHEMA = build_schema(page_no=LONG, fetched_at=TIMESTAMP, body=STRING)
ERASURE_REQUEST_SCHEMA = build_schema(
    request_id=LONG, user_id=LONG, requested_at=TIMESTAMP
)
MESSAGE_SCHEMA = build_schema(
    msg_offset=LONG,
    msg_key=BINARY,
    msg_value=BINARY,
    topic=STRING,
    partition_no=INT,
    sent_at=TIMESTAMP,
    timestamp_type=INT,
    headers=MapType(STRING, STRING),
)
# Composite message key, since offsets are only unique within a partition.
MESSAGE_ID_SCHEMA = build_schema(partition_no=INT, msg_offset=LONG)

# The twelve columns of the keyed table, in table order, and its primary key.
CLEAN_LOGIN_SCHEMA = build_schema(
    user_id=LONG,
    login_hour=INT,
    ip_address=INT,
    country=STRING,
    asn=INT,
    user_agent_string=STRING,
    device_type=STRING,
    login_successful=BOOLEAN,
    is_attack_ip=BOOLEAN,
    is_account_takeover=INT,
    browser_name=STRING,
    os_name=STRING,
)
CLEAN_COLUMNS = tuple(CLEAN_LOGIN_SCHEMA.names)
LOGIN_KEY = ("user_id", "login_hour")
VALUE_COLUMNS = tuple(name for name in CLEAN_COLUMNS if name not in LOGIN_KEY)
