"""Parsing of CSV export lines into typed login records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, isnotnull, lit, nullif, when
from pyspark.sql.types import DataType

from gatehouse.operators.columns import with_columns_evaluated_once, flatten_record
from gatehouse.schemas import (
    CSV_HEADER,
    DOUBLE,
    FIELD_COLUMNS,
    FIELDS,
    BOOLEAN,
    INT,
    LONG,
    STRING,
)

# RFC 4180: a quote inside a quoted cell is doubled, and a backslash is an ordinary character.
_CSV_OPTIONS = {"escape": '"', "emptyValue": "", "lineSep": "\n"}
_CELL_REGEX = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'

# Patterns a cell must match before casting. Spark's casts alone would accept " 7", "yes" or "NaN".
_CELL_PATTERNS = {
    INT: r"[+-]?\d+",
    LONG: r"[+-]?\d+",
    DOUBLE: r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?",
    BOOLEAN: "(?i:true|false)",
}


def _malformed_line_reason(line: Column) -> Column:
    return (
        when(
            line.rlike(rf"\A{_CELL_REGEX}(?:,{_CELL_REGEX}){{0,{len(FIELDS) - 1}}}\z"),
            None,
        )
        .when(line.rlike(rf"\A(?:{_CELL_REGEX},){{{len(FIELDS)}}}"), "too_many_cells")
        .otherwise("unclosed_quote")
    )


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    if data_type == STRING:
        return nullif(cell, lit(""))
    value = cell.try_cast(data_type)
    is_valid = cell.rlike(rf"\A{_CELL_PATTERNS[data_type]}\z")
    if data_type == DOUBLE:
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the sixteen typed fields and a ``reject_reason`` to each line of a batch or a stream.

    Headers and empty lines are skipped. A line with too many cells or an unclosed quote is
    rejected, and only rejected lines keep their ``line_text``. In accepted lines, a cell that is
    empty, missing or invalid for its type becomes null. Strings are never trimmed.
    """
    line = col("line_text")
    data_lines = lines.where(~line.isin("", CSV_HEADER))
    validated_df = with_columns_evaluated_once(
        data_lines, reject_reason=_malformed_line_reason(line)
    )
    is_malformed = isnotnull("reject_reason")
    string_schema = ", ".join(f"{name} string" for name in FIELD_COLUMNS)
    parsed_df = flatten_record(
        validated_df, from_csv(when(~is_malformed, line), string_schema, _CSV_OPTIONS)
    )
    typed_cols = {
        field.column: _cast_cell(col(field.column), field.csv_type) for field in FIELDS
    }
    return parsed_df.withColumns(typed_cols | {"line_text": when(is_malformed, line)})
