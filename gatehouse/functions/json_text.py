"""JSON parsing that is strict about syntax and tolerant about field types."""

import secrets
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    concat,
    forall,
    from_json,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from gatehouse.schemas import BOOLEAN, INT, LONG, STRING, build_schema

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unreadable"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_VARIANT_KINDS = {INT: "BIGINT", LONG: "BIGINT", BOOLEAN: "BOOLEAN"}

# The sentinel is random so that producers cannot spoof it in a payload.
_DECIMAL_SENTINEL = secrets.token_hex(8)

_DECIMAL = r"(?<=[:,\[\s])-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?=\s*+[,\]}])"
_UP_TO_DECIMAL = rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_DECIMAL})[^"])*+)({_DECIMAL})'

# The parser re-serializes decimals, which alters those with an exponent, a trailing zero,
# a very large or small magnitude, or more precision than a double.
_LOSSY_DECIMAL = (
    r"[:,\[]\s*+-?+(?=\d++[.eE][-+\deE]*+\s*+[,\]}])"
    r"(?:[\d.]++[eE]|\d++\.\d+0\b|\d{8}|0\.000|[\d.]{17})"
)
# Matches a parsed string that may have come from a decimal, or may contain one.
_FROM_DECIMAL = r'\A(?:[{\[]|"-?Infinity|-?\d++\.[-\dE]++\z)'


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _quote_decimals(text: Column) -> Column:
    """Wrap JSON decimals in sentinel-prefixed strings so the parser preserves them verbatim."""
    return regexp_replace(text, _UP_TO_DECIMAL, f'$1"{_DECIMAL_SENTINEL}$2"')


def _unquote_decimals(text: Column) -> Column:
    return regexp_replace(text, rf'"?{_DECIMAL_SENTINEL}([-+.\deE]+)"?', "$1")


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``; null unless it is one well-formed JSON value of that type.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text
    is wrapped in a single-element array, inside an object that is keyed by the sentinel and ends
    with a sentinel key. Input that closes this envelope early is rejected. Unquoted NaN is allowed.
    """
    wrapped_json = concat(
        lit(f'{{"{_DECIMAL_SENTINEL}":{{"":['),
        text,
        lit(f'],"{_DECIMAL_SENTINEL}":null}}}}'),
    )
    envelope_schema = build_schema(
        **{_DECIMAL_SENTINEL: MapType(STRING, ArrayType(data_type))}, unreadable=STRING
    )

    def unwrap_value(result: Column) -> Column:
        values = result[_DECIMAL_SENTINEL][""]
        is_single_value = (
            map_keys(result[_DECIMAL_SENTINEL]) == lit(["", _DECIMAL_SENTINEL])
        ) & (size(values) == 1)
        return when(result["unreadable"].isNull() & is_single_value, values[0])

    return _let(from_json(wrapped_json, envelope_schema, _OPTIONS), unwrap_value)


def decode_json(payload: Column, schema: StructType) -> Column:
    """Decode a UTF-8 JSON object into a struct of string, integer and boolean fields.

    Missing or mistyped fields become null without affecting the others; a non-object payload gives
    all nulls. String fields accept any value as its JSON text, with numbers preserved verbatim.
    A payload is reparsed field by field only if it does not match the schema or contains a decimal
    that the first parse altered.
    """
    text = payload.cast("string")
    types = {field.name: field.dataType for field in schema}
    variant_schema = build_schema(
        schema, **{name: VariantType() for name in types if types[name] != STRING}
    )

    def cast_or_null(value: Column, data_type: DataType) -> Column:
        if data_type == STRING:
            return _unquote_decimals(value)
        type_matches = schema_of_variant(value) == _VARIANT_KINDS[data_type]
        return when(type_matches, value.try_cast(data_type))

    def cast_fields(record: Column) -> Column:
        return struct(
            *(cast_or_null(record[name], types[name]).alias(name) for name in types)
        )

    def null_if_lossy(record: Column) -> Column:
        decimal_checks = (
            record[name].rlike(_FROM_DECIMAL) for name in types if types[name] == STRING
        )
        may_have_decimal = coalesce(reduce(or_, decimal_checks, lit(False)), lit(False))
        return when(~(may_have_decimal & text.rlike(_LOSSY_DECIMAL)), record)

    fast_path_record = _let(parse_json_strict(text, schema), null_if_lossy)
    return coalesce(
        fast_path_record,
        _let(parse_json_strict(_quote_decimals(text), variant_schema), cast_fields),
    )


def encode_json(record: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return to_json(record, {"ignoreNullFields": "false"})


def array_length(text: Column) -> Column:
    """Return the length of a well-formed JSON array; null for any other input."""
    return array_size(parse_json_strict(text, ArrayType(STRING)))


def array_elements(text: Column) -> Column:
    """Return each element of a well-formed JSON array as JSON text; null for any other input."""
    lossless_elements = _let(
        _quote_decimals(text),
        lambda quoted_text: transform(_parse_elements(quoted_text), _unquote_decimals),
    )
    return when(text.rlike(_LOSSY_DECIMAL), lossless_elements).otherwise(
        _parse_elements(text)
    )


def _parse_elements(text: Column) -> Column:
    """Parse a JSON array, restoring the quotes that parsing strips from string elements.

    If the array may contain string elements, it is reparsed with every string literal replaced by
    an empty string to identify them.
    """
    masked_elements = from_json(
        regexp_replace(text, _STRING_LITERAL, '""'), ArrayType(STRING)
    )
    may_have_object_like_string = text.contains('"{') | text.contains("\\u007")

    def to_json_text(element: Column, masked_element: Column) -> Column:
        quoted = btrim(to_json(array(element)), lit("[]"))
        return when(masked_element == "", quoted).otherwise(
            coalesce(element, lit("null"))
        )

    def restore_quotes(elements: Column) -> Column:
        are_objects = forall(elements, lambda element: element.startswith("{"))
        return when(are_objects & ~may_have_object_like_string, elements).otherwise(
            zip_with(elements, masked_elements, to_json_text)
        )

    return _let(parse_json_strict(text, ArrayType(STRING)), restore_quotes)


def object_fields(text: Column) -> Column:
    """Parse a JSON object into a string-to-string map; null for any other input."""
    return parse_json_strict(text, MapType(STRING, STRING))


def _json_type(marked_value: Column) -> Column:
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_STRING_MARKER), "string")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(marked_value == '"NaN"', "nan")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )


def object_field_types(text: Column) -> Column:
    """Return an object's top-level field ``names`` and JSON ``types``, including duplicate keys.

    Both arrays are null for non-object input. Every string is prefixed with a marker so that
    ``"7"`` and ``7`` remain distinguishable once both are parsed as strings.
    """
    marked_text = regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')

    def describe_fields(fields: Column) -> Column:
        names = transform(map_keys(fields), lambda name: substr(name, lit(2)))
        types = transform(map_values(fields), _json_type)
        return struct(names.alias("names"), types.alias("types"))

    return _let(object_fields(marked_text), describe_fields)
