"""Validation and integer conversion of IPv4 and IPv6 address strings."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    shiftleft,
    shiftright,
    substring_index,
    when,
)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = "[0-9A-Fa-f]{1,4}"
_ZONE = "(?:%[^%/]+)?"
_OCTET_SHIFTS = (24, 16, 8, 0)


def _trailing_groups_pattern(count: int) -> str:
    """Build a regex for the last ``count`` IPv6 groups; the final two may be in IPv4 notation."""
    if count < 2:
        return _GROUP * count
    return f"(?:{_GROUP}:){{{count - 2}}}(?:{_GROUP}:{_GROUP}|{_IPV4})"


def _leading_groups_pattern(max_groups: int) -> str:
    return f"(?:{_GROUP}(?::{_GROUP}){{0,{max_groups - 1}}})?" if max_groups else ""


# RFC 3986, section 3.2.2: eight groups, or at most seven around one "::".
_IPV6 = "|".join(
    [_trailing_groups_pattern(8)]
    + [
        f"{_leading_groups_pattern(7 - n_trailing)}::{_trailing_groups_pattern(n_trailing)}"
        for n_trailing in range(8)
    ]
)


def is_ipv4(text: Column) -> Column:
    """Check whether the text is exactly four decimal octets without leading zeros."""
    return text.rlike(rf"\A{_IPV4}\z")


def ip_version(text: Column) -> Column:
    """Return 4 or 6, or null for an invalid address. Padding, ports and brackets are invalid."""
    return when(is_ipv4(text), 4).when(text.rlike(rf"\A(?:{_IPV6}){_ZONE}\z"), 6)


def ipv4_to_long(text: Column) -> Column:
    """Convert an already validated IPv4 string to its unsigned integer value."""
    octets = (
        shiftleft(
            substring_index(substring_index(text, ".", n), ".", -1).cast("long"), shift
        )
        for n, shift in enumerate(_OCTET_SHIFTS, start=1)
    )
    return reduce(lambda acc, octet: acc.bitwiseOR(octet), octets)


def _ipv6_to_long(text: Column) -> Column:
    """Convert an already validated IPv6 string to a long; null if it needs more than 63 bits.

    Each step references the previous one as few times as possible. Spark generates code for every
    reference, and the JVM does not JIT-compile methods over 8,000 bytes.
    """
    address = substring_index(text, "%", 1)
    groups = regexp_replace(address, r"\d+\..*", "0:0")
    zeros = repeat(lit("0:"), 8 - regexp_count(groups, lit(r"\w+")))
    expanded_groups = replace(groups, lit("::"), concat(lit(":"), zeros))
    padded = regexp_replace(expanded_groups, r"\w+", "000$0")
    hex_digits = regexp_replace(padded, r":?\w*(\w{4}):?", "$1")
    low_63_bits = regexp_extract(hex_digits, r"\A0{16}([0-7]\w{15})", 1)
    embedded_ipv4 = when(
        address.contains("."), ipv4_to_long(substring_index(address, ":", -1))
    )
    return conv(low_63_bits, 16, 10).cast("long").bitwiseOR(embedded_ipv4.otherwise(0))


def ip_to_long(text: Column, version: Column | None = None) -> Column:
    """Return the address's big-endian value; null if it is invalid or overflows a signed long.

    Pass ``version`` if ``ip_version`` is already computed, to avoid validating the text twice.
    """
    version = ip_version(text) if version is None else version
    # An IPv6 address fits only if its first group is zero, which rules out nearly all of them.
    may_fit = text.startswith(":") | text.startswith("0")
    ip_value = when(~text.contains(":"), ipv4_to_long(text)).when(
        may_fit, _ipv6_to_long(text)
    )
    return when(version.isNotNull(), ip_value)


def to_int32(ip_value: Column) -> Column:
    """Return the low 32 bits as a signed int, the storage format (negative from 128.0.0.0 up)."""
    return shiftright(shiftleft(ip_value, 32), 32).cast("int")


def to_unsigned(signed_ip: Column) -> Column:
    """Convert a stored signed address to its unsigned IPv4 value."""
    return signed_ip.cast("long").bitwiseAND(0xFFFFFFFF)


def to_dotted(ip_value: Column) -> Column:
    """Format an unsigned IPv4 value in dotted-decimal notation."""
    octets = (
        shiftright(ip_value, shift).bitwiseAND(255).cast("string")
        for shift in _OCTET_SHIFTS
    )
    return when(ip_value.isNotNull(), concat_ws(".", *octets))


def subnet_prefix(text: Column) -> Column:
    """Return the first three octets of an IPv4 address or three groups of an IPv6 address."""
    return substring_index(substring_index(text, ".", 3), ":", 3)
