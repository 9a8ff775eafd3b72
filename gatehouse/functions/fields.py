"""Cleaning rules for the ids, flags, names and measurements in a login record."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

# Defaults stored for null flags. The takeover default inflates takeover counts.
FLAG_DEFAULTS = {
    "login_successful": True,
    "is_attack_ip": False,
    "is_account_takeover": True,
}

# The name stored for a missing browser or operating system.
UNKNOWN_NAME = "Other"


def user_id_to_long(text: Column) -> Column:
    """Parse a signed 64-bit decimal integer, ignoring surrounding whitespace; null if invalid."""
    return when(text.rlike(r"\A\s*[+-]?\d+\s*\z"), text.try_cast("long"))


def flag_or_default(name: str, default: bool | None = None) -> Column:
    """Fill nulls in flag column ``name`` with ``default``, falling back to ``FLAG_DEFAULTS``."""
    return coalesce(name, lit(FLAG_DEFAULTS[name] if default is None else default))


def flag_to_int(flag: Column) -> Column:
    """Cast a flag to 1 or 0, preserving nulls."""
    return flag.cast("int")


def is_successful_login() -> Column:
    return flag_or_default("login_successful")


def failed() -> Column:
    return ~is_successful_login()


def is_from_attack_ip() -> Column:
    return flag_or_default("is_attack_ip")


def product_name(name_and_version: Column | str, default: str = UNKNOWN_NAME) -> Column:
    """Extract the browser or OS name up to the first space. Multi-word names are truncated."""
    return coalesce(substring_index(name_and_version, " ", 1), lit(default))


def browser_name() -> Column:
    return product_name("browser_and_version")


def os_name() -> Column:
    return product_name("os_and_version")


def measured_round_trip() -> Column:
    """Return the round-trip time if it is finite and positive, otherwise null."""
    round_trip_ms = col("round_trip_ms")
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return when((round_trip_ms > 0) & (round_trip_ms < float("inf")), round_trip_ms)
