"""Ranges of IPv4 attack addresses, and the traffic that falls inside them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from gatehouse.functions.addresses import ipv4_to_long, is_ipv4, to_dotted, to_unsigned
from gatehouse.functions.fields import is_from_attack_ip, is_successful_login
from gatehouse.operators.columns import with_columns_evaluated_once
from gatehouse.operators.ordered import max_before, min_after, with_running
from gatehouse.operators.skew import salted_join
from gatehouse.scratch import materialize
from gatehouse.sources.tables import read_log, read_table

# Attack addresses that differ by at most this much belong to one range.
MAX_GAP = 16


def _address_bucket(ip_col: str, max_gap: int) -> Column:
    return expr(f"{ip_col} DIV {max_gap:d}")


def _count_addresses(log: DataFrame) -> DataFrame:
    """Count attack and non-attack rows per IPv4 ``number``, parsing each distinct string once."""
    ip_counts = log.groupBy("ip_text").agg(
        count_if(is_from_attack_ip()).alias("n_attack_rows"),
        count_if(~is_from_attack_ip()).alias("n_other_rows"),
    )
    ip_text = col("ip_text")
    parsed = with_columns_evaluated_once(
        ip_counts, number=when(is_ipv4(ip_text), ipv4_to_long(ip_text))
    )
    return parsed.where("number IS NOT NULL").drop("ip_text")


def _attack_buckets(log: DataFrame, max_gap: int) -> DataFrame:
    """Return the buckets of width ``max_gap`` that contain an attack address, with range bounds.

    All attack addresses in a bucket share a range, and a range has an attack address in every
    bucket it overlaps. An address can therefore be matched to its range by an equi-join on the
    bucket ID (``cell``).
    """
    addresses = _count_addresses(log)
    shift = col("shift")
    is_attacker = col("n_attack_rows") > 0

    def attack_ip_at(bucket_offset: int) -> Column:
        return when(is_attacker & (shift == -bucket_offset), col("number"))

    def detect_boundary(edge_ip: Column, neighbour: Column) -> Column:
        return when(
            neighbour.isNull() | (F.abs(edge_ip - neighbour) > max_gap), edge_ip
        )

    # Replicate each attack address to both adjacent buckets, since it may extend their ranges.
    shifts = when(is_attacker, lit([-1, 0, 1])).otherwise(lit([0]))
    buckets = (
        addresses.withColumn("shift", explode(shifts))
        .groupBy((_address_bucket("number", max_gap) + shift).alias("cell"))
        .agg(
            count(attack_ip_at(0)).alias("n_attackers"),
            detect_boundary(F.min(attack_ip_at(0)), F.max(attack_ip_at(-1))).alias(
                "opens"
            ),
            detect_boundary(F.max(attack_ip_at(0)), F.min(attack_ip_at(1))).alias(
                "closes"
            ),
            collect_list(when(shift == 0, struct(*addresses.columns))).alias(
                "addresses"
            ),
        )
        .where("n_attackers > 0")
    )
    range_start = col("opens")
    range_end = col("closes")
    with_bounds = with_running(
        materialize(buckets),
        [],
        ["cell"],
        opened=max_before(range_start),
        closed=min_after(range_end),
    )
    return with_bounds.select(
        "cell",
        "addresses",
        coalesce(range_start, "opened").alias("first_number"),
        coalesce(range_end, "closed").alias("last_number"),
    )


def attack_ranges(log: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Merge IPv4 attack addresses at most ``max_gap`` apart, returning one row per range."""
    range_start = col("first_number")
    range_end = col("last_number")
    return (
        _attack_buckets(log, max_gap)
        .select(range_start, range_end, inline("addresses"))
        .where(col("number").between(range_start, range_end))
        .groupBy(range_start, range_end)
        .agg(
            to_dotted(range_start).alias("first_ip"),
            to_dotted(range_end).alias("last_ip"),
            count_if(col("n_attack_rows") > 0).alias("n_attack_addresses"),
            F.sum("n_attack_rows").alias("n_attack_rows"),
            F.sum("n_other_rows").alias("n_other_rows"),
        )
    )


def attack_address_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a blocklist of attack address ranges, with the legitimate traffic each would block.

    Attackers rotate through neighbouring addresses, so ranges stay effective longer than single
    entries. A range may cross any subnet boundary or consist of a single address.
    """
    return attack_ranges(read_log(spark, data_dir))


def logins_in_ranges(
    stored_logins: DataFrame, log: DataFrame, max_gap: int = MAX_GAP
) -> DataFrame:
    """Return stored logins whose address, read as unsigned, is in one of the log's attack ranges."""
    ip_number = col("ip_number")
    logins = (
        stored_logins.where("ip_address IS NOT NULL")
        .withColumn("ip_number", to_unsigned(col("ip_address")))
        .withColumn("cell", _address_bucket("ip_number", max_gap))
    )
    attack_ips = F.filter("addresses", lambda address: address["n_attack_rows"] > 0)[
        "number"
    ]
    buckets = _attack_buckets(log, max_gap).withColumn("listed", attack_ips)
    matched = salted_join(
        logins, buckets, ["cell"], spread_by=["user_id", "login_hour"]
    )
    return matched.where(
        ip_number.between(col("first_number"), col("last_number"))
    ).select(
        "user_id",
        "login_hour",
        ip_number,
        "first_number",
        "last_number",
        array_contains("listed", ip_number).alias("is_listed_address"),
        (is_successful_login() & ~is_from_attack_ip()).alias("needs_review"),
    )


def stored_logins_in_attack_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored logins from address ranges later identified as malicious.

    Those that succeeded without being flagged at the time need review.
    """
    return logins_in_ranges(
        read_table(spark, data_dir, "stored_logins"), read_log(spark, data_dir)
    )
