"""Reports on the keyed login table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    getbit,
    least,
    length,
    lit,
    repeat,
    sequence,
    split,
    transform,
    when,
)

from gatehouse.functions.addresses import to_dotted, to_unsigned
from gatehouse.functions.fields import failed, is_from_attack_ip, is_successful_login
from gatehouse.operators.log_rows import with_login_time
from gatehouse.sources.tables import read_log, read_table


def hour_coverage(stored_df: DataFrame) -> DataFrame:
    """Return each account's hourly login pattern and longest run of untrusted hours."""
    is_trusted = (
        is_successful_login() & ~is_from_attack_ip() & (col("is_account_takeover") == 0)
    )
    hour_bit = expr("shiftleft(1, login_hour)")
    masks_df = (
        stored_df.where(col("login_hour").between(0, 23))
        .groupBy("user_id")
        .agg(
            bit_or(hour_bit).alias("used"),
            bit_or(when(is_trusted, hour_bit).otherwise(0)).alias("trusted"),
        )
    )
    hour_symbols = transform(
        sequence(lit(0), lit(23)),
        lambda hour: when(getbit("trusted", hour) == 1, "T")
        .when(getbit("used", hour) == 1, "x")
        .otherwise("."),
    )
    # Repeat the pattern to capture runs of untrusted hours that wrap around midnight.
    run_lengths = transform(
        split(repeat("hour_pattern", 2), "T"), lambda run: length(run)
    )
    return masks_df.withColumn("hour_pattern", array_join(hour_symbols, "")).select(
        "user_id",
        "hour_pattern",
        bit_count("used").alias("n_hours"),
        bit_count("trusted").alias("n_trusted_hours"),
        least(array_max(run_lengths), lit(24)).alias("longest_quiet_hours"),
    )


def stored_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's 24-hour pattern: ``T`` trusted, ``x`` otherwise used, ``.`` unused.

    An hour is trusted if its login succeeded and was neither an attack nor a takeover. A login
    in the middle of a long run of untrusted hours is anomalous for that account.
    """
    return hour_coverage(read_table(spark, data_dir, "stored_logins"))


def subnet_counts(stored_df: DataFrame) -> DataFrame:
    """Aggregate logins by /24 subnet. A null takeover flag counts as a takeover."""
    address = col("ip_address")
    subnets_df = (
        stored_df.where(address.isNotNull())
        .groupBy(to_unsigned(address).bitwiseAND(~255).alias("subnet"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            count_distinct(address).alias("n_addresses"),
            count_distinct(when(is_from_attack_ip(), address)).alias(
                "n_attack_addresses"
            ),
            count_if(coalesce("is_account_takeover", lit(1)) == 1).alias("n_takeovers"),
        )
    )
    return subnets_df.withColumn("subnet", concat(to_dotted(col("subnet")), lit("/24")))


def stored_subnet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts for each /24 subnet in the keyed table, in CIDR notation.

    IP addresses are stored as signed integers, so half of them are negative and cannot be read
    or added to a blocklist without conversion.
    """
    return subnet_counts(read_table(spark, data_dir, "stored_logins"))


def find_inactive_accounts(stored_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return stored accounts with no successful login in ``log_df``, and their failure counts."""
    activity_df = (
        with_login_time(log_df.where("user_id IS NOT NULL"))
        .groupBy("user_id")
        .agg(
            bool_or(is_successful_login()).alias("is_used"),
            count_if(failed()).alias("n_failures"),
            count_if(is_from_attack_ip()).alias("n_attack"),
            F.max("login_time").alias("last_attempt_at"),
        )
    )
    accounts_df = stored_df.groupBy("user_id").agg(count("*").alias("n_stored_hours"))
    inactive_df = accounts_df.join(activity_df, "user_id", "left").where(
        "is_used IS NOT TRUE"
    )
    return inactive_df.drop("is_used").fillna({"n_failures": 0, "n_attack": 0})


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts in the keyed table with no successful login in the entire archived log.

    The table retains rows indefinitely, so these are candidates for expiry. Those still receiving
    login attempts should be locked first, as they have no active owner to notice a takeover.
    """
    return find_inactive_accounts(
        read_table(spark, data_dir, "stored_logins"), read_log(spark, data_dir)
    )
