"""Reports on the networks, addresses and countries that attacks come from."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnotnull,
    lit,
    row_number,
    sort_array,
    when,
)

from gatehouse.functions.aggregates import most_frequent, sum_where
from gatehouse.functions.fields import failed, is_from_attack_ip
from gatehouse.functions.times import (
    HOUR,
    HOURS_PER_WEEK,
    time_bucket,
    time_bucket_start,
)
from gatehouse.operators.log_rows import addressed_attempts, filter_valid_login_times
from gatehouse.operators.skew import salted_join
from gatehouse.scratch import materialize
from gatehouse.sources.tables import read_log


def top_attack_networks(log: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each country's ``top_n`` networks by attack count, breaking ties by lowest ASN."""
    targeted_user = when(is_from_attack_ip(), col("user_id"))
    networks = materialize(
        log.where("country IS NOT NULL AND asn IS NOT NULL")
        .groupBy("country", "asn")
        .agg(
            count("*").alias("n_attempts"),
            count_if(is_from_attack_ip()).alias("n_attack"),
            count_distinct(targeted_user).alias("n_targeted_users"),
        )
        .where("n_attack > 0")
    )
    country_totals = networks.groupBy("country").agg(
        F.sum("n_attack").alias("country_total")
    )
    # Spark applies a limit on row_number before the shuffle, so no task ranks a whole country.
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("n_attack"), "asn")
    )
    top_networks = networks.withColumn("attack_rank", rank).where(
        col("attack_rank") <= top_n
    )
    return top_networks.join(country_totals, "country").select(
        "country",
        "asn",
        "attack_rank",
        "n_attempts",
        "n_attack",
        "n_targeted_users",
        (col("n_attack") / col("n_attempts")).alias("attack_rate"),
        (col("n_attack") / col("country_total")).alias("country_share"),
    )


def network_attack_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five networks in each country that send the most attack traffic.

    ``attack_rate`` indicates whether a network could be blocked without affecting legitimate
    users. ``country_share`` is the fraction of the country's attack traffic that this would stop.
    """
    return top_attack_networks(read_log(spark, data_dir))


def detect_credential_stuffing(
    log: DataFrame, min_users: int = 10, min_failed_percent: int = 80
) -> DataFrame:
    """Return one row per valid address and date meeting the account and failure rate thresholds."""
    ip_date_keys = ["ip_text", "login_date"]
    user_counts = materialize(
        filter_valid_login_times(addressed_attempts(log))
        .groupBy(*ip_date_keys, "user_id")
        .agg(
            count("*").alias("n_attempts"),
            count_if(failed()).alias("n_failed"),
            bool_or(is_from_attack_ip()).alias("already_flagged"),
        )
    )
    suspect_ips = (
        user_counts.groupBy(*ip_date_keys)
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            F.sum("n_failed").alias("n_failed"),
            count("*").alias("n_users"),
            bool_or("already_flagged").alias("already_flagged"),
        )
        .where(col("n_users") >= min_users)
        .where(col("n_failed") * 100 >= col("n_attempts") * min_failed_percent)
    )
    suspect_ips = materialize(suspect_ips)
    # Collect accounts only for suspect addresses, to avoid huge lists for busy legitimate gateways.
    successes = user_counts.where("n_failed < n_attempts").select(
        *ip_date_keys, "user_id"
    )
    compromised_by_ip = (
        salted_join(
            successes,
            suspect_ips.select(*ip_date_keys),
            ip_date_keys,
            ["user_id"],
            "left_semi",
        )
        .groupBy(*ip_date_keys)
        .agg(sort_array(collect_list("user_id")).alias("entered_users"))
    )
    compromised_users = coalesce("entered_users", array().cast("array<bigint>"))
    return suspect_ips.join(compromised_by_ip, ip_date_keys, "left").select(
        *ip_date_keys,
        "n_attempts",
        "n_failed",
        "n_users",
        compromised_users.alias("entered_users"),
        "already_flagged",
    )


def credential_stuffing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses suspected of credential stuffing, and the accounts they logged in to.

    Trying ten or more accounts in a day with at least 80% failures suggests a leaked credential
    list. The ``entered_users`` need password resets, and an address that is not
    ``already_flagged`` is a new detection.
    """
    return detect_credential_stuffing(read_log(spark, data_dir))


def detect_failure_spikes(
    log: DataFrame,
    min_failures: int = 10,
    factor: int = 10,
    baseline_hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Find clock hours in which a country's failures exceed ``factor`` times its trailing mean.

    Hours without failures count as 0. Nothing is reported until the log spans a full baseline.
    """
    attempts = filter_valid_login_times(log).withColumn(
        "hour", time_bucket(col("login_time"), HOUR)
    )
    first_hour = attempts.agg(F.min("hour")).scalar()
    group_cols = ("country", "hour")
    # Grouping sets count hourly failures by account and by network in one pass.
    counts = (
        attempts.where(failed() & isnotnull("country"))
        .groupingSets(
            [(*group_cols, "user_id"), (*group_cols, "asn")],
            *group_cols,
            "user_id",
            "asn",
        )
        .agg(count("*").alias("n"), (grouping("asn") == 0).alias("by_network"))
    )
    hourly_stats = counts.groupBy(*group_cols).agg(
        sum_where(col("by_network"), "n").alias("n_failures"),
        count("user_id").alias("n_users"),
        most_frequent(col("asn"), col("n")).alias("top_asn"),
    )
    baseline_window = (
        Window.partitionBy("country").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    n_failures = col("n_failures")
    n_past = col("n_past")
    return (
        hourly_stats.withColumn(
            "n_past", coalesce(F.sum(n_failures).over(baseline_window), lit(0))
        )
        .where(col("hour") >= first_hour + baseline_hours)
        .where(
            (n_failures >= min_failures)
            & (n_failures * baseline_hours > n_past * factor)
        )
        .select(
            "country",
            time_bucket_start(col("hour"), HOUR).alias("hour_start"),
            n_failures,
            (n_past / baseline_hours).alias("baseline"),
            "n_users",
            "top_asn",
        )
    )


def failure_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours in which a country's failures exceed ten times the past week's hourly mean.

    A spike indicates an attack wave. Each row includes the number of targeted accounts and the
    network with the most failures.
    """
    return detect_failure_spikes(read_log(spark, data_dir))
