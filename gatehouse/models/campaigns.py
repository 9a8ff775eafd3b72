"""Detect attack campaigns: coordinated IP addresses, whether or not they share targets.

A graph node represents the activity of one IP address with one client on one day. Nodes that share
a link key are connected, and each connected component is a campaign. A link key combines several
attributes, since unrelated attackers can share a network, client or hour. An hourly key is only
used if that hour is a spike relative to the surrounding weeks, so busy networks and popular targets
do not create spurious edges, regardless of traffic volume or log length.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    size,
    when,
    xxhash64,
)

from gatehouse.functions.addresses import ip_version, subnet_prefix
from gatehouse.functions.aggregates import most_frequent, sum_where
from gatehouse.functions.fields import (
    browser_name,
    is_from_attack_ip,
    is_successful_login,
)
from gatehouse.functions.times import DAY, HOUR, time_bucket
from gatehouse.operators.graph import connected_components
from gatehouse.operators.log_rows import filter_valid_login_times
from gatehouse.operators.skew import salted_join
from gatehouse.scratch import materialize, create_scratch_folder, write_and_read
from gatehouse.sources.tables import read_log

# Each hour is compared with a baseline of up to a week on either side. The nearest hours are
# excluded because they may belong to the same campaign.
FARTHEST_HOURS, NEAREST_HOURS = 168, 12
# An hour is a spike if at most this many baseline hours reach this fraction of its node count.
MAX_RIVAL_HOURS, RIVAL_SHARE = 4, 0.25


def _hash_attributes(namespace: str, *attributes: Column | str) -> Column:
    """Hash the attributes, returning null if any of them is null."""
    return when(isnotnull(concat(*attributes)), xxhash64(lit(namespace), *attributes))


def _bucket_observations(
    attacks: DataFrame, width: timedelta, *attributes: Column
) -> DataFrame:
    """Emit node ``attributes`` for their time bucket and the next, to match across boundaries."""
    bucket = time_bucket(col("login_time"), width)
    bucketed = attacks.withColumn("slot", explode(array(bucket, bucket + 1)))
    observations = bucketed.select(
        "node", "slot", explode(array(*attributes)).alias("traits")
    )
    return observations.dropna().distinct()


def _find_spikes(observations: DataFrame) -> DataFrame:
    """Find spike hours per attribute hash. Window partitions hold at most one row per hour."""
    by_hour = Window.partitionBy("traits").orderBy("slot")
    preceding = collect_list("count").over(
        by_hour.rangeBetween(-FARTHEST_HOURS, -NEAREST_HOURS)
    )
    following = collect_list("count").over(
        by_hour.rangeBetween(NEAREST_HOURS, FARTHEST_HOURS)
    )
    hourly_counts = observations.groupBy("traits", "slot").count()
    hourly_counts = hourly_counts.withColumn("others", concat(preceding, following))
    comparable_hours = F.filter(
        "others", lambda n_nodes: n_nodes >= RIVAL_SHARE * col("count")
    )
    return hourly_counts.where(size(comparable_hours) <= MAX_RIVAL_HOURS).select(
        "traits", "slot"
    )


def _build_link_keys(attacks: DataFrame) -> DataFrame:
    """Return the hashed link keys (``clue``) for each ``node``."""
    client = "browser_and_version"
    subnet = subnet_prefix(col("ip_text"))
    weekly = _bucket_observations(
        attacks, 7 * DAY, _hash_attributes("machines and tool", subnet, client)
    )
    network_hash = _hash_attributes("network and tool", "asn", browser_name())
    target_hash = _hash_attributes("target and tool", "user_id", client)
    hourly = materialize(_bucket_observations(attacks, HOUR, network_hash, target_hash))
    spike_rows = salted_join(
        hourly, _find_spikes(hourly), ["traits", "slot"], ["node"], "left_semi"
    )
    return weekly.unionByName(spike_rows).select(
        "node", xxhash64("traits", "slot").alias("clue")
    )


def assign_campaigns(log: DataFrame) -> DataFrame:
    """Assign a ``campaign_id`` to each attack attempt with a valid IP address and timestamp.

    The ID is the lowest ``row_index`` in the campaign.
    """
    attacks = filter_valid_login_times(
        log.where(is_from_attack_ip() & ip_version(col("ip_text")).isNotNull())
    )
    columns = [
        "row_index",
        "login_time",
        "ip_text",
        "asn",
        "browser_and_version",
        "user_id",
    ]
    node_id = xxhash64("ip_text", "browser_and_version", "login_date").alias("node")
    attacks = materialize(
        attacks.select(
            *columns, is_successful_login().alias("login_successful"), node_id
        )
    )

    link_keys = materialize(_build_link_keys(attacks))
    # Linking each node to one anchor per key connects the group without generating all pairs.
    anchors = link_keys.groupBy("clue").agg(F.min("node").alias("neighbour"))
    edges = salted_join(link_keys, anchors, ["clue"], ["node"]).where(
        "node != neighbour"
    )

    nodes = attacks.groupBy("node").agg(F.min("row_index").alias("first_index"))
    nodes = nodes.join(connected_components(edges), "node", "left")
    nodes = materialize(nodes.withColumn("component", coalesce("component", "node")))
    campaign_ids = nodes.groupBy("component").agg(
        F.min("first_index").alias("campaign_id")
    )
    assignments = salted_join(nodes, campaign_ids, ["component"], ["node"]).select(
        "node", "campaign_id"
    )
    return salted_join(attacks, assignments, ["node"], ["row_index"]).drop("node")


def summarise_campaigns(attempts: DataFrame) -> DataFrame:
    """Return each campaign's time range, size, and most frequent IP address, ASN and client."""
    dimensions = ("ip_text", "asn", "browser_and_version", "user_id")
    # One row per campaign and dimension value, with the other dimensions set to null.
    value_stats = attempts.groupingSets(
        [("campaign_id", dimension) for dimension in dimensions],
        "campaign_id",
        *dimensions,
    ).agg(
        count("*").alias("n"),
        count_if("login_successful").alias("n_successes"),
        F.min("login_time").alias("first_seen"),
        F.max("login_time").alias("last_seen"),
    )
    is_address_row = isnotnull("ip_text")
    n = col("n")
    return value_stats.groupBy("campaign_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        sum_where(is_address_row, n).alias("n_attempts"),
        sum_where(is_address_row, "n_successes").alias("n_successes"),
        count("ip_text").alias("n_addresses"),
        count("asn").alias("n_networks"),
        count("user_id").alias("n_targeted_users"),
        most_frequent(col("ip_text"), n).alias("top_address"),
        most_frequent(col("asn"), n).alias("top_asn"),
        most_frequent(col("browser_and_version"), n).alias("top_client"),
    )


def attack_campaign_discovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one summary row per campaign, and save the underlying attempts for investigation."""
    path = f"{output_dir or create_scratch_folder(spark)}/campaign_attempts"
    return summarise_campaigns(
        write_and_read(assign_campaigns(read_log(spark, data_dir)), path)
    )
