"""Link analysis reports on the graph of accounts and IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    size,
)

from gatehouse.functions.fields import failed, is_from_attack_ip, is_successful_login
from gatehouse.operators import graph
from gatehouse.operators.columns import explode_alternatives
from gatehouse.operators.log_rows import addressed_attempts
from gatehouse.operators.similarity import find_similar_addresses
from gatehouse.operators.skew import HotKeys, salted_join
from gatehouse.scratch import materialize
from gatehouse.sources.tables import read_log

# An address with more accounts than this is treated as a public gateway and does not link them.
MAX_PRIVATE_USERS = 50


def _user_address_links(log: DataFrame) -> DataFrame:
    return addressed_attempts(log).select("user_id", "ip_text").distinct()


def _private_login_addresses(log: DataFrame, max_users: int) -> DataFrame:
    return graph.find_private_addresses(
        _user_address_links(log.where(is_successful_login())), max_users
    )


def accounts_sharing_addresses(
    log: DataFrame, max_users: int = MAX_PRIVATE_USERS
) -> DataFrame:
    """Return one row per pair of accounts with successful logins from a shared private address.

    Addresses with more than ``max_users`` accounts are excluded as public, which bounds the pairs
    per address. ``similarity`` is the Jaccard index of the pair's private addresses.
    """
    private_addresses = materialize(_private_login_addresses(log, max_users))
    members = private_addresses.select(
        "users", posexplode("users").alias("place", "user_id")
    )
    later_members = F.slice("users", col("place") + 2, max_users)
    pairs = (
        members.select(
            col("user_id").alias("user_a"), explode(later_members).alias("user_b")
        )
        .groupBy("user_a", "user_b")
        .agg(count("*").alias("n_shared"))
    )
    pairs = enriched = materialize(pairs)
    address_counts = members.groupBy("user_id").count()
    for side, other in (("user_a", "user_b"), ("user_b", "user_a")):
        enriched = HotKeys.find(pairs, side).join(
            enriched, address_counts.toDF(side, f"{side}_size"), [other]
        )
    similarity = expr("n_shared / (user_a_size + user_b_size - n_shared)")
    return enriched.select(*pairs.columns, similarity.alias("similarity"))


def shared_address_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts that log in from the same private addresses, with their similarity.

    Such pairs indicate a household, or accounts controlled by the same attacker.
    """
    return accounts_sharing_addresses(read_log(spark, data_dir))


def cluster_attack_addresses(log: DataFrame) -> DataFrame:
    """Return each attack address with its cluster's size and id (the cluster's lowest user id)."""
    links = materialize(_user_address_links(log.where(is_from_attack_ip())))
    # Connect each address's accounts to its lowest user id, giving a graph of accounts only.
    addresses = materialize(
        links.groupBy("ip_text").agg(
            F.min("user_id").alias("node"), count("*").alias("n_links")
        )
    )
    edges = salted_join(links, addresses.where("n_links > 1"), ["ip_text"], ["user_id"])
    edges = edges.where("user_id != node").select(
        "node", col("user_id").alias("neighbour")
    )
    users = links.select(col("user_id").alias("node")).distinct()
    users = users.join(graph.connected_components(edges), "node", "left")
    users = materialize(
        users.select("node", coalesce("component", "node").alias("component"))
    )
    addresses = materialize(salted_join(addresses, users, ["node"], ["ip_text"]))
    clusters = (
        users.unionByName(addresses, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("node").alias("cluster_id"),
            count_if(isnull("ip_text")).alias("n_users"),
            count("ip_text").alias("n_addresses"),
            F.sum("n_links").alias("n_links"),
        )
    )
    address_components = addresses.select("ip_text", "component")
    return salted_join(address_components, clusters, ["component"], ["ip_text"]).drop(
        "component"
    )


def attack_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attack addresses into connected components through the accounts they targeted.

    Addresses in the same cluster can be treated as one attacker.
    """
    return cluster_attack_addresses(read_log(spark, data_dir))


def hops_from_takeovers(
    log: DataFrame, max_users: int = MAX_PRIVATE_USERS
) -> DataFrame:
    """Return accounts reachable from a victim via private addresses, with the nearest victim."""
    shared = _private_login_addresses(log, max_users).where(size("users") > 1)
    links = materialize(shared.select("ip_text", explode("users").alias("user_id")))
    victims = (
        log.where("is_account_takeover AND user_id IS NOT NULL")
        .select("user_id")
        .distinct()
    )
    return graph.find_nearest_sources(links, victims)


def takeover_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's hop count from a confirmed takeover, via shared private addresses.

    Victims are at hop 0. Accounts one hop away are the most likely to be compromised as well.
    """
    return hops_from_takeovers(read_log(spark, data_dir))


def propagate_takeover_risk(
    log: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute ``risk`` (0 to 1) per linked account. Any attempt links its account and address."""
    is_source = coalesce(bool_or("is_account_takeover"), lit(False)).alias("is_source")
    links = materialize(
        addressed_attempts(log).groupBy("user_id", "ip_text").agg(is_source)
    )
    return graph.propagate_risk(links, steps, damping).withColumnRenamed(
        "n_links", "n_addresses"
    )


def takeover_risk_spread(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Propagate risk from confirmed takeovers over the account-address graph to rank accounts.

    Unlike a hop count, the score reflects how much of an account's activity is near a takeover.
    """
    return propagate_takeover_risk(read_log(spark, data_dir), steps)


def attack_k_core(log: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return each node in the attack graph's k-core, with its total and in-core degree."""
    links = materialize(_user_address_links(log.where(is_from_attack_ip())))
    core = graph.k_core(links, min_degree).withColumn("in_core", lit(True))
    endpoints = explode_alternatives(
        {"node_type": lit("user"), "node": col("user_id").cast("string")},
        {"node_type": lit("address"), "node": col("ip_text")},
    )
    return (
        links.unionByName(core, allowMissingColumns=True)
        .select("in_core", endpoints)
        .groupBy("node_type", "node")
        .agg(
            count_if(isnull("in_core")).alias("n_links"),
            count("in_core").alias("n_core_links"),
        )
        .where("n_core_links > 0")
    )


def attack_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attack addresses and targeted accounts in the 3-core of the attack graph.

    This prunes isolated attempts and leaves the dense subgraph of coordinated attacks.
    """
    return attack_k_core(read_log(spark, data_dir))


def find_addresses_with_similar_targets(
    log: DataFrame, threshold: float = 0.5, min_targets: int = 5
) -> DataFrame:
    """Return address pairs whose failed-login targets reach a Jaccard index of ``threshold``."""
    return find_similar_addresses(
        materialize(_user_address_links(log.where(failed()))), threshold, min_targets
    )


def similar_attack_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that fail on largely the same accounts, suggesting a shared credential list.

    Each must have failed on at least five accounts, with a Jaccard index of at least 0.5 per pair.
    """
    return find_addresses_with_similar_targets(read_log(spark, data_dir))
