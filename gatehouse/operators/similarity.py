"""Exact set-similarity join of IP addresses on their sets of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, least, lit

from gatehouse.operators.ordered import count_before, sum_after, with_running
from gatehouse.operators.skew import salted_join
from gatehouse.scratch import materialize

# Floating-point tolerance, so that pairs exactly on a bound are not pruned.
_EPSILON = 1e-9


def _rank_members(ip_user_pairs: DataFrame, min_size: int) -> DataFrame:
    """Return address-account pairs with the set's ``size`` and the suffix length ``n_left``.

    All sets use one global account order, by ascending number of addresses. ``n_left`` counts
    the current member and those after it.
    """
    eligible_ips = (
        ip_user_pairs.groupBy("ip_text")
        .count()
        .where(col("count") >= min_size)
        .select("ip_text")
    )
    members = materialize(
        salted_join(ip_user_pairs, eligible_ips, ["ip_text"], ["user_id"], "left_semi")
    )
    user_frequencies = members.groupBy("user_id").agg(count("*").alias("popularity"))
    ranked = with_running(
        materialize(salted_join(members, user_frequencies, ["user_id"], ["ip_text"])),
        ["ip_text"],
        ["popularity", "user_id"],
        n_before=count_before(),
        n_after=sum_after(lit(1)),
    )
    n_left = col("n_after") + 1
    # An account seen from only one address counts toward the set size but can never match.
    return materialize(
        ranked.where("popularity > 1").select(
            "ip_text",
            "user_id",
            (col("n_before") + n_left).alias("size"),
            n_left.alias("n_left"),
        )
    )


def _candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Generate the pairs that could reach the threshold, using prefix and positional filtering."""
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON

    def select_prefix(side: str, min_suffix_ratio: float) -> DataFrame:
        prefix = members.where(col("n_left") >= col("size") * min_suffix_ratio)
        return prefix.withColumnsRenamed(
            {"ip_text": side, "size": f"{side}_size", "n_left": f"{side}_left"}
        )

    smaller = select_prefix("smaller", 2 * min_overlap_ratio)
    larger = select_prefix("larger", threshold - _EPSILON)
    min_overlap = (col("smaller_size") + col("larger_size")) * min_overlap_ratio
    return (
        salted_join(larger, smaller, ["user_id"], ["larger"])
        .where(
            "smaller_size < larger_size OR (smaller_size = larger_size AND smaller < larger)"
        )
        .where(least("smaller_left", "larger_left") >= min_overlap)
        .select("smaller", "larger", "smaller_size", "larger_size")
        .distinct()
    )


def find_similar_addresses(
    ip_user_pairs: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Find all address pairs whose accounts have a Jaccard similarity of at least ``threshold``.

    Uses prefix filtering: two sets that meet the threshold must share one of their rarest members
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008). Only those
    members generate candidate pairs, so an account that every attacker tries generates none.
    Candidates are verified against the full sets with joins, without collecting a set into one row.
    """
    members = _rank_members(ip_user_pairs, min_size)
    candidates = materialize(_candidate_pairs(members, threshold))

    def select_members(side: str) -> DataFrame:
        return members.select(col("ip_text").alias(side), "user_id")

    candidate_members = salted_join(
        select_members("smaller"), candidates, ["smaller"], ["user_id"]
    )
    shared_members = candidate_members.join(
        select_members("larger"), ["larger", "user_id"]
    )
    n_shared = col("n_shared")
    similarity = n_shared / (col("smaller_size") + col("larger_size") - n_shared)
    return (
        shared_members.groupBy(*candidates.columns)
        .agg(count("*").alias("n_shared"))
        .where(similarity >= threshold)
        .select(
            least("smaller", "larger").alias("ip_a"),
            greatest("smaller", "larger").alias("ip_b"),
            n_shared,
            similarity.alias("similarity"),
        )
    )
