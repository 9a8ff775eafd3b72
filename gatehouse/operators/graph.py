"""Algorithms on the bipartite graph of distinct ``links`` between ``user_id`` and ``ip_text``.

High-degree accounts and addresses are salted in every join. Loops that run until convergence
checkpoint each iteration to a scratch table, which truncates lineage and survives executor loss.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gatehouse.operators.columns import explode_alternatives
from gatehouse.operators.skew import HotKeys, salted_join
from gatehouse.scratch import AppendOnlyScratchTable, IterationCheckpoint, materialize

USER, ADDRESS = "user_id", "ip_text"
_OPPOSITE_NODE_TYPE = {USER: ADDRESS, ADDRESS: USER}

# Steps within one query reuse the shuffled links, but adaptive execution is slow on longer plans.
_STEPS_PER_QUERY = 5


def find_private_addresses(links: DataFrame, max_users: int) -> DataFrame:
    """Return the sorted ``users`` of every address with at most ``max_users`` users.

    Collecting ``max_users + 1`` users is enough to identify a public address, so the rest are
    skipped. Spark applies the limit on ``row_number`` before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(ADDRESS).orderBy(USER))
    return (
        links.withColumn("place", row_number)
        .where(col("place") <= max_users + 1)
        .groupBy(ADDRESS)
        .agg(sort_array(collect_list(USER)).alias("users"))
        .where(size("users") <= max_users)
    )


def _choose_parents(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Assign each ``node`` a ``parent``: the node with the lowest hash within two hops."""

    def min_by_hash(col_name: str) -> Column:
        return min_by(col_name, xxhash64(col_name, lit(seed))).alias("parent")

    candidates = edges.select("node", explode(array("node", "neighbour")).alias("near"))
    one_hop_parents = candidates.groupBy("node").agg(min_by_hash("near"))
    two_hop_candidates = hot_keys.join(edges, one_hop_parents, ["neighbour"])
    return two_hop_candidates.groupBy(col("neighbour").alias("node")).agg(
        min_by_hash("parent")
    )


def _contract_edges(
    parents: DataFrame, edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Merge every node into its parent and return the remaining edges."""
    for _ in range(2):
        # Each pass replaces one endpoint of every edge with its parent and reverses the edge.
        joined = hot_keys.join(edges, parents, ["neighbour"])
        edges = (
            joined.select("neighbour", "parent").toDF("node", "neighbour").distinct()
        )
    return edges.where("node != neighbour")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Assign each node a ``component``, given pairs of distinct integers ``node``, ``neighbour``.

    The graph is contracted until no edges remain (Lacki, Mirrokni and Wlodarczyk, "Connected
    Components at Scale via Local Contractions", 2018). A star graph takes one iteration, and a
    path of n nodes takes O(log n).
    """
    node = col("node")
    neighbour = col("neighbour")
    symmetric_edges = explode_alternatives(
        {"node": node, "neighbour": neighbour}, {"node": neighbour, "neighbour": node}
    )
    checkpoint, levels = IterationCheckpoint(), []
    edges = checkpoint.advance(pairs.select(symmetric_edges).distinct())
    while (hot_keys := HotKeys.find(edges, "node")).n_rows:
        parents = materialize(_choose_parents(edges, hot_keys, seed=len(levels)))
        edges = checkpoint.advance(_contract_edges(parents, edges, hot_keys))
        levels.append(parents)
    components = (levels.pop() if levels else edges).toDF("node", "component")
    for parents in reversed(levels):
        parent_components = components.withColumnRenamed("node", "parent")
        resolved = salted_join(parents, parent_components, ["parent"], ["node"], "left")
        components = resolved.select(
            node, coalesce("component", "parent").alias("component")
        )
    return components


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable user's nearest source user and ``hops``, breaking ties by lowest ID.

    Uses breadth-first search. The addresses must be private, with few users each. Each step
    materializes both frontiers, so Spark knows their size and can broadcast small ones.
    """
    hot_keys = HotKeys.find(links, USER)
    min_source = F.min("nearest_source").alias("nearest_source")
    visited = AppendOnlyScratchTable(
        sources.selectExpr(USER, "0 AS hops", f"{USER} AS nearest_source")
    )
    prev_frontier = visited.newest
    checkpoint = IterationCheckpoint()
    hops = 0
    while not (frontier := visited.newest).isEmpty():
        hops += 1
        outgoing_links = hot_keys.join(links, frontier, [ADDRESS])
        address_frontier = checkpoint.advance(
            outgoing_links.groupBy(ADDRESS).agg(min_source)
        )
        reached = (
            links.join(address_frontier, ADDRESS)
            .groupBy(USER)
            .agg(lit(hops).alias("hops"), min_source)
        )
        # The graph is undirected, so any visited neighbour is in one of the last two levels.
        visited.add(reached.join(prev_frontier.union(frontier), USER, "left_anti"))
        prev_frontier = frontier
    return visited.read()


def propagate_risk(links: DataFrame, n_steps: int, damping: float) -> DataFrame:
    """Compute each user's ``risk`` after ``n_steps`` iterations of neighbour averaging.

    Both endpoints of a link marked ``is_source`` start at 1, all other nodes at 0. Each step sets
    a node to ``damping * neighbour mean + (1 - damping) * initial risk``. A user's final value
    depends only on the address values from the previous step, and so on recursively, so each
    step only needs to compute one side of the bipartite graph.
    """
    hot_keys = {
        node_type: HotKeys.find(links, node_type) for node_type in _OPPOSITE_NODE_TYPE
    }
    initial_risk = F.max(col("is_source").cast("double"))
    node_aggs = (bool_or("is_source").alias("is_source"), count("*").alias("n_links"))
    node_type = ADDRESS if n_steps % 2 else USER
    nodes = links.groupBy(node_type).agg(*node_aggs, initial_risk.alias("risk"))
    checkpoint = IterationCheckpoint()
    for step in range(1, n_steps + 1):
        contributions = hot_keys[node_type].join(
            links, nodes.select(node_type, "risk"), [_OPPOSITE_NODE_TYPE[node_type]]
        )
        node_type = _OPPOSITE_NODE_TYPE[node_type]
        risk = (1 - damping) * initial_risk + damping * avg("risk")
        nodes = contributions.groupBy(node_type).agg(*node_aggs, risk.alias("risk"))
        if step % _STEPS_PER_QUERY == 0:
            nodes = checkpoint.advance(nodes)
    return nodes


def k_core(links: DataFrame, min_degree: int) -> DataFrame:
    """Return the links left after iteratively removing nodes with degree below ``min_degree``.

    Degrees are computed once. Each iteration then only records degree decrements for neighbours
    of the nodes just removed, and checks which of them drop below the threshold.
    """
    # A node is a struct of both ID columns, one of which is null.
    user, address = (
        struct(
            *(
                when(lit(name == node_type), col(name)).alias(name)
                for name in _OPPOSITE_NODE_TYPE
            )
        )
        for node_type in _OPPOSITE_NODE_TYPE
    )
    symmetric_edges = links.select(
        explode_alternatives(
            {"node": user, "neighbour": address}, {"node": address, "neighbour": user}
        )
    )
    hot_keys = HotKeys.find(symmetric_edges, "node")
    excess_degrees = materialize(
        symmetric_edges.groupBy("node").agg((count("*") - min_degree).alias("n_spare"))
    )
    edges = materialize(
        hot_keys.join(symmetric_edges, excess_degrees, ["neighbour"]).toDF(
            "neighbour", "node", "n_spare"
        )
    )

    def count_decrements(nodes: DataFrame) -> DataFrame:
        incident_edges = hot_keys.join(
            edges.where("n_spare >= 0"), nodes, ["neighbour"], "left_semi"
        )
        return incident_edges.groupBy(col("neighbour").alias("node"), "n_spare").count()

    removed = AppendOnlyScratchTable(excess_degrees.where("n_spare < 0").select("node"))
    decrements = AppendOnlyScratchTable(count_decrements(removed.newest))
    while not decrements.newest.isEmpty():
        affected = decrements.read().join(
            decrements.newest.selectExpr("node", "count AS n_new"), "node"
        )
        totals = affected.groupBy("node", "n_spare", "n_new").agg(
            F.sum("count").alias("n_lost")
        )
        to_remove = totals.where(
            "n_lost > n_spare AND n_lost - n_new <= n_spare"
        ).select("node")
        decrements.add(count_decrements(removed.add(to_remove)))
    for node, opposite_type in ((user, ADDRESS), (address, USER)):
        links = hot_keys.join(
            links.withColumn("node", node), removed.read(), [opposite_type], "left_anti"
        )
    return links.drop("node")
