"""Near-duplicate vector detection using a robust-pruned graph built on overlapping shards.

1. Deduplicate identical vectors into nodes. A node's two nearest ``cells`` are its home cells.
2. Split oversized cells into several shards; other cells are one shard each. Build a graph per
   shard (``pruned_graph``), and merge each node's adjacency lists from its two home cells.
3. Query each node against the shards of its nearest cells, starting from their medoids and, in its
   home cells, from its own neighbours. Verify the candidates in double precision.
4. Measure recall on a sample of nodes by brute force. If it is too low, repeat the search with more
   probes and a wider beam.

Edges are counted in the task that finds them, so a dense cluster never emits all of its pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    expr,
    flatten,
    forall,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from gatehouse.llm.cells import fit_codebooks, find_nearest_cells, normalize_vectors
from gatehouse.llm.corpus import read_table, materialize
from gatehouse.llm.groups import UnionFind, assign_component_ids
from gatehouse.llm.pruned_graph import RangeSearch, build_adjacency, build_graph
from gatehouse.operators.ordered import with_row_number
from gatehouse.operators.skew import salted_join, get_shuffle_partitions

_N_HOME_CELLS = 2
_BATCH_SIZE = 256
# Searches also traverse nodes up to this far below the similarity threshold.
_RANGE_MARGIN = 0.03


@dataclass(frozen=True)
class SearchConfig:
    """The similarity threshold, recall target and initial search parameters.

    Cells are fitted on ``sample_size`` vectors, and recall is measured on ``audit_size`` vectors.
    """

    min_cosine: float = 0.9
    min_recall: float = 0.95
    n_probes: int = 6
    beam: int = 24
    shard_size: int = 3072
    sample_size: int = 16_384
    audit_size: int = 2048


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(i, _BATCH_SIZE)
        for batch in batches
        for i in range(0, len(batch), _BATCH_SIZE)
    )


def _assign_cells(
    nodes: DataFrame, codebooks: list[np.ndarray], width: int, config: SearchConfig
) -> DataFrame:
    """Return each ``node`` with its nearest ``cells`` and probes (``visits``), without its vector.

    An oversized cell splits its members into ``n_shards`` and its queries into ``n_turns`` buckets.
    """
    codebooks_bc = nodes.sparkSession.sparkContext.broadcast(codebooks)
    n_probes = config.n_probes

    def find_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            cells = find_nearest_cells(
                normalize_vectors(batch["vector"], width)[0],
                codebooks_bc.value,
                n_probes,
            )
            yield pa.record_batch({"node": batch["node"], "cells": list(cells)})

    vectors = nodes.select("node", "vector")
    node_cells = materialize(
        vectors.mapInArrow(find_cells, "node long, cells array<long>")
    )
    probes = node_cells.select("*", posexplode("cells").alias("nth", "cell"))
    cell_splits = probes.groupBy("cell").agg(
        ceil(count_if(col("nth") < _N_HOME_CELLS) / config.shard_size).alias(
            "n_shards"
        ),
        ceil(count("*") / (3 * config.shard_size)).alias("n_turns"),
    )
    return materialize(
        salted_join(probes, cell_splits.where("n_shards > 0"), ["cell"], ["node"])
        .groupBy("node", "cells")
        .agg(collect_list(struct("nth", *cell_splits.columns)).alias("visits"))
    )


def _explode_cell_probes(nodes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per node and ``nth`` nearest ``cell``, with its shard and query bucket."""
    routing_columns = {
        "is_home": col("nth") < _N_HOME_CELLS,
        "own_shard": pmod(xxhash64("node", "cell"), "n_shards"),
        "own_turn": pmod(xxhash64("node"), "n_turns"),
    }
    return (
        nodes.join(assignments, "node")
        .select("*", inline("visits"))
        .withColumns(routing_columns)
    )


def _repartition_and_group(df: DataFrame, *keys: str):
    """Group by ``keys`` without partition coalescing, as the groups are small but compute-heavy."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _build_merged_graph(
    nodes: DataFrame, assignments: DataFrame, width: int
) -> DataFrame:
    """Build a graph per shard and merge the ``neighbours`` of each ``node`` across its shards."""

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        ids = shard["node"].to_numpy()
        graph = build_graph(normalize_vectors(shard["vector"], width)[0])
        return pa.table(
            {"node": ids, "neighbours": [ids[row[row < len(ids)]] for row in graph]}
        )

    members = (
        _explode_cell_probes(nodes, assignments)
        .where("is_home")
        .select("cell", "own_shard", "node", "vector")
    )
    shards = _repartition_and_group(members, "cell", "own_shard")
    adjacency_lists = shards.applyInArrow(
        build_shard, "node long, neighbours array<long>"
    )
    merged_neighbours = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    return materialize(
        adjacency_lists.groupBy("node").agg(merged_neighbours.alias("neighbours"))
    )


class _Nodes:
    """Columnar arrays for one side of a search: the queries or the shard members."""

    def __init__(self, table: pa.Table, width: int):
        self.ids = table["node"].to_numpy()
        self.n_copies = table["n_copies"].to_numpy()
        self.vectors, self.dimensions = normalize_vectors(table["vector"], width)
        self.cells = pc.list_flatten(table["cells"]).to_numpy().reshape(len(table), -1)
        self.nth = table["nth"].to_numpy()
        self._neighbours = table["neighbours"].combine_chunks()

    def neighbours_among(self, members: "_Nodes") -> np.ndarray:
        """Return the merged adjacency lists as indices into ``members``, plus a sentinel row."""
        targets = pc.index_in(self._neighbours.flatten(), pa.array(members.ids))
        sources = (
            self._neighbours.value_parent_indices()
            .filter(targets.is_valid())
            .to_numpy()
        )
        return build_adjacency(
            len(self.ids) + 1, sources, targets.drop_null().to_numpy(), len(members.ids)
        )

    def first_meeting(
        self, self_idx: np.ndarray, other: "_Nodes", other_idx: np.ndarray
    ) -> np.ndarray:
        """For each pair, return the rank of this node's first probe of the other's home cells."""
        home_cells = other.cells[other_idx, :_N_HOME_CELLS]
        first_rank = np.full(len(self_idx), self.cells.shape[1])
        for rank in reversed(range(self.cells.shape[1])):
            first_rank[(self.cells[self_idx, rank, None] == home_cells).any(axis=1)] = (
                rank
            )
        return first_rank


def _select_owned_edges(
    queries: _Nodes, members: _Nodes, range_search: RangeSearch, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the verified edges owned by this search, as indices into ``queries`` and ``members``.

    A pair can be found in several cells and in either direction. To avoid double counting, only the
    earliest probe owns the edge. Both nodes can determine that probe from their cell lists.
    """
    entry_points = queries.neighbours_among(members)[:-1]
    left, right = range_search(
        queries.vectors, entry_points, min_cosine - _RANGE_MARGIN
    )
    unique_left, row_idx = np.unique(left, return_inverse=True)
    unique_right, col_idx = np.unique(right, return_inverse=True)
    is_similar = (queries.vectors[unique_left] @ members.vectors[unique_right].T)[
        row_idx, col_idx
    ] >= min_cosine
    is_similar &= queries.dimensions[left] == members.dimensions[right]
    forward_rank = queries.first_meeting(left, members, right)
    reverse_rank = members.first_meeting(right, queries, left)
    is_first = (forward_rank < reverse_rank) | (forward_rank == reverse_rank) & (
        queries.ids[left] < members.ids[right]
    )
    is_owned = is_similar & is_first & (forward_rank == queries.nth[left])
    return left[is_owned], right[is_owned]


def _search_shards(
    graph: DataFrame, assignments: DataFrame, width: int, config: SearchConfig
) -> DataFrame:
    """Search all shards, returning ``node``, a partial ``n_links`` and a local component ``root``."""
    beam, min_cosine = config.beam, config.min_cosine

    def search_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids = np.unique(table["node"].to_numpy())
        n_links = np.zeros(len(ids), np.int64)
        union_find = UnionFind(len(ids))
        member_rows = table.filter(table["is_member"])
        query_rows = table.filter(table["is_visitor"])
        if len(member_rows):
            members = _Nodes(member_rows, width)
            range_search = RangeSearch(
                members.vectors, members.neighbours_among(members), beam
            )
            for offset in range(0, len(query_rows), _BATCH_SIZE):
                queries = _Nodes(query_rows.slice(offset, _BATCH_SIZE), width)
                left, right = _select_owned_edges(
                    queries, members, range_search, min_cosine
                )
                endpoints = (
                    ids.searchsorted(queries.ids)[left],
                    ids.searchsorted(members.ids)[right],
                )
                np.add.at(n_links, endpoints[0], members.n_copies[right])
                np.add.at(n_links, endpoints[1], queries.n_copies[left])
                union_find.link(*endpoints)
        results = pa.table(
            {"node": ids, "n_links": n_links, "root": ids[union_find.roots]}
        )
        return results.filter(n_links > 0)

    # Replicate each query to every shard, and each member to every query bucket (``turn``).
    query_keys_sql = "transform(sequence(0, n_shards - 1), n -> struct(n AS shard, own_turn AS turn))"
    member_keys_sql = "transform(sequence(0, n_turns - 1), n -> struct(own_shard AS shard, n AS turn))"
    task_keys = expr(
        f"inline(array_union({query_keys_sql}, if(is_home, {member_keys_sql}, array())))"
    )
    replicated = (
        _explode_cell_probes(graph, assignments)
        .select("*", task_keys)
        .selectExpr(
            *("cell", "shard", "turn", "node", "n_copies", "vector", "cells", "nth"),
            "if(is_home, neighbours, array()) AS neighbours",
            "is_home AND shard = own_shard AS is_member",
            "turn = own_turn AS is_visitor",
        )
    )
    tasks = _repartition_and_group(replicated, "cell", "shard", "turn")
    return materialize(
        tasks.applyInArrow(search_shard, "node long, n_links long, root long")
    )


def _count_found_edges(results: DataFrame) -> DataFrame:
    return results.groupBy("node").agg(F.sum("n_links").alias("n_found"))


def _count_exact_edges(
    nodes: DataFrame, audit_sample: pa.Table, width: int, min_cosine: float
) -> DataFrame:
    """Count each sampled node's edges (``n_true``) by brute force, omitting nodes with none."""
    queries_bc = nodes.sparkSession.sparkContext.broadcast(
        (
            audit_sample["node"].to_numpy(),
            *normalize_vectors(audit_sample["vector"], width),
        )
    )

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, query_dimensions = queries_bc.value
        n_true = np.zeros(len(ids), np.int64)
        for batch in _split_batches(batches):
            vectors, dimensions = normalize_vectors(batch["vector"], width)
            query_idx, row_idx = (queries @ vectors.T >= min_cosine).nonzero()
            is_edge = ids[query_idx] != batch["node"].to_numpy()[row_idx]
            is_edge &= query_dimensions[query_idx] == dimensions[row_idx]
            np.add.at(
                n_true, query_idx, is_edge * batch["n_copies"].to_numpy()[row_idx]
            )
        yield pa.record_batch({"node": ids, "n_true": n_true}).filter(n_true > 0)

    partial_counts = nodes.mapInArrow(count_edges, "node long, n_true long")
    return materialize(
        partial_counts.groupBy("node").agg(F.sum("n_true").alias("n_true"))
    )


def _search_with_recall_audit(
    nodes: DataFrame, config: SearchConfig
) -> tuple[DataFrame, float]:
    """Return the ``_search_shards`` results and the mean per-node recall on an audit sample."""
    n_nodes, width = nodes.agg(count("*"), F.max(F.size("vector"))).first()
    if not n_nodes:
        return nodes.selectExpr("node", "n_copies AS n_links", "node AS root"), 1.0
    # Cells are biased towards their training vectors, so the audit uses a separate sample.
    train_sample, audit_sample = (
        nodes.orderBy(xxhash64("node", lit(seed))).limit(size).toArrow()
        for seed, size in enumerate((config.sample_size, config.audit_size))
    )
    n_cells = math.ceil(1.5 * _N_HOME_CELLS * n_nodes / config.shard_size)
    codebooks = fit_codebooks(
        normalize_vectors(train_sample["vector"], width)[0], n_cells
    )
    ground_truth = _count_exact_edges(nodes, audit_sample, width, config.min_cosine)
    assignments = _assign_cells(nodes, codebooks, width, config)
    graph = nodes.join(_build_merged_graph(nodes, assignments, width), "node")
    while True:
        results = _search_shards(graph, assignments, width, config)
        edge_counts = ground_truth.join(_count_found_edges(results), "node", "left")
        recall = edge_counts.selectExpr(
            "coalesce(avg(coalesce(n_found, 0) / n_true), 1D)"
        ).first()[0]
        is_exhaustive = (
            config.n_probes >= 2 * n_cells and config.beam >= config.shard_size
        )
        if recall >= config.min_recall or is_exhaustive:
            return results, recall
        config = replace(config, n_probes=2 * config.n_probes, beam=2 * config.beam)
        assignments = _assign_cells(nodes, codebooks, width, config)


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per row.

    Pairs below ``min_cosine`` or with different dimensions never match. An ``embedding`` that is
    null, empty or zero, or contains a null or non-finite value, matches nothing. Duplicate rows
    match each other. A null id never labels a component and is not kept. Other columns are ignored,
    and empty input returns no rows.
    """
    vectors = embeddings.select("vec_id", col("embedding").alias("vector"))
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = coalesce(is_finite & exists("vector", lambda x: x != 0), lit(False))
    valid_vectors = vectors.where(is_valid)
    distinct_vectors = valid_vectors.groupBy("vector").agg(
        F.min("vec_id").alias("id"), count("*").alias("n_copies")
    )
    nodes = with_row_number(distinct_vectors.orderBy(xxhash64("vector")), "node")

    results, recall = _search_with_recall_audit(nodes, config)
    edges = results.where("node != root").selectExpr("node", "root AS neighbour")
    components = assign_component_ids(edges, nodes.select("node", "id"))
    labelled_nodes = nodes.join(components, "node", "left").join(
        _count_found_edges(results), "node", "left"
    )
    labelled_vectors = salted_join(
        valid_vectors, labelled_nodes, ["vector"], ["vec_id"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_found, 0) + n_copies - 1 AS n_links",
        "coalesce(component_id, id) AS component_id",
    )
    return (
        labelled_vectors.union(
            vectors.where(~is_valid).selectExpr("vec_id", "0L", "vec_id")
        )
        .withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
        .withColumn("audited_recall", lit(round(recall, 4)))
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count at cosine >= 0.9, its component and a representative flag."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
