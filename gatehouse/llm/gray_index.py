"""Exact Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share many bits. Each index node stores the bits common
to all its descendants, so the distance accumulated during traversal is a lower bound that can
prune an entire subtree (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", 2015).

A single ordering prunes little near the root. The bits are therefore split into blocks, some of
which must match for any two fingerprints within the distance threshold, and the index stores one
Gray ordering per combination of leading blocks. Within each ordering, a search only visits entries
with the same ``key``, the leading bits of the Gray rank.

Sorted entries are split into pages of bounded size, regardless of key skew. Levels above the pages
are DataFrames traversed with joins; levels within a page are arrays local to a task.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
)

from gatehouse.llm.groups import UnionFind
from gatehouse.operators.ordered import with_row_number

PAGE_SIZE = 1024

_MAX_KEY_BITS = 40
_MAX_LEADING_BLOCKS = 4
_UPPER_FAN_OUT = 32
_LOWER_FAN_OUT = 4

_PAGE = (
    "ones long, zeros long, first_key long, last_key long, "
    "keys array<long>, fingerprints array<long>"
)
_NODE = ("node", "ones", "zeros", "first_key", "last_key")


def gray_rank(code: Column) -> Column:
    """Return the index of a 64-bit code in the reflected Gray sequence."""

    def xor_shift(rank: Column, shift: Column) -> Column:
        return rank.bitwiseXOR(call_function("shiftrightunsigned", rank, shift))

    return aggregate(lit([1, 2, 4, 8, 16, 32]), code, xor_shift)


def _key_bits(n_leading: int, max_distance: int) -> int:
    return min(64 // (max_distance + n_leading) * n_leading, _MAX_KEY_BITS)


def _permute_blocks(blocks: list[range]) -> Column:
    """Rearrange the fingerprint's bit blocks into the given order, most significant first."""
    code = lit(0).cast("long")
    for block in blocks:
        bits = shiftrightunsigned(
            shiftleft("fingerprint", 64 - block.stop), 64 - len(block)
        )
        code = shiftleft(code, len(block)).bitwiseOR(bits)
    return code


def _build_sorted_entries(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Build one index entry per fingerprint and Gray ordering, sorted by ``key`` and ``rank``."""
    n_pages, n_leading = fingerprints.count() / page_size, 1
    while (
        n_leading < _MAX_LEADING_BLOCKS
        and 2 ** _key_bits(n_leading, max_distance) < n_pages
    ):
        n_leading += 1
    n_blocks = max_distance + n_leading
    key_bits = _key_bits(n_leading, max_distance)
    blocks = [
        range(64 * i // n_blocks, 64 * (i + 1) // n_blocks) for i in range(n_blocks)
    ]
    codes = (
        _permute_blocks(
            [*leading, *(block for block in blocks if block not in leading)]
        )
        for leading in combinations(blocks, n_leading)
    )
    key = shiftleft(col("order").cast("long"), key_bits) + shiftright(
        "rank", 64 - key_bits
    )
    return (
        fingerprints.select(
            "fingerprint", posexplode(array(*codes)).alias("order", "code")
        )
        .withColumn("rank", gray_rank(col("code")))
        .select(key.alias("key"), "rank", "fingerprint")
        .repartitionByRange("key", "rank")
        .sortWithinPartitions("key", "rank")
    )


def _build_pages(entries: DataFrame, page_size: int) -> DataFrame:
    """Split entries into pages with a ``node`` id and common-bit masks ``ones`` and ``zeros``."""

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), page_size):
                page = batch.slice(start, page_size)
                keys = page["key"].to_numpy()
                codes = page["fingerprint"].to_numpy()
                yield pa.record_batch(
                    {
                        "ones": [np.bitwise_and.reduce(codes)],
                        "zeros": [np.bitwise_and.reduce(~codes)],
                        "first_key": keys[:1],
                        "last_key": keys[-1:],
                        "keys": [keys],
                        "fingerprints": [codes],
                    }
                )

    return with_row_number(entries.mapInArrow(paginate, _PAGE), "node")


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join the given columns of the ``left`` and ``right`` nodes, prefixing each with its side."""
    for side in ("left", "right"):
        renamed = nodes.select("node", *columns).toDF(
            side, *(f"{side}_{name}" for name in columns)
        )
        pairs = pairs.join(renamed, side)
    return pairs


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the page pairs, with ``left <= right``, that remain after top-down pruning."""
    nodes = pages.select(*_NODE)
    n_nodes = pages.count()
    levels = []
    while n_nodes > 1:
        nodes = nodes.groupBy(expr(f"node div {_UPPER_FAN_OUT}").alias("node")).agg(
            bit_and("ones").alias("ones"),
            bit_and("zeros").alias("zeros"),
            F.min("first_key").alias("first_key"),
            F.max("last_key").alias("last_key"),
            collect_list(struct(*_NODE)).alias("children"),
        )
        n_nodes = -(-n_nodes // _UPPER_FAN_OUT)
        levels.append(nodes)
    distance_lower_bound = expr("bit_count(a.ones & b.zeros | a.zeros & b.ones)")
    pairs = nodes.select("node", "node").toDF("left", "right")
    for level in reversed(levels):
        pairs = (
            _join_pair_nodes(pairs, level, "children")
            .select(explode("left_children").alias("a"), "right_children")
            .select("a", explode("right_children").alias("b"))
            .where("a.node <= b.node AND b.first_key <= a.last_key")
            .where(distance_lower_bound <= max_distance)
            .select(col("a.node").alias("left"), col("b.node").alias("right"))
        )
    return pairs


class PageTree:
    """In-memory index of one page. Nodes store only the common bits not stored by an ancestor."""

    def __init__(self, codes: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        ones, zeros = codes, ~codes
        while len(ones) > 1:
            starts = np.arange(0, len(ones), _LOWER_FAN_OUT)
            parents = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(
                zeros, starts
            )
            inherited = np.repeat(parents[0] | parents[1], _LOWER_FAN_OUT)[: len(ones)]
            self.levels.append(((ones | zeros) & ~inherited, ones & ~inherited))
            ones, zeros = parents
        self.levels.append((ones | zeros, ones))

    def search(
        self, codes: np.ndarray, first: np.ndarray, end: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, entry) index pairs within ``max_distance``.

        Each query code is only compared with entries in its range ``[first, end)``.
        """
        query = np.flatnonzero(first < end)
        node = np.zeros_like(query)
        distance = np.zeros_like(query)
        for height, (mask, pattern) in reversed(list(enumerate(self.levels))):
            distance = distance + np.bitwise_count(
                (codes[query] ^ pattern[node]) & mask[node]
            )
            is_candidate = distance <= max_distance
            query = query[is_candidate]
            node = node[is_candidate]
            distance = distance[is_candidate]
            if height:
                width = _LOWER_FAN_OUT ** (height - 1)
                child = node[:, None] * _LOWER_FAN_OUT + np.arange(_LOWER_FAN_OUT)
                starts = child * width
                in_range = (starts < end[query, None]) & (
                    starts + width > first[query, None]
                )
                parent = in_range.nonzero()[0]
                query = query[parent]
                node = child[in_range]
                distance = distance[parent]
        return query, node


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges that connect fingerprints within ``max_distance``.

    ``fingerprints`` must be distinct and cheap to scan. Each page pair yields a spanning forest,
    which preserves the connected components without emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance <= 64 - _MAX_LEADING_BLOCKS:
        raise ValueError(f"cannot index for a distance of {max_distance} bits")

    def search_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_same_page, *lists in zip(*batch.columns):
                left_keys, left, right_keys, right = (
                    cell.values.to_numpy() for cell in lists
                )
                first = np.searchsorted(right_keys, left_keys)
                if is_same_page.as_py():
                    first = np.arange(1, len(left) + 1)
                end = np.searchsorted(right_keys, left_keys, side="right")
                tree = PageTree(right.view(np.uint64))
                query, entry = tree.search(
                    left.view(np.uint64), first, end, max_distance
                )
                nodes, node_idx = np.unique(
                    np.concatenate([left, right]), return_inverse=True
                )
                forest = UnionFind(len(nodes))
                forest.link(node_idx[query], node_idx[len(left) + entry])
                roots = nodes[forest.roots]
                non_root = roots != nodes
                yield pa.record_batch(
                    {"node": nodes[non_root], "neighbour": roots[non_root]}
                )

    pages = _build_pages(
        _build_sorted_entries(fingerprints, max_distance, page_size), page_size
    )
    pairs = _join_pair_nodes(
        _find_candidate_page_pairs(pages, max_distance), pages, "keys", "fingerprints"
    )
    return pairs.select(
        (col("left") == col("right")).alias("is_same"),
        *("left_keys", "left_fingerprints", "right_keys", "right_fingerprints"),
    ).mapInArrow(search_pages, "node long, neighbour long")
