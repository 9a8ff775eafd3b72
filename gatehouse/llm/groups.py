"""Cluster near-duplicates by computing connected components over their edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.corpus import materialize
from gatehouse.operators.graph import connected_components
from gatehouse.operators.skew import salted_join


class UnionFind:
    """Disjoint sets over ``0 .. size - 1``, used to reduce a task's edges to one per node."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def assign_component_ids(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Assign each connected ``node`` the minimum ``id`` in its component as ``component_id``.

    ``edges`` has columns ``node`` and ``neighbour``; ``ids`` maps each ``node`` to its ``id``.
    """
    members = materialize(connected_components(edges).join(ids, "node"))
    min_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    return salted_join(members, min_ids, ["component"], ["node"]).select(
        "node", "component_id"
    )
