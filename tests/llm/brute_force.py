"""Pure Python reference implementations of several operators."""

import re
import zlib


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0
