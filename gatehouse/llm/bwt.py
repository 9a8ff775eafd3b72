"""Multi-string Burrows-Wheeler transforms (BWTs), merged by interleave refinement.

The merge follows Holt and McMillan ("Merging of multi-string BWTs with applications", 2014), and
computes longest common prefix (LCP) lengths as in Egidi and Manzini ("Lightweight BWT and LCP
merging via the Gap algorithm", 2017). It needs no texts, suffix arrays or suffix comparisons.

Each byte is encoded as its value plus one, and zero is the string terminator. Terminators never
compare equal, so a common prefix cannot cross a string boundary.
"""

from collections.abc import Sequence

import numpy as np

SYMBOL = np.dtype("<u2")


def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    terminators = np.cumsum([len(string) + 1 for string in strings]) - 1
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(SYMBOL) + 1
    symbols[terminators] = 0
    rank = symbols.astype(np.int64) + len(strings)
    rank[terminators] = np.arange(len(strings))
    depth, suffix_array = 1, None
    while suffix_array is None or rank[suffix_array[-1]] < len(symbols):
        sort_key = rank << 32
        sort_key[:-depth] |= rank[depth:]
        suffix_array = np.argsort(sort_key)
        rank[suffix_array] = np.cumsum(np.diff(sort_key[suffix_array], prepend=-1) != 0)
        depth *= 2
    return symbols[suffix_array - 1]


class BwtShards:
    """The concatenated BWTs of several shards. A *row* is an index that identifies one suffix."""

    def __init__(self, transforms: Sequence[np.ndarray]):
        self.symbols = np.concatenate(transforms)
        # Last-to-first (LF) mapping from each suffix to the one that starts a byte earlier.
        self._longer = np.empty(len(self.symbols), np.intp)
        end_rows, offset = [], 0
        for shard in transforms:
            self._longer[offset + np.argsort(shard, kind="stable")] = (
                offset + np.arange(len(shard))
            )
            end_rows.append(offset + np.arange(np.count_nonzero(shard == 0)))
            offset += len(shard)
        self._end_rows = np.concatenate(end_rows)

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows sorted by their first ``depth`` bytes, and the LCP array.

        Each LCP is relative to the previous row and capped at ``depth``. The interleave starts in
        shard order. Each pass applies a stable counting sort by BWT symbol, extending the sorted
        prefix by one byte. Adjacent rows still match if they have the same symbol and came from
        the same block of matching rows.
        """
        n_rows = len(self.symbols)
        n_strings = len(self._end_rows)
        matches_prev = np.ones(n_rows, bool)
        matches_prev[:n_strings] = False
        matches_prev[np.cumsum(np.bincount(self.symbols))[:-1]] = False
        interleave = np.arange(n_rows)
        block_ids = np.zeros(n_rows, np.int32)
        lcp = np.zeros(n_rows, np.min_scalar_type(depth))
        for _ in range(depth):
            sort_order = np.argsort(self.symbols.take(interleave), kind="stable")
            interleave = self._longer.take(interleave).take(sort_order)
            interleave[:n_strings] = self._end_rows
            source_blocks = block_ids.take(sort_order)
            matches_prev[1:] &= source_blocks[1:] == source_blocks[:-1]
            if not matches_prev.any():
                break
            lcp += matches_prev
            np.cumsum(~matches_prev, dtype=np.int32, out=block_ids)
        return interleave, lcp

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string index across all shards and its suffix offset in that string."""
        has_predecessor = self.symbols != 0
        offset = has_predecessor.astype(np.int64)
        start = np.where(has_predecessor, self._longer, np.arange(len(offset)))
        while (increment := offset[start]).any():
            offset += increment
            start = start[start]
        string_ids = np.empty(len(offset), np.intp)
        string_ids[start[self._end_rows]] = np.arange(len(self._end_rows))
        return string_ids[start], offset
