"""Split texts into segments so that identical byte windows share the same anchor.

A window's *anchor* is its minimizer (Roberts et al., 2004): the lowest hash among its fixed-length
substrings. It depends only on the window's bytes. A *segment* is a run of consecutive windows with
the same anchor, so every window of a text belongs to exactly one segment. Hashes are only used to
find candidates: a collision groups more segments together but does not affect the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_SCHEMA = "anchor long, start int, n_bytes int, recurs boolean"

_WINDOW_BATCH_SIZE = 2**14
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)
_SEGMENT_DTYPE = np.dtype(
    [("anchor", "i8"), ("start", "i4"), ("n_bytes", "i4"), ("recurs", "?")]
)


class Segmenter:
    """Segments texts using windows of ``window`` bytes and minimizers of ``anchor_bytes`` bytes."""

    def __init__(self, window: int, anchor_bytes: int):
        self._window = window
        self._anchor_bytes = anchor_bytes
        size = _WINDOW_BATCH_SIZE + window
        self._places = np.arange(size, dtype=np.uint64)
        self._powers = np.cumprod(np.full(size + 1, _HASH_MULTIPLIER, np.uint64))[1:]
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64)
        )

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return each segment's source text index and the ``SEGMENT_SCHEMA`` columns.

        ``recurs`` is true if the anchor occurs more than once in the segment, as in a periodic
        text. Only then can the segment contain duplicate windows.
        """
        text_idx = [np.empty(0, np.intp)]
        batches = [np.empty(0, _SEGMENT_DTYPE)]
        for i, text in enumerate(texts):
            for batch in self._stretches(np.frombuffer(text.as_buffer(), np.uint8)):
                text_idx.append(np.full(len(batch), i))
                batches.append(batch)
        rows = np.frombuffer(
            b"".join(batch.tobytes() for batch in batches), _SEGMENT_DTYPE
        )
        return np.concatenate(text_idx), {
            name: rows[name].copy() for name in _SEGMENT_DTYPE.names
        }

    def cut_one(self, text: bytes) -> Iterator[tuple[int, int, int, bool]]:
        """Yield the ``SEGMENT_SCHEMA`` fields for each segment of ``text``, in order."""
        for batch in self._stretches(np.frombuffer(text, np.uint8)):
            yield from batch.tolist()

    def _stretches(self, text: np.ndarray) -> Iterator[np.ndarray]:
        for offset in range(0, len(text) - self._window + 1, _WINDOW_BATCH_SIZE):
            hashes = self._hashes(
                text[offset : offset + _WINDOW_BATCH_SIZE + self._window - 1]
            )
            anchor_positions = self._lowest_places(hashes)
            anchors = hashes.view(np.int64)[anchor_positions]
            boundaries = np.flatnonzero(anchors[1:] != anchors[:-1])
            first = np.append(0, boundaries + 1)
            last = np.append(boundaries, len(anchors) - 1)
            batch = np.empty(len(first), _SEGMENT_DTYPE)
            batch["anchor"], batch["start"] = anchors[first], offset + first
            batch["n_bytes"] = last - first + self._window
            batch["recurs"] = anchor_positions[first] != anchor_positions[last]
            yield batch

    def _hashes(self, text: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash of each anchor-length substring using prefix sums."""
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * self._powers[: len(text)], out=prefix_sums[1:])
        differences = (
            prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        )
        return differences * self._inverses[: len(differences)]

    def _lowest_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's leftmost minimizer position, comparing the upper 32 hash bits."""
        minima = hashes & ~_POSITION_MASK | self._places[: len(hashes)]
        covered = 1
        width = self._window - self._anchor_bytes + 1
        while covered < width:
            step = min(covered, width - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        return (minima & _POSITION_MASK).view(np.int64)
