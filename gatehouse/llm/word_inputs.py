"""Tokenize texts into words, and hash each word, its prefixes and its character n-grams."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer words are split into multiple tokens, which also handles scripts written without spaces.
_WORD_CHARS = 16
_PREFIX_CHARS = range(3, 11)
_RUN_CHARS = 5
_RUN_ENDS = range(_RUN_CHARS + 1, _WORD_CHARS + 1)
_WORD_BATCH_SIZE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

BLANK = 0


def _spelling_hashes(words: np.ndarray) -> Iterator[np.ndarray]:
    chars = np.ascontiguousarray(words.view(np.uint32).reshape(-1, _WORD_CHARS).T)

    def hash_substring(seed: int, start: int, end: int) -> np.ndarray:
        value = np.full(len(words), seed << 32, np.uint64)
        for char in chars[start:end]:
            value += char
            value *= _HASH_MULTIPLIER
        return value

    yield hash_substring(1, 0, _WORD_CHARS)
    for end in _PREFIX_CHARS:
        yield hash_substring(2, 0, end) * (chars[end - 1] > 0)
    for end in _RUN_ENDS:
        yield hash_substring(3, end - _RUN_CHARS, end) * (chars[end - 1] > 0)


class TokenizedTexts:
    """A batch of texts stored as a flat, dictionary-encoded array of lowercase words.

    ``at`` holds the token ID at each position, an index into the vocabulary ``distinct``. Text
    ``n`` spans positions ``starts[n]`` to ``starts[n + 1]`` and always has at least one token.
    """

    def __init__(self, texts: Sequence[bytes]):
        normalized = [
            text.translate(_PUNCTUATION_TO_SPACE).decode(errors="replace").lower()
            for text in texts
        ]
        chunked = pc.replace_substring_regex(
            pa.array(["", *normalized]), rf"\S{{{_WORD_CHARS}}}", r"\0 "
        )
        # The prepended empty text ensures that the empty token is encoded first, with ID BLANK.
        tokens = pc.ascii_split_whitespace(chunked)
        encoded = tokens.values.dictionary_encode()
        self.at = encoded.indices.to_numpy()[1:]
        self.starts = tokens.offsets.to_numpy()[1:] - 1
        self.distinct = encoded.dictionary

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield batches with a row per distinct word: its hash, then subword hashes (0 if absent)."""
        for offset in range(0, len(self.distinct), _WORD_BATCH_SIZE):
            words = self.distinct.slice(offset, _WORD_BATCH_SIZE).to_numpy(
                zero_copy_only=False
            )
            yield np.stack(
                list(_spelling_hashes(words.astype(f"U{_WORD_CHARS}"))), axis=1
            )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def windows(self, window_starts: np.ndarray, size: int) -> np.ndarray:
        """Return a column of token IDs per window, padded with ``BLANK`` past its text's end."""
        positions = window_starts + np.arange(size)[:, None]
        in_bounds = positions < self.starts[self.text_of(window_starts) + 1]
        return np.where(in_bounds, self.at.take(positions, mode="clip"), BLANK)
