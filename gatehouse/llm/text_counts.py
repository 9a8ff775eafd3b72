"""Word, symbol and repetition counts shared by the text quality filters."""

from collections import Counter
from typing import NamedTuple

import numpy as np

_SYMBOLS = list(b"#*$%&|<>")
_SPACES = list(b" \t\n\x0b\x0c\r")
_CONTINUATION_BYTES = slice(0x80, 0xC0)


class TextCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def byte_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated trigrams, including each trigram's first occurrence."""
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    if len(trigram_counts) >= len(words) - 2:
        return 0
    is_repeat = (
        np.fromiter(map(trigram_counts.get, zip(words, words[1:], words[2:])), np.int32)
        > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeat, [1, 1, 1])))


def compute_text_counts(
    text: bytes, words: list[bytes], byte_histogram: np.ndarray
) -> TextCounts:
    """Compute the counts for a UTF-8 text, given its words and precomputed ``byte_counts``."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_excluded_bytes = (
        byte_histogram[_CONTINUATION_BYTES].sum() + byte_histogram[_SPACES].sum()
    )
    return TextCounts(
        n_words=len(words),
        word_chars=len(text) - int(n_excluded_bytes),
        n_symbols=int(byte_histogram[_SYMBOLS].sum()),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
    )
