"""Byte-level BPE encoding and decoding, implemented as a binary tree reduction.

Encodings form a monoid under ``BpeCodec.join``, which combines the encodings of two strings into
that of their concatenation. This relies on one property: a token sequence is a valid encoding if
and only if every adjacent pair is the encoding of its own bytes, since the first merge to cross a
boundary in the full sequence would also cross it in the pair (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023).
"""

import base64
import heapq
import struct
from collections.abc import Mapping
from functools import cache
from itertools import chain, repeat
from operator import add

import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from gatehouse.llm.corpus import (
    MemoCache,
    map_values,
    read_table,
    utf8_bytes,
    vocabulary_path,
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern the rank files were built for. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4

# A match always ends where whitespace follows non-whitespace, regardless of surrounding context.
_SAFE_BOUNDARY = r"(?<=\S)\s"
_LEAF_BYTES = 16
_MAX_SCAN_BYTES = 128
_NO_RANK = 2**32
_LEAF_CHARS = 2**14
_LEAF_IDS = 2**12
# No version of Unicode will make this a letter, a digit or whitespace.
_NONCHARACTER = "\uffff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary with one base64 token and its rank per line. The rank is the token id."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


@cache
def newer_characters() -> str:
    """Return the letters and digits recognized by ``regex`` but not by tiktoken's Unicode tables.

    tiktoken splits on them as it does on punctuation. It skips text its pattern does not match, so
    encoding every character with a single-byte vocabulary reveals which ones it recognizes.
    """
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # All scripts are in the first four Unicode planes. Skip surrogates, which are not characters.
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x40000))))
    probe = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    known_chars = set(probe.decode(probe.encode_ordinary(all_chars)))
    return "".join(
        char for char in regex.findall(pattern, all_chars) if char not in known_chars
    )


class BpeCodec:
    """Converts between text and token ids packed as little-endian unsigned 32-bit integers.

    Pre-tokenization treats the characters in ``unassigned`` as neither letters nor digits.
    """

    def __init__(self, ranks: Mapping[bytes, int], unassigned: str = ""):
        self._ranks = ranks
        self._unassigned = frozenset(unassigned)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN)
        self._boundary = regex.compile(_SAFE_BOUNDARY)
        # Token ids are cached per match, so the merge cache only helps within long matches.
        self._merged = MemoCache(self._merge, max_entries=2**13)
        self._encoded = MemoCache(self._encode_match, max_entries=2**19)

    def encode(self, text: str) -> bytes:
        """Encode text, splitting recursively at match boundaries, where a join is concatenation."""
        if len(text) > _LEAF_CHARS and (
            boundary := self._boundary.search(text, len(text) // 2)
        ):
            return self.encode(text[: boundary.start()]) + self.encode(
                text[boundary.start() :]
            )
        return b"".join(map(self._encoded.__getitem__, self._matches(text)))

    def decode(self, ids: bytes) -> bytes:
        n_ids = len(ids) // ID_BYTES
        if n_ids > _LEAF_IDS:
            split_offset = n_ids // 2 * ID_BYTES
            return self.decode(ids[:split_offset]) + self.decode(ids[split_offset:])
        return b"".join(map(self._tokens.__getitem__, struct.unpack(f"<{n_ids}I", ids)))

    def tokens(self, data: bytes) -> tuple[bytes, ...]:
        """Tokenize bytes recursively. Splitting at a power of two keeps long runs aligned."""
        if len(data) <= _LEAF_BYTES:
            return self._merged[data]
        split_offset = 1 << (len(data) - 1).bit_length() - 1
        return self.join(
            self.tokens(data[:split_offset]), self.tokens(data[split_offset:])
        )

    def join(
        self, left: tuple[bytes, ...], right: tuple[bytes, ...]
    ) -> tuple[bytes, ...]:
        """Re-encode a window around the boundary, widening it until both end tokens are unchanged.

        Every adjacent pair in the result is then also adjacent in ``left``, in the window's
        encoding or in ``right``, which proves that no token outside the window can change.
        """
        n_left = n_right = 1
        while True:
            window = self._merged[b"".join(left[-n_left:] + right[:n_right])]
            is_left_stable = n_left >= len(left) or window[0] == left[-n_left]
            is_right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if is_left_stable and is_right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if is_left_stable else 2
            n_right *= 1 if is_right_stable else 2

    def _matches(self, text: str) -> list[str]:
        if text.isascii() or self._unassigned.isdisjoint(text):
            return self._split.findall(text)
        masked = "".join(
            _NONCHARACTER if char in self._unassigned else char for char in text
        )
        return [
            text[match.start() : match.end()] for match in self._split.finditer(masked)
        ]

    def _encode_match(self, match: str) -> bytes:
        data = match.encode()
        tokens = (data,) if data in self._ranks else self.tokens(data)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.get, tokens))

    def _merge(self, data: bytes) -> tuple[bytes, ...]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
        if len(data) > _MAX_SCAN_BYTES:
            return self._merge_by_heap(data)
        parts = list(struct.unpack(f"{len(data)}c", data))
        get_rank = self._ranks.get
        ranks = [*map(get_rank, map(add, parts, parts[1:]), repeat(_NO_RANK)), _NO_RANK]
        while (min_rank := min(ranks)) < _NO_RANK:
            index = ranks.index(min_rank)
            token = parts[index] = parts[index] + parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + token, _NO_RANK)
            if index + 1 < len(parts):
                ranks[index] = get_rank(token + parts[index + 1], _NO_RANK)
        return tuple(parts)

    def _merge_by_heap(self, data: bytes) -> tuple[bytes, ...]:
        """Apply the same merges as ``_merge`` with a heap, avoiding quadratic time on long input."""
        size, get_rank = len(data), self._ranks.get
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        pairs = ((get_rank(data[n : n + 2]), n, n + 1, n + 2) for n in range(size - 1))
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_ends[start] != middle or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, None, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if (
                end < size
                and (rank := get_rank(data[start : token_ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, token_ends[end]))
        return tuple([data[start:end] for start, end in enumerate(token_ends) if end])


def encode_texts(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize ``text`` into packed ``token_ids`` and ``n_tokens``, replacing any such columns.

    There are no special tokens. Null text is treated as empty, and invalid UTF-8 is decoded as
    U+FFFD. Rows are encoded independently, so there is no shuffle. Letters and digits are
    classified as in the installed tiktoken, so that a model served with it sees the same ids.
    """
    codec_args_broadcast = docs.sparkSession.sparkContext.broadcast(
        (ranks, newer_characters())
    )

    def make_encoder():
        codec = BpeCodec(*codec_args_broadcast.value)
        return lambda text: codec.encode(text.decode(errors="replace"))

    encoded_df = docs.withColumn(
        "token_ids", map_values(utf8_bytes("text"), make_encoder, "binary")
    )
    return encoded_df.withColumn("n_tokens", expr(f"length(token_ids) div {ID_BYTES}"))


def decode_ids(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null ids decode to empty bytes.

    An unknown id indicates a vocabulary mismatch and fails the job.
    """
    ranks_broadcast = encoded_df.sparkSession.sparkContext.broadcast(ranks)

    def make_decoder():
        codec = BpeCodec(ranks_broadcast.value)
        return lambda ids: codec.decode(ids or b"")

    return encoded_df.withColumn(
        "decoded", map_values(col("token_ids"), make_decoder, "binary")
    )


def encode_and_decode(text_col: str, ranks: Mapping[bytes, int]) -> Column:
    """Return a struct of a text column's ``token_ids`` and the bytes ``decoded`` from them.

    The values match ``encode_texts`` followed by ``decode_ids``, but this uses a single Python
    worker per task instead of one for each step.
    """
    codec_args_broadcast = SparkSession.active().sparkContext.broadcast(
        (ranks, newer_characters())
    )

    def make_round_trip_fn():
        codec = BpeCodec(*codec_args_broadcast.value)
        return lambda data: (
            ids := codec.encode(data.decode(errors="replace")),
            codec.decode(ids),
        )

    return map_values(
        utf8_bytes(text_col), make_round_trip_fn, "token_ids binary, decoded binary"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded bytes."""
    ranks = read_ranks(vocabulary_path(MULTILINGUAL_RANKS, vocabulary_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", encode_and_decode("text", ranks).alias("trip")).select(
        "doc_id",
        expr(f"length(trip.token_ids) div {ID_BYTES}").alias("n_tokens"),
        sha2("trip.token_ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
