"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A byte is removed if it is covered by a window of ``min_bytes`` that also occurs earlier in the
corpus (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022). Refining a
single corpus-wide interleave would shuffle every suffix once per byte of the window. Instead, the
corpus is partitioned into buckets that share no window, and each bucket is merged in one task:

1. Split texts into segments by anchor (``segments``). Skip segments whose anchor occurs only once,
   since they contain no repeats, and deduplicate the rest, keeping the earliest occurrence.
2. Re-split with longer anchors wherever an anchor has too many distinct segments for one task.
3. Hash-partition each bucket's segments into shards and compute each shard's BWT independently.
4. Merge each bucket's BWTs by interleave refinement (``bwt``). Rows with a common prefix of
   ``min_bytes`` form a repeated interval, in which every position but the earliest is a repeat.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    stack,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gatehouse.llm.bwt import SYMBOL, BwtShards, transform
from gatehouse.llm.corpus import map_values, read_table, materialize, utf8_bytes
from gatehouse.llm.segments import SEGMENT_SCHEMA, Segmenter
from gatehouse.operators.skew import salted_join
from gatehouse.scratch import create_scratch_folder, scratch_scope

MIN_BYTES = 100
BUCKET_BYTES = 2**16

_SHARDS_PER_BUCKET = 4
# An anchor's segments are re-split once they exceed this multiple of the target bucket size.
_MAX_OVERLOAD = 8
_SEGMENT_BATCH_SIZE = 256

# The text hash distinguishes and orders texts that share an id.
_TEXT_KEY = ("id", "text_hash")
_KEY_FIELDS = "id long, text_hash long"
_POSITION_KEY = (*_TEXT_KEY, "start")
_SPANS = "array<struct<start: int, end: int>>"


def _text_key() -> list[Column]:
    max_id = lit(2**63 - 1)
    return [
        coalesce(col("doc_id").cast("long"), max_id).alias("id"),
        xxhash64(utf8_bytes("text")).alias("text_hash"),
    ]


def _anchor_lengths(window: int) -> list[int]:
    """Return anchor lengths, from short (few segments) to full (one anchor per distinct window)."""
    return sorted({math.ceil(0.4 * window), math.ceil(0.88 * window), window})


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return each text's ``segments`` whose anchor occurs more than once in the corpus."""

    def segment_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(window, anchor_bytes)
        for batch in batches:
            text_idx, columns = segmenter.cut(batch["bytes"])
            order = np.argsort(columns["anchor"])
            dup_idx = np.flatnonzero(np.diff(columns["anchor"][order]) == 0)
            # An anchor repeated within the batch is already known to be shared. Leave one row
            # unsalted to match other batches, and salt the rest to avoid hot keys.
            salt = np.zeros(len(text_idx), np.int32)
            is_shared = columns["recurs"].copy()
            salt[order[dup_idx + 1]] = dup_idx + 1
            is_shared[order[dup_idx]] = is_shared[order[dup_idx + 1]] = True
            keys = {name: batch[name].take(text_idx) for name in _TEXT_KEY}
            yield pa.record_batch(
                keys | columns | {"salt": salt, "is_shared": is_shared}
            )

    anchor_count = count("*").over(Window.partitionBy("anchor", "salt"))
    return (
        # Sort so that a retried task produces the same batches, and therefore the same salts.
        texts.sortWithinPartitions(*_TEXT_KEY)
        .mapInArrow(
            segment_texts,
            f"{_KEY_FIELDS}, {SEGMENT_SCHEMA}, salt int, is_shared boolean",
        )
        .withColumn("n_met", anchor_count)
        .where("is_shared OR n_met > 1")
        .groupBy(*_TEXT_KEY)
        .agg(
            collect_set(struct("anchor", "start", "n_bytes", "recurs")).alias(
                "segments"
            )
        )
    )


def _with_segment_bytes(shared_segments: DataFrame, texts: DataFrame) -> DataFrame:
    def add_bytes(segment: Column) -> Column:
        return segment.withField(
            "bytes", substring("bytes", segment.start + 1, segment.n_bytes)
        )

    joined = shared_segments.join(texts, list(_TEXT_KEY))
    return joined.select(*_TEXT_KEY, inline(F.transform("segments", add_bytes)))


def _split_and_deduplicate(
    segments: pa.RecordBatch, segmenter: Segmenter
) -> list[dict]:
    """Split ``segments`` into shorter ones and keep the earliest occurrence of each.

    A periodic text yields as many subsegments as it has bytes, but few of them are distinct.
    """
    earliest = {}
    for segment in sorted(segments.to_pylist(), key=itemgetter(*_POSITION_KEY)):
        for anchor, start, n_bytes, recurs in segmenter.cut_one(segment["bytes"]):
            subsegment = segment["bytes"][start : start + n_bytes]
            if subsegment not in earliest:
                fields = {
                    "anchor": anchor,
                    "start": segment["start"] + start,
                    "recurs": recurs,
                }
                earliest[subsegment] = (
                    segment | fields | {"n_bytes": n_bytes, "bytes": subsegment}
                )
    return list(earliest.values())


def _cut_again(segments: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    schema = DataType.fromDDL(f"{_KEY_FIELDS}, {SEGMENT_SCHEMA}, bytes binary")
    arrow_schema = to_arrow_schema(schema)

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(window, anchor_bytes)
        for batch in batches:
            for offset in range(0, len(batch), _SEGMENT_BATCH_SIZE):
                rows = _split_and_deduplicate(
                    batch.slice(offset, _SEGMENT_BATCH_SIZE), segmenter
                )
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return segments.select(*_POSITION_KEY, "bytes").mapInArrow(split_segments, schema)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each segment and add ``load``, its anchor's total bytes.

    ``load`` is null when the anchor has only one distinct segment.
    """
    first_position = F.min(struct(*_POSITION_KEY)).alias("at")
    earliest = segments.groupBy("anchor", "bytes", "recurs").agg(first_position)
    distinct = materialize(earliest.select("anchor", "bytes", "recurs", "at.*"))
    loads = distinct.groupBy("anchor").agg(
        when(count("*") > 1, F.sum(length("bytes"))).alias("load")
    )
    return materialize(
        salted_join(distinct, loads.dropna(), ["anchor"], _POSITION_KEY, "left")
    )


def _rebalance_segments(segments: DataFrame, window: int, max_load: int) -> DataFrame:
    """Deduplicate ``segments`` and re-split anchors over ``max_load``, covering every window."""
    is_skewed = coalesce(col("load") > max_load, lit(False))
    balanced = []
    remaining = _deduplicate_segments(segments)
    for anchor_bytes in _anchor_lengths(window)[1:]:
        skewed = remaining.where(is_skewed)
        if skewed.isEmpty():
            break
        balanced.append(remaining.where(~is_skewed))
        remaining = _deduplicate_segments(_cut_again(skewed, window, anchor_bytes))
    return reduce(DataFrame.unionByName, balanced, remaining)


def _build_shard_bwts(segments: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return one row per shard with its ``bucket``, BWT and segment positions."""

    def transform_shard(shard: pa.Table) -> pa.Table:
        symbols = transform(shard["bytes"].to_pylist()).tobytes()
        positions = {name: [shard[name].to_numpy()] for name in _POSITION_KEY}
        return pa.table(
            {"bucket": shard["bucket"][:1], "symbols": [symbols], **positions}
        )

    n_buckets = (
        segments.agg(F.sum(length("bytes"))).first()[0] or 0
    ) // bucket_bytes + 1
    bucket = pmod(xxhash64("anchor"), lit(n_buckets)).alias("bucket")
    shard = pmod(F.hash(*_POSITION_KEY), lit(_SHARDS_PER_BUCKET)).alias("shard")
    schema = "bucket long, symbols binary, id array<long>, text_hash array<long>, start array<int>"
    sharded = segments.select(bucket, shard, "bytes", *_POSITION_KEY)
    return sharded.groupBy("bucket", "shard").applyInArrow(transform_shard, schema)


def _find_repeat_runs(shard_bwts: DataFrame, window: int) -> DataFrame:
    """Return ``[start, end)`` runs of repeated window positions, excluding first occurrences."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        shards = BwtShards(
            [np.frombuffer(cell.as_py(), SYMBOL) for cell in bucket["symbols"]]
        )
        interleave, lcp = shards.merge(window)
        segment, offset = (values[interleave] for values in shards.locate())
        *keys, starts = (
            bucket[name].combine_chunks().flatten().to_numpy() for name in _POSITION_KEY
        )
        text_keys, text_rank = np.unique(
            np.stack(keys, axis=1), axis=0, return_inverse=True
        )
        positions = ((text_rank << 32) + starts)[segment] + offset

        is_interval_start = lcp < window
        earliest = np.minimum.reduceat(positions, np.flatnonzero(is_interval_start))
        repeats = np.sort(
            positions[positions > earliest[np.cumsum(is_interval_start) - 1]]
        )
        first = repeats[np.diff(repeats, prepend=-2) != 1]
        last = repeats[np.diff(repeats, append=-2) != 1]
        bounds = {"start": first.astype(np.int32), "end": last.astype(np.int32) + 1}
        return pa.table(dict(zip(_TEXT_KEY, text_keys[first >> 32].T)) | bounds)

    schema = f"{_KEY_FIELDS}, start int, end int"
    return shard_bwts.groupBy("bucket").applyInArrow(merge_bucket, schema)


def _merge_repeat_spans(steps: list[dict], window: int) -> list[tuple[int, int]]:
    """Sweep the sorted repeat-count deltas in ``steps`` to build maximal repeated byte spans."""
    spans, repeat_count = [], 0
    for step in steps:
        if repeat_count > 0:
            spans[-1] = spans[-1][0], step["at"] + window - 1
        elif not spans or spans[-1][1] < step["at"]:
            spans.append((step["at"], step["at"]))
        repeat_count += step["by"]
    return spans


def _find_repeat_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    shared = materialize(
        _find_shared_segments(texts, window, _anchor_lengths(window)[0])
    )
    segments = materialize(_with_segment_bytes(shared, texts))
    canonical = _rebalance_segments(segments, window, bucket_bytes * _MAX_OVERLOAD)
    candidates = canonical.where("recurs OR load IS NOT NULL")
    repeat_runs = _find_repeat_runs(_build_shard_bwts(candidates, bucket_bytes), window)

    def to_deltas(runs: DataFrame, end: Column, sign: int) -> DataFrame:
        endpoints = stack(lit(2), col("start"), lit(sign), end, lit(-sign))
        return runs.select(*_TEXT_KEY, endpoints.alias("at", "by"))

    # Count every shared segment as a repeat, subtract the canonical (earliest) copies, then add
    # back the repeats that the BWT merge found within those copies.
    end_base = col("start") - window + 1
    steps = (
        to_deltas(
            shared.select(*_TEXT_KEY, inline("segments")), end_base + col("n_bytes"), 1
        )
        .union(to_deltas(canonical, end_base + length("bytes"), -1))
        .union(to_deltas(repeat_runs, col("end"), 1))
        .repartition(*_TEXT_KEY)
        .groupBy(*_TEXT_KEY, "at")
        .agg(F.sum("by").alias("by"))
        .where(col("by") != 0)
        .groupBy(*_TEXT_KEY)
        .agg(sort_array(collect_list(struct("at", "by"))).alias("steps"))
    )
    spans = map_values(
        col("steps"), lambda: partial(_merge_repeat_spans, window=window), _SPANS
    )
    return steps.select(*_TEXT_KEY, spans.alias("spans"))


def _with_repeat_spans(docs: DataFrame, min_bytes: int, bucket_bytes: int) -> DataFrame:
    """Return each document as a ``row`` struct with its repeated ``spans``."""
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    texts = docs.select(*_text_key(), utf8_bytes("text").alias("bytes"))
    output_dir = create_scratch_folder(docs.sparkSession)
    with scratch_scope():
        spans = materialize(
            _find_repeat_spans(texts, min_bytes, bucket_bytes), output_dir
        )
    rows = docs.select(*_text_key(), struct("*").alias("row"))
    joined = rows.join(spans, list(_TEXT_KEY), "left")
    return joined.select("row", coalesce("spans", array().cast(_SPANS)).alias("spans"))


def _iter_retained_chunks(cut: dict) -> Iterator[bytes]:
    start = 0
    for span in cut["spans"]:
        yield cut["bytes"][start : span["start"]]
        start = span["end"]
    yield cut["bytes"][start:]


def _join_retained_chunks(
    join_fn: Callable[[Iterator[bytes]], bytes | str], ddl: str
) -> Column:
    """Concatenate the byte chunks outside the repeated spans using ``join_fn``."""
    payload = struct(utf8_bytes("row.text").alias("bytes"), "spans")
    return map_values(
        payload, lambda: lambda value: join_fn(_iter_retained_chunks(value)), ddl
    )


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, byte ``spans`` to remove, and remaining bytes (``kept``).

    Occurrences are ordered by id, then by offset within the text. Matches are computed on the
    original input and never cross documents. Null text is treated as empty, and null ids sort
    last. Rows with the same id and text count as one document and each receive its result;
    different texts with the same id are ordered by hash. Other columns are ignored, and empty
    input returns no rows. ``bucket_bytes`` sets the merge size and does not affect the result.
    """
    df = _with_repeat_spans(docs, min_bytes, bucket_bytes)
    return df.select(
        "row.doc_id", "spans", _join_retained_chunks(b"".join, "binary").alias("kept")
    )


def _decode_chunks(pieces: Iterator[bytes]) -> str:
    return "".join(chunk.decode(errors="ignore") for chunk in pieces)


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all rows and columns.

    A multi-byte character split by a span boundary is also removed. ``n_chars``, if present, is
    updated to match the new text. Null texts and texts without repeats are unchanged; a fully
    repeated text becomes empty.
    """
    has_repeats = size("spans") > 0
    df = _with_repeat_spans(docs, min_bytes, BUCKET_BYTES)
    df = df.withColumn("kept", _join_retained_chunks(_decode_chunks, "string"))
    updates = {"text": col("kept"), "n_chars": length("kept")}

    def build_column(name: str, dtype: str) -> Column:
        if name not in updates:
            return col("row")[name]
        return when(has_repeats, updates[name].cast(dtype)).otherwise(col("row")[name])

    return df.select(
        *(build_column(name, dtype).alias(name) for name, dtype in docs.dtypes)
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication statistics and a SHA-256 digest of the remaining bytes."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
