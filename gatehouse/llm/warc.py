"""Store web pages as WARC records in seekable Zstandard bundles, indexed for random access.

An archive is a directory with ``bundles`` and a Parquet ``index`` that maps each record ID to its
bundle, frame and offset within the frame. Executors write and read the bundles directly, on any
file system accessible to both Spark and PyArrow. Every task attempt writes to unique file names,
and a bundle is only part of the archive if the committed index references it. A lost executor
therefore leaves at most orphaned files.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gatehouse import files
from gatehouse.llm.corpus import read_table, materialize, utf8_bytes
from gatehouse.llm.seekable import BundleReader, BundleWriter
from gatehouse.llm.warc_records import format_record, parse_record
from gatehouse.operators.skew import salted_join, get_shuffle_partitions
from gatehouse.scratch import create_scratch_folder, write_and_read

MIN_REVISIT_BYTES = 1000
FRAME_BYTES = 2**18
BUNDLE_BYTES = 2**28

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int32(),
        "length": pa.int32(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that rewriting a page gives the same ID."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a ``record_id`` and, for revisits, the ``original`` record it refers to."""
    url = col("url").cast("binary")
    payload = utf8_bytes("html").alias("payload")
    records = (
        pages.select(col("page_id").cast("long"), url, payload)
        .withColumn("content", sha2("payload", 256))
        .withColumn("record_id", _record_id("page_id", "url", "content"))
    )
    dedup_candidates = records.where(length("payload") >= min_revisit_bytes)
    originals = materialize(
        dedup_candidates.select(
            "content", struct("page_id", "record_id", "url").alias("original")
        )
        .groupBy("content")
        .agg(when(count("*") > 1, F.max("original")).alias("original"))
        .dropna()
    )
    joined = salted_join(records, originals, ["content"], ["page_id"], "left")
    original = when(col("original.record_id") != col("record_id"), col("original"))
    return joined.select(
        "record_id", "page_id", "url", "payload", original.alias("original")
    )


@dataclass(frozen=True)
class Archive:
    uri: str
    index: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Archive":
        return cls(
            files.qualify_path(spark, folder), spark.read.parquet(f"{folder}/index")
        )

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> "Archive":
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        highest ID becomes the response record and the others become revisit records. Null HTML is
        treated as empty, null IDs sort first, and a missing URL defaults to ``about:blank``. URL
        bytes outside printable ASCII are percent-encoded. Duplicate rows produce duplicate
        records. Other columns are ignored, and empty input produces an empty archive.
        """
        uri = files.qualify_path(pages.sparkSession, folder)
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, path = FileSystem.from_uri(f"{uri}/bundles")
            page_iter = _rows(batches)
            for first_page in page_iter:
                name, entries = f"{uuid.uuid4().hex}.warc.zst", []
                fs.create_dir(path)
                with fs.open_output_stream(f"{path}/{name}", compression=None) as file:
                    writer = BundleWriter(file, frame_bytes)
                    for page in chain([first_page], page_iter):
                        record = format_record(page, date)
                        location = name, *writer.add(record), len(record)
                        entries.append((page["record_id"], page["page_id"], *location))
                        if file.tell() >= bundle_bytes:
                            break
                    writer.finish()
                yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)

        records = _plan_records(pages, min_revisit_bytes)
        index = records.mapInArrow(write_bundles, from_arrow_schema(_INDEX_SCHEMA))
        return cls(uri, write_and_read(index, f"{folder}/index"))

    def records(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those whose ``record_id`` or ``page_id`` is in ``keys``.

        Only frames containing those records are read. Revisit records have a null ``payload`` and
        reference their response through ``original_id``.
        """
        uri, index = self.uri, self.index

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, path = FileSystem.from_uri(f"{uri}/bundles")
            for name, frames in groupby(_rows(batches), itemgetter("bundle")):
                with fs.open_input_file(f"{path}/{name}") as file:
                    reader = BundleReader(file)
                    for frame in frames:
                        data = reader.frame(frame["frame"])
                        parsed = [
                            parse_record(data[span["offset"] : span["end"]])
                            for span in frame["at"]
                        ]
                        yield pa.RecordBatch.from_pylist(parsed, _RECORD_SCHEMA)

        if keys is not None:
            index = index.join(keys, keys.columns, "left_semi")
        return (
            index.groupBy("bundle", "frame")
            .agg(expr("collect_list(struct(offset, offset + length AS end)) AS at"))
            .repartitionByRange(
                get_shuffle_partitions(index.sparkSession), "bundle", "frame"
            )
            .sortWithinPartitions("bundle", "frame")
            .mapInArrow(read_frames, from_arrow_schema(_RECORD_SCHEMA))
        )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Copy ``columns`` from each response to its revisits, adding its page ID as ``refers_to``."""
    records = materialize(records)
    responses = records.where("original_id IS NULL")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *columns
    )
    revisits = salted_join(
        records.where("original_id IS NOT NULL").drop(*columns),
        originals.dropDuplicates(["original_id"]),
        ["original_id"],
        ["record_id"],
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and return their payload size, digest and record type."""
    pages = read_table(spark, data_dir, "pages")
    records = Archive.write(pages, output_dir or create_scratch_folder(spark)).records()
    metadata = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    resolved = resolve_revisits(
        records.withColumns(metadata).drop("payload", "url"), *metadata
    )
    return resolved.select("page_id", *metadata, "record_type", "refers_to")
