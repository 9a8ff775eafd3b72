"""Tests for reading WARC archives through their index and with a standard Zstandard decoder."""

import hashlib
import io
from collections import defaultdict

import pytest
import zstandard

from gatehouse.llm.seekable import BundleReader, BundleWriter
from gatehouse.llm.warc import Archive, resolve_revisits, warc_round_trip
from gatehouse.llm.warc_records import format_record, parse_record
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic pages. One URL and one payload deliberately mimic WARC headers to test header injection.
HTML = (
    EDGE_CASE_TEXTS * 2
    + ["é" * 500, "x" * 999, generate_text(0, 400)] * 3
    + [generate_text(1, 200_000)]
)
HTML += ["\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
URLS = [
    "https://example.org/a?b=%20",
    None,
    "https://example.org/é x\r\nWARC-Type: revisit",
]
PAGES = [(n - 3, URLS[n % 3], html) for n, html in enumerate(HTML)]


def expected_report(pages):
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    ids_by_payload = defaultdict(list)
    for page_id, payload in payloads.items():
        ids_by_payload[payload].append(page_id)
    for page_id, payload in sorted(payloads.items()):
        canonical_id = max(ids_by_payload[payload])
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = with_conflicting_columns(
        table(spark, PAGES, PAGE_SCHEMA), "payload", "content", "record_id", "original"
    )
    Archive.write(pages_df, str(archive_dir), frame_bytes=1500, bundle_bytes=1000)
    return archive_dir


def test_all_payloads_round_trip(spark, folder):
    records_df = resolve_revisits(Archive.at(spark, str(folder)).records(), "payload")
    actual = records_df.orderBy("page_id").collect()
    assert [row.payload for row in actual] == [(html or "").encode() for html in HTML]
    assert [(row.record_type, row.refers_to) for row in actual] == [
        row[3:] for row in expected_report(PAGES)
    ]
    escaped_url = "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    assert [row.url for row in actual[:3]] == [URLS[0], "about:blank", escaped_url]


def test_bundles_are_readable_by_standard_zstd_decoder(folder):
    bundle_paths = list((folder / "bundles").iterdir())
    decoder = zstandard.ZstdDecompressor()
    streams = (
        decoder.stream_reader(path.read_bytes(), read_across_frames=True)
        for path in bundle_paths
    )
    assert len(bundle_paths) > 4
    assert sum(
        stream.read().count(b"\r\nWARC-Record-ID: <") for stream in streams
    ) == len(PAGES)


def test_fetches_records_by_id_and_ignores_orphaned_bundles(spark, tmp_path):
    archive = Archive.write(table(spark, PAGES[:9], PAGE_SCHEMA), str(tmp_path))
    (tmp_path / "bundles" / "of-a-lost-task.warc.zst").write_bytes(b"cut short")
    assert archive.records().count() == 9
    [record] = archive.records(spark.range(1).toDF("page_id")).collect()
    assert record.payload == b"one"


def test_corrupt_frame_does_not_affect_other_frames():
    buffer = io.BytesIO()
    writer = BundleWriter(buffer, frame_bytes=4)
    assert [writer.add(record) for record in (b"ab", b"cd", b"e")] == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]
    writer.finish()
    reader = BundleReader(io.BytesIO(buffer.getvalue().replace(b"abcd", b"abXd")))
    assert reader.frame(1) == b"e"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(io.BytesIO(buffer.getvalue()[:-1]))


def test_parse_record_rejects_corrupt_payload():
    page = {
        "record_id": "<a>",
        "page_id": 1,
        "url": None,
        "payload": b"true",
        "original": None,
    }
    with pytest.raises(ValueError, match="damaged"):
        parse_record(
            format_record(page, "2025-01-01T00:00:00Z").replace(b"true", b"fake")
        )


def test_preserves_duplicate_rows_and_null_ids(spark, tmp_path):
    pages_df = table(
        spark,
        [(page_id, None, "y" * 1000) for page_id in (None, 1, 1, 2, 2)],
        PAGE_SCHEMA,
    )
    records_df = resolve_revisits(Archive.write(pages_df, str(tmp_path)).records())
    assert records_df.select("page_id", "refers_to").orderBy("page_id").collect() == [
        (None, 2),
        *[(1, 2)] * 2,
        *[(2, None)] * 2,
    ]


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_report_matches_python_reference(spark, tmp_path, pages):
    table(spark, pages, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted(warc_round_trip(spark, str(tmp_path)).collect()) == list(
        expected_report(pages)
    )
