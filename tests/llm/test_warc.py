"""Tests for the WARC format, index, range reads and round trip. All pages are synthetic."""

from __future__ import annotations

import gzip
import re
from hashlib import sha1

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from stockwright.llm.warc import WarcStore, coalesce_ranges
from tests.support import assert_same_rows, collect_by_key

LARGE, SMALL = "é" * 500, "s" * 999
PAGES = [
    *[(page_id, f"https://example.org/{page_id}", LARGE) for page_id in range(1, 61)],
    (61, "https://example.org/a b\r\nWARC-Type: forged", SMALL),
    (62, None, SMALL),
    (63, "", None),
    (64, "https://example.org/字", ""),
    (65, "https://example.org/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (66, "https://example.org/long", "<p>long</p>" * 600_000),
    (60, "https://example.org/60", LARGE),
    (None, "https://example.org/anonymous", LARGE),
]


def pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id BIGINT, url STRING, html STRING")


def expected_pages():
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 60
        type_and_ref = ("revisit", 60) if is_revisit else ("response", None)
        yield page_id, *type_and_ref, sha1(payload).hexdigest(), payload


@pytest.fixture
def store(spark, tmp_path, as_if_large):
    warc_store = WarcStore(spark, tmp_path / "a crawl")
    conflicting_columns = {
        name: F.lit("mine") for name in ("payload", "offset", "refers_to")
    }
    warc_store.write(
        pages(spark, PAGES).withColumns(conflicting_columns), archive_bytes=1500
    )
    return warc_store


def test_round_trip_preserves_pages(store):
    assert_same_rows(store.pages().drop("url").collect(), expected_pages())
    assert_same_rows(
        store.index().select("page_id", "url").collect(), [page[:2] for page in PAGES]
    )


def test_selected_revisit_resolves_to_response_payload(store):
    (page,) = store.pages(
        store.index().filter("url = 'https://example.org/7'")
    ).collect()
    assert (page.page_id, page.refers_to, page.payload.decode()) == (7, 60, LARGE)


def test_index_points_to_complete_records_covering_archives(store, tmp_path):
    archives = {
        path.name: path.read_bytes()
        for path in (tmp_path / "a crawl" / "archives").iterdir()
    }
    entries = store.index().collect()
    assert sum(entry.length for entry in entries) == sum(map(len, archives.values()))
    for entry in entries:
        record = gzip.decompress(archives[entry.file][entry.offset :][: entry.length])
        header, _, body = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        assert re.findall(rb"\nWARC-Type: (\w+)", header) == [
            entry.record_type.encode()
        ]
        assert (
            body[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )


def test_reads_only_selected_records_and_detects_corruption(store, tmp_path):
    entry = collect_by_key(store.index().filter("page_id = 65"), "page_id")[65]
    with (tmp_path / "a crawl" / "archives" / entry.file).open("r+b") as archive:
        archive.seek(entry.offset + entry.length // 2)
        archive.write(b"damage made up for the test")
    assert (
        len(store.records(store.index().filter("page_id IN (64, 66)")).collect()) == 2
    )
    with pytest.raises(PythonException):
        store.records().collect()


def test_write_to_existing_store_fails(spark, store):
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(pages(spark, PAGES))


def test_task_retry_does_not_lose_or_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    pages_df = pages(spark, PAGES)
    store = WarcStore(spark, tmp_path)
    store.write(pages_df.mapInArrow(fail_first_attempt, pages_df.schema))
    assert_same_rows(store.pages().drop("url").collect(), expected_pages())


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = WarcStore(spark, tmp_path)
    store.write(pages(spark, []))
    assert store.pages().count() == 0


def test_coalesces_nearby_byte_ranges():
    reads = coalesce_ranges(
        [(0, 10), (10, 10), (25, 10), (41, 10), (51, 500), (551, 10)],
        gap_bytes=5,
        read_bytes=100,
    )
    assert [[byte_range.start for byte_range in read] for read in reads] == [
        [0, 10, 25],
        [41],
        [51],
        [551],
    ]
