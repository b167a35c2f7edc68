"""Indexed WARC 1.1 archives, written and read on the executors.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and digest. Readers
filter the index first. The selected records are sorted by offset, and nearby records are fetched in a
single range read, which avoids scanning the archives.

The index also acts as the file manifest. Each task attempt writes to a unique file name, and Spark commits the
index rows of only one attempt, so orphaned files from a lost executor are never read. The folder can be on any
file system accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import string
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockwright.functions.columns import named_exprs
from stockwright.llm.texts import quoted_column, split_batches
from stockwright.operators.joins import lookup_join
from stockwright.sources.files import Folder
from stockwright.sources.workspace import materialize

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORDS_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

# The standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INDEX_BATCH_SIZE = 4096


class WarcStore:
    """A WARC store backed by a folder with ``archives`` and ``index`` subfolders."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 1000,
        archive_bytes: int = 1 << 30,
        fetched_at: datetime | None = None,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
    ) -> None:
        """Write one record per row. The store is write-once: writing fails if an index already exists.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest integer id is
        the response, and the others are revisits of it. Each task rolls over to a new file after ``archive_bytes``.

        Null HTML becomes an empty payload, and HTML is never truncated. A null URL is archived as ``about:blank``,
        and header-unsafe characters are percent-encoded; the index keeps the original URL. A page with a null id
        is never a revisit target. Duplicate rows each get a record. Other columns are ignored, and empty input
        produces an empty index.
        """
        payloads = pages.select(
            quoted_column(id_col).cast("long").alias("page_id"),
            quoted_column(url_col).cast("string").alias("url"),
            F.coalesce(quoted_column(html_col).cast("binary"), F.lit(b"")).alias(
                "payload"
            ),
        ).withColumn("payload_digest", F.sha1("payload"))
        large_payloads = payloads.where(F.length("payload") >= min_revisit_bytes)
        digest_stats = large_payloads.groupBy("payload_digest").agg(
            *named_exprs(last="max(struct(page_id, url))", copies="count(*)")
        )
        joined = lookup_join(
            payloads,
            materialize(digest_stats.where("copies > 1")),
            ["payload_digest"],
            spread_by="page_id",
        )
        refers_to = "if(last.page_id <=> page_id, NULL, last.page_id) AS refers_to"
        records = joined.selectExpr(
            *payloads.columns, refers_to, "last.url AS refers_to_url"
        )

        date = (
            (fetched_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_archives,
            uri=self._archives(),
            date=date,
            archive_bytes=archive_bytes,
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(self._folder.path("index"))

    def index(self) -> DataFrame:
        """Return one row per record with its page id, URL, type, ``refers_to``, digest and archive location."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._folder.path("index")
        )

    def records(
        self,
        index_rows: DataFrame | None = None,
        *,
        gap_bytes: int = 1 << 16,
        read_bytes: int = 1 << 22,
    ) -> DataFrame:
        """Read the records for ``index_rows`` (all by default) as stored in the archives.

        Revisits have a null ``payload``, and a payload digest mismatch raises an error. Each range read
        spans gaps of up to ``gap_bytes`` and exceeds ``read_bytes`` only if a single record does.
        """
        locations = (self.index() if index_rows is None else index_rows).select(
            "file", "offset", "length"
        )
        # The index is far smaller than the data it points to, so its size must not determine the parallelism.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned = locations.repartition(
            num_partitions, "file", F.expr(f"offset DIV {read_bytes:d}")
        )
        read_partition = partial(
            _read_records,
            uri=self._archives(),
            gap_bytes=gap_bytes,
            read_bytes=read_bytes,
        )
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, from_arrow_schema(_RECORDS_SCHEMA)
        )

    def pages(self, index_rows: DataFrame | None = None) -> DataFrame:
        """Like ``records``, but resolve each revisit's payload from its response, even if not in ``index_rows``."""
        index_rows = self.index() if index_rows is None else index_rows
        revisits = index_rows.where("record_type = 'revisit'")
        revisit_digests = revisits.select("payload_digest").distinct()
        responses = (
            self.index()
            .where("record_type = 'response'")
            .join(revisit_digests, "payload_digest", "left_semi")
        )
        payloads = self.records(responses.dropDuplicates(["payload_digest"])).select(
            "payload_digest", "payload"
        )
        revisit_metadata = materialize(self.records(revisits).drop("payload"))
        resolved = lookup_join(
            revisit_metadata,
            payloads.hint("merge"),
            ["payload_digest"],
            spread_by="page_id",
        )
        return self.records(index_rows.where("record_type = 'response'")).unionByName(
            resolved
        )

    def _archives(self) -> str:
        return self._folder.full_uri("archives").replace("s3a://", "s3://", 1)


def coalesce_ranges(
    locations: Iterable[tuple[int, int]], gap_bytes: int, read_bytes: int
) -> Iterator[list[range]]:
    """Group one file's sorted (offset, length) pairs into lists of byte ranges, each fetched in a single read."""
    ranges: list[range] = []
    for offset, length in locations:
        if ranges and (
            offset - ranges[-1].stop > gap_bytes
            or offset + length - ranges[0].start > read_bytes
        ):
            yield ranges
            ranges = []
        ranges.append(range(offset, offset + length))
    if ranges:
        yield ranges


def _write_archives(
    given: Iterator[pa.RecordBatch], uri: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    pages = (
        page
        for batch in split_batches(given, ["payload"])
        for page in batch.to_pylist()
    )

    def write_and_index_pages() -> Iterator[dict]:
        for first_page in pages:
            file_name, offset = f"{uuid4().hex}.warc.gz", 0
            fs.create_dir(folder)
            with fs.open_output_stream(
                f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
            ) as archive:
                for page in chain([first_page], pages):
                    page["record_type"] = (
                        "response" if page["refers_to"] is None else "revisit"
                    )
                    length = archive.write(
                        zlib.compress(
                            _serialize_record(page, date), level=1, wbits=_GZIP_WBITS
                        )
                    )
                    yield page | {
                        "payload": None,
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                    }
                    offset += length
                    if offset >= archive_bytes:
                        break

    for index_rows in batched(write_and_index_pages(), _INDEX_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def _serialize_record(page: dict, date: str) -> bytes:
    """Serialize a page as a WARC record. Revisits include the HTTP header but omit the payload."""
    is_revisit = page["record_type"] == "revisit"
    payload = page["payload"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_header + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _header_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['payload_digest'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _header_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _header_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _read_records(
    given: Iterator[pa.RecordBatch], uri: str, gap_bytes: int, read_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    locations = (
        location for batch in given for location in zip(*batch.to_pydict().values())
    )
    for file_name, file_locations in groupby(locations, itemgetter(0)):
        with fs.open_input_file(f"{folder}/{file_name}") as archive:
            for ranges in coalesce_ranges(
                map(itemgetter(1, 2), file_locations), gap_bytes, read_bytes
            ):
                start = ranges[0].start
                buffer = archive.read_at(ranges[-1].stop - start, start)
                members = (
                    buffer[byte_range.start - start : byte_range.stop - start]
                    for byte_range in ranges
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        _parse_record(zlib.decompress(member, _GZIP_WBITS))
                        for member in members
                    ],
                    _RECORDS_SCHEMA,
                )


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if sha1(payload).digest() != digest:
            raise ValueError(
                f"the payload of record {fields['WARC-Record-ID']} does not match its digest"
            )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    values = (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        digest.hex(),
        payload,
    )
    return dict(zip(_RECORDS_SCHEMA.names, values))
