"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles, with an index of record locations.

Each task streams its pages into uniquely named bundle files, and Spark commits the index. Only bundles referenced by
the index are read, so orphaned files from failed or retried tasks are ignored. Bundles are opened through
``pyarrow.fs``, which supports mounted directories, HDFS, S3, GCS and Azure.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from martwright.llm.batches import CHUNK_BYTES, iter_chunks
from martwright.llm.seekable import BundleReader, BundleWriter
from martwright.llm.tables import deduplicate_by_id
from martwright.operators.joins import lookup
from martwright.operators.skew import get_shuffle_partitions
from martwright.session import materialize
from martwright.sources.files import Folder

RESPONSE, REVISIT = "response", "revisit"
INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD_SCHEMA = (
    "record_id string, page_id bigint, url string, date string, record_type string, payload_digest string, "
    "refers_to_record string, payload binary"
)
# Format constants: the WARC profile for identical-payload revisits, and the HTTP header that precedes every payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
DOUBLE_CRLF = b"\r\n\r\n"
# Every record requires a target URI, so this is used when the URL is missing.
PLACEHOLDER_URL = "about:invalid"
FRAMES_PER_READ = 64
ENTRIES_PER_BATCH = 500


def write_warc(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 30,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to a new archive in ``folder`` and return its index.

    ``date`` is recorded as the fetch time. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the lowest id is written as a response and the others as revisits of it. Only digests are compared, so
    any number of pages can share a payload.

    Null HTML is written as an empty payload, a null or empty URL is read back as null, and control characters in a URL
    are percent-encoded. A page larger than ``frame_bytes`` produces an oversized frame. Rows with a null id are
    dropped, duplicate ids are written once (see ``deduplicate_by_id``), other columns are ignored, and empty input
    produces an empty archive. The write fails if the folder already contains an archive.
    """
    spark = pages.sparkSession
    archive = Folder(spark, folder)
    location = archive.location
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages_to_write = pages.join(
        _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    )
    schema = to_arrow_schema(DataType.fromDDL(INDEX_SCHEMA))

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_chunks(batch.columns)
            for row in zip(*chunk)
        )
        for first_row in rows:
            fs, root = _resolve_file_system(location)
            fs.create_dir(f"{root}/bundles")
            name = f"bundles/{uuid.uuid4().hex}.warc.zst"
            entries = []
            with fs.open_output_stream(f"{root}/{name}", compression=None) as stream:
                writer = BundleWriter(stream, frame_bytes)
                for page_id, url, html, original_id in chain([first_row], rows):
                    if len(entries) == ENTRIES_PER_BATCH:
                        yield pa.record_batch(list(zip(*entries)), schema=schema)
                        entries = []
                    record = _format_record(
                        page_id, url, html.encode(), original_id, timestamp
                    )
                    entries.append(
                        (
                            _derive_record_id(page_id, timestamp),
                            page_id,
                            name,
                            *writer.add(record),
                            len(record),
                        )
                    )
                    if stream.tell() >= bundle_bytes:
                        break
                writer.finish()
            yield pa.record_batch(list(zip(*entries)), schema=schema)

    pages_to_write.mapInArrow(write_bundles, INDEX_SCHEMA).write.parquet(
        archive.path("index")
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's id, page id and location (``bundle``, ``frame``, ``offset``, ``length``)."""
    return spark.read.schema(INDEX_SCHEMA).parquet(Folder(spark, folder).path("index"))


def read_warc(
    spark: SparkSession, folder: str, ids_df: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally only those whose ``record_id`` or ``page_id`` is in ``ids_df``.

    Only frames that contain a requested record are fetched, and a large bundle is split across tasks. A revisit has a
    null ``payload`` and references its response in ``refers_to_record``. A corrupt frame fails the job.
    """
    location = Folder(spark, folder).location
    index = read_index(spark, folder)
    entries = index if ids_df is None else index.join(ids_df, ids_df.columns, "semi")
    schema = to_arrow_schema(DataType.fromDDL(RECORD_SCHEMA))

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        records, buffered_bytes = [], 0
        for record in _fetch_records(location, rows):
            records.append(_parse_record(record))
            buffered_bytes += len(record)
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.record_batch(list(zip(*records)), schema=schema)
                records, buffered_bytes = [], 0
        if records:
            yield pa.record_batch(list(zip(*records)), schema=schema)

    positions = entries.select("bundle", "frame", "offset", "length")
    # Set the partition count explicitly: index entries are far smaller than their records, so AQE would coalesce them.
    partitioned_df = positions.repartition(
        get_shuffle_partitions(positions),
        "bundle",
        F.expr(f"frame DIV {FRAMES_PER_READ}"),
    )
    return partitioned_df.sortWithinPartitions(*positions.columns).mapInArrow(
        read_frames, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add the response's page id as ``refers_to``.

    ``records`` is scanned several times, so materialize it first. Revisits whose response is missing get nulls.
    """
    responses = records.where(F.col("record_type") == RESPONSE)
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.where(F.col("record_type") == REVISIT).drop(*columns)
    return responses.unionByName(
        lookup(revisits, originals, "refers_to_record", "left"),
        allowMissingColumns=True,
    )


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of every page in an archive."""
    records = resolve_revisits(
        materialize(read_warc(spark, folder), "warc-records"), ["payload"]
    )
    return records.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    large_pages = pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= min_bytes)
    digest = F.unhex(F.sha2(F.coalesce("html", F.lit("")), 256))
    digests = materialize(
        large_pages.select("page_id", digest.alias("digest")), "payload-digests"
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("pages")
    )
    duplicates = materialize(
        groups.where("pages > 1").drop("pages"), "repeated-payloads"
    )
    return materialize(
        lookup(digests, duplicates, "digest")
        .where("page_id != original_id")
        .drop("digest"),
        "revisits",
    )


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(location, safe="/:@")))


def _fetch_records(location: str, positions: Iterator[tuple]) -> Iterator[bytes]:
    """Yield the records at the sorted ``positions`` (bundle, frame, offset, length), fetching each frame once."""
    for name, bundle_positions in groupby(positions, itemgetter(0)):
        fs, root = _resolve_file_system(location)
        with fs.open_input_file(f"{root}/{name}") as file:
            reader = BundleReader(file)
            for frame_no, frame_positions in groupby(bundle_positions, itemgetter(1)):
                frame = reader.frame(frame_no)
                yield from (
                    frame[offset : offset + length]
                    for _, _, offset, length in frame_positions
                )


def _derive_record_id(page_id: int, timestamp: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{timestamp}/{page_id}").urn


def _format_record(
    page_id: int, url: str, payload: bytes, original_id: int | None, timestamp: str
) -> bytes:
    is_response = original_id is None
    block = HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        payload if is_response else b""
    )
    fields = {
        "WARC-Type": RESPONSE if is_response else REVISIT,
        "WARC-Record-ID": f"<{_derive_record_id(page_id, timestamp)}>",
        "WARC-Date": timestamp,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), url
        )
        or PLACEHOLDER_URL,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not is_response:
        fields |= {
            "WARC-Refers-To": f"<{_derive_record_id(original_id, timestamp)}>",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + DOUBLE_CRLF + block + DOUBLE_CRLF


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(DOUBLE_CRLF)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = body[: int(fields["Content-Length"])].partition(DOUBLE_CRLF)[2]
    return (
        fields["WARC-Record-ID"].strip("<>"),
        int(fields["Page-ID"]),
        (
            None
            if fields["WARC-Target-URI"] == PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        fields["WARC-Date"],
        fields["WARC-Type"],
        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        fields.get("WARC-Refers-To", "").strip("<>") or None,
        payload if fields["WARC-Type"] == RESPONSE else None,
    )
