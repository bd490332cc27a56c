"""Round-trip tests for WARC archives, read with this library and a standard Zstandard reader. All pages are synthetic."""

import shutil
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from martwright.llm.warc import resolve_revisits, read_warc, restore_pages, write_warc
from tests.llm.corpus import collect_by_id, prose
from tests.support import assert_rows_equal, frame

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_pages(count: int) -> list[tuple]:
    return [
        (i, f"http://example.org/{i}", f"<p>{prose(i, 60)}</p>") for i in range(count)
    ]


def test_round_trips_edge_case_pages(spark, tmp_path, at_any_size):
    pages = [
        (1, None, ""),
        (
            2,
            "http://example.org/ü: x",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0😀",
        ),
        (3, "http://example.org/long", prose("long", 300_000)),
        *[(10 + i, "http://example.org/99", "é" * 49 + "x") for i in range(2)],
        *[(i, f"http://example.org/{i}", "é" * 50) for i in range(700, 99, -1)],
    ]
    rows = [
        *pages,
        pages[1],
        (None, "http://example.org/", "no id"),
        (4, "a\r\nb", None),
    ]
    archive_dir = str(tmp_path / "an archive")
    write_warc(
        frame(spark, PAGE_SCHEMA, rows)
        .repartition(3)
        .withColumn("original_id", F.lit(1)),
        archive_dir,
    )
    assert_rows_equal(restore_pages(spark, archive_dir), [*pages, (4, "a%0D%0Ab", "")])

    revisits_df = resolve_revisits(read_warc(spark, archive_dir), []).where(
        "record_type = 'revisit'"
    )
    assert_rows_equal(
        revisits_df.select("page_id", "refers_to", "payload"),
        [(i, 100, None) for i in range(101, 701)],
    )


def test_bundles_are_standard_zstd_compressed_warc_files(spark, tmp_path):
    pages_df = frame(spark, PAGE_SCHEMA, make_pages(200)).coalesce(1)
    index_df = write_warc(
        pages_df,
        str(tmp_path),
        datetime(2024, 5, 1, tzinfo=UTC),
        frame_bytes=4000,
        bundle_bytes=20_000,
    )
    bundles = list(tmp_path.glob("bundles/*.warc.zst"))
    assert (
        1 < len(bundles) < index_df.select("bundle", "frame").distinct().count() < 100
    )
    decompressor = zstandard.ZstdDecompressor()
    decompressed = b"".join(
        decompressor.stream_reader(bundle.read_bytes(), read_across_frames=True).read()
        for bundle in bundles
    )
    assert decompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and decompressed.endswith(b"</p>\r\n\r\n")
    assert decompressed.count(b"\r\nWARC-Date: 2024-05-01T00:00:00Z\r\n") == 200


def test_lookup_reads_only_the_frame_containing_the_record(spark, tmp_path):
    pages = make_pages(50)
    index = collect_by_id(
        write_warc(
            frame(spark, PAGE_SCHEMA, pages).coalesce(1),
            str(tmp_path),
            frame_bytes=2000,
        ),
        "page_id",
    )
    last_entry = max(index.values(), key=lambda entry: (entry.frame, entry.offset))
    # Deliberately corrupt the first frame.
    with (tmp_path / last_entry.bundle).open("r+b") as bundle:
        bundle.seek(100)
        bundle.write(bytes(50))

    [record] = read_warc(
        spark,
        str(tmp_path),
        frame(spark, "record_id string", [(last_entry.record_id,)]),
    ).collect()
    assert record.payload.decode() == pages[last_entry.page_id][2]
    with pytest.raises(PythonException, match="ZstdError"):
        read_warc(spark, str(tmp_path)).collect()


def test_ignores_orphaned_bundles_and_refuses_to_overwrite_archive(spark, tmp_path):
    pages_df = frame(spark, PAGE_SCHEMA, make_pages(5))
    shutil.copy(
        tmp_path / write_warc(pages_df, str(tmp_path)).first().bundle,
        tmp_path / "bundles/lost.warc.zst",
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages_df, str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 5


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(frame(spark, PAGE_SCHEMA, []), str(tmp_path)).isEmpty()
    assert restore_pages(spark, str(tmp_path)).isEmpty()
