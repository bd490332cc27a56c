import gzip
import itertools
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from martwright.sources.delimited import (
    column_name,
    read_csv,
    read_csv_by_header,
    write_csv,
)
from martwright.sources.documents import read_documents
from tests.support import assert_rows_equal, frame


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [None] + [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product('é ,"\\\n\r#N', repeat=length)
    ]
    rows = [(text, text) for text in texts]
    assert write_csv(
        frame(spark, "a string, b string", rows), str(tmp_path / "out")
    ) == (len(rows), True)
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), "a string, b string"), rows
    )


def test_csv_round_trip_preserves_numbers_dates_and_timestamps(spark, tmp_path):
    schema = "n bigint, x double, day date, time timestamp_ntz"
    rows = [
        (
            -(2**63),
            0.1 + 0.2,
            date(2020, 2, 29),
            datetime(2020, 3, 8, 2, 30, 0, 123456),
        ),
        (None, 5e-324, None, None),
    ]
    write_csv(frame(spark, schema, rows), str(tmp_path / "out"))
    assert set(
        map(tuple, read_csv(spark, str(tmp_path / "out"), schema).collect())
    ) == set(rows)


def test_csv_without_multiline_values_is_split_across_partitions(
    as_if_large, spark, tmp_path
):
    rows = [(n, [None, "", ' a, "b" '][n % 3]) for n in range(2000)] + [(None, None)]
    write_result = write_csv(
        frame(spark, "n int, text string", rows).coalesce(1), str(tmp_path / "out")
    )
    loaded_df = read_csv(
        spark, str(tmp_path / "out"), "n int, text string", write_result.line_breaks
    )
    assert (
        len(loaded_df.inputFiles()) == 1
        and loaded_df.select(F.spark_partition_id()).distinct().count() > 5
    )
    assert_rows_equal(loaded_df, rows)


def test_read_csv_with_explicit_schema_fails_on_malformed_row(spark, tmp_path):
    # Synthetic file with a non-numeric value in an integer column.
    (tmp_path / "bad.csv").write_text("any,names\n1,seven\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_read_csv_by_header_normalizes_column_names_and_infers_types(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(
        ' Label ,Land!!Estimate\r\n"  a, b",7\r\n"",8\r\n'.encode("utf-8-sig")
    )
    df = read_csv_by_header(spark, str(tmp_path), infer_types=True)
    assert df.dtypes == [("label", "string"), ("land__estimate", "int")]
    assert_rows_equal(df, [("  a, b", 7), (None, 8)])
    assert column_name("_Label_") == column_name("Label")


def test_read_documents_uses_exported_id_or_derives_one_from_content_and_position(
    spark, tmp_path
):
    (tmp_path / "dump.json").write_text(
        '{"_id": {"$oid": "5a"}, "n": 1}\n\n{"_id": "plain"}\n{"n": 2}\n{"n": 2}\n'
    )
    ids = [row.id for row in read_documents(spark, str(tmp_path), "id").collect()]
    assert ids[:2] == ["5a", "plain"] and len(set(ids)) == len(ids) == 4
    assert ids == [
        row.id
        for row in read_documents(spark, str(tmp_path / "dump.json"), "id").collect()
    ]
