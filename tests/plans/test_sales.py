from datetime import datetime

import pytest

from martwright.operators.quality import AuditError
from martwright.plans.sales.transfer import (
    export_tables,
    import_tables,
    restore_database,
)
from tests.support import assert_rows_equal, frame


@pytest.fixture
def tables(spark):
    order = (
        1,
        None,
        "",
        0.1 + 0.2,
        datetime(2020, 3, 8, 2, 30, 0, 1),
        ' "two"\nlines, ',
    )
    return {
        "orders": frame(spark, "orders", [order, order]),
        "region": frame(spark, "region", []),
    }


def test_restore_database_matches_source_and_is_idempotent(
    spark, warehouse, tables, tmp_path
):
    export_tables(spark, tables, str(tmp_path / "export"))
    for _ in range(2):
        summary_df = restore_database(warehouse, str(tmp_path / "export"))
    assert_rows_equal(summary_df, [("orders", 6, 2, 1, 2), ("region", 2, 0, 0, 0)])
    for name, source_df in tables.items():
        assert spark.table(f"test_sales.{name}").dtypes == source_df.dtypes
        assert set(spark.table(f"test_sales.{name}").collect()) == set(
            source_df.collect()
        )


def test_import_rejects_export_with_row_count_mismatch(
    spark, warehouse, tables, tmp_path
):
    export_tables(spark, tables, str(tmp_path / "export"))
    (tmp_path / "export" / "region" / "stray.csv").write_text(
        "r_regionkey,r_name\n9,Stray\n"
    )
    with pytest.raises(AuditError, match="region"):
        warehouse.apply(import_tables, str(tmp_path / "export"), "sales")
    assert not warehouse.tables()
