from pyspark.sql import functions as F

from martwright.operators.nesting import nest_children
from martwright.operators.profiling import (
    count_rows,
    build_coverage_grid,
    profile_columns,
    profile_tables,
)
from martwright.operators.shaping import (
    conform_to_schema,
    create_summary_df,
    with_column_once,
)
from tests.support import assert_rows_equal, frame, get_physical_plan


def test_conform_to_schema_falls_back_to_aliases_then_null(spark):
    raw_df = frame(
        spark,
        "Lat double, LATITUDE double, code int, extra int",
        [(1.0, None, 7, 0), (1.0, 2.0, None, 0)],
    )
    conformed_df = conform_to_schema(
        raw_df, "latitude double, code string, absent date", {"latitude": ["lat"]}
    )
    assert conformed_df.dtypes == [
        ("latitude", "double"),
        ("code", "string"),
        ("absent", "date"),
    ]
    assert_rows_equal(conformed_df, [(1.0, "7", None), (2.0, None, None)])


def test_with_column_once_does_not_inline_expression_into_filters(spark):
    hashed_df = with_column_once(
        spark.range(9), "hash", F.sha1(F.col("id").cast("string"))
    )
    assert (
        get_physical_plan(hashed_df.where("hash > 'a' OR hash < '3'")).count("sha1(")
        == 1
    )


def test_create_summary_df_accepts_nulls_and_empty_input(spark):
    assert_rows_equal(
        create_summary_df(spark, [("a", None)], "name string, n bigint"), [("a", None)]
    )
    assert_rows_equal(create_summary_df(spark, [], "name string, n bigint"), [])


def test_nest_children_preserves_order_nulls_and_childless_parents(spark):
    parents_df = frame(spark, "id int", [(1,), (2,), (None,)])
    rows = [(1, 3, "a"), (1, 1, "z"), (1, 2, None), (9, 4, "x"), (None, 5, "x")]
    children_df = frame(spark, "id int, position int, text string", rows)
    texts_df = nest_children(
        parents_df, children_df, ["id"], "position", F.col("text"), "texts"
    )
    assert_rows_equal(texts_df, [(1, ["z", None, "a"]), (2, []), (None, [])])
    nested_df = nest_children(
        parents_df,
        children_df,
        ["id"],
        "position",
        F.struct("position", "text"),
        "items",
    )
    assert_rows_equal(
        nested_df.select("id", F.inline("items")), children_df.where("id = 1")
    )


def test_profiling_distinguishes_null_from_empty_string_and_includes_empty_tables(
    spark,
):
    df = frame(
        spark, "id bigint, name string", [(1, ""), (1, None), (1, None), (None, None)]
    )
    tables = {"full": df, "empty": df.limit(0)}
    assert_rows_equal(count_rows(tables), [("full", 4), ("empty", 0)])
    assert_rows_equal(
        profile_tables(
            tables, "column_count", "distinct_rows", "key_count", "null_count"
        ),
        [("full", 2, 3, 1, 4), ("empty", 2, 0, 0, 0)],
    )
    assert_rows_equal(
        profile_columns(tables),
        [
            ("full", "id", 1, "bigint", 4, 1),
            ("full", "name", 2, "string", 4, 3),
            ("empty", "id", 1, "bigint", 0, 0),
            ("empty", "name", 2, "string", 0, 0),
        ],
    )


def test_coverage_grid_includes_periods_with_only_null_subjects(spark):
    df = frame(
        spark,
        "who string, period string",
        [("a", "spring"), ("a", "spring"), (None, "fall")],
    )
    assert_rows_equal(
        build_coverage_grid(df, "who", "period", "n"),
        [("a", "spring", 2), ("a", "fall", 0)],
    )
