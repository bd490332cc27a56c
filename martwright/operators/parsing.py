"""Parse raw text into typed columns, retaining malformed records."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.delimited import (
    field_value,
    split_fields,
    without_byte_order_mark,
)
from martwright.functions.numerals import parse_bigint, parse_double
from martwright.functions.text import identifier
from martwright.functions.times import parse_iso_time
from martwright.operators.shaping import with_column_once
from martwright.operators.skew import repartition_small_input

# Listed in order of precedence for type inference.
TYPE_PARSERS = {
    "bigint": parse_bigint,
    "double": parse_double,
    "timestamp": parse_iso_time,
}


def parse_csv_lines(lines_df: DataFrame, schema: str, allow_short: Column) -> DataFrame:
    """Parse ``line`` by position into the columns of ``schema`` (strings, bigints and doubles).

    Also adds ``fault``: null for a valid line, otherwise the first that applies of ``empty``, ``bad_quotes``,
    ``too_long``, ``too_short`` and ``bad_number``. Where ``allow_short`` is true, missing fields are null.
    """
    target_schema = StructType.fromDDL(schema)
    raw_cols = {
        field.name: F.get("_fields", i) for i, field in enumerate(target_schema)
    }
    numeric_cols = {
        field.name: TYPE_PARSERS[field.dataType.simpleString()](F.col(field.name))
        for field in target_schema
        if field.dataType.simpleString() != "string"
    }
    parse_failures = [
        F.col(name).isNotNull() & F.isnull(f"_number_{name}") for name in numeric_cols
    ]
    error_reason = (
        F.when(F.col("line") == "", "empty")
        .when(F.isnull("_fields"), "bad_quotes")
        .when(F.size("_fields") > len(target_schema), "too_long")
        .when((F.size("_fields") < len(target_schema)) & ~allow_short, "too_short")
        .when(reduce(operator.or_, parse_failures, F.lit(False)), "bad_number")
    )
    typed_cols = [
        F.col(f"_number_{name}" if name in numeric_cols else name).alias(name)
        for name in target_schema.names
    ]
    return (
        with_column_once(
            repartition_small_input(lines_df),
            "_fields",
            F.transform(split_fields(F.col("line")), field_value),
        )
        .withColumns(raw_cols)
        .withColumns(
            {f"_number_{name}": number for name, number in numeric_cols.items()}
        )
        .select(*lines_df.columns, *typed_cols, error_reason.alias("fault"))
    )


def infer_csv_schemas(lines_df: DataFrame) -> DataFrame:
    """Return the name, inferred type and value count of each header field, per file, from numbered lines.

    All lines are used except those with invalid quoting or more fields than the header. Values are
    pre-aggregated by their line's field count, so headers are joined to the counts rather than to every line.
    """
    header = without_byte_order_mark("line")
    headers_df = (
        lines_df.where((F.col("line_no") == 1) & (header != ""))
        .select("file_name", split_fields(header).alias("fields"))
        .select(
            "file_name", F.size("fields").alias("header_width"), F.posexplode("fields")
        )
        .withColumn(
            "column_name", identifier(F.coalesce(field_value(F.col("col")), F.lit("")))
        )
    )
    values_df = (
        with_column_once(
            repartition_small_input(lines_df.where(F.col("line_no") != 1)),
            "fields",
            split_fields(F.col("line")),
        )
        .select("file_name", F.size("fields").alias("width"), F.posexplode("fields"))
        .withColumn("value", field_value(F.col("col")))
    )
    counts_df = values_df.groupBy("file_name", "pos", "width").agg(
        F.count("value").alias("values"),
        *[
            F.count(parser(F.col("value"))).alias(f"{name}_values")
            for name, parser in TYPE_PARSERS.items()
        ],
    )

    def sum_valid_counts(count_col: str) -> Column:
        return F.sum(
            F.when(F.col("width") <= F.col("header_width"), F.col(count_col)).otherwise(
                0
            )
        )

    value_count = sum_valid_counts("values")
    candidate_types = [
        F.when(
            (value_count > 0) & (sum_valid_counts(f"{name}_values") == value_count),
            name,
        )
        for name in TYPE_PARSERS
    ]
    return (
        headers_df.join(counts_df, ["file_name", "pos"], "left")
        .groupBy("file_name", (F.col("pos") + 1).alias("field_no"), "column_name")
        .agg(
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            value_count.alias("value_count"),
        )
    )


def parse_json_objects(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the ``variant`` column ``output_col``; null unless it is one complete JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is parsed as
    the first element of an array whose second element, a sentinel, must be read back unchanged.

    JSON allows duplicate keys in an object. Spark supports them only through a session config, which this enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(json_col)
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_object = F.col(json_col).rlike(r"\A\s*\{") & (
        F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    )
    parsed_object = F.when(is_object, F.try_variant_get("_sealed", "$[0]", "variant"))
    return with_column_once(
        with_column_once(repartition_small_input(df), "_sealed", wrapped_json),
        output_col,
        parsed_object,
    ).drop("_sealed")
