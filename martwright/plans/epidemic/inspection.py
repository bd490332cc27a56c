"""Exploratory profiling of staged and mart data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import split_part
from martwright.functions.times import parse_mixed_time
from martwright.operators.profiling import build_coverage_grid, profile_columns
from martwright.operators.ranking import top_k_per_group
from martwright.sources.tables import read_table


def _classify_time_format(text: Column) -> Column:
    year_digits = F.length(split_part(F.substring_index(text, " ", 1), "/", 2))
    slash_format = (
        F.when(year_digits == 2, "slash_2")
        .when(year_digits == 4, "slash_4")
        .otherwise("other")
    )
    return (
        F.when(text.isNull(), "null")
        .when(text.contains("/"), slash_format)
        .when(~text.contains("-"), "other")
        .when(
            text.contains(" "), F.when(text.contains("+"), "offset").otherwise("hyphen")
        )
        .when(text.contains("T"), "iso_t")
        .otherwise("other")
    )


def _classify_state_format(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(F.instr(text, ",") > 0, "comma")
        .otherwise("plain")
    )


def profile_text_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of ``last_update`` and ``province_state`` per season, with counts and an example."""
    format_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            classify(F.col(name)).alias("shape"),
            F.col(name).alias("text"),
        )
        for name, classify in {
            "last_update": _classify_time_format,
            "province_state": _classify_state_format,
        }.items()
    ]
    unpivoted = read_table(spark, data_dir, "daily_reports").select(
        "season", F.inline(F.array(format_structs))
    )
    return (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("season", "column_name", "shape")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("text").alias("distinct_values"),
            F.min("text").alias("example"),
        )
    )


def normalize_update_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ``last_update`` string with its UTC timestamp (null if unparseable) and row count."""
    raw_times = (
        read_table(spark, data_dir, "daily_reports")
        .select(F.col("last_update").alias("raw_text"))
        .dropna()
    )
    return raw_times.groupBy("raw_text").agg(
        parse_mixed_time(F.col("raw_text")).alias("parsed_time"),
        F.count("*").alias("row_count"),
    )


def preview_seasons(
    spark: SparkSession, data_dir: str, sample_size: int = 5
) -> DataFrame:
    """Return sample rows from each season's earliest files for spot-checking a load."""
    preview_cols = [
        "file_date",
        "province_state",
        "country_region",
        "last_update",
        "last_update_ts",
    ]
    preview_cols += ["confirmed", "deaths"]
    first_rows = top_k_per_group(
        read_table(spark, data_dir, "daily_reports"),
        ["season"],
        ["file_date"],
        sample_size,
    )
    return first_rows.select(
        "season", F.col("rank_no").alias("sample_no"), *preview_cols
    )


def season_coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports for every country and season combination to show coverage gaps."""
    return build_coverage_grid(
        read_table(spark, data_dir, "daily_reports"),
        "country_region",
        "season",
        "report_rows",
    )


def profile_mart_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, row count and null count of every mart column."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in ("locations", "cases")}
    )
