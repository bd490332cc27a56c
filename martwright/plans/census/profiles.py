"""Parse, classify and deduplicate census profile lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numerals import parse_decimal, scrub_decimal
from martwright.functions.text import strip
from martwright.operators.changes import null_as_false
from martwright.operators.quality import check_foreign_key, run_checks
from martwright.operators.rules import attach_rules, apply_rules
from martwright.operators.shaping import with_column_once
from martwright.operators.skew import repartition_small_input
from martwright.plans.census.staging import PROFILES
from martwright.session import materialize
from martwright.sources.draft import Counts, Draft, replace
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

ALL_PROFILES = "mart.profiles"
UNUSED_RULES = "audit.unused_rules"
UNCLASSIFIED_ROWS = "audit.unclassified_profile_rows"
DUPLICATE_PROFILE_KEYS = "audit.repeated_profile_keys"
UNPARSEABLE_VALUES = "audit.unreadable_figures"

CATEGORY_LEVELS = ["category", "subcategory", "subcategory2"]
NUMERIC_COLUMNS = ["estimate", "error_margin", "percent", "error_margin_percent"]
PROFILE_KEY = ["area", "profile", *CATEGORY_LEVELS, "label"]
PROFILE_COLUMNS = ["country", *PROFILE_KEY, *NUMERIC_COLUMNS]


def _parse_numeric_columns() -> Mapping[str, Column]:
    """Build a parse expression per numeric column. All but ``estimate`` may contain signs, separators and units."""
    return {
        name: (parse_decimal if name == "estimate" else scrub_decimal)(F.col(name))
        for name in NUMERIC_COLUMNS
    }


def clean_profile_lines(lines: DataFrame) -> DataFrame:
    """Trim labels, parse numeric columns as exact decimals, and drop heading rows, which have no numeric values."""
    numbers = F.struct(
        *[parsed.alias(name) for name, parsed in _parse_numeric_columns().items()]
    )
    return (
        with_column_once(lines, "numbers", numbers)
        .select(
            "area", "profile", "line_no", strip("label").alias("label"), "numbers.*"
        )
        .dropna(how="all", subset=["estimate", "error_margin", "percent"])
    )


def count_unparseable_values(lines: DataFrame) -> DataFrame:
    """Count values that contain digits but fail to parse, such as ``4.1.7``, per profile and numeric column."""
    counts = lines.groupBy("profile").agg(
        *[
            F.count_if(F.col(name).rlike("[0-9]") & parsed.isNull()).alias(name)
            for name, parsed in _parse_numeric_columns().items()
        ]
    )
    return counts.unpivot("profile", NUMERIC_COLUMNS, "figure", "unreadable_texts")


def _matches(rule: Column, subcategory: Column) -> Column:
    """Return whether the row meets the rule's conditions. ``attach_rules`` has already matched the label."""

    def is_null_or_equal(expected: Column, actual: Column) -> Column:
        return expected.isNull() | (expected == actual)

    return (
        is_null_or_equal(rule.if_subcategory, subcategory)
        & is_null_or_equal(rule.if_estimate, F.col("estimate"))
        & is_null_or_equal(rule.if_error_margin, F.col("error_margin"))
        & is_null_or_equal(rule.if_percent, F.col("percent"))
        & (rule.estimate_not.isNull() | (rule.estimate_not != F.col("estimate")))
        & (~rule.percent_missing | F.isnull("percent"))
    )


def classify_lines(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Clean and classify lines, adding category levels, a ``removed`` flag and the ``applied`` rule numbers.

    Total rows duplicate their estimate in ``percent``. That value is set to null after the regular rules, which may
    test it, and before the ``prune`` rules, which identify duplicate totals by their null percent.
    """
    with_rules = attach_rules(
        clean_profile_lines(lines),
        rules,
        scope="profile",
        column="label",
        condition="if_label",
    )
    classified = apply_rules(
        with_rules,
        CATEGORY_LEVELS,
        lambda rule, assigned: _matches(rule, assigned.subcategory),
    )
    prune_rules = F.filter(
        "rules",
        lambda rule: (rule.action == "prune")
        & null_as_false(_matches(rule, F.col("subcategory"))),
    )
    flagged = classified.withColumn(
        "percent", F.nullif("percent", "estimate")
    ).withColumn("pruned_by", prune_rules.rule_no)
    return flagged.select(
        *PROFILE_KEY,
        *NUMERIC_COLUMNS,
        (F.col("deleted") | (F.size("pruned_by") > 0)).alias("removed"),
        F.concat("applied", "pruned_by").alias("applied"),
    )


def select_profile_rows(classified: DataFrame) -> DataFrame:
    """Drop removed lines and deduplicate the rest to produce the profile mart rows."""
    return (
        classified.where("NOT removed")
        .withColumn("country", F.lit("US"))
        .select(PROFILE_COLUMNS)
        .distinct()
    )


def unused_rules(classified: DataFrame, rules: DataFrame) -> DataFrame:
    """Return rules that were never applied, usually because of a mistyped label."""
    applied_rules = classified.select(F.explode("applied").alias("rule_no")).distinct()
    return rules.join(applied_rules, "rule_no", "anti")


def audit_key_uniqueness(profiles: DataFrame) -> DataFrame:
    """Check that the category levels and label form a unique key within each area and profile."""
    key_counts = profiles.groupBy(PROFILE_KEY).count()
    return key_counts.groupBy("area", "profile").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.sum(F.when(F.isnull("category"), F.col("count")).otherwise(0)).alias(
            "unclassified_rows"
        ),
        (F.sum("count") == F.count("*")).alias("passed"),
    )


def build_profiles(
    draft: Draft, lines: DataFrame, rules: DataFrame, locations: DataFrame | None = None
) -> Counts:
    """Overwrite each ``mart.<profile>`` table and their union ``mart.profiles``, and write the audit tables.

    If ``locations`` is given, also count the rows whose country is missing from that dimension.
    """
    classified = materialize(
        classify_lines(repartition_small_input(lines), rules), "classified-lines"
    )
    # The ``table`` column is only used for partitioning and is excluded from the published tables.
    partition_value = F.when(
        F.col("profile").isin(*PROFILES), F.col("profile")
    ).otherwise("other")
    counts = draft.write(
        replace(
            ALL_PROFILES,
            select_profile_rows(classified).withColumn("table", partition_value),
            partition_by="table",
        ),
        replace(UNUSED_RULES, unused_rules(classified, rules)),
        replace(
            UNPARSEABLE_VALUES,
            count_unparseable_values(lines).where("unreadable_texts > 0"),
        ),
    )
    for profile in PROFILES:
        draft.name_partitions(
            f"mart.{profile}", ALL_PROFILES, [profile], PROFILE_COLUMNS
        )
    draft.name_partitions(
        ALL_PROFILES, ALL_PROFILES, [*PROFILES, "other"], PROFILE_COLUMNS
    )

    profiles = draft.read(ALL_PROFILES)
    counts |= draft.write(
        replace(UNCLASSIFIED_ROWS, profiles.where(F.isnull("category"))),
        replace(
            DUPLICATE_PROFILE_KEYS,
            profiles.groupBy(PROFILE_KEY).count().where("count > 1"),
        ),
    )
    if locations is not None:
        counts |= run_checks(
            check_foreign_key(
                "rows_of_unknown_country", profiles, "country", locations, "country"
            )
        )
    return counts


def read_classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables and apply ``classify_lines``."""
    lines = repartition_small_input(read_table(spark, data_dir, "census_profiles"))
    return classify_lines(lines, read_table(spark, data_dir, "profile_rules"))


def scrub_profile_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census lines that have numeric values, parsed as decimals, and store unparseable value counts."""
    lines = repartition_small_input(read_table(spark, data_dir, "census_profiles"))
    Warehouse.scratch(spark, "scrubbing").store(
        {UNPARSEABLE_VALUES: count_unparseable_values(lines)}
    )
    return clean_profile_lines(lines)


def build_profile_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile tables and return their union."""
    warehouse = Warehouse.scratch(spark, "profile_mart")
    warehouse.apply(
        build_profiles,
        read_table(spark, data_dir, "census_profiles"),
        read_table(spark, data_dir, "profile_rules"),
    )
    return warehouse.read(ALL_PROFILES)


def audit_profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profile mart's rows, distinct keys and unclassified rows per area and profile."""
    return audit_key_uniqueness(
        select_profile_rows(read_classified_lines(spark, data_dir))
    )


def unused_profile_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classification rules that are never applied, so they can be fixed or removed."""
    return unused_rules(
        read_classified_lines(spark, data_dir),
        read_table(spark, data_dir, "profile_rules"),
    )
