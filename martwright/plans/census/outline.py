"""Derive the census label hierarchy from indentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import indentation, strip
from martwright.operators.outline import add_ancestor_chain
from martwright.sources.tables import read_table


def add_ancestor_chains(lines: DataFrame) -> DataFrame:
    """Return each labelled line with a ``chain`` array of its ancestors, ending with the line itself."""
    labelled = lines.select(
        "area",
        "profile",
        "line_no",
        indentation("label").alias("indent"),
        strip("label").alias("label"),
    ).where(F.col("label") != "")
    return add_ancestor_chain(labelled, ["area", "profile"])


def build_outline_paths(lines: DataFrame) -> DataFrame:
    """Return each labelled line with its indent, parent, depth and full label path."""
    current_line = F.element_at("chain", -1)
    return add_ancestor_chains(lines).select(
        "area",
        "profile",
        "line_no",
        current_line.label.alias("label"),
        current_line.indent.alias("indent"),
        F.try_element_at("chain", F.lit(-2)).line_no.alias("parent_line_no"),
        (F.size("chain") - 1).alias("depth"),
        F.array_join("chain.label", " > ").alias("path"),
    )


def rebuild_profile_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outline of every area's profiles. Paths disambiguate duplicate labels without value-based rules."""
    return build_outline_paths(read_table(spark, data_dir, "census_profiles"))
