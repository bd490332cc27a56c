"""Stage census profile files, whose headers must be normalized into valid column names."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.shaping import conform_to_schema, stack
from martwright.session import run_in_parallel
from martwright.sources.delimited import read_csv_by_header
from martwright.sources.draft import Counts, Draft, Write, replace
from martwright.sources.files import Folder
from martwright.sources.tables import SCHEMAS
from martwright.sources.warehouse import Warehouse

PROFILES = ("demographics", "housing", "economics", "social")

# Maps each target column to its normalized source header names.
HEADER_ALIASES = {
    "estimate": ["united_states__estimate"],
    "error_margin": ["united_states__margin_of_error"],
    "percent": ["united_states__percent"],
    "error_margin_percent": ["united_states__percent_margin_of_error"],
}


def stage_profiles(
    draft: Draft, folder: str, single_line: Collection[str] = ()
) -> Counts:
    """Load ``staging.<profile>`` from the CSV files or subfolders whose names start with that profile.

    Numeric values are staged as strings because they contain formatting characters. List profiles with no
    multiline values in ``single_line`` so that Spark can split their files across tasks.
    """
    source_dir = Folder(draft.spark, folder)

    def load_profile(profile: str) -> Write:
        paths = [source_dir.path(name) for name in source_dir.matching(f"{profile}*")]
        if not paths:
            raise FileNotFoundError(source_dir.path(f"{profile}*"))
        df = read_csv_by_header(
            draft.spark, paths, line_breaks=profile not in single_line
        )
        if "line_no" in df.columns:
            df = df.withColumn("line_no", F.col("line_no").cast("bigint"))
        return replace(
            f"staging.{profile}", df.select(F.lit(profile).alias("profile"), "*")
        )

    return draft.write(*run_in_parallel(draft.spark, load_profile, PROFILES))


def read_staged_profiles(tables: Warehouse | Draft) -> DataFrame:
    """Return the union of the four staging tables."""
    return stack(tables.read(f"staging.{profile}") for profile in PROFILES)


def to_profile_lines(staged: DataFrame) -> DataFrame:
    """Conform staged rows to the input schema of ``build_profiles``. A missing area defaults to ``US``."""
    return conform_to_schema(staged, SCHEMAS["census_profiles"], HEADER_ALIASES).fillna(
        "US", ["area"]
    )
