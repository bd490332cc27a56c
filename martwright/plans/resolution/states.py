"""Standardize US state names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import map_lookup, strip
from martwright.operators.changes import update_where
from martwright.operators.shaping import conform_to_schema
from martwright.sources.draft import Counts, Draft, replace, replace_as_json_lines
from martwright.sources.tables import SCHEMAS, read_table
from martwright.sources.warehouse import Warehouse

EXPANDED = "resolved.expanded_states"
UNKNOWN_CODES = "quarantine.state_codes"

# The postal codes of the 50 states, the District of Columbia and the five inhabited territories.
STATE_NAMES = {
    "AK": "Alaska",
    "AL": "Alabama",
    "AR": "Arkansas",
    "AS": "American Samoa",
    "AZ": "Arizona",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DC": "District of Columbia",
    "DE": "Delaware",
    "FL": "Florida",
    "GA": "Georgia",
    "GU": "Guam",
    "HI": "Hawaii",
    "IA": "Iowa",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "MA": "Massachusetts",
    "MD": "Maryland",
    "ME": "Maine",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MO": "Missouri",
    "MP": "Northern Mariana Islands",
    "MS": "Mississippi",
    "MT": "Montana",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "NE": "Nebraska",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NV": "Nevada",
    "NY": "New York",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "PR": "Puerto Rico",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VA": "Virginia",
    "VI": "Virgin Islands",
    "VT": "Vermont",
    "WA": "Washington",
    "WI": "Wisconsin",
    "WV": "West Virginia",
    "WY": "Wyoming",
}

# Maps each known state misspelling to (corrected state, replacement combined_key or None).
STATE_CORRECTIONS = {
    "D.C.": ("District of Columbia", None),
    "CA (From Diamond Princess)": (
        "California",
        "Diamond Princess, Travis, California, US",
    ),
    "NE (From Diamond Princess)": ("Nebraska", "Diamond Princess, Omaha, Nebraska, US"),
    "TX (From Diamond Princess)": ("Texas", "Diamond Princess, Lackland, Texas, US"),
}


def _normalize_state_code(column: str) -> Column:
    return F.upper(strip(column))


def expand_us_states(locations: DataFrame) -> DataFrame:
    """For US locations, expand state codes, trim other state values, and set the invalid state ``US`` to null.

    The country is matched ignoring case and surrounding whitespace, and is normalized to ``US``.
    """
    state = F.when(
        _normalize_state_code("state") != "US",
        F.coalesce(
            map_lookup(_normalize_state_code("state"), STATE_NAMES), strip("state")
        ),
    )
    return update_where(
        locations,
        _normalize_state_code("country") == "US",
        {"country": F.lit("US"), "state": state},
    )


def apply_state_corrections(locations: DataFrame) -> DataFrame:
    """Correct known state misspellings, regardless of country."""
    corrected_columns = {}
    for index, column in enumerate(["state", "combined_key"]):
        corrections = {
            misspelling: replacements[index]
            for misspelling, replacements in STATE_CORRECTIONS.items()
        }
        corrected_columns[column] = F.coalesce(
            map_lookup(strip("state"), corrections), column
        )
    return locations.withColumns(corrected_columns)


def standardize_state_names(locations: DataFrame) -> DataFrame:
    """Expand US state codes, then correct known misspellings. Idempotent."""
    return apply_state_corrections(expand_us_states(locations))


def state_frequencies(locations: DataFrame) -> DataFrame:
    """Count US locations per state before and after corrections, to help find further misspellings."""
    us_locations = expand_us_states(locations).where(F.col("country") == "US")
    spellings = apply_state_corrections(
        us_locations.withColumn("unpatched", F.col("state"))
    ).select(F.posexplode(F.array("unpatched", "state")).alias("is_patched", "state"))
    return spellings.groupBy("state").agg(
        F.sum(1 - F.col("is_patched")).alias("before_patches"),
        F.sum("is_patched").alias("after_patches"),
    )


def validate_state_codes(locations: DataFrame) -> DataFrame:
    """Return ``US`` locations with a two-letter state code, expanding it and adding ``old_state`` and ``accepted``.

    Unknown codes are rejected. The code ``US`` is accepted and maps to a null state.
    """
    with_state_code = locations.where(
        (F.col("country") == "US") & (F.length(strip("state")) == 2)
    )
    state_name = map_lookup(_normalize_state_code("state"), STATE_NAMES)
    is_accepted = state_name.isNotNull() | (_normalize_state_code("state") == "US")
    return with_state_code.withColumns(
        {"old_state": F.col("state"), "state": state_name, "accepted": is_accepted}
    )


def expand_codes(draft: Draft, locations: DataFrame) -> Counts:
    """Expand and write locations with a known state code, and quarantine those with an unknown code unchanged."""
    validated = validate_state_codes(locations)
    accepted = conform_to_schema(validated.where("accepted"), SCHEMAS["locations"])
    rejected = (
        validated.where("NOT accepted")
        .withColumn("state", F.col("old_state"))
        .select(locations.columns)
    )
    write_counts = draft.write(
        replace(EXPANDED, accepted),
        replace_as_json_lines("exports.expanded_states", accepted),
        replace_as_json_lines(UNKNOWN_CODES, rejected),
    )
    return {
        "expanded": write_counts[EXPANDED],
        "unknown_codes": write_counts[UNKNOWN_CODES],
    }


def standardize_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all locations with US state codes expanded and known misspellings corrected."""
    return standardize_state_names(read_table(spark, data_dir, "locations"))


def us_state_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count US locations per state spelling, before and after corrections."""
    return state_frequencies(read_table(spark, data_dir, "locations"))


def expand_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand and write two-letter US state codes, and return the validation result for each location."""
    locations = read_table(spark, data_dir, "locations")
    Warehouse.scratch(spark, "state_codes").apply(expand_codes, locations)
    return validate_state_codes(locations).select(
        "id", "old_state", "state", "accepted"
    )
