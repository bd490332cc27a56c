"""Suggest location merges by fuzzy matching where exact coordinates are inconclusive.

Candidate pairs are generated by blocking on similar names. When both locations have coordinates, these label the
pair: identical points are a match and distant points are a non-match. A classifier is trained on the name and code
features of the labeled pairs, then scores the pairs whose coordinates are close together or missing.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.changes import null_as_false
from martwright.operators.joins import lookup
from martwright.operators.nearest import EARTH_RADIUS_KM, distance_km, to_unit_vector
from martwright.operators.shaping import stack
from martwright.operators.skew import measured
from martwright.plans.resolution.states import standardize_state_names
from martwright.plans.resolution.survivors import COORDINATE_COLUMNS, has_coordinates
from martwright.session import materialize
from martwright.sources.tables import read_table

log = logging.getLogger(__name__)

NEARBY_KM = 5.0
# With four grids offset by a quarter cell each, points less than a quarter cell apart share a cell in at least one.
CELL_KM = (4 * NEARBY_KM, NEARBY_KM, NEARBY_KM / 4)
GRID_SHIFTS = 4
MINHASH_BANDS, MINHASH_BAND_SIZE = 4, 3
# One in this many labeled pairs is held out from training to evaluate the classifier.
HOLDOUT_MODULUS = 5


def prepare_match_attributes(
    locations: DataFrame, max_states_at_point: int = 3
) -> DataFrame:
    """Return each named location with normalized names and its ``point``, which is null if unreliable.

    A point shared by more than ``max_states_at_point`` states is treated as a default value from an upstream feed.
    """

    def normalize_text(text: Column) -> Column:
        return F.nullif(
            F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit("")
        )

    standardized = standardize_state_names(locations)
    state_counts = (
        standardized.where(has_coordinates())
        .groupBy(COORDINATE_COLUMNS)
        .agg(F.count_distinct(F.struct("country", "state")).alias("n"))
    )
    default_points = measured(state_counts.where(F.col("n") > max_states_at_point))
    local_name = F.coalesce("admin2", "city")
    attributes = lookup(
        standardized, default_points, COORDINATE_COLUMNS, "left"
    ).select(
        "id",
        normalize_text(F.coalesce(local_name, "state", "country")).alias("name"),
        normalize_text(F.when(local_name.isNotNull(), F.col("state"))).alias("state"),
        normalize_text(F.col("country")).alias("country"),
        normalize_text(F.col("combined_key")).alias("full_name"),
        F.col("city").isNotNull().alias("is_city"),
        F.when(F.col("fips") > 0, F.col("fips")).alias("fips"),
        F.when(has_coordinates() & F.isnull("n"), F.struct(*COORDINATE_COLUMNS)).alias(
            "point"
        ),
    )
    return attributes.dropna(subset=["name"])


def _blocking_keys() -> Column:
    """Build the blocking keys that similar names are likely to share.

    The exact name is a global key. The other keys are scoped to a state: the name with at most one word removed,
    and MinHash bands of its character trigrams, which tolerate typos.
    """
    name, tokens = F.col("name"), F.split("name", " ")
    leave_one_out = F.transform(
        tokens, lambda token: F.array_join(F.array_remove(tokens, token), " ")
    )
    variants = F.array_remove(F.array_append(leave_one_out, name), "")
    trigrams = F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda start: F.substring(name, start, 3)
    )

    def minhash_band(seed: int) -> Column:
        hashes = F.transform(trigrams, lambda trigram: F.xxhash64(F.lit(seed), trigram))
        return F.slice(F.sort_array(hashes), 1, MINHASH_BAND_SIZE)

    band_keys = [
        F.xxhash64("country", "state", minhash_band(band))
        for band in range(MINHASH_BANDS)
    ]
    variant_keys = F.transform(
        variants, lambda variant: F.xxhash64("country", "state", variant)
    )
    return F.array_union(F.array(F.xxhash64(name), *band_keys), variant_keys)


def _sub_blocking_keys() -> Column:
    """Build the keys that split a name block: FIPS code, full name, point, and grid cells at several resolutions."""
    position = [axis * EARTH_RADIUS_KM for axis in to_unit_vector(F.col("point"))]
    cells = [
        F.xxhash64(
            F.lit(size),
            F.lit(shift),
            *[F.floor(axis / size + shift / GRID_SHIFTS) for axis in position],
        )
        for size in CELL_KM
        for shift in range(GRID_SHIFTS)
    ]
    exact_keys = [
        F.when(F.isnotnull(name), F.xxhash64(F.lit(name), name))
        for name in ("fips", "full_name", "point")
    ]
    return F.array_compact(
        F.array(*exact_keys, *[F.when(F.isnotnull("point"), cell) for cell in cells])
    )


def _add_block_anchors(members: DataFrame) -> DataFrame:
    """Add the block's ``size`` and ``anchor`` to each member, dropping singleton blocks.

    The anchor is the minimum id among members with a point, falling back to the minimum id in the block.
    """
    members = materialize(
        members.select("id", F.isnull("point").alias("unplaced"), "block"),
        "name-blocks",
    )
    anchor = F.coalesce(F.min(F.when(~F.col("unplaced"), F.col("id"))), F.min("id"))
    blocks = (
        members.groupBy("block")
        .agg(anchor.alias("anchor"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return lookup(
        members.drop("unplaced"), materialize(blocks, "block-anchors"), "block"
    )


def generate_candidate_pairs(attributes: DataFrame) -> DataFrame:
    """Generate candidate pairs as structs ``a`` and ``b``, with a bounded number per blocking key of each location.

    Exact duplicates are paired with their minimum id, which represents the group. Distinct records are paired with
    the anchor of each of their name blocks. That misses pairs in blocks of three or more, so those blocks are also
    split by every sub-blocking key, and each sub-block gets its own anchor. This way, an unrelated location with
    the same name cannot separate two locations that share a sub-blocking key.
    """
    attribute_cols = [name for name in attributes.columns if name != "id"]
    deduplicated = materialize(
        attributes.groupBy(attribute_cols).agg(F.min("id").alias("id")),
        "distinct-descriptions",
    )
    exact_matches = lookup(
        attributes,
        deduplicated.withColumnRenamed("id", "anchor"),
        attribute_cols,
        nulls_match=True,
    )
    name_blocks = _add_block_anchors(
        deduplicated.withColumn("block", F.explode(_blocking_keys()))
    )
    large_blocks = (
        name_blocks.where("size > 2")
        .join(deduplicated, "id")
        .withColumn("key", F.explode(_sub_blocking_keys()))
    )
    sub_blocks = _add_block_anchors(
        large_blocks.withColumn("block", F.xxhash64("block", "key"))
    )

    links = stack(
        df.select("id", "anchor") for df in (exact_matches, name_blocks, sub_blocks)
    ).where("id != anchor")
    pair_ids = links.select(
        F.greatest("id", "anchor").alias("a_id"), F.least("id", "anchor").alias("b_id")
    )
    pairs = pair_ids = materialize(pair_ids.distinct(), "pair-ids")
    for side in "ab":
        records = attributes.select(
            F.col("id").alias(f"{side}_id"), F.struct("*").alias(side)
        )
        pairs = lookup(pairs, records, f"{side}_id", skewed_like=pair_ids)
    return pairs.select("a", "b")


def _pair_features(a: Column, b: Column) -> Column:
    """Build the similarity features of a pair. Coordinates are excluded because they would leak the label."""
    a_tokens = F.split(a["name"], " ")
    b_tokens = F.split(b["name"], " ")
    shared_token_count = F.size(F.array_intersect(a_tokens, b_tokens))
    features = [
        1
        - F.levenshtein(a["name"], b["name"])
        / F.greatest(F.length(a["name"]), F.length(b["name"])),
        shared_token_count / F.size(F.array_union(a_tokens, b_tokens)),
        shared_token_count > 1,
        null_as_false(a.full_name == b.full_name),
        a.state.eqNullSafe(b.state),
        null_as_false(a.country != b.country),
        null_as_false(a.fips == b.fips),
        null_as_false(a.fips != b.fips),
        a.is_city != b.is_city,
    ]
    return F.array([feature.cast("double") for feature in features])


def score_pairs(locations: DataFrame, max_states_at_point: int = 3) -> DataFrame:
    """Return every candidate pair with its match ``probability`` and its ``label``, if it has one.

    The probability is null unless the training pairs include both classes, since no model can be fitted otherwise.
    """
    a, b = F.col("a"), F.col("b")
    distance = distance_km(a.point, b.point)
    pairs = generate_candidate_pairs(
        materialize(
            prepare_match_attributes(locations, max_states_at_point), "descriptions"
        )
    ).select(
        a.id.alias("id"),
        b.id.alias("matched_id"),
        a["name"].alias("name"),
        b["name"].alias("matched_name"),
        distance.alias("distance_km"),
        F.when(a.point == b.point, 1.0).when(distance > NEARBY_KM, 0.0).alias("label"),
        (F.pmod(F.xxhash64(a.id, b.id), F.lit(HOLDOUT_MODULUS)) == 0).alias("held_out"),
        _pair_features(a, b).alias("features"),
    )
    pairs = materialize(pairs, "location-pairs")
    # Deduplicate on names, features and label so that a very common name cannot dominate the training set.
    training = pairs.where("label IS NOT NULL AND NOT held_out").select(
        "name", "matched_name", "features", "label"
    )
    training = materialize(training.distinct(), "training-pairs")
    if training.select("label").distinct().count() < 2:
        return pairs.drop("features").withColumn(
            "probability", F.lit(None).cast("double")
        )
    # The features already share a scale. Standardizing would let a single pair determine a rare feature's weight.
    classifier = LogisticRegression(
        regParam=0.001, maxIter=25, tol=1e-4, standardization=False
    )
    model = classifier.fit(training.withColumn("features", array_to_vector("features")))
    log_odds = sum(
        (F.col("features")[i] * float(w) for i, w in enumerate(model.coefficients)),
        model.intercept,
    )
    return pairs.withColumn("probability", F.round(1 / (1 + F.exp(-log_odds)), 3)).drop(
        "features"
    )


def evaluate_on_holdout(scored_pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return one row with the precision and recall on the held-out labeled pairs."""
    is_match = F.col("label") == 1
    predicted_match = F.col("probability") >= threshold
    return scored_pairs.where("label IS NOT NULL AND held_out").select(
        F.count("*").alias("pairs"),
        F.try_divide(
            F.count_if(is_match & predicted_match), F.count_if(predicted_match)
        ).alias("precision"),
        F.try_divide(
            F.count_if(is_match & predicted_match), F.count_if(is_match)
        ).alias("recall"),
    )


def suggest_merges(scored_pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the unlabeled pairs that score at least ``threshold``. ``distance_km`` is null if a point is missing."""
    return scored_pairs.where(
        F.isnull("label") & (F.col("probability") >= threshold)
    ).drop("label", "held_out")


def match_similar_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate pairs among locations with nearby or missing coordinates."""
    scored_pairs = score_pairs(read_table(spark, data_dir, "locations"))
    log.info(
        "Location matching: %s", evaluate_on_holdout(scored_pairs).first().asDict()
    )
    return suggest_merges(scored_pairs)
