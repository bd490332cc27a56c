"""Skew-aware joins that keep partitions balanced when one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.skew import fits_broadcast, hot_key_condition
from martwright.session import materialize

# Dimension rows for hot keys are broadcast up to this stored size, regardless of the session's broadcast threshold.
MAX_HOT_MATCH_BYTES = 8 << 20


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``dimension`` with one or a few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The result has the columns of ``rows``, followed by
    the non-key columns of ``dimension`` for inner and left joins.

    A dimension under the session's broadcast threshold is broadcast. Otherwise the hot keys of ``rows`` are
    joined separately, broadcasting only their matching dimension rows, so that hot rows are never shuffled.
    Adaptive query execution (AQE) alone is not enough, because it does not split a skewed join when either side
    is already grouped on the key, or when the next step groups on it.

    Detecting hot keys requires a scan of ``rows``. If ``rows`` is expensive to compute, pass its source table
    as ``skewed_like`` to scan that instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return join_on_keys(rows, F.broadcast(dimension), keys, how, nulls_match)
    is_hot = hot_key_condition(rows if skewed_like is None else skewed_like, keys)
    if is_hot is None:
        return join_on_keys(rows, dimension, keys, how, nulls_match)

    hot_matches = materialize(dimension.where(is_hot), "hot-matches")
    # Above the size limit, AQE can split this skewed join because its right side is now a materialized table.
    hot_dimension = (
        F.broadcast(hot_matches)
        if fits_broadcast(hot_matches, MAX_HOT_MATCH_BYTES)
        else hot_matches
    )
    non_hot_df = join_on_keys(
        rows.where(~is_hot), dimension.where(~is_hot), keys, how, nulls_match
    )
    return non_hot_df.unionByName(
        join_on_keys(rows.where(is_hot), hot_dimension, keys, how, nulls_match)
    )


def find_childless_parents(
    parents: DataFrame, children: DataFrame, on: str
) -> DataFrame:
    """Return the parents that no child references. Unlike ``NOT IN``, a null child key does not empty the result."""
    return parents.join(children.select(on).distinct(), on, "anti")


def left_join_children(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Compute ``parents LEFT JOIN children`` where parent keys are unique and child keys may be heavily skewed.

    Spark cannot split skewed partitions on the right side of a left join, so this looks up each child's parent
    instead and unions the result with the childless parents.
    """
    return lookup(children, parents, on).unionByName(
        find_childless_parents(parents, children, on), allowMissingColumns=True
    )


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Equi-join on ``keys``, preserving the column order of ``left``. ``nulls_match`` enables null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
