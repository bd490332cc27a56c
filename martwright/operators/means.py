"""Deterministic means that are independent of summation order, and therefore safe to rank by."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Doubles are summed in magnitude bands that span this many powers of two. Band 0 covers 2^-16 to 2^16.
BAND_BITS = 32
# Scaling the smallest value in a band up to this many bits makes it an integer.
FRACTION_BITS = 54
LOW_PART_MODULUS = 2**44


def exact_means(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``avg_<measure>`` per key, or null if the key has no non-null values.

    Results are bit-identical for any row order or partitioning. Doubles within a magnitude band are integer
    multiples of a common unit, so they are summed as integers without rounding error. The bands cover all
    doubles, and infinities and NaN propagate as usual.
    """
    is_double = {
        name: data_type in ("double", "float") for name, data_type in df.dtypes
    }
    bands, partial_aggs, means = [], [], []
    for name in measures:
        value = F.col(name)
        band = F.col(f"_band_{name}")
        partial = F.col(f"_part_{name}")
        count = F.nullif(F.sum(partial["count"]), F.lit(0))
        if is_double[name]:
            magnitude = F.log2(F.when(F.abs(value) < float("inf"), F.abs(value)))
            bands.append(F.floor(magnitude / BAND_BITS + 0.5).alias(f"_band_{name}"))
            sums = [
                band.alias("band"),
                _sum_band_units(value, band).alias("units"),
                F.sum(value).alias("plain"),
            ]
            mean = _sum_bands(F.sort_array(F.collect_list(partial)), count)
        else:
            sums = [F.sum(value.cast("decimal(20,0)")).alias("units")]
            mean = F.sum(partial["units"]).cast("double") / count
        partial_aggs.append(
            F.struct(*sums, F.count(value).alias("count")).alias(f"_part_{name}")
        )
        means.append(mean.alias(f"avg_{name}"))
    banded_df = df.select(*keys, *measures, *bands)
    band_totals = banded_df.groupBy(
        *[name for name in banded_df.columns if name not in measures]
    ).agg(*partial_aggs)
    return band_totals.groupBy(*keys).agg(*means)


def _rescale(value: Column, band: Column, direction: int) -> Column:
    """Convert from (1) or to (-1) the band's units, in two steps because the full factor may not fit in a double."""
    sqrt_factor = F.pow(
        F.lit(2.0), direction * (band * BAND_BITS - BAND_BITS // 2 - FRACTION_BITS) / 2
    )
    return value * sqrt_factor * sqrt_factor


def _sum_band_units(value: Column, band: Column) -> Column:
    units = _rescale(value, band, -1)
    high = (units / LOW_PART_MODULUS).cast("bigint")
    low = (units - high * float(LOW_PART_MODULUS)).cast("bigint")
    return F.sum(high.cast("decimal(14,0)")) * LOW_PART_MODULUS + F.sum(
        low.cast("decimal(14,0)")
    )


def _sum_bands(partials: Column, count: Column) -> Column:
    """Combine band sums into a mean. Zeros, infinities and NaN have no band; their plain sum is order-independent."""

    def compute_contribution(partial: Column) -> Column:
        return F.coalesce(
            _rescale((partial["units"] / count).cast("double"), partial["band"], 1),
            partial["plain"],
            F.lit(0.0),
        )

    return F.when(
        count.isNotNull(),
        F.aggregate(partials, F.lit(0.0), lambda acc, x: acc + compute_contribution(x)),
    )
