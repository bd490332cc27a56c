import math
import random
from fractions import Fraction

import pytest

from martwright.operators.means import exact_means
from martwright.plans.epidemic.rankings import rank_by_mean
from tests.support import frame


def compute_means(spark, groups, data_type="double", partitions=1):
    df = frame(
        spark,
        f"key string, x {data_type}",
        [(key, x) for key, values in groups.items() for x in values],
    )
    return dict(exact_means(df.repartition(partitions), ["key"], ["x"]).collect())


def test_means_are_accurate_and_order_independent_at_any_magnitude(spark):
    rng = random.Random(0)
    groups = {
        str(power): [rng.uniform(-1, 3) * 10.0**power for _ in range(50)]
        for power in range(-300, 308, 7)
    }
    groups |= {
        "cancelling": [1e300, 1.0, -1e300],
        "largest": [1.7e308] * 3,
        "smallest": [5e-324] * 2,
    }
    actual = compute_means(spark, groups)
    assert actual == compute_means(
        spark, {key: values[::-1] for key, values in groups.items()}, partitions=7
    )
    assert actual == {
        key: pytest.approx(
            float(sum(map(Fraction, values)) / len(values)), rel=1e-15, abs=0
        )
        for key, values in groups.items()
    }


def test_handles_nulls_zeros_infinities_and_large_integers(spark):
    groups = {
        "none": [None],
        "zero": [0.0, None, 3.0],
        "inf": [1.0, math.inf],
        "nan": [-math.inf, math.inf],
    }
    actual = compute_means(spark, groups)
    assert math.isnan(actual.pop("nan")) and actual == {
        "none": None,
        "zero": 1.5,
        "inf": math.inf,
    }
    assert compute_means(
        spark, {"large": [2**63 - 1] * 3, "none": [None]}, "bigint"
    ) == {"large": 2.0**63, "none": None}


def test_rank_by_mean_distinguishes_close_means_and_breaks_ties_by_key(spark):
    rows = [
        ("a", 2.000000000001),
        ("b", 2.000000000004),
        *[("d", 0.1)] * 3,
        *[("c", 0.1)] * 10,
    ]
    ranked = rank_by_mean(
        frame(spark, "key string, x double", rows), ["key"], ["x"], 4, highest=True
    ).collect()
    assert ranked == [
        (1, "b", 2.000000000004),
        (2, "a", 2.000000000001),
        (3, "c", 0.1),
        (4, "d", 0.1),
    ]
