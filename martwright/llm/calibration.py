"""Probability calibration of raw classifier scores using isotonic regression."""

from typing import NamedTuple

import numpy as np


class Calibration(NamedTuple):
    """A non-decreasing piecewise-linear curve through the given points, constant outside their range."""

    measures: np.ndarray
    probabilities: np.ndarray

    def __call__(self, raw_scores) -> np.ndarray:
        return np.interp(raw_scores, self.measures, self.probabilities)


def fit_calibration(raw_scores, labels) -> Calibration:
    """Fit an isotonic curve that predicts binary ``labels`` from out-of-sample ``raw_scores``.

    Uses the pool adjacent violators algorithm, which merges neighbouring scores until their positive rates increase
    (Zadrozny and Elkan, 2002). Each pool is smoothed with one pseudo-example at the base rate, so no probability is
    exactly 0 or 1. If there are no labels, every probability is 0.5.
    """
    if not len(labels):
        return Calibration(np.zeros(1), np.full(1, 0.5))
    unique_scores, score_idx = np.unique(raw_scores, return_inverse=True)
    pools = []
    for high, positives, count in zip(
        unique_scores, np.bincount(score_idx, labels), np.bincount(score_idx)
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((low, high, positives, count))

    low, high, positives, count = np.array(pools, float).T
    base_rate = (positives.sum() + 1) / (count.sum() + 2)
    rates = np.maximum.accumulate((positives + base_rate) / (count + 1))
    # Add a slight slope within each pool, smaller than the effect of one example, to preserve the raw score ranking.
    gaps = np.diff(rates, prepend=0, append=1)
    delta = np.min([gaps[:-1], gaps[1:], 1 / (count + 1)], axis=0) / 4 * (low < high)
    return Calibration(
        np.column_stack([low, high]).ravel(),
        np.column_stack([rates - delta, rates + delta]).ravel(),
    )
