"""Rubin's rules for pooling estimates and variances across multiply imputed datasets."""

import math
import statistics
from collections.abc import Sequence
from typing import NamedTuple

COVERAGE = 0.95


class Estimate(NamedTuple):
    """A statistic from one imputed dataset (None if undefined) and its sampling variance."""

    value: float | None
    variance: float = 0.0


class Pooled(NamedTuple):
    """A pooled estimate. Only ``n_imputations`` is set if fewer than two estimates are defined."""

    estimate: float | None = None
    std_error: float | None = None
    ci_low: float | None = None
    ci_high: float | None = None
    within_variance: float | None = None
    between_variance: float | None = None
    n_imputations: int = 0


def pool_estimates(estimates: Sequence[Estimate]) -> Pooled:
    """Pool estimates across imputations, skipping undefined values (Rubin, 1987)."""
    valid_estimates = [estimate for estimate in estimates if estimate.value is not None]
    m = len(valid_estimates)
    if m < 2:
        return Pooled(n_imputations=m)
    values, variances = zip(*valid_estimates)
    mean = statistics.fmean(values)
    within_var = statistics.fmean(variances)
    between_var = statistics.variance(values)
    missing_data_var = (1 + 1 / m) * between_var
    std_error = math.sqrt(within_var + missing_data_var)
    dof = (
        (m - 1) * (1 + within_var / missing_data_var) ** 2
        if missing_data_var
        else math.inf
    )
    margin = _t_quantile((1 + COVERAGE) / 2, dof) * std_error
    return Pooled(
        mean, std_error, mean - margin, mean + margin, within_var, between_var, m
    )


def _t_quantile(probability: float, dof: float) -> float:
    """Approximate a Student's t quantile using the series in Abramowitz and Stegun, 26.7.5."""
    z = statistics.NormalDist().inv_cdf(probability)
    corrections = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    ]
    return z + sum(term * dof**-power for power, term in enumerate(corrections, 1))
