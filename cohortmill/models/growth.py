"""Estimate each returning participant's trend in the composite index, to screen for decline.

A sitting's index is modelled as the participant's intercept, plus their slope times the years
since their first sitting, plus a practice gain that depends on the number of previous sittings.
Practice gains and the population trend are estimated within participants, to avoid selection bias
from who returns. A trend from a few closely spaced sittings is mostly noise, so each is shrunk
toward the population trend in proportion to its uncertainty (empirical Bayes).
"""

import logging
import math
from dataclasses import dataclass
from itertools import product
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.logic import is_true, sum_of
from cohortmill.functions.numbers import finite, is_plausible_age
from cohortmill.functions.times import days_between
from cohortmill.operators.ordered import first_value, running_sum, add_window_measures
from cohortmill.sources.workspace import materialize

log = logging.getLogger(__name__)

DAYS_PER_YEAR = 365.25
DECLINE_CONFIDENCE = 0.95


@dataclass(frozen=True)
class GrowthConfig:
    """Configuration for the growth model.

    Each of the ``practice_steps`` sittings after the first adds a separate practice gain. An
    account is treated as shared if it has at least ``shared_min_sittings`` sittings and the
    standard deviation of its reported ages exceeds ``shared_age_spread`` years.
    """

    practice_steps: int = 4
    shared_min_sittings: int = 10
    shared_age_spread: float = 8.0


@dataclass(frozen=True)
class PopulationFit:
    """Population-level parameter estimates. Trends are in index points per year."""

    trend: float
    trend_error: float
    practice_gains: list[float]
    sitting_variance: float
    trend_variance: float


def fit_growth_curves(
    results: DataFrame, config: GrowthConfig = GrowthConfig()
) -> tuple[DataFrame, PopulationFit]:
    """Return one row per participant with an index at multiple times, and the population fit.

    ``baseline_index`` is the fitted index at the first sitting. ``raw_trend`` is the participant's
    slope adjusted for practice, and ``trend`` is that slope after shrinkage. ``likely_shared``
    accounts are returned, but excluded from the population fit and never flagged as ``declining``.
    """
    participants = materialize(_participant_moments(results, config))
    individuals = participants.where(~F.col("likely_shared"))
    population = _fit_population(individuals, config.practice_steps)
    log.info("Growth curves: %s", population)

    signal = _scatter("years", "years") * population.trend_variance
    reliability = F.coalesce(
        F.try_divide(signal, signal + population.sitting_variance), F.lit(0.0)
    )
    raw_trend = _raw_trend(population.practice_gains)
    trend = population.trend + reliability * (raw_trend - population.trend)
    std_error = F.sqrt(
        (1 - reliability) * population.trend_variance
        + F.pow((1 - reliability) * population.trend_error, 2)
    )
    net_weights = _net_index_weights(population.practice_gains)
    net_mean = sum_of(
        weight * F.col(f"mean_{name}") for name, weight in net_weights.items()
    )
    upper_bound = trend + NormalDist().inv_cdf(DECLINE_CONFIDENCE) * std_error
    curves = participants.select(
        "user_id",
        "n_sittings",
        "span_days",
        (net_mean - trend * F.col("mean_years")).alias("baseline_index"),
        raw_trend.alias("raw_trend"),
        trend.alias("trend"),
        std_error.alias("trend_error"),
        reliability.alias("reliability"),
        "likely_shared",
        ((upper_bound < 0) & ~F.col("likely_shared")).alias("declining"),
    )
    return curves, population


def _participant_moments(results: DataFrame, config: GrowthConfig) -> DataFrame:
    """Compute sufficient statistics per participant: means and centred cross-products."""
    sittings = (
        results.dropna(subset=["user_id", "sitting_id", "taken_at"])
        .groupBy("user_id", "sitting_id")
        .agg(
            F.min("taken_at").alias("taken_at"),
            F.avg(finite(F.col("grand_index"))).alias("index"),
            F.avg(F.when(is_plausible_age(F.col("age")), F.col("age"))).alias("age"),
        )
    )
    # Number sittings before filtering, since those without an index still count as practice.
    numbered = add_window_measures(
        sittings,
        ["user_id"],
        ["taken_at", "sitting_id"],
        sitting_no=running_sum(F.lit(1)),
        first_at=first_value(F.col("taken_at")),
    ).where(F.col("index").isNotNull())
    practice_cols = _practice_columns(config.practice_steps)
    variables = ["years", *practice_cols, "index"]
    predictors = {
        "years": days_between(F.col("first_at"), F.col("taken_at")) / DAYS_PER_YEAR,
        **{
            name: (F.col("sitting_no") > i).cast("double")
            for i, name in enumerate(practice_cols, 1)
        },
    }
    n = F.count("*")
    has_inconsistent_ages = F.stddev_pop("age") > config.shared_age_spread
    is_shared = (n >= config.shared_min_sittings) & has_inconsistent_ages
    return (
        numbered.withColumns(predictors)
        .groupBy("user_id")
        .agg(
            n.alias("n_sittings"),
            days_between(F.min("taken_at"), F.max("taken_at")).alias("span_days"),
            is_true(is_shared).alias("likely_shared"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(
                (n * F.covar_pop(a, b)).alias(f"scatter_{a}_{b}")
                for a, b in product(variables, variables)
                if a <= b
            ),
        )
        .where(F.col("span_days") > 0)
    )


def _fit_population(participants: DataFrame, practice_steps: int) -> PopulationFit:
    """Fit within-participant least squares, then the trend variance (DerSimonian, Laird, 1986)."""
    predictors = ["years", *_practice_columns(practice_steps)]
    pairs = product(predictors, [*predictors, "index"])
    scatter_sums = participants.agg(*(F.sum(_scatter(a, b)) for a, b in pairs))
    equations = np.reshape(
        [value or 0.0 for value in scatter_sums.first()], (len(predictors), -1)
    )
    inverse = np.linalg.pinv(equations[:, :-1], hermitian=True)
    trend, *gains = (inverse @ equations[:, -1]).tolist()

    net_weights = _net_index_weights(gains)
    ss_years = _scatter("years", "years")
    raw_trend = _raw_trend(gains)
    ss_net = sum_of(
        net_weights[a] * net_weights[b] * _scatter(a, b)
        for a, b in product(net_weights, net_weights)
    )
    totals = participants.agg(
        F.count("*"),
        F.sum(F.col("n_sittings") - 2),
        F.sum(ss_net - ss_years * raw_trend * raw_trend),
        F.sum(ss_years * F.pow(raw_trend - trend, 2)),
        F.sum(ss_years),
        F.sum(ss_years * ss_years),
    ).first()
    n_participants, residual_dof, ss_residual, ss_between, weight_sum, sq_weight_sum = (
        t or 0 for t in totals
    )

    trend_variance = 0.0
    if residual_dof == 0:
        # With two sittings each, trend variance is not identifiable; treat all variation as noise.
        sitting_variance = ss_between / max(n_participants - 1, 1)
    else:
        sitting_variance = max(ss_residual, 0.0) / residual_dof
        if n_participants > 1:
            excess = _expected_excess(
                ss_between, n_participants - 1, sitting_variance, residual_dof
            )
            trend_variance = excess / (weight_sum - sq_weight_sum / weight_sum)
    heterogeneity_term = (
        trend_variance * sq_weight_sum / weight_sum**2 if weight_sum else 0.0
    )
    trend_error = float(np.sqrt(sitting_variance * inverse[0, 0] + heterogeneity_term))
    return PopulationFit(trend, trend_error, gains, sitting_variance, trend_variance)


def _expected_excess(
    sum_squares: float, dof: int, noise_variance: float, noise_dof: int
) -> float:
    """Estimate the sum of squares in excess of noise, as the posterior mean under a flat prior.

    The raw difference is often negative by chance. Truncating it at zero would imply that all
    trends are exactly equal, making it impossible to rank participants.
    """
    excess = sum_squares - dof * noise_variance
    std_error = noise_variance * math.sqrt(2 * dof * (1 + dof / noise_dof))
    prob_positive = (
        math.erfc(-excess / std_error / math.sqrt(2)) / 2 if std_error else 0.0
    )
    if prob_positive:
        excess += std_error * NormalDist().pdf(excess / std_error) / prob_positive
    return max(excess, 0.0)


def _practice_columns(steps: int) -> list[str]:
    return [f"practice_{step}" for step in range(1, steps + 1)]


def _scatter(a: str, b: str) -> Column:
    return F.col(f"scatter_{min(a, b)}_{max(a, b)}")


def _net_index_weights(gains: list[float]) -> dict[str, float]:
    """Return the per-variable weights that subtract practice gains from the index."""
    return {
        "index": 1.0,
        **{name: -gain for name, gain in zip(_practice_columns(len(gains)), gains)},
    }


def _raw_trend(gains: list[float]) -> Column:
    cross_product = sum_of(
        w * _scatter("years", name) for name, w in _net_index_weights(gains).items()
    )
    return F.try_divide(cross_product, _scatter("years", "years"))
