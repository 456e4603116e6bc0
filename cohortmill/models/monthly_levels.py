"""Monthly subtest difficulty, adjusted for participant ability.

The model is ``score = level[month] + effect[participant]``, with a ridge penalty of 1 on the
effects. Given the levels, each effect has a closed form, and substituting it leaves one equation
per month. The system is solved by conjugate gradients (Hestenes and Stiefel, 1952), which avoids
building a month-by-month matrix. Each iteration scans only the aggregated attendance patterns,
not the raw results.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.constants import constant_array
from cohortmill.functions.times import month_of
from cohortmill.operators.bounded import collect_bounded, create_local_table
from cohortmill.operators.joins import lookup_join
from cohortmill.scores.catalogue import Catalogue, valid_results
from cohortmill.sources.workspace import materialize

log = logging.getLogger(__name__)

PENALTY = 1.0
TOLERANCE = 1e-9
MAX_ITERATIONS = 500
MAX_LEVELS = 200_000

_LEVEL_KEY = ("subtest_id", "taken_month")
_PARTICIPANT_KEY = ("subtest_id", "user_id")
_MONTHS_SCHEMA = (
    "level_no int, subtest_id long, taken_month date, n_rows long, mean_score double"
)


@dataclass(frozen=True)
class MonthlyFit:
    """The fitted levels and effects. At the optimum, every month's mean residual is zero."""

    levels: DataFrame
    effects: DataFrame
    largest_mean_residual: float

    @property
    def converged(self) -> bool:
        """Whether the largest mean residual is within ``TOLERANCE``."""
        return self.largest_mean_residual <= TOLERANCE


def fit_monthly_levels(results: DataFrame, catalogue: Catalogue) -> MonthlyFit:
    """Fit a level per month and an effect per participant, independently for each subtest."""
    valid_df = (
        valid_results(results, catalogue)
        .dropna(subset=["user_id", "taken_at"])
        .withColumn("taken_month", month_of(F.col("taken_at")))
    )
    monthly_stats = valid_df.groupBy(*_LEVEL_KEY).agg(
        F.count("*").alias("n_rows"), F.avg("raw_score")
    )
    month_rows = sorted(
        collect_bounded(monthly_stats, MAX_LEVELS, "months of all subtests")
    )
    months = create_local_table(
        results.sparkSession,
        [(i, *m) for i, m in enumerate(month_rows)],
        _MONTHS_SCHEMA,
    )
    n_rows = np.array([month.n_rows for month in month_rows], dtype=float)
    _, subtest_indices = np.unique(
        [month.subtest_id for month in month_rows], return_inverse=True
    )

    participants = materialize(_aggregate_visits(valid_df, months))
    shifts, residuals = _fit_shifts(participants, n_rows, subtest_indices)

    level = F.col("mean_score") + F.get(constant_array(shifts, "double"), "level_no")
    effect = (F.col("excess") - _sum_over_visits(shifts)) / (F.col("n_rows") + PENALTY)
    fit = MonthlyFit(
        levels=months.withColumn("adjusted_level", level).drop("level_no"),
        effects=participants.select(
            *_PARTICIPANT_KEY, "n_rows", effect.alias("effect")
        ),
        largest_mean_residual=float(np.abs(residuals / n_rows).max(initial=0.0)),
    )
    log.info(
        "Monthly levels converged: %s (residual %g)",
        fit.converged,
        fit.largest_mean_residual,
    )
    return fit


def _aggregate_visits(valid_df: DataFrame, months: DataFrame) -> DataFrame:
    """Aggregate ``visits`` and ``excess`` per participant and subtest.

    ``excess`` is the sum of score deviations from the monthly means. ``visits`` has one entry per
    calendar month, so its size is bounded regardless of how many results a user has.
    """
    centred_score = F.col("raw_score") - F.col("mean_score")
    return (
        lookup_join(valid_df, months.drop("n_rows"), _LEVEL_KEY)
        .groupBy(*_PARTICIPANT_KEY, "level_no")
        .agg(F.count("*").alias("n"), F.sum(centred_score).alias("excess"))
        .groupBy(*_PARTICIPANT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("level_no", "n"))).alias("visits"),
            F.sum("n").alias("n_rows"),
            F.sum("excess").alias("excess"),
        )
    )


def _fit_shifts(
    participants: DataFrame, n_rows: np.ndarray, subtest_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each level's offset from its unadjusted monthly mean, and the residual per month."""
    patterns = materialize(
        participants.groupBy("visits", "n_rows").agg(
            F.count("*").alias("people"), F.sum("excess").alias("excess")
        )
    )

    def sum_effects_by_month(
        pattern_total: Column, weight: Column | float = 1.0
    ) -> np.ndarray:
        """Sum, by month, the part of each pattern's total absorbed by the participant effects."""
        effect_per_row = (pattern_total / (F.col("n_rows") + PENALTY)).alias("per_row")
        monthly_sums = (
            patterns.select(effect_per_row, "visits")
            .select("per_row", F.inline("visits"))
            .groupBy("level_no")
            .agg(F.sum(F.col("per_row") * F.col("n") * weight))
        )
        return np.array(
            [
                row[1]
                for row in sorted(collect_bounded(monthly_sums, len(n_rows), "levels"))
            ]
        )

    n_participants = F.col("people")
    return _conjugate_gradients(
        multiply=lambda shifts: n_rows * shifts
        - sum_effects_by_month(n_participants * _sum_over_visits(shifts)),
        target=-sum_effects_by_month(F.col("excess")),
        diagonal=n_rows - sum_effects_by_month(n_participants, weight=F.col("n")),
        system_no=subtest_indices,
    )


def _sum_over_visits(level_values: np.ndarray) -> Column:
    """Sum the per-level values over ``visits``, weighted by each visit's row count."""
    values = constant_array(level_values, "double")
    return F.aggregate(
        "visits",
        F.lit(0.0),
        lambda acc, visit: acc + visit.n * F.get(values, visit.level_no),
    )


def _conjugate_gradients(
    multiply: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    system_no: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a batch of independent positive definite systems; return the solution and residual."""

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bincount(system_no, a * b)[system_no]

    def safe_divide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(len(a)), where=b > 0)

    solution = np.zeros(len(target))
    residual = target
    direction = target / diagonal
    for _ in range(MAX_ITERATIONS):
        if np.all(np.abs(residual) <= TOLERANCE * diagonal):
            break
        matvec = multiply(direction)
        squared_norm = dot(residual, residual / diagonal)
        step_size = safe_divide(squared_norm, dot(direction, matvec))
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        preconditioned = residual / diagonal
        direction = (
            preconditioned
            + safe_divide(dot(residual, preconditioned), squared_norm) * direction
        )
    else:
        log.warning(
            "The monthly levels had not converged after %d steps", MAX_ITERATIONS
        )
    return solution, residual
