"""Score changes across attempts: trajectories, test-retest reliability and reliable change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.numbers import NOISE_LEVEL
from cohortmill.functions.times import days_between
from cohortmill.operators.joins import summary_join
from cohortmill.operators.ordered import (
    first_value,
    previous_value,
    running_max,
    running_sum,
    add_window_measures,
)
from cohortmill.operators.ranking import top_n_per_group
from cohortmill.scores.catalogue import Catalogue, aggregate_attempts
from cohortmill.sources.workspace import materialize

# Critical z-value: by chance alone, 5% of changes fall in each tail beyond this threshold.
RELIABLE_Z = 1.645

_SERIES_KEYS = ("user_id", "subtest_id")
_ATTEMPT_ORDER_COLUMNS = ("taken_at", "sitting_id")


def compute_score_trajectories(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Number each attempt and add the participant's first, previous and running best score.

    Shared logins cause data skew, so long series are numbered in blocks across multiple tasks.
    """
    score = F.col("score")
    attempts = add_window_measures(
        aggregate_attempts(results, catalogue),
        _SERIES_KEYS,
        _ATTEMPT_ORDER_COLUMNS,
        attempt_no=running_sum(F.lit(1)),
        first_score=first_value(score),
        previous_score=previous_value(score),
        previous_at=previous_value(F.col("taken_at")),
        best=running_max(score * catalogue.direction()),
    )
    return attempts.select(
        *_SERIES_KEYS,
        "sitting_id",
        "attempt_no",
        "score",
        "first_score",
        "previous_score",
        days_between(F.col("previous_at"), F.col("taken_at")).alias("gap_days"),
        (F.col("best") * catalogue.direction()).alias("best_so_far"),
    )


def compute_retest_reliability(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute each subtest's test-retest reliability and mean scores on the first two attempts."""
    first = F.col("first_score")
    second = F.col("second_score")
    has_variance = (F.min(first) < F.max(first)) & (F.min(second) < F.max(second))
    stddev_product = F.when(has_variance, F.stddev_pop(first) * F.stddev_pop(second))
    return (
        _get_first_two_attempts(results, catalogue)
        .groupBy("subtest_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(first).alias("mean_first"),
            F.avg(second).alias("mean_second"),
            F.avg("gap_days").alias("mean_gap_days"),
            F.try_divide(F.covar_pop(first, second), stddev_product).alias(
                "reliability"
            ),
        )
    )


def compute_reliable_change(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Classify the change from first to second attempt as improved, declined or stable.

    ``expected_score`` comes from a per-subtest regression of second scores on first scores, which
    controls for practice effects and regression to the mean (McSweeny et al., 1993).
    ``change_z`` is positive when the score is better than expected. ``change_z`` and ``verdict``
    are null when the residual standard error is undefined or effectively zero.
    """
    pairs = materialize(_get_first_two_attempts(results, catalogue))
    first = F.col("first_score")
    second = F.col("second_score")
    slope = F.coalesce(F.regr_slope(second, first), F.lit(0.0))
    residual_var = F.var_pop(second) - slope * F.covar_pop(first, second)
    n = F.count("*")
    residual_se = F.when(
        (n > 2) & (residual_var > NOISE_LEVEL), F.sqrt(n * residual_var / (n - 2))
    )
    regressions = pairs.groupBy("subtest_id").agg(
        slope.alias("slope"),
        (F.avg(second) - slope * F.avg(first)).alias("intercept"),
        residual_se.alias("scatter"),
    )
    expected = F.col("expected_score")
    z = F.col("change_z")
    verdict = (
        F.when(z > RELIABLE_Z, "improved")
        .when(z < -RELIABLE_Z, "declined")
        .when(z.isNotNull(), "stable")
    )
    return (
        summary_join(pairs, regressions, ["subtest_id"])
        .withColumn("expected_score", F.col("intercept") + F.col("slope") * first)
        .withColumn(
            "change_z", catalogue.direction() * (second - expected) / F.col("scatter")
        )
        .select(*pairs.columns, expected, z, verdict.alias("verdict"))
    )


def _get_first_two_attempts(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Pivot the first two attempts into one row per participant and subtest, where both exist."""

    def get_attempt_value(attempt_no: int, column: str) -> Column:
        return F.max(F.when(F.col("attempt_no") == attempt_no, F.col(column)))

    return (
        top_n_per_group(
            aggregate_attempts(results, catalogue),
            _SERIES_KEYS,
            _ATTEMPT_ORDER_COLUMNS,
            2,
            "attempt_no",
        )
        .groupBy(*_SERIES_KEYS)
        .agg(
            get_attempt_value(1, "score").alias("first_score"),
            get_attempt_value(2, "score").alias("second_score"),
            days_between(
                get_attempt_value(1, "taken_at"), get_attempt_value(2, "taken_at")
            ).alias("gap_days"),
        )
        .where(F.col("second_score").isNotNull())
    )
