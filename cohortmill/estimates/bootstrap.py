"""Bootstrap confidence intervals for medians, without replicating the data for each resample.

A resample of ``n`` sorted values selects positions ``floor(n * U)`` for ``n`` uniform draws ``U``.
Its median depends only on the one or two middle draws, and the ``k``-th order statistic of ``n``
uniform draws follows a Beta(k, n + 1 - k) distribution. Sampling only those order statistics gives
medians with exactly the same distribution as full resampling (Efron, 1979, section 3;
Schultzberg and Ankargren, 2022).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import education_code
from cohortmill.functions.draws import exponential, gamma_attempt
from cohortmill.functions.numbers import is_finite
from cohortmill.operators.joins import summary_join
from cohortmill.operators.ordered import running_sum, add_window_measures
from cohortmill.operators.sizing import materialise

# Number of resamples attempted. At least 90% succeed; the rest have a rejected gamma draw.
NUM_RESAMPLES = 1_000

_ORIGINAL_SAMPLE_ID = 0


def index_intervals(
    results: DataFrame, num_resamples: int = NUM_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Compute the median index and 95% CI per education code, counting each participant once."""
    participants = (
        results.where(F.col("user_id").isNotNull() & is_finite(F.col("grand_index")))
        .groupBy(education_code(), "user_id")
        .agg(F.avg("grand_index").alias("value"))
    )
    intervals = median_intervals(
        participants, ["education_level"], "user_id", num_resamples, seed
    )
    return intervals.withColumnsRenamed(
        {"n": "n_participants", "median": "median_index"}
    )


def median_intervals(
    df: DataFrame,
    group_cols: Sequence[str],
    unit_col: str,
    num_resamples: int = NUM_RESAMPLES,
    seed: int = 0,
    coverage: float = 0.95,
) -> DataFrame:
    """Compute each group's size ``n``, exact ``median`` and percentile bootstrap interval.

    Expects one ``value`` per sampling unit in each group.
    """
    materialised = materialise(df)
    ranked = add_window_measures(
        materialised, group_cols, ["value", unit_col], rank=running_sum(F.lit(1))
    )
    group_sizes = materialised.df.groupBy(*group_cols).agg(F.count("*").alias("n"))
    median_ranks = _middle_ranks(group_sizes, group_cols, num_resamples, seed)
    medians = (
        summary_join(ranked, median_ranks, [*group_cols, "rank"], nulls_match=True)
        .groupBy(*group_cols, "n", "resample")
        .agg(F.avg("value").alias("median"))
    )
    is_original = F.col("resample") == _ORIGINAL_SAMPLE_ID
    resampled = F.when(~is_original, F.col("median"))
    tail_prob = (1 - coverage) / 2
    # Clamp to the observed range: interpolating between equal medians can round to just outside it.
    ci_low, ci_high = (
        F.least(
            F.greatest(F.percentile(resampled, quantile), F.min(resampled)),
            F.max(resampled),
        )
        for quantile in (tail_prob, 1 - tail_prob)
    )
    return medians.groupBy(*group_cols, "n").agg(
        F.max(F.when(is_original, F.col("median"))).alias("median"),
        ci_low.alias("ci_low"),
        ci_high.alias("ci_high"),
    )


def _middle_ranks(
    group_sizes: DataFrame, group_cols: Sequence[str], num_resamples: int, seed: int
) -> DataFrame:
    """Return the 1-based ranks of the two middle values of each group and each of its resamples."""
    n, lower = F.col("n"), F.col("lower")
    k = F.floor((n + 1) / 2)
    rng_key = (seed, F.xxhash64(*group_cols), F.col("resample"))
    is_original = F.col("resample") == _ORIGINAL_SAMPLE_ID
    # The next order statistic is the minimum of the n - k draws above the k-th.
    step = -F.expm1(-F.try_divide(exponential(*rng_key, "next"), n - k))
    upper = F.when(2 * k == n, lower + (1 - lower) * step).otherwise(lower)
    sampled_ranks = [
        F.least(F.floor(n * quantile) + 1, n) for quantile in (lower, upper)
    ]
    ranks = F.when(is_original, F.array(k, n + 1 - k)).otherwise(
        F.array(*sampled_ranks)
    )
    return (
        group_sizes.withColumn(
            "resample",
            F.explode(F.sequence(F.lit(_ORIGINAL_SAMPLE_ID), F.lit(num_resamples))),
        )
        .withColumn("below", gamma_attempt(k, *rng_key, "below"))
        .withColumn("above", gamma_attempt(n + 1 - k, *rng_key, "above"))
        .withColumn("lower", F.col("below") / (F.col("below") + F.col("above")))
        .where(is_original | lower.isNotNull())
        .select(*group_cols, "n", "resample", F.explode(ranks).alias("rank"))
    )
