"""Sigma-clipped mean and standard deviation per subtest, independent of the catalogue's ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.numbers import is_finite
from cohortmill.operators.distribution import build_histogram, compute_moments
from cohortmill.operators.joins import lookup_join
from cohortmill.operators.sizing import materialise
from cohortmill.sources.workspace import materialize
from cohortmill.tally import ObservedMetrics

DEVIATIONS = 3.0


def compute_clipped_norms(results: DataFrame, n_sigma: float = DEVIATIONS) -> DataFrame:
    """Compute norms, iteratively dropping scores over ``n_sigma`` standard deviations from the mean.

    The results are scanned once to build a histogram. A subtest's retained scores always form a
    contiguous range, so each iteration stores only one row per subtest and never rewrites scores.
    Clipping stops when no outliers remain. ``n_rounds`` counts the iterations that dropped scores.
    """
    value = F.col("value")
    min_score = F.col("lowest")
    max_score = F.col("highest")

    def is_outlier(score: Column) -> Column:
        return (min_score < max_score) & (
            F.abs(score - F.col("mean")) > n_sigma * F.col("deviation")
        )

    has_outliers = is_outlier(min_score) | is_outlier(max_score)
    valid_results = results.where(
        F.col("subtest_id").isNotNull() & is_finite(F.col("raw_score"))
    )
    histogram = materialize(
        build_histogram(valid_results, ["subtest_id"], F.col("raw_score"))
    )
    subtest_stats = compute_moments(histogram, ["subtest_id"]).withColumns(
        {"n_rows": F.col("total"), "n_rounds": F.lit(0)}
    )
    while True:
        metrics = ObservedMetrics(unsettled=has_outliers)
        state = materialise(metrics.watch(subtest_stats))
        if not metrics["unsettled"]:
            break
        inliers = (
            lookup_join(histogram, state.where(has_outliers), ["subtest_id"])
            .where(value.between(min_score, max_score) & ~is_outlier(value))
            .withColumn("n_rounds", F.col("n_rounds") + 1)
        )
        clipped_stats = compute_moments(inliers, ["subtest_id", "n_rows", "n_rounds"])
        subtest_stats = state.df.where(~has_outliers).unionByName(clipped_stats)

    return state.df.select(
        "subtest_id",
        "n_rows",
        F.col("total").alias("n_kept"),
        "n_rounds",
        F.col("mean").alias("mean_score"),
        F.col("deviation").alias("sd_score"),
        min_score.alias("lowest_kept"),
        max_score.alias("highest_kept"),
    )
