"""Norm tables, norm-referenced scores and composite scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.logic import mean_of, sum_of
from cohortmill.functions.numbers import age_decade, is_plausible_age
from cohortmill.operators import distribution
from cohortmill.operators.joins import summary_join
from cohortmill.operators.scaling import fit_scales
from cohortmill.operators.sizing import materialise
from cohortmill.scores.catalogue import Catalogue, sitting_scores, valid_results
from cohortmill.sources.workspace import materialize

# Standard scores have this mean and standard deviation.
STANDARD_MEAN = 100
STANDARD_DEVIATION = 15

PERCENTILES = (5, 25, 50, 75, 95)
SKILL_AREAS = ("memory", "speed", "reasoning", "attention", "language", "spatial")


def build_norm_table(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute mean, standard deviation and exact percentiles by subtest, age decade and gender."""
    group_keys = ["subtest_id", "age_decade", "gender"]
    histogram = distribution.build_histogram(
        _with_age_decade(results, catalogue), group_keys, F.col("raw_score")
    )
    return (
        distribution.add_cumulative_counts(histogram, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_rows"),
            distribution.group_mean().alias("mean_score"),
            distribution.sample_deviation().alias("sd_score"),
            *(
                distribution.quantile(pct / 100).alias(f"p{pct:02d}")
                for pct in PERCENTILES
            ),
        )
    )


def compute_normed_scores(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute each valid result's standard score and percentile rank by subtest and age decade.

    Both are computed once per distinct score in a lookup table and then joined back, which avoids
    sorting the results.
    """
    group_keys = ["subtest_id", "age_decade"]
    scores_df = _with_age_decade(results, catalogue).select(
        "result_id", "user_id", *group_keys, "raw_score"
    )
    histogram = materialise(
        distribution.build_histogram(scores_df, group_keys, F.col("raw_score"))
    )
    cumulative_df = distribution.add_cumulative_counts(histogram, group_keys)
    stddev_df = distribution.compute_moments(histogram.df, group_keys).select(
        *group_keys, "deviation"
    )

    z = (
        F.try_divide(F.col("value") - F.col("mean"), "deviation")
        * catalogue.direction()
    )
    n_above = F.col("total") - F.col("below") - F.col("n")
    n_worse = F.when(catalogue.direction() > 0, F.col("below")).otherwise(n_above)
    lookup_df = summary_join(cumulative_df, stddev_df, group_keys).select(
        *group_keys,
        F.col("value").alias("raw_score"),
        (STANDARD_MEAN + STANDARD_DEVIATION * z).alias("standard_score"),
        (100 * (n_worse + F.col("n") / 2) / F.col("total")).alias("percentile_rank"),
    )
    normed_df = summary_join(scores_df, lookup_df, [*group_keys, "raw_score"])
    return normed_df.select(*scores_df.columns, "standard_score", "percentile_rank")


def compute_sitting_composites(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute each sitting's mean standard score, overall and per skill area.

    Subtests with zero variance across sittings cannot be standardised and are excluded.
    """
    sittings = materialize(sitting_scores(results, catalogue.subtests))
    scales = fit_scales(sittings, [subtest.column for subtest in catalogue.subtests])
    scaled_subtests = [
        subtest for subtest in catalogue.subtests if subtest.column in scales
    ]
    standardised_df = sittings.withColumns(
        {
            s.column: STANDARD_MEAN
            + STANDARD_DEVIATION * s.direction * scales[s.column].z()
            for s in scaled_subtests
        }
    )
    n_subtests = sum_of(
        F.col(s.column).isNotNull().cast("int") for s in scaled_subtests
    )
    return standardised_df.select(
        "sitting_id",
        n_subtests.cast("long").alias("n_subtests"),
        mean_of(F.col(s.column) for s in scaled_subtests).alias("overall"),
        *(
            mean_of(
                F.col(s.column) for s in scaled_subtests if s.skill_area == area
            ).alias(f"{area}_score")
            for area in SKILL_AREAS
        ),
    ).where(F.col("n_subtests") > 0)


def _with_age_decade(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    valid_df = valid_results(results, catalogue).where(is_plausible_age(F.col("age")))
    return valid_df.withColumn("age_decade", age_decade(F.col("age")))
