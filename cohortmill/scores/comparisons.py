"""Comparisons within a subtest: gender contrasts and top scorers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import education_code
from cohortmill.functions.numbers import NOISE_LEVEL
from cohortmill.operators.ranking import top_n_per_group
from cohortmill.scores.catalogue import Catalogue, valid_results


def compute_gender_contrasts(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute Welch's t and Cohen's d for women versus men, per subtest and education code.

    Groups need at least two results per gender. Both statistics are null when both variances
    are effectively zero.
    """
    moments = []
    for gender in ("f", "m"):
        score = F.when(F.col("gender") == gender, F.col("raw_score"))
        moments += [
            F.count(score).alias(f"n_{gender}"),
            F.avg(score).alias(f"mean_{gender}"),
            F.var_samp(score).alias(f"var_{gender}"),
        ]
    n_f, n_m, var_f, var_m = map(F.col, ("n_f", "n_m", "var_f", "var_m"))
    has_variance = F.greatest(var_f, var_m) > NOISE_LEVEL

    def standardise_mean_difference(variance: Column) -> Column:
        ratio = F.when(
            has_variance,
            F.try_divide(F.col("mean_f") - F.col("mean_m"), F.sqrt(variance)),
        )
        return F.when(F.abs(ratio) <= NOISE_LEVEL, 0.0).otherwise(ratio)

    pooled_variance = ((n_f - 1) * var_f + (n_m - 1) * var_m) / (n_f + n_m - 2)
    return (
        valid_results(results, catalogue)
        .where(F.col("gender").isin("f", "m"))
        .groupBy("subtest_id", education_code())
        .agg(*moments)
        .where((n_f >= 2) & (n_m >= 2))
        .select(
            "subtest_id",
            "education_level",
            "n_f",
            "n_m",
            "mean_f",
            "mean_m",
            standardise_mean_difference(var_f / n_f + var_m / n_m).alias("welch_t"),
            standardise_mean_difference(pooled_variance).alias("cohen_d"),
        )
    )


def get_top_scorers(
    results: DataFrame, catalogue: Catalogue, top_n: int = 10
) -> DataFrame:
    """Return the top participants per subtest and country, breaking ties by lowest ``user_id``."""
    group_keys = ["subtest_id", "country"]
    personal_bests = (
        valid_results(results, catalogue)
        .where(F.col("user_id").isNotNull())
        .groupBy(*group_keys, "user_id")
        .agg(F.max(F.col("raw_score") * catalogue.direction()).alias("merit"))
    )
    ranked_df = top_n_per_group(
        personal_bests, group_keys, [F.desc("merit"), "user_id"], top_n, "place"
    )
    best_score = (F.col("merit") * catalogue.direction()).alias("best_score")
    return ranked_df.select(*group_keys, "place", "user_id", best_score)
