"""Descriptive statistics for study participants, by degree and by demographics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import GENDER_LABELS, education_code
from cohortmill.functions.numbers import finite
from cohortmill.operators import distribution
from cohortmill.operators.columns import recode_value
from cohortmill.operators.joins import join_summaries
from cohortmill.sources.workspace import materialize


def summarize_by_degree(cohort: DataFrame) -> DataFrame:
    """Summarize the decoded cohort's size and scores by education code, label and subtest.

    All statistics ignore nulls, NaN and infinities. The median is exact.
    """
    group_cols = ["education_level", "degree_description", "subtest_id"]
    # The cohort is a small subset of the results, so materializing is cheaper than recomputing it.
    cohort = materialize(
        cohort.select(*group_cols, "user_id", "age", "raw_score", "grand_index")
    )
    participant_stats = cohort.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_participants"),
        F.avg(finite(F.col("age"))).alias("mean_age"),
        F.avg(finite(F.col("grand_index"))).alias("mean_index"),
    )
    histogram = distribution.build_histogram(
        cohort, group_cols, finite(F.col("raw_score"))
    )
    score_stats = (
        distribution.add_cumulative_counts(histogram, group_cols)
        .groupBy(*group_cols)
        .agg(
            distribution.group_mean().alias("mean_score"),
            distribution.sample_deviation().alias("sd_score"),
            distribution.quantile(0.5).alias("median_score"),
        )
    )
    return join_summaries(participant_stats, score_stats, group_cols).select(
        *group_cols,
        "n_rows",
        "n_participants",
        "mean_score",
        "sd_score",
        "median_score",
        "mean_age",
        "mean_index",
    )


def demographic_cube(results: DataFrame) -> DataFrame:
    """Cube row count, exact participant count and mean index by gender, country and education.

    ``totalled`` is a bitmask of the rolled-up dimensions: gender = 4, country = 2, education = 1.

    A built-in cube would shuffle every participant eight times for the distinct count. Instead,
    results are pre-aggregated to at most one row per participant and output group, then
    repartitioned by participant. The eight grouping sets are expanded and counted per partition.
    """
    dimension_bits = {"gender": 4, "country": 2, "education_level": 1}
    grand_index = finite(F.col("grand_index"))
    gender = recode_value(F.col("gender"), GENDER_LABELS).alias("gender")
    participant_totals = results.groupBy(
        "user_id", gender, "country", education_code()
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum(grand_index).alias("index_sum"),
        F.count(grand_index).alias("index_rows"),
    )
    grouping_id = F.col("totalled")
    masked_cols = {
        name: F.when(grouping_id.bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dimension_bits.items()
    }
    return (
        participant_totals.repartition("user_id")
        .withColumn(
            "totalled",
            F.explode(F.sequence(F.lit(0), F.lit(sum(dimension_bits.values())))),
        )
        .withColumns(masked_cols)
        .groupBy("user_id", grouping_id, *dimension_bits)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "index_sum", "index_rows"))
        )
        .groupBy(grouping_id, *dimension_bits)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("user_id").alias("n_participants"),
            F.try_divide(F.sum("index_sum"), F.sum("index_rows")).alias("mean_index"),
        )
    )
