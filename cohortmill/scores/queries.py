"""Entry points for the psychometric queries.

Each function takes a Spark session and a directory of input tables stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.scores import change, comparisons, norms, structure
from cohortmill.scores.catalogue import load_results_and_catalogue


def score_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each subtest's score distribution by age decade and gender."""
    return norms.build_norm_table(*load_results_and_catalogue(spark, tables_dir))


def normed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid result's age-normed standard score and percentile rank."""
    return norms.compute_normed_scores(*load_results_and_catalogue(spark, tables_dir))


def sitting_composites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per sitting with a standard score for each skill area."""
    return norms.compute_sitting_composites(
        *load_results_and_catalogue(spark, tables_dir)
    )


def subtest_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the Pearson and Spearman correlations for each pair of subtests."""
    return structure.compute_subtest_correlations(
        *load_results_and_catalogue(spark, tables_dir)
    )


def general_factor_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the core subtests' first principal component loadings and internal consistency."""
    return structure.compute_general_factor_loadings(
        *load_results_and_catalogue(spark, tables_dir)
    )


def retest_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each subtest's test-retest reliability and mean scores on the first two attempts."""
    return change.compute_retest_reliability(
        *load_results_and_catalogue(spark, tables_dir)
    )


def reliable_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the change from first to second attempt, accounting for practice and chance."""
    return change.compute_reliable_change(
        *load_results_and_catalogue(spark, tables_dir)
    )


def score_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each participant's numbered attempts with baseline, previous and best scores."""
    return change.compute_score_trajectories(
        *load_results_and_catalogue(spark, tables_dir)
    )


def gender_score_contrasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare women's and men's scores within each subtest and education code."""
    return comparisons.compute_gender_contrasts(
        *load_results_and_catalogue(spark, tables_dir)
    )


def best_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten participants per subtest and country."""
    return comparisons.get_top_scorers(*load_results_and_catalogue(spark, tables_dir))
