"""Entry points for the estimation queries.

Each function takes a SparkSession and a directory of tables stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.cohorts.rules import load_cohorts
from cohortmill.estimates import bootstrap, sketches, weighted
from cohortmill.models.raking import rake
from cohortmill.sources.parquet import load_table, load_tables, write_parquet
from cohortmill.sources.workspace import resolve_output_folder


def approx_participant_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HLL sketches and estimate distinct participants by country and month, with totals."""
    hll_sketches = sketches.participant_sketches(
        load_table(spark, tables_dir, "battery")
    )
    written = write_parquet(
        hll_sketches, resolve_output_folder(spark, "participant-sketches", output_dir)
    )
    return sketches.estimate_participant_counts(written)


def approx_score_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the score percentiles of each subtest, for choosing score thresholds."""
    return sketches.estimate_score_percentiles(load_table(spark, tables_dir, "battery"))


def approx_shared_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find logins whose result count is high enough to indicate a shared account."""
    return sketches.find_shared_logins(load_table(spark, tables_dir, "battery"))


def approx_cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each configured cohort's size from a 10% random sample of the results."""
    results = load_table(spark, tables_dir, "battery")
    return sketches.estimate_cohort_sizes(results, load_cohorts(spark, tables_dir))


def bootstrap_index_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the median index of each education code."""
    return bootstrap.index_intervals(load_table(spark, tables_dir, "battery"))


def weighted_cohort_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the cohort's share and mean index after raking the results to population targets."""
    results, targets = load_tables(spark, tables_dir, "battery", "weight_targets")
    return weighted.weighted_estimates(rake(results, targets).apply(results))
