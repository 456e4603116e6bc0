"""Entry points for the data quality checks on the export.

Each function takes a session and a directory of ``<name>.parquet`` tables.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.cohorts.definition import select_cohort
from cohortmill.quality import monitoring, profiles, records
from cohortmill.scores.catalogue import load_results_and_catalogue
from cohortmill.sources.parquet import load_table, load_tables
from cohortmill.sources.workspace import resolve_output_folder


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each column of the export: null, non-finite and distinct counts, min and max."""
    return profiles.build_column_profile(load_table(spark, tables_dir, "battery"))


def missing_value_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the export's rows for each combination of null columns."""
    return profiles.count_missing_patterns(load_table(spark, tables_dir, "battery"))


def lookup_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the education lookup for missing, duplicate and unlabelled codes."""
    return profiles.audit_lookup_coverage(
        *load_tables(spark, tables_dir, "battery", "degrees")
    )


def latest_results(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the results, then write and return the latest version of each."""
    results = load_table(spark, tables_dir, "battery")
    return records.write_latest_results(
        results, resolve_output_folder(spark, "latest-results", output_dir)
    )


def participant_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current profile for each participant, flagging conflicting answers."""
    return records.build_participant_profiles(load_table(spark, tables_dir, "battery"))


def sitting_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each sitting against the test catalogue."""
    return records.validate_sittings(*load_results_and_catalogue(spark, tables_dir))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute arrival lag per test date and count the results that miss the next daily refresh."""
    return monitoring.compute_arrival_lag(load_table(spark, tables_dir, "battery"))


def cohort_size_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track how arrivals and withdrawals change the cohort size across daily refreshes."""
    results, *other_tables = load_tables(
        spark, tables_dir, "battery", "degrees", "withdrawals"
    )
    return monitoring.build_size_timeline(select_cohort(results), *other_tables)


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute month-over-month score drift for each subtest."""
    return monitoring.compute_score_drift(
        *load_results_and_catalogue(spark, tables_dir)
    )


def equated_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute drift-adjusted score thresholds that are equally strict in every month."""
    return monitoring.compute_equated_thresholds(
        *load_results_and_catalogue(spark, tables_dir)
    )
