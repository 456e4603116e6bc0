"""Queries for cohort selection, decoding and study reports.

Each function takes a Spark session and a directory of tables stored as ``<name>.parquet``.
"""

import secrets

from pyspark.sql import DataFrame, SparkSession

from cohortmill.cohorts import controls, description, design, release, retention, rules
from cohortmill.cohorts.definition import (
    GENDER_LABELS,
    MAIN_STUDY,
    VALIDATION_COLUMNS,
    attach_degrees,
    decode,
    build_decoded_cohort,
    education_code,
    select_cohort,
)
from cohortmill.operators import columns
from cohortmill.operators.filters import GreaterThan, Equals
from cohortmill.operators.joins import lookup_join
from cohortmill.operators.sampling import stratified_sample
from cohortmill.sources.parquet import load_table, load_tables
from cohortmill.sources.workspace import resolve_output_folder

PSEUDONYM_SECRET = "spark.cohortmill.pseudonymSecret"


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter results by the main study's equality criteria on gender and country."""
    equality_criteria = [
        criterion for criterion in MAIN_STUDY if isinstance(criterion, Equals)
    ]
    return select_cohort(load_table(spark, tables_dir, "battery"), equality_criteria)


def filter_greater_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the results above the main study's age, education and score thresholds."""
    threshold_criteria = [
        criterion for criterion in MAIN_STUDY if isinstance(criterion, GreaterThan)
    ]
    return select_cohort(load_table(spark, tables_dir, "battery"), threshold_criteria)


def cohort_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the results that meet all five criteria of the main study, without decoding."""
    return select_cohort(load_table(spark, tables_dir, "battery"))


def recode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all results with gender codes mapped to labels."""
    return columns.recode(
        load_table(spark, tables_dir, "battery"), "gender", GENDER_LABELS
    )


def cast_join_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all results with ``education_level`` truncated to the lookup's integer join key."""
    return columns.cast_key(load_table(spark, tables_dir, "battery"), "education_level")


def lookup_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join results to the education lookup. Unmatched codes get a null ``description``."""
    degrees = load_table(spark, tables_dir, "degrees")
    return lookup_join(
        cast_join_key(spark, tables_dir), degrees, ["education_level"], "left"
    )


def rename_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all results with the lookup label renamed to ``degree_description`` for publishing."""
    return attach_degrees(*load_tables(spark, tables_dir, "battery", "degrees"))


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the validation columns from the decoded cohort."""
    cohort = build_decoded_cohort(*load_tables(spark, tables_dir, "battery", "degrees"))
    return columns.select_columns(cohort, VALIDATION_COLUMNS)


def decode_all_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode gender and education for all results, including those the cohort filter excludes."""
    return decode(*load_tables(spark, tables_dir, "battery", "degrees"))


def cohort_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report result and participant attrition per criterion, for the study's flow chart."""
    return design.attrition(load_table(spark, tables_dir, "battery"))


def cohort_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the cohort size for each combination of age, education and score thresholds."""
    return design.threshold_sweep(load_table(spark, tables_dir, "battery"))


def cohort_spelling_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count results excluded from the cohort only by the spelling of gender or country."""
    return design.count_spelling_exclusions(load_table(spark, tables_dir, "battery"))


def multi_cohort_extract(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and decode every configured cohort, writing each to its own directory."""
    results, degrees = load_tables(spark, tables_dir, "battery", "degrees")
    cohorts = rules.load_cohorts(spark, tables_dir)
    output_path = resolve_output_folder(spark, "cohorts", output_dir)
    return rules.extract_cohorts(results, cohorts, degrees, output_path).rows


def cohort_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the participant overlap for each pair of cohorts."""
    results = load_table(spark, tables_dir, "battery")
    return rules.cohort_overlap(results, rules.load_cohorts(spark, tables_dir))


def cohort_summary_by_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the cohort's size and scores by degree and subtest."""
    cohort = build_decoded_cohort(*load_tables(spark, tables_dir, "battery", "degrees"))
    return description.summarize_by_degree(cohort)


def cohort_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report participant retention and scores in the months after cohort entry."""
    return retention.follow_up(load_table(spark, tables_dir, "battery"))


def return_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a survival analysis of time to second sitting, by participant age."""
    return retention.return_survival(load_table(spark, tables_dir, "battery"))


def demographic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cube row count, participant count and mean index by gender, country and education."""
    return description.demographic_cube(load_table(spark, tables_dir, "battery"))


def matched_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each cohort participant to a male control with the same education and nearest age."""
    return controls.match_controls(load_table(spark, tables_dir, "battery"))


def matched_index_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the mean index of the cohort and its matched controls, and report match quality."""
    results = load_table(spark, tables_dir, "battery")
    return controls.compare_matched_pairs(results, controls.match_controls(results))


def deidentified_release(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the de-identified CSV release for external researchers, enforcing k-anonymity (k=5).

    Pseudonyms are keyed by the ``spark.cohortmill.pseudonymSecret`` config. If it is unset, an
    ephemeral random secret is used, so the release cannot be linked to any other.
    """
    secret = spark.conf.get(PSEUDONYM_SECRET, None) or secrets.token_hex()
    results = load_table(spark, tables_dir, "battery")
    output_path = resolve_output_folder(spark, "release", output_dir)
    return release.write_release(results, secret.encode(), output_path).rows


def stratified_review_sample(
    spark: SparkSession, tables_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible cohort sample for manual review (default: ten per education code)."""
    cohort = select_cohort(load_table(spark, tables_dir, "battery"))
    review_df = cohort.select(
        education_code(), "user_id", "result_id", "age", "raw_score"
    )
    return stratified_sample(review_df, ["education_level"], size, seed)
