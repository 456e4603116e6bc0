"""Entry points for fitting models on a directory of Parquet tables.

Each function takes a SparkSession and a directory of ``<name>.parquet`` tables. Models and
row-level output are written to ``output_dir``, or to a new directory in the shared workspace.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortmill.models import (
    clipping,
    clusters,
    dropout,
    growth,
    imputation,
    index_model,
    monthly_levels,
    raking,
    regression,
)
from cohortmill.models.store import save_model
from cohortmill.scores.catalogue import load_results_and_catalogue
from cohortmill.sources.parquet import load_table, load_tables, write_parquet
from cohortmill.sources.workspace import resolve_output_folder

TRAIN_BEFORE = date(2024, 10, 1)


def survey_raking_weights(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute weights that match the sample to the population and write the weighted results."""
    results, targets = load_tables(spark, tables_dir, "battery", "weight_targets")
    weights = raking.rake(results, targets)
    write_parquet(
        weights.apply(results),
        resolve_output_folder(spark, "weighted-results", output_dir),
    )
    return weights.cells


def clipped_score_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each subtest's mean and standard deviation after iterative outlier removal."""
    return clipping.compute_clipped_norms(load_table(spark, tables_dir, "battery"))


def adjusted_monthly_levels(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly subtest levels adjusted for participant effects, and write the effects."""
    fit = monthly_levels.fit_monthly_levels(
        *load_results_and_catalogue(spark, tables_dir)
    )
    write_parquet(
        fit.effects, resolve_output_folder(spark, "participant-effects", output_dir)
    )
    return fit.levels


def regression_norms(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress each subtest's score on age, gender and education, and write the residuals."""
    output_path = resolve_output_folder(spark, "expected-scores", output_dir)
    results, catalogue = load_results_and_catalogue(spark, tables_dir)
    return regression.fit_regression_norms(results, catalogue, output_path).coefficients


def grand_index_imputation(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict the composite index from subtest scores for held-out sittings."""
    imputed = index_model.impute_index(
        *load_results_and_catalogue(spark, tables_dir), train_before
    )
    if imputed.model is not None:
        save_model(
            spark,
            resolve_output_folder(spark, "index-model", output_dir),
            imputed.model,
        )
    return imputed.sittings


def score_profile_clusters(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each completed sitting to one of four score profile clusters."""
    assignments, model = clusters.cluster_profiles(
        *load_results_and_catalogue(spark, tables_dir)
    )
    save_model(spark, resolve_output_folder(spark, "profile-model", output_dir), model)
    return assignments


def sitting_dropout_model(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict the dropout probability for held-out sittings."""
    results, catalogue = load_results_and_catalogue(spark, tables_dir)
    forecast = dropout.forecast_dropout(results, catalogue, train_before)
    if forecast.model is not None:
        save_model(
            spark,
            resolve_output_folder(spark, "dropout-model", output_dir),
            forecast.model,
        )
    return forecast.sittings


def imputed_cohort_estimates(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate cohort size and mean score, with uncertainty, after imputing missing answers."""
    output_path = resolve_output_folder(spark, "imputations", output_dir)
    return imputation.estimate_cohort(
        load_table(spark, tables_dir, "battery"), output_path
    ).estimates


def participant_growth_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each returning participant's practice-adjusted index trend to screen for decline."""
    curves, _ = growth.fit_growth_curves(load_table(spark, tables_dir, "battery"))
    return curves
