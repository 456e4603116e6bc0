"""Tests for the statistical models, using holdout accuracy and recovery of known parameters."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmill.models import queries
from cohortmill.models.clusters import ProfileModel, cluster_profiles
from cohortmill.models.dropout import (
    DropoutModel,
    forecast_dropout,
    evaluate_holdout,
    build_sitting_features,
)
from cohortmill.models.growth import fit_growth_curves
from cohortmill.models.imputation import estimate_cohort, impute_answers
from cohortmill.models.index_model import IndexModel, impute_index
from cohortmill.models.pooling import Estimate, Pooled, pool_estimates
from cohortmill.scores.catalogue import load_results_and_catalogue, sitting_scores
from tests.building import Result, results
from tests.comparing import assert_same_rows

CUTOFF_DATE = date(2024, 10, 1)
NOVEMBER = datetime(2024, 11, 1)
AFTER_CUTOFF_FILTER = "taken_at >= TIMESTAMP_NTZ '2024-10-02'"

ML_QUERIES = [
    queries.grand_index_imputation,
    queries.score_profile_clusters,
    queries.sitting_dropout_model,
    queries.imputed_cohort_estimates,
    queries.participant_growth_curves,
]


@pytest.mark.parametrize("query", ML_QUERIES, ids=lambda query: query.__name__)
def test_outputs_are_finite_for_edge_case_and_empty_tables(
    spark, query, awkward_tables, empty_tables
):
    edge_case_df = query(spark, awkward_tables)
    empty_df = query(spark, empty_tables)
    assert edge_case_df.dtypes == empty_df.dtypes
    rows = edge_case_df.collect() + empty_df.collect()
    float_values = [x for row in rows for x in row if isinstance(x, float)]
    assert float_values and np.isfinite(float_values).all()


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_index_model_halves_baseline_rmse(spark, request, tables):
    results_df, catalogue = load_results_and_catalogue(
        spark, request.getfixturevalue(tables)
    )
    imputed = impute_index(results_df, catalogue, CUTOFF_DATE)
    predictions_pdf = imputed.sittings.toPandas()
    assert predictions_pdf.predicted_index.notna().all()
    errors = predictions_pdf.observed_index - predictions_pdf.predicted_index
    assert imputed.rmse == pytest.approx((errors**2).mean() ** 0.5)
    assert imputed.rmse < imputed.baseline_rmse / 2


def test_saved_index_model_reproduces_predictions_without_holdout_leakage(
    spark, small_tables, tmp_path
):
    results_df, catalogue = load_results_and_catalogue(spark, small_tables)
    columns = ["sitting_id", "predicted_index"]
    predictions_df = queries.grand_index_imputation(
        spark, small_tables, str(tmp_path)
    ).select(columns)
    model = IndexModel.load(spark, str(tmp_path))
    rescored_df = model.predict(sitting_scores(results_df, catalogue.subtests))
    assert_same_rows(
        rescored_df.select(columns).join(predictions_df, "sitting_id", "semi"),
        predictions_df,
    )

    altered_df = results_df.withColumn(
        "grand_index", F.expr(f"if({AFTER_CUTOFF_FILTER}, -5, grand_index)")
    )
    assert_same_rows(
        impute_index(altered_df, catalogue, CUTOFF_DATE).sittings.select(columns),
        predictions_df,
    )


def test_predictions_are_null_without_training_data(spark, catalogue):
    results_df = results(
        spark, [Result(taken_at=NOVEMBER), Result(sitting_id=2, taken_at=None)]
    )
    imputed = impute_index(results_df, catalogue, CUTOFF_DATE)
    forecast = forecast_dropout(results_df, catalogue, CUTOFF_DATE)
    assert_same_rows(imputed.sittings, [(1, 100.0, None), (2, 100.0, None)])
    assert_same_rows(forecast.sittings, [(1, True, None), (2, True, None)])


def test_models_train_on_single_sitting(spark, catalogue):
    results_df = results(
        spark, [Result(), Result(sitting_id=2, taken_at=NOVEMBER, raw_score=None)]
    )
    assert_same_rows(
        impute_index(results_df, catalogue, CUTOFF_DATE).sittings, [(2, 100.0, 100.0)]
    )
    assert (
        0.5
        < forecast_dropout(results_df, catalogue, CUTOFF_DATE).sittings.first()[2]
        <= 1
    )


def test_dropout_model_auc_and_calibration_on_holdout(spark, medium_tables, tmp_path):
    scored_df = queries.sitting_dropout_model(spark, medium_tables, str(tmp_path))
    scored_pdf = scored_df.toPandas()
    probabilities = scored_pdf.dropout_probability.to_numpy()
    positives = probabilities[scored_pdf.unfinished]
    negatives = probabilities[~scored_pdf.unfinished]
    auc = (positives[:, None] > negatives).mean() + (
        positives[:, None] == negatives
    ).mean() / 2
    assert auc > 0.65
    assert scored_pdf.dropout_probability.mean() == pytest.approx(
        scored_pdf.unfinished.mean(), abs=0.04
    )
    assert evaluate_holdout(scored_df).area_under_roc == pytest.approx(auc)

    features_df = build_sitting_features(
        *load_results_and_catalogue(spark, medium_tables)
    )
    rescored_df = DropoutModel.load(spark, str(tmp_path)).predict(features_df)
    assert_same_rows(rescored_df.join(scored_df, "sitting_id", "semi"), scored_df)


def test_dropout_model_learns_signal_from_rarest_country(spark, catalogue):
    countries = [f"c{number}" for number in range(59)] * 30 + ["rare"] * 20
    rows = [
        Result(country=country, sitting_id=sitting_id, subtest_id=subtest_id)
        for sitting_id, country in enumerate(countries)
        for subtest_id in (
            (1,) if country == "rare" or sitting_id % 7 == 0 else (1, 2, 3)
        )
    ]
    holdout_countries = ["rare", "c0", "new"]
    rows += [
        Result(country=c, sitting_id=-i, taken_at=NOVEMBER)
        for i, c in enumerate(holdout_countries, 1)
    ]
    scored_df = forecast_dropout(results(spark, rows), catalogue, CUTOFF_DATE).sittings
    p_unseen, p_common, p_rare = (
        row.dropout_probability for row in scored_df.orderBy("sitting_id").collect()
    )
    assert p_rare > 0.6 and max(p_common, p_unseen) < 0.2


def test_sitting_features_use_only_first_result(spark, catalogue):
    later_rows = [
        Result(subtest_id=2, age=80.0, taken_at=NOVEMBER),
        Result(subtest_id=3, taken_at=None),
    ]
    features_df = build_sitting_features(
        results(spark, [Result(), *later_rows, Result(sitting_id=2)]), catalogue
    )
    assert_same_rows(
        features_df.select("sitting_id", "unfinished"), [(1, False), (2, True)]
    )
    assert features_df.drop("sitting_id", "unfinished").distinct().count() == 1


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_clusters_are_compact_and_numbered_by_size(spark, request, tables, tmp_path):
    tables_dir = request.getfixturevalue(tables)
    results_df, catalogue = load_results_and_catalogue(spark, tables_dir)
    completed_df = sitting_scores(results_df, catalogue.core).dropna()
    assignments_df = queries.score_profile_clusters(spark, tables_dir, str(tmp_path))
    pdf = completed_df.join(assignments_df, "sitting_id", "full").toPandas()

    scores = pdf[[subtest.column for subtest in catalogue.core]]
    z_scores = (scores - scores.mean()) / scores.std()
    centroids = z_scores.groupby(pdf.cluster_no).mean().to_numpy()
    sq_distances = ((z_scores.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    cluster_sizes = np.bincount(pdf.cluster_no).tolist()
    assert len(cluster_sizes) == 4 and cluster_sizes == sorted(
        cluster_sizes, reverse=True
    )
    assert pdf.sq_distance.to_numpy() == pytest.approx(
        sq_distances[pdf.index, pdf.cluster_no]
    )
    assert (sq_distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.98
    assert pdf.sq_distance.sum() <= 0.6 * (z_scores**2).to_numpy().sum()

    reassigned_df = ProfileModel.load(spark, str(tmp_path)).assign(completed_df)
    expected = zip(
        pdf.sitting_id, sq_distances.argmin(axis=1).tolist(), sq_distances.min(axis=1)
    )
    assert_same_rows(reassigned_df, expected)


def test_clustering_cost_is_stable_across_seeds(spark, medium_tables):
    results_df, catalogue = load_results_and_catalogue(spark, medium_tables)
    fits = [cluster_profiles(results_df, catalogue, seed=seed) for seed in range(3)]
    costs = [
        assignments_df.agg(F.sum("sq_distance")).first()[0]
        for assignments_df, _ in fits
    ]
    assert max(costs) < 1.01 * min(costs)


def test_two_distinct_score_profiles_form_two_clusters(spark, catalogue):
    rows = [
        Result(
            sitting_id=sitting_id,
            subtest_id=subtest_id,
            raw_score=400.0 if sitting_id else 300.0,
        )
        for sitting_id in range(3)
        for subtest_id in (1, 2, 3)
    ]
    assignments_df, _ = cluster_profiles(results(spark, rows), catalogue)
    assert_same_rows(assignments_df, [(0, 1, 0.0), (1, 0, 0.0), (2, 0, 0.0)])


def test_imputation_recovers_cohort_statistics_from_masked_data(
    spark, tmp_path, as_if_large
):
    rng = np.random.default_rng(0)
    masked_rows, cohort_scores = [], []
    for i in range(4000):
        is_high_scorer = rng.random() < 0.5
        row = Result(
            age=float(rng.choice([25, 30, 45, 60])),
            gender=str(rng.choice(["f", "m"])),
            education_level=(
                7.0 if rng.random() < (0.8 if is_high_scorer else 0.2) else 4.0
            ),
            raw_score=float(rng.integers(10, 90) + (500 if is_high_scorer else 300)),
            user_id=i,
            result_id=i,
            sitting_id=i,
        )
        if row.age > 30 and row.gender == "f" and row.education_level > 6:
            cohort_scores.append(row.raw_score)
        masked_columns = [
            c
            for c in ("age", "gender", "education_level")
            if is_high_scorer and rng.random() < 0.3
        ]
        masked_rows.append(row._replace(**dict.fromkeys(masked_columns)))

    imputed = estimate_cohort(results(spark, masked_rows), str(tmp_path / "filled"))
    estimates = {row.estimand: row for row in imputed.estimates.collect()}
    ground_truth = {
        "cohort_size": len(cohort_scores),
        "mean_score": np.mean(cohort_scores),
    }
    for estimand, true_value in ground_truth.items():
        pooled = estimates[estimand]
        assert abs(pooled.estimate - true_value) < 3 * pooled.std_error
        assert abs(pooled.complete_case - true_value) > 3 * pooled.std_error

    imputed_rows = imputed.filled.collect()
    assert len(imputed_rows) == 10 * sum(None in row[:7] for row in masked_rows)
    for row in imputed_rows:
        for column in ("age", "gender", "education_level"):
            assert row[column] is not None
            assert getattr(masked_rows[row.result_id], column) in (None, row[column])


def test_imputed_values_match_known_participant_and_sitting_values(spark, tmp_path):
    rows = [Result(user_id, sitting_id=user_id) for user_id in range(10, 40)]
    rows += [Result(1, gender="m", country="CA"), Result(1, gender=None, sitting_id=2)]
    rows += [Result(2, gender=gender, sitting_id=3) for gender in ("x", None)]
    rows += [Result(2, sitting_id=4)]
    imputed_df = estimate_cohort(results(spark, rows), str(tmp_path)).filled
    assert_same_rows(
        imputed_df.select("user_id", "gender").distinct(), [(1, "m"), (2, "x")]
    )


def test_duplicate_participant_rows_do_not_reduce_standard_error(spark, tmp_path):
    rows = [Result(user_id, raw_score=310.0 + user_id) for user_id in range(30)]
    estimates_df = estimate_cohort(results(spark, rows * 9), str(tmp_path)).estimates
    std_error = estimates_df.where("estimand = 'mean_score'").first().std_error
    assert std_error == pytest.approx(np.std(range(30), ddof=1) / 30**0.5)


def test_pooled_confidence_interval_uses_students_t():
    pooled = pool_estimates(
        [Estimate(float(value)) for value in range(10)] + [Estimate(None)]
    )
    assert (pooled.estimate, pooled.n_imputations) == (4.5, 10)
    assert pooled.std_error**2 == pytest.approx(1.1 * np.var(range(10), ddof=1))
    assert (pooled.ci_high - 4.5) / pooled.std_error == pytest.approx(2.262, abs=0.001)
    assert pool_estimates([Estimate(1.0), Estimate(None)]) == Pooled(n_imputations=1)


def test_sitting_is_imputed_consistently_from_narrowest_nonempty_donor_pool(spark):
    donors = [Result(age=float(age)) for age in range(20, 60)] + [
        Result(age=90.0, gender="m")
    ]
    female_rows = [
        Result(age=None, sitting_id=2, subtest_id=subtest_id)
        for subtest_id in (1, 2, 3)
    ]
    male_outlier_row = Result(age=None, gender="m", sitting_id=3, raw_score=5.0)
    unmatched_row = Result(age=None, gender="x", sitting_id=4)
    results_df = results(
        spark, [*donors, *female_rows, male_outlier_row, unmatched_row]
    )
    ages = (
        impute_answers(results_df)
        .toPandas()
        .groupby(["sitting_id", "imputation_no"])
        .age
    )

    assert ages.nunique().tolist() == [1] * 30
    assert ages.first()[2].nunique() > 1 and ages.first()[2].max() < 60
    assert set(ages.first()[3]) == {90.0}


def test_trend_ranking_is_preserved_when_noise_dominates(spark):
    rows = [
        Result(
            user_id,
            grand_index=index,
            sitting_id=day,
            taken_at=NOVEMBER + timedelta(days=day),
        )
        for user_id in range(20)
        for day, index in enumerate(
            [100.0, 100.0 + 9 * (-1) ** user_id, 100.0 + user_id / 10]
        )
    ]
    curves = fit_growth_curves(results(spark, rows))[0].orderBy("trend").collect()
    assert [row.user_id for row in curves] == list(range(20))
    assert all(0 < row.reliability < 0.2 and not row.declining for row in curves)


def test_growth_curves_separate_practice_effect_from_trend_and_apply_shrinkage(spark):
    rng = np.random.default_rng(0)
    true_trends, rows = rng.normal(-1, 6, 1500), []
    for user_id, trend in enumerate(true_trends):
        intercept = rng.normal(100, 15)
        days = np.sort(rng.choice(360, rng.integers(2, 7), replace=False))
        for visit, day in enumerate(days.tolist()):
            index = (
                intercept
                + trend * day / 365.25
                + [0, 4, 6, 7, 7, 7][visit]
                + rng.normal(0, 2)
            )
            taken_at = datetime(2024, 1, 1) + timedelta(days=day)
            rows.append(
                Result(
                    user_id, grand_index=index, sitting_id=len(rows), taken_at=taken_at
                )
            )
    shared_account_rows = [
        Result(
            -1, 20.0 + i % 50, grand_index=200.0 - i, sitting_id=-i, taken_at=taken_at
        )
        for i, taken_at in ((i, NOVEMBER + timedelta(hours=i)) for i in range(1, 150))
    ]
    curves_df, population = fit_growth_curves(
        results(spark, rows + shared_account_rows + [Result(-2, sitting_id=-999)])
    )

    assert population.practice_gains == pytest.approx([4, 2, 1, 0], abs=0.6)
    assert population.trend == pytest.approx(-1, abs=3 * population.trend_error)
    assert population.sitting_variance == pytest.approx(4, rel=0.1)
    assert population.trend_variance == pytest.approx(36, rel=0.2)

    curves_pdf = curves_df.toPandas().set_index("user_id").sort_index()
    assert curves_pdf.likely_shared[-1] and not curves_pdf.declining[-1]
    participants_pdf = curves_pdf.drop(-1)
    assert participants_pdf.index.tolist() == list(range(1500))
    errors = participants_pdf.trend - true_trends
    raw_errors = participants_pdf.raw_trend - true_trends
    assert np.mean(errors**2) < min(np.mean(raw_errors**2), 25)
    assert (abs(errors) < 1.96 * participants_pdf.trend_error).mean() == pytest.approx(
        0.95, abs=0.03
    )
    assert (
        participants_pdf.declining.sum() > 30
        and (true_trends[participants_pdf.declining] < 0).mean() > 0.9
    )
