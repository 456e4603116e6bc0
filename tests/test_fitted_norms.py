"""Tests that models with a unique solution match in-memory reference implementations."""

import numpy as np
import pandas as pd
import pytest

from cohortmill.models import queries
from cohortmill.models.clipping import compute_clipped_norms
from cohortmill.models.monthly_levels import fit_monthly_levels
from cohortmill.models.raking import rake
from cohortmill.scores.catalogue import load_results_and_catalogue
from cohortmill.scores.queries import general_factor_loadings
from cohortmill.scores.structure import compute_general_factor_loadings
from cohortmill.sql_definitions import load_sql_definition
from tests.building import Result, results, table
from tests.comparing import assert_same_rows, open_tables

VALID_RESULTS_SQL = f"({load_sql_definition('valid_results')})"


@pytest.fixture(params=["small_tables", "awkward_tables", "empty_tables"])
def tables_dir(request):
    if request.param == "awkward_tables":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def query_to_pandas(tables_dir, sql):
    relation = open_tables(tables_dir).sql(sql)
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def ridge(design, target, penalties):
    design = np.asarray(design, dtype=float)
    return np.linalg.solve(
        design.T @ design + np.diag(penalties), design.T @ np.asarray(target)
    )


def clip(scores):
    inliers, n_iterations = np.array(scores), 0
    while (
        len(inliers) > 1
        and (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any()
    ):
        inliers = inliers[~is_outlier]
        n_iterations = n_iterations + 1
    stddev = inliers.std(ddof=1) if len(inliers) > 1 else None
    return (
        len(scores),
        len(inliers),
        n_iterations,
        inliers.mean(),
        stddev,
        inliers.min(),
        inliers.max(),
    )


def test_clipped_norms_match_in_memory_sigma_clipping(spark, tables_dir):
    sql = """SELECT subtest_id, list(raw_score) FROM battery
             WHERE subtest_id IS NOT NULL AND isfinite(raw_score) GROUP BY ALL"""
    subtest_scores = open_tables(tables_dir).sql(sql).fetchall()
    expected = [(subtest, *clip(scores)) for subtest, scores in subtest_scores]
    assert_same_rows(queries.clipped_score_norms(spark, tables_dir), expected)


def test_clipping_handles_single_constant_and_extreme_scores(spark):
    skewed_scores = [1e6 + i / 8 for i in range(40)] + [
        10.0**power for power in range(8, 60, 4)
    ]
    subtest_scores = {1: [5.0], 2: [0.1] * 7, 3: skewed_scores}
    rows = [
        Result(subtest_id=s, raw_score=score)
        for s in subtest_scores
        for score in subtest_scores[s]
    ]
    expected = [(subtest, *clip(scores)) for subtest, scores in subtest_scores.items()]
    assert_same_rows(compute_clipped_norms(results(spark, rows)), expected)


def test_raking_matches_row_level_iterative_proportional_fitting(
    spark, tables_dir, tmp_path
):
    traits = ["gender", "country", "age_decade"]
    targets_pdf = query_to_pandas(
        tables_dir, "SELECT * FROM weight_targets WHERE population > 0"
    )
    margins = {
        t: targets_pdf[targets_pdf.trait == t].set_index("category").population
        for t in traits
    }
    results_pdf = query_to_pandas(
        tables_dir,
        """SELECT gender, country, CASE WHEN age BETWEEN 0 AND 120
                  THEN (floor(age / 10) * 10)::INT::VARCHAR END AS age_decade FROM battery""",
    )
    is_eligible = np.all(
        [results_pdf[t].isin(margins[t].index) for t in traits], axis=0
    )
    eligible_pdf = results_pdf[is_eligible].assign(w=1.0)
    for trait in traits * 50:
        populations = margins[trait][eligible_pdf[trait].unique()]
        target_totals = eligible_pdf[trait].map(
            len(eligible_pdf) * populations / populations.sum()
        )
        eligible_pdf["w"] *= target_totals / eligible_pdf.groupby(trait).w.transform(
            "sum"
        )
    cells = eligible_pdf.groupby(traits)
    expected = [(g, c, int(d), len(cell), cell.w.mean()) for (g, c, d), cell in cells]

    output_dir = str(tmp_path / "weighted")
    assert_same_rows(
        queries.survey_raking_weights(spark, tables_dir, output_dir), expected
    )
    weights = [row.weight for row in spark.read.parquet(output_dir).collect()]
    assert (len(weights), weights.count(None)) == (
        len(results_pdf),
        len(results_pdf) - len(eligible_pdf),
    )
    assert sum(filter(None, weights)) == pytest.approx(len(eligible_pdf))


def test_raking_reports_infeasible_targets(spark):
    results_df = results(spark, [Result(), Result(gender="m", country="CA")])
    targets = [("gender", "f", 1), ("gender", "m", 1), ("age_decade", "40", 1)]
    targets += [("country", "US", 3), ("country", "CA", 1)]
    assert rake(
        results_df, table(spark, "weight_targets", targets)
    ).largest_gap == pytest.approx(0.5)


def test_monthly_levels_and_effects_match_closed_form_ridge_solution(spark, tables_dir):
    results_pdf = query_to_pandas(
        tables_dir,
        f"""SELECT subtest_id, user_id, date_trunc('month', taken_at)::DATE AS month, raw_score
            FROM {VALID_RESULTS_SQL} WHERE user_id IS NOT NULL AND taken_at IS NOT NULL""",
    )
    expected_levels, expected_effects = [], []
    for subtest, scores in results_pdf.groupby("subtest_id"):
        month_dummies, user_dummies = pd.get_dummies(scores.month), pd.get_dummies(
            scores.user_id
        )
        penalties = [0] * month_dummies.shape[1] + [1] * user_dummies.shape[1]
        coefs = ridge(
            np.hstack([month_dummies, user_dummies]), scores.raw_score, penalties
        )
        for (month, month_scores), level in zip(scores.groupby("month"), coefs):
            expected_levels.append(
                (
                    subtest,
                    month,
                    len(month_scores),
                    month_scores.raw_score.mean(),
                    level,
                )
            )
        expected_effects += [
            (subtest, *pair)
            for pair in zip(user_dummies.columns, coefs[month_dummies.shape[1] :])
        ]

    fit = fit_monthly_levels(*load_results_and_catalogue(spark, tables_dir))
    assert fit.converged
    assert_same_rows(fit.effects.drop("n_rows"), expected_effects, tolerance=1e-7)
    assert_same_rows(
        queries.adjusted_monthly_levels(spark, tables_dir), expected_levels
    )


def test_regression_norms_match_closed_form_ridge_solution(spark, tables_dir, tmp_path):
    results_pdf = query_to_pandas(
        tables_dir,
        f"""SELECT subtest_id, raw_score, 1 AS intercept, (v.age - 50) / 10 AS age,
                   pow((v.age - 50) / 10, 2) AS age_squared, gender = 'f' AS female,
                   'education_' || TRY_CAST(trunc(education_level) AS INT) AS code
            FROM {VALID_RESULTS_SQL} v WHERE v.age BETWEEN 0 AND 120 AND gender IN ('f', 'm')""",
    )
    expected = []
    for subtest, scores in results_pdf.groupby("subtest_id"):
        base_features = scores[["intercept", "age", "age_squared", "female"]]
        design = base_features.join(pd.get_dummies(scores.code))
        coefs = ridge(design, scores.raw_score, [0] + [1] * (design.shape[1] - 1))
        rmse = np.sqrt(np.mean((scores.raw_score - design.astype(float) @ coefs) ** 2))
        expected += [
            (subtest, *pair, len(scores), rmse) for pair in zip(design.columns, coefs)
        ]

    output_dir = str(tmp_path / "residuals")
    assert_same_rows(
        queries.regression_norms(spark, tables_dir, output_dir),
        expected,
        tolerance=1e-7,
    )
    residuals_df = spark.read.parquet(output_dir)
    assert residuals_df.where(
        "abs(raw_score - expected_score - residual) < 1e-9"
    ).count() == len(results_pdf)


def test_factor_loadings_match_svd_of_correlation_matrix(spark, tables_dir):
    scores_pdf = query_to_pandas(
        tables_dir,
        f"""SELECT sitting_id, subtest_id, CASE WHEN lower_is_better THEN -score ELSE score END AS x
            FROM ({load_sql_definition("sitting_scores")}) WHERE is_core""",
    )
    wide_pdf = scores_pdf.pivot(
        index="sitting_id", columns="subtest_id", values="x"
    ).dropna()
    expected = []
    if len(wide_pdf):
        corr_matrix = wide_pdf.corr().to_numpy()
        k = wide_pdf.shape[1]
        eigenvectors, eigenvalues, _ = np.linalg.svd(corr_matrix)
        loadings = (
            eigenvectors[:, 0]
            * np.sqrt(eigenvalues[0])
            * np.sign(eigenvectors[:, 0].sum())
        )
        alpha = k / (k - 1) * (1 - k / corr_matrix.sum())
        expected = [
            (s, len(wide_pdf), x, eigenvalues[0] / k, alpha)
            for s, x in zip(wide_pdf.columns, loadings)
        ]
    assert_same_rows(general_factor_loadings(spark, tables_dir), expected)


def test_factor_loadings_are_empty_when_a_subtest_has_zero_variance(spark, catalogue):
    rows = [
        Result(
            sitting_id=sitting,
            subtest_id=subtest,
            raw_score=300.0 + sitting * (subtest - 1),
        )
        for sitting in range(5)
        for subtest in (1, 2, 3)
    ]
    assert compute_general_factor_loadings(results(spark, rows), catalogue).isEmpty()
