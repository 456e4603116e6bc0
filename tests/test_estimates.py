"""Tests that estimates match exact results within their stated error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmill.estimates import bootstrap, queries, sketches, weighted
from cohortmill.models.raking import rake
from cohortmill.operators.bounded import create_local_table
from cohortmill.sources.parquet import load_tables
from cohortmill.sql_definitions import load_sql_definition
from tests.building import Result, results
from tests.comparing import assert_same_rows, open_tables


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(tables_dir, sql):
    return open_tables(tables_dir).sql(sql).fetchall()


def test_participant_counts_are_within_five_percent(spark, tables_dir):
    expected = run_reference_query(
        tables_dir,
        """SELECT ['country_month', 'country', 'month', 'all'][1 + grouping(country, taken_month)],
                  country, taken_month, count(*), count(DISTINCT user_id)
           FROM (SELECT *, date_trunc('month', taken_at)::DATE AS taken_month FROM battery)
           WHERE user_id IS NOT NULL GROUP BY CUBE (country, taken_month) HAVING count(*) > 0""",
    )
    actual = {
        row[:3]: row
        for row in queries.approx_participant_counts(spark, tables_dir).collect()
    }
    assert len(actual) == len(expected)
    for *group_key, n_rows, n_participants in expected:
        assert actual[tuple(group_key)].n_rows == n_rows
        assert actual[tuple(group_key)].participants == pytest.approx(
            n_participants, rel=0.05, abs=2
        )


def test_merged_sketches_count_distinct_participants_across_batches(spark):
    batches = [
        results(spark, [Result(user_id=u) for u in user_ids])
        for user_ids in ([1, 2], [2, 3])
    ]
    first_df, second_df = map(sketches.participant_sketches, batches)
    total = (
        sketches.estimate_participant_counts(first_df.union(second_df))
        .where("grain = 'all'")
        .first()
    )
    assert (total.n_rows, total.participants) == (4, 3)


def test_percentiles_are_observed_scores_within_rank_tolerance(spark, tables_dir):
    sql = "SELECT subtest_id, list(raw_score) FROM battery WHERE isfinite(raw_score) GROUP BY ALL"
    scores = {
        subtest: np.array(values)
        for subtest, values in run_reference_query(tables_dir, sql)
    }
    rows = queries.approx_score_percentiles(spark, tables_dir).collect()
    assert {row[:2] for row in rows} == {
        (s, pct) for s in scores for pct in range(1, 100)
    }
    for subtest, pct, n_rows, score in rows:
        values, rank, tolerance = (
            scores[subtest],
            pct / 100 * n_rows,
            0.002 * n_rows + 1,
        )
        assert n_rows == len(values) and score in values
        assert (values < score).sum() <= rank + tolerance and (
            values <= score
        ).sum() >= rank - tolerance


def test_shared_logins_have_at_least_half_a_percent_of_rows(spark, tables_dir):
    expected = run_reference_query(
        tables_dir,
        """SELECT user_id, count(*) AS n, sum(n) OVER () AS total FROM battery
           WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY 200 * n >= total""",
    )
    assert sorted(queries.approx_shared_logins(spark, tables_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("is_shared", ["id < 1000", "id >= 199000", "id % 200 = 0"])
def test_shared_login_at_threshold_is_detected_regardless_of_partitioning(
    spark, is_shared
):
    user_id_col = F.when(F.expr(is_shared), -1).otherwise(F.col("id")).alias("user_id")
    logins_df = spark.range(200_000, numPartitions=20).select(user_id_col)
    assert sketches.find_shared_logins(logins_df).collect() == [(-1, 1000, 200_000)]


def test_cohort_sizes_are_within_five_standard_errors(spark, tables_dir):
    members_sql = load_sql_definition("cohort_members")
    exact_sizes = dict(
        run_reference_query(
            tables_dir,
            f"SELECT cohort_name, count(*) FROM ({members_sql}) GROUP BY ALL",
        )
    )
    rows = queries.approx_cohort_sizes(spark, tables_dir).collect()
    cohort_names = run_reference_query(
        tables_dir, "SELECT cohort_name FROM cohort_rules"
    )
    assert sorted(row[:1] for row in rows) == sorted(cohort_names)
    for name, n_sampled, estimate, std_error in rows:
        exact_size = exact_sizes.get(name, 0)
        assert (estimate, std_error) == (10 * n_sampled, math.sqrt(90 * n_sampled))
        assert n_sampled <= exact_size and abs(
            estimate - exact_size
        ) <= 30 + 15 * math.sqrt(exact_size)


def test_bootstrap_intervals_have_exact_median_and_expected_bounds(spark, tables_dir):
    expected = run_reference_query(
        tables_dir,
        """SELECT code, list(value) FROM (
               SELECT TRY_CAST(trunc(education_level) AS INT) AS code, avg(grand_index) AS value
               FROM battery WHERE user_id IS NOT NULL AND isfinite(grand_index)
               GROUP BY code, user_id
           ) GROUP BY code""",
    )
    intervals_df = queries.bootstrap_index_intervals(spark, tables_dir)
    actual = {row[0]: row[1:] for row in intervals_df.collect()}
    assert len(actual) == len(expected)
    for code, values in expected:
        n, median, ci_low, ci_high = actual[code]
        assert (n, median) == (len(values), pytest.approx(np.median(values)))
        assert min(values) - 1e-9 <= ci_low <= ci_high <= max(values) + 1e-9
        if n >= 30:
            bounds = np.quantile(
                values, 0.5 + np.array([-1.7, -0.4, 0.4, 1.7]) / math.sqrt(n)
            )
            assert (
                bounds[0] <= ci_low <= bounds[1] and bounds[2] <= ci_high <= bounds[3]
            )


@pytest.mark.parametrize("coverage", [0.3, 0.9])
def test_bootstrap_intervals_match_explicit_resampling(spark, as_if_large, coverage):
    rng = np.random.default_rng(0)
    sizes = [1, 2, 3, 40, 41]
    rows = [(n, unit, float(unit)) for n in sizes for unit in range(n)]
    df = create_local_table(spark, rows, "size int, unit int, value double")
    intervals_df = bootstrap.median_intervals(
        df, ["size"], "unit", 10_000, coverage=coverage
    )
    for row in intervals_df.collect():
        medians = np.median(rng.integers(0, row.n, (50_000, row.n)), axis=1)
        expected = np.quantile(medians, [(1 - coverage) / 2, (1 + coverage) / 2])
        assert [row.ci_low, row.ci_high] == pytest.approx(
            expected, abs=0.5 if row.n > 3 else 0
        )


def test_weighted_estimates_match_reference_from_row_level_residuals(spark, tables_dir):
    results_df, targets_df = load_tables(spark, tables_dir, "battery", "weight_targets")
    is_member = "gender = 'f' AND country = 'US' AND age > 30 AND education_level > 6"
    pdf = (
        rake(results_df, targets_df)
        .apply(results_df)
        .dropna(subset=["user_id", "weight"])
        .withColumn("member", F.expr(f"({is_member} AND raw_score > 300) IS TRUE"))
        .toPandas()
    )
    finite_index = pdf.grand_index.where(np.isfinite(pdf.grand_index))
    estimands = {
        "cohort_share": pdf.member * 1.0,
        "cohort_mean_index": finite_index.where(pdf.member),
        "overall_mean_index": finite_index,
    }

    def compute_estimate(values):
        if values.isna().all():
            return 0, None, None, None
        weights = pdf.weight[values.notna()]
        n_users = pdf.user_id.nunique()
        weighted_mean = np.average(values.dropna(), weights=weights)
        residuals = (weights * (values - weighted_mean)).groupby(pdf.user_id).sum()
        std_error = (
            math.sqrt(n_users / (n_users - 1) * (residuals**2).sum()) / weights.sum()
        )
        return (
            pdf.user_id[values.notna()].nunique(),
            values.mean(),
            weighted_mean,
            std_error,
        )

    expected = [(name, *compute_estimate(values)) for name, values in estimands.items()]
    assert_same_rows(queries.weighted_cohort_estimates(spark, tables_dir), expected)


def test_duplicate_participant_results_do_not_reduce_standard_error(spark):
    def compute_std_error(n_copies):
        rows = [
            Result(user_id, grand_index=90.0 + user_id) for user_id in range(9)
        ] * n_copies
        estimates_df = weighted.weighted_estimates(
            results(spark, rows).selectExpr("*", "2 AS weight")
        )
        return estimates_df.where("estimand = 'overall_mean_index'").first().std_error

    assert (
        compute_std_error(1)
        == pytest.approx(compute_std_error(5))
        == np.std(range(9), ddof=1) / 3
    )
