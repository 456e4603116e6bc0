"""Regression-based norms on age, gender and education, for when norm table cells are too sparse.

Each subtest gets a ridge regression on four common terms and a one-hot encoded education code. The
indicators are mutually exclusive, so they can be eliminated per code in Spark. This leaves four
equations per subtest regardless of the number of codes, and all subtests are fitted in one pass.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import education_code
from cohortmill.functions.logic import sum_of
from cohortmill.functions.numbers import is_plausible_age
from cohortmill.operators.bounded import collect_bounded, create_local_table
from cohortmill.operators.columns import select_columns
from cohortmill.operators.joins import lookup_join
from cohortmill.scores.catalogue import Catalogue, valid_results
from cohortmill.sources.parquet import write_parquet
from cohortmill.sources.workspace import materialize

PENALTY = 1.0
COMMON_TERMS = ("intercept", "age", "age_squared", "female")

_INDICES = range(len(COMMON_TERMS))


@dataclass(frozen=True)
class RegressionNorms:
    """Coefficients per subtest and term, and each fitted result's expected score and residual."""

    coefficients: DataFrame
    residuals: DataFrame


def fit_regression_norms(
    results: DataFrame, catalogue: Catalogue, output_path: str
) -> RegressionNorms:
    """Fit each subtest on the valid results of women and men, and write them with residuals."""
    valid_df = (
        valid_results(results, catalogue)
        .where(is_plausible_age(F.col("age")) & F.col("gender").isin("f", "m"))
        .withColumn("code", education_code())
    )
    x, y = _common_terms(), F.col("raw_score")
    cell_stats = materialize(
        valid_df.groupBy("subtest_id", "code").agg(
            F.count("*").alias("n"),
            F.array(*(F.sum(a * y) for a in x)).alias("xy"),
            F.array(*(F.array(*(F.sum(a * b) for b in x)) for a in x)).alias("xx"),
        )
    )
    # Cross-products with the intercept are plain sums. Rows with a null code have no indicator.
    sum_x = [F.col("xx")[0][i] for i in _INDICES]
    sum_y = F.col("xy")[0]
    elimination_factor = F.when(
        F.col("code").isNotNull(), 1 / (F.col("n") + PENALTY)
    ).otherwise(0.0)

    common_coefs = _solve_common_terms(
        cell_stats, sum_x, sum_y, elimination_factor, len(catalogue.subtests)
    )
    code_effect = (elimination_factor * (sum_y - _dot_common_terms(sum_x))).alias(
        "code_effect"
    )
    joined_df = lookup_join(cell_stats, common_coefs, ["subtest_id"])
    model_df = joined_df.select("subtest_id", "code", "common", code_effect)

    scored_df = (
        lookup_join(valid_df, model_df, ["subtest_id", "code"], nulls_match=True)
        .withColumn("expected_score", _dot_common_terms(x) + F.col("code_effect"))
        .withColumn("residual", y - F.col("expected_score"))
    )
    residuals = write_parquet(
        select_columns(scored_df, [*results.columns, "expected_score", "residual"]),
        output_path,
    )
    fit_metrics = residuals.groupBy("subtest_id").agg(
        F.count("*").alias("n_rows"), F.sqrt(F.avg(F.pow("residual", 2))).alias("rmse")
    )
    coef_by_term = F.map_from_arrays(F.lit(list(COMMON_TERMS)), "common")
    coefficients = common_coefs.select(
        "subtest_id", F.explode(coef_by_term).alias("term", "coefficient")
    ).union(
        model_df.where(F.col("code").isNotNull()).select(
            "subtest_id", F.format_string("education_%d", "code"), "code_effect"
        )
    )
    return RegressionNorms(coefficients.join(fit_metrics, "subtest_id"), residuals)


def _common_terms() -> list[Column]:
    scaled_age = (F.col("age") - 50) / 10
    is_female = (F.col("gender") == "f").cast("double")
    return [F.lit(1.0), scaled_age, scaled_age * scaled_age, is_female]


def _dot_common_terms(values: list[Column]) -> Column:
    return sum_of(F.col("common")[i] * values[i] for i in _INDICES)


def _solve_common_terms(
    cell_stats: DataFrame,
    sum_x: list[Column],
    sum_y: Column,
    elimination_factor: Column,
    n_subtests: int,
) -> DataFrame:
    """Solve each subtest's normal equations for ``common`` after eliminating the indicators."""
    index_pairs = product(_INDICES, _INDICES)
    lhs = [
        F.col("xx")[i][j] - elimination_factor * sum_x[i] * sum_x[j]
        for i, j in index_pairs
    ]
    rhs = [F.col("xy")[i] - elimination_factor * sum_x[i] * sum_y for i in _INDICES]
    equations = cell_stats.groupBy("subtest_id").agg(
        F.array(*map(F.sum, lhs)).alias("left"),
        F.array(*map(F.sum, rhs)).alias("right"),
    )
    ridge = np.diag([0.0 if term == "intercept" else PENALTY for term in COMMON_TERMS])

    def solve(row: Row) -> list[float]:
        return np.linalg.solve(
            np.reshape(row.left, ridge.shape) + ridge, row.right
        ).tolist()

    systems = collect_bounded(equations, n_subtests, "subtests")
    solutions = [(row.subtest_id, solve(row)) for row in systems]
    return create_local_table(
        cell_stats.sparkSession, solutions, "subtest_id bigint, common array<double>"
    )
