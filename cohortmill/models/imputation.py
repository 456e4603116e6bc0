"""Estimate cohort size and mean score with multiple imputation of age, gender and education.

A missing answer fails the cohort's criteria, which undercounts the cohort and may bias its mean.
Missing values are therefore imputed several times and the estimates are pooled (Rubin, 1987).

A value reported consistently in other results of the same participant, or failing that the same
sitting, is copied directly. The rest are imputed from the joint distribution of the three answers,
conditional on subtest and score band, as estimated from the complete results.

Each sitting samples its missing answers from a *donor pool* of complete results that match on its
observed answers and on one of its scores. Each imputation first resamples the pools, so that the
pooled standard error includes model uncertainty (the approximate Bayesian bootstrap of
Rubin and Schenker, 1986). Answers are assumed to be missing at random.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import MAIN_STUDY
from cohortmill.functions.draws import uniform
from cohortmill.functions.logic import all_of
from cohortmill.functions.numbers import finite
from cohortmill.functions.ratios import ratio, ratio_error
from cohortmill.models.pooling import Estimate, pool_estimates
from cohortmill.operators.bounded import collect_bounded, create_local_table
from cohortmill.operators.filters import Criteria, filter_rows
from cohortmill.operators.joins import lookup_join, summary_join
from cohortmill.operators.ordered import next_value, running_sum, add_window_measures
from cohortmill.operators.sizing import materialise
from cohortmill.sources.parquet import write_parquet
from cohortmill.sources.workspace import materialize

IMPUTATIONS = 10
IMPUTED_COLUMNS = ("age", "gender", "education_level")
AGE_BAND = 10
SCORE_BAND = 100

_PASSTHROUGH_COLUMNS = ("result_id", "sitting_id", "user_id", "subtest_id", "raw_score")
_RESPONDENT_KEY = ("sitting", *IMPUTED_COLUMNS)
_POOLED_SCHEMA = (
    "estimand string, complete_case double, estimate double, std_error double, ci_low double, "
    "ci_high double, within_variance double, between_variance double, n_imputations int"
)


@dataclass(frozen=True)
class ImputedEstimates:
    """The pooled estimates and the imputed rows from each imputation."""

    estimates: DataFrame
    filled: DataFrame


def estimate_cohort(
    results: DataFrame,
    output_path: str,
    criteria: Criteria = MAIN_STUDY,
    n_imputations: int = IMPUTATIONS,
    seed: int = 0,
) -> ImputedEstimates:
    """Pool ``cohort_size`` and ``mean_score`` across imputations and write the imputed rows.

    The size refers to this export's cohort, so it has only between-imputation variance. The mean
    also has a sampling variance, clustered by participant since their results are not independent.
    Complete results are never copied.
    """
    if n_imputations < 2:
        raise ValueError("pooling takes at least two imputations")
    answer_criteria = [
        criterion for criterion in criteria if criterion.column in IMPUTED_COLUMNS
    ]
    eligible = filter_rows(results, [c for c in criteria if c not in answer_criteria])
    eligible = eligible.select(*_PASSTHROUGH_COLUMNS, *IMPUTED_COLUMNS)
    imputed = write_parquet(
        impute_answers(eligible, n_imputations, seed, results), output_path
    )

    totals = _cohort_totals(
        eligible.where(_is_complete()), imputed, answer_criteria, n_imputations
    )
    by_imputation = {
        row.imputation_no: row
        for row in collect_bounded(totals, n_imputations + 1, "totals")
    }
    complete_case, *imputed_totals = map(by_imputation.get, range(n_imputations + 1))
    pooled = [
        (
            name,
            estimator(complete_case).value,
            *pool_estimates([estimator(row) for row in imputed_totals]),
        )
        for name, estimator in {
            "cohort_size": _estimate_cohort_size,
            "mean_score": _estimate_mean_score,
        }.items()
    ]
    return ImputedEstimates(
        create_local_table(results.sparkSession, pooled, _POOLED_SCHEMA), imputed
    )


def impute_answers(
    results: DataFrame,
    n_imputations: int = IMPUTATIONS,
    seed: int = 0,
    all_results: DataFrame | None = None,
) -> DataFrame:
    """Return each incomplete result once per ``imputation_no``, with missing answers imputed.

    If ``results`` is a subset, pass ``all_results`` to look up answers reported elsewhere. The
    questions are asked once per sitting, so its results get the same imputed values. Donors are
    positioned by cumulative count within each pool. Each sitting samples a position, and an
    ordered window finds the donor at that position.
    """
    sitting_key = F.coalesce("sitting_id", F.xxhash64(*results.columns))
    incomplete = materialize(
        results.where(~_is_complete()).withColumn("sitting", sitting_key)
    )
    for key_col in ("user_id", "sitting_id"):
        incomplete = _fill_from_own_answers(incomplete, all_results or results, key_col)
    donors = materialise(_build_donor_pools(results.where(_is_complete())))
    indexed_donors = add_window_measures(
        donors, ["pool"], ["answers"], place=running_sum(F.col("n"))
    )
    draws = _draw_donor_positions(
        _assign_donor_pool(_build_respondents(incomplete, seed), donors.df),
        n_imputations,
        seed,
    )

    combined = draws.unionByName(indexed_donors.drop("n"), allowMissingColumns=True)
    matched = add_window_measures(
        combined.withColumn("is_donor", F.col("answers").isNotNull()),
        ["pool"],
        ["place", "is_donor", "imputation_no", *_RESPONDENT_KEY],
        donor=next_value(F.col("answers")),
    )
    sampled = matched.where(~F.col("is_donor")).select(
        *_RESPONDENT_KEY, "imputation_no", "donor"
    )
    return (
        summary_join(incomplete, sampled, _RESPONDENT_KEY, nulls_match=True)
        .withColumns(
            {name: F.coalesce(name, f"donor.{name}") for name in IMPUTED_COLUMNS}
        )
        .select(*results.columns, "imputation_no")
    )


def _fill_from_own_answers(
    incomplete: DataFrame, results: DataFrame, key_col: str
) -> DataFrame:
    """Fill nulls with values that are consistent within each key. Ages may differ by one year."""

    def consistent_value(name: str) -> Column:
        min_value, max_value = F.min(name), F.max(name)
        is_consistent = (
            max_value <= min_value + 1 if name == "age" else max_value == min_value
        )
        return F.when(is_consistent, min_value).alias(name)

    incomplete_keys = incomplete.select(key_col).distinct()
    reported = summary_join(
        results.select(key_col, *IMPUTED_COLUMNS),
        incomplete_keys,
        [key_col],
        "left_semi",
    )
    fill_values = reported.groupBy(key_col).agg(
        F.struct(*map(consistent_value, IMPUTED_COLUMNS)).alias("own")
    )
    return materialize(
        summary_join(incomplete, fill_values, [key_col], "left")
        .withColumns(
            {name: F.coalesce(name, f"own.{name}") for name in IMPUTED_COLUMNS}
        )
        .drop("own")
    )


def _cohort_totals(
    complete: DataFrame, imputed: DataFrame, criteria: Criteria, n_imputations: int
) -> DataFrame:
    """Compute ``rows``, ``mean`` and its ``error`` per imputation; 0 is complete cases only."""
    score = finite(F.col("raw_score"))
    agg_names = ("rows", "n", "total")
    aggs = [F.count("*"), F.count(score), F.coalesce(F.sum(score), F.lit(0.0))]
    aggs = [expr.alias(name) for expr, name in zip(aggs, agg_names)]
    anonymous_id = F.when(
        F.isnull("user_id"), F.coalesce("sitting_id", "result_id")
    ).alias("stranger")
    complete_totals = (
        filter_rows(complete, criteria)
        .groupBy("user_id", anonymous_id)
        .agg(*aggs)
        .withColumn(
            "imputation_no", F.explode(F.sequence(F.lit(0), F.lit(n_imputations)))
        )
    )
    imputed_totals = (
        filter_rows(imputed, criteria)
        .groupBy("user_id", anonymous_id, "imputation_no")
        .agg(*aggs)
    )
    return (
        complete_totals.unionByName(imputed_totals)
        .groupBy("imputation_no", "user_id", "stranger")
        .agg(*(F.sum(name).alias(name) for name in agg_names))
        .groupBy("imputation_no")
        .agg(
            F.sum("rows").alias("rows"),
            ratio(F.col("total"), F.col("n")).alias("mean"),
            ratio_error(F.col("total"), F.col("n")).alias("error"),
        )
    )


def _build_respondents(incomplete: DataFrame, seed: int) -> DataFrame:
    """Return one row per sitting and set of answers, with one randomly sampled score."""
    score = F.struct("subtest_id", "raw_score")
    sampled = F.min_by(score, uniform(seed, F.col("sitting"), score)).alias("picked")
    return (
        incomplete.groupBy(*_RESPONDENT_KEY)
        .agg(sampled)
        .select(*_RESPONDENT_KEY, "picked.*")
    )


def _draw_donor_positions(
    respondents: DataFrame, n_imputations: int, seed: int
) -> DataFrame:
    """Sample a 1-based donor position (``place``) for each respondent and imputation.

    Each respondent draws an index into the resampled pool. The donor position is derived
    deterministically from that index, so the bootstrap sample is never materialised.
    """
    pool_size = F.col("pool_size")
    imputation_no = F.col("imputation_no")
    sample_idx = F.floor(pool_size * uniform(seed, imputation_no, F.col("sitting")))
    position = F.ceil(
        pool_size * uniform(seed, imputation_no, F.col("pool"), sample_idx)
    )
    imputation_numbers = F.explode(F.sequence(F.lit(1), F.lit(n_imputations)))
    exploded = respondents.withColumn("imputation_no", imputation_numbers)
    return exploded.select(
        *_RESPONDENT_KEY, imputation_no, "pool", position.alias("place")
    )


def _is_complete() -> Column:
    return all_of(F.col(name).isNotNull() for name in IMPUTED_COLUMNS)


def _score_band() -> Column:
    return F.floor(finite(F.col("raw_score")) / SCORE_BAND)


def _pool_id(match_cols: tuple[str, ...], with_score: bool) -> Column:
    """Hash a donor pool's matching keys. A null value is equivalent to omitting its column."""
    match_exprs = {
        "age": F.ceil(finite(F.col("age")) / AGE_BAND),
        "gender": F.col("gender"),
        "education_level": F.col("education_level"),
    }
    keys = [match_exprs[name].alias(name) for name in match_cols]
    if with_score:
        keys += [F.col("subtest_id"), _score_band().alias("band")]
    key_json = (
        F.to_json(F.struct(*keys), {"ignoreNullFields": "true"})
        if keys
        else F.lit("{}")
    )
    return F.xxhash64(key_json)


def _build_donor_pools(complete: DataFrame) -> DataFrame:
    """Count each combination of answers in every pool that an incomplete result could match."""
    subsets = [
        subset
        for size in range(len(IMPUTED_COLUMNS))
        for subset in combinations(IMPUTED_COLUMNS, size)
    ]
    pool_ids = [
        _pool_id(cols, with_score) for cols in subsets for with_score in (True, False)
    ]
    band_start = (_score_band() * float(SCORE_BAND)).alias("raw_score")
    return (
        complete.groupBy(*IMPUTED_COLUMNS, "subtest_id", band_start)
        .agg(F.count("*").alias("n"))
        .withColumn("pool", F.explode(F.array_distinct(F.array(*pool_ids))))
        .groupBy("pool", F.struct(*IMPUTED_COLUMNS).alias("answers"))
        .agg(F.sum("n").alias("n"))
    )


def _assign_donor_pool(respondents: DataFrame, donors: DataFrame) -> DataFrame:
    """Add the most specific non-empty ``pool`` and its size, relaxing the score match first."""
    pool_sizes = materialise(donors.groupBy("pool").agg(F.sum("n").alias("pool_size")))
    pools_by_priority = {
        "alike_in_score": _pool_id(IMPUTED_COLUMNS, with_score=True),
        "alike": _pool_id(IMPUTED_COLUMNS, with_score=False),
        "anybody": _pool_id((), with_score=False),
    }
    joined = with_pool_ids = respondents.withColumns(pools_by_priority)
    candidates = []
    for pool_col in pools_by_priority:
        size_col = f"{pool_col}_size"
        lookup = pool_sizes.rename({"pool": pool_col, "pool_size": size_col})
        joined = lookup_join(
            joined, lookup, [pool_col], "left", keys_from=with_pool_ids
        )
        candidate = F.struct(
            F.col(pool_col).alias("pool"), F.col(size_col).alias("pool_size")
        )
        candidates.append(F.when(F.col(size_col).isNotNull(), candidate))
    return joined.withColumn("chosen", F.coalesce(*candidates)).select(
        *_RESPONDENT_KEY, "chosen.*"
    )


def _estimate_cohort_size(totals: Row | None) -> Estimate:
    return Estimate(float(totals.rows) if totals else 0.0)


def _estimate_mean_score(totals: Row | None) -> Estimate:
    return (
        Estimate(totals.mean, (totals.error or 0.0) ** 2) if totals else Estimate(None)
    )
