"""Cohort estimates weighted to make the volunteer sample representative of the population."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import MAIN_STUDY
from cohortmill.functions.logic import is_true
from cohortmill.functions.numbers import finite
from cohortmill.functions.ratios import ratio, ratio_error
from cohortmill.operators.filters import Criteria, matches_criteria


def weighted_estimates(
    results: DataFrame, criteria: Criteria = MAIN_STUDY
) -> DataFrame:
    """Estimate the cohort's share of the results, its mean index and the overall mean index.

    Uses rows with a ``weight`` and a ``user_id``, and returns both weighted and unweighted
    estimates. Standard errors are clustered by participant and treat the weights as fixed. All
    estimates are computed in a single pass.
    """
    in_cohort = is_true(matches_criteria(results, criteria))
    grand_index = finite(F.col("grand_index"))
    estimands = {
        "cohort_share": in_cohort.cast("double"),
        "cohort_mean_index": F.when(in_cohort, grand_index),
        "overall_mean_index": grand_index,
    }
    weight = F.col("weight")
    participant_aggs, estimates = [], []
    for name, value in estimands.items():
        has_value = value.isNotNull().cast("double")
        terms = {
            "sum": value,
            "n": has_value,
            "total": weight * value,
            "size": weight * has_value,
        }
        participant_aggs += [
            F.sum(term).alias(f"{name}_{suffix}") for suffix, term in terms.items()
        ]
        unweighted_sum, n, weighted_sum, total_weight = (
            F.col(f"{name}_{suffix}") for suffix in terms
        )
        estimates.append(
            F.struct(
                F.lit(name).alias("estimand"),
                F.count_if(n > 0).alias("n_participants"),
                ratio(unweighted_sum, n).alias("unweighted"),
                ratio(weighted_sum, total_weight).alias("estimate"),
                ratio_error(weighted_sum, total_weight).alias("std_error"),
            )
        )
    participants = results.dropna(subset=["user_id", "weight"]).groupBy("user_id")
    totals = (
        participants.agg(*participant_aggs)
        .fillna(0)
        .agg(F.array(*estimates).alias("rows"))
    )
    return totals.select(F.inline("rows"))
