"""Participant retention and time-to-retest analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import MAIN_STUDY, select_cohort
from cohortmill.functions.numbers import age_decade, finite
from cohortmill.functions.times import day_of, month_of, months_apart
from cohortmill.operators import distribution
from cohortmill.operators.filters import Criteria
from cohortmill.operators.joins import summary_join
from cohortmill.operators.ordered import running_sum, add_window_measures
from cohortmill.operators.ranking import top_n_per_group


def follow_up(results: DataFrame, criteria: Criteria = MAIN_STUDY) -> DataFrame:
    """Compute active participants and mean index by cohort entry month and months since entry.

    A participant's entry time is that of their earliest result matching the criteria. All their
    results from then on count as follow-up, whether or not they match the criteria.
    """
    valid_results = results.where(
        F.col("user_id").isNotNull() & F.col("taken_at").isNotNull()
    )
    entry_time = F.min("taken_at").alias("entry")
    entries = select_cohort(valid_results, criteria).groupBy("user_id").agg(entry_time)
    grand_index = finite(F.col("grand_index"))
    participant_months = (
        summary_join(
            valid_results.select("user_id", "taken_at", "grand_index"),
            entries,
            ["user_id"],
        )
        .where(F.col("taken_at") >= F.col("entry"))
        .groupBy(
            month_of(F.col("entry")).alias("entry_month"),
            months_apart(F.col("entry"), F.col("taken_at")).alias("months_since"),
            "user_id",
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(grand_index).alias("index_sum"),
            F.count(grand_index).alias("index_rows"),
        )
    )
    monthly_stats = participant_months.groupBy("entry_month", "months_since").agg(
        F.count("*").alias("n_active"),
        F.sum("n_rows").alias("n_rows"),
        F.try_divide(F.sum("index_sum"), F.sum("index_rows")).alias("mean_index"),
    )
    # Every participant is active in their entry month, so the first row gives the cohort size.
    # Each window partition holds only one row per month.
    n_entered = F.first("n_active").over(
        Window.partitionBy("entry_month").orderBy("months_since")
    )
    return monthly_stats.withColumn("n_entered", n_entered).select(
        "entry_month", "months_since", "n_entered", "n_active", "n_rows", "mean_index"
    )


def return_survival(results: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves for the days until a second sitting, by age decade.

    ``still_away`` is the estimated fraction of participants who have not yet returned. Those with
    no return by the latest test date are right-censored at that date, so recent participants do
    not count as churned (Kaplan and Meier, 1958). The standard error uses Greenwood's formula.
    Each curve has one row per day with at least one return or censoring event.
    """
    group_cols = ["age_decade"]
    returned = F.col("returned")
    at_risk = F.col("at_risk")
    histogram = distribution.build_histogram(
        _days_to_return(results),
        group_cols,
        F.col("days"),
        F.count_if("has_returned").alias("returned"),
    )
    curve = add_window_measures(
        distribution.add_cumulative_counts(histogram, group_cols).withColumn(
            "at_risk", F.col("total") - F.col("below")
        ),
        group_cols,
        ["value"],
        log_share=running_sum(F.log1p(-returned / at_risk)),
        log_variance=running_sum(F.try_divide(returned / at_risk, at_risk - returned)),
    )
    survival_prob = F.when(returned < at_risk, F.exp("log_share"))
    return curve.select(
        *group_cols,
        F.col("value").alias("days"),
        at_risk,
        returned,
        (F.col("n") - returned).alias("censored"),
        survival_prob.otherwise(0.0).alias("still_away"),
        (survival_prob * F.sqrt("log_variance")).alias("std_error"),
    )


def _days_to_return(results: DataFrame) -> DataFrame:
    """Compute the days from each participant's first sitting to their second, or to censoring."""
    valid_results = results.dropna(subset=["user_id", "sitting_id", "taken_at"])
    sittings = valid_results.groupBy("user_id", "sitting_id").agg(
        F.min("taken_at").alias("start"),
        F.min(age_decade(F.col("age"))).alias("age_decade"),
    )
    participants = (
        top_n_per_group(sittings, ["user_id"], ["start", "sitting_id"], 2, "sitting_no")
        .groupBy("user_id")
        .agg(
            F.min_by("age_decade", "sitting_no").alias("age_decade"),
            F.min("start").alias("first"),
            F.max(F.when(F.col("sitting_no") == 2, F.col("start"))).alias("second"),
        )
    )
    end_time = F.coalesce("second", valid_results.agg(F.max("taken_at")).scalar())
    return participants.select(
        "age_decade",
        F.date_diff(day_of(end_time), day_of(F.col("first"))).alias("days"),
        F.col("second").isNotNull().alias("has_returned"),
    )
