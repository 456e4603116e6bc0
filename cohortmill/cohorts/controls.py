"""Match female cases to male controls on exact education level and nearest age."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import MAIN_STUDY
from cohortmill.functions.numbers import finite, is_finite
from cohortmill.functions.ratios import ratio, ratio_error
from cohortmill.operators.filters import Criteria, filter_rows
from cohortmill.operators.joins import summary_join
from cohortmill.operators.ordered import next_value, previous_value, add_window_measures
from cohortmill.sources.workspace import materialize

ELIGIBILITY = tuple(
    criterion for criterion in MAIN_STUDY if criterion.column != "gender"
)


def match_controls(
    results: DataFrame,
    eligibility: Criteria = ELIGIBILITY,
    case_gender: str = "f",
    control_gender: str = "m",
) -> DataFrame:
    """Return one row per case, matched to the control with the same education and nearest age.

    Ties are broken by closest test time, then lowest ``user_id``. Matching is with replacement,
    so a control may match many cases. To avoid a cross join, window functions find the adjacent
    ages and then the adjacent test times within them, leaving at most four candidates per case.
    """
    participants = materialize(
        _earliest_eligible_results(results, eligibility, case_gender, control_gender)
    )
    cases = summary_join(
        participants.where("is_case"),
        _nearest_ages(participants),
        ["education_level", "age"],
        "left",
    ).withColumnsRenamed({"age": "case_age", "control_age": "age"})
    controls = (
        participants.where(~F.col("is_case"))
        .groupBy("is_case", "education_level", "age", "taken_at")
        .agg(F.min("user_id").alias("user_id"))
    )

    control_struct = F.when(~F.col("is_case"), F.struct("taken_at", "user_id"))
    neighbours = add_window_measures(
        cases.unionByName(controls, allowMissingColumns=True),
        ["education_level", "age"],
        ["taken_at", "is_case", "user_id"],
        earlier=previous_value(control_struct),
        later=next_value(control_struct),
    )
    candidates = [
        F.when(
            F.col(direction).isNotNull(),
            F.struct(
                F.abs(F.col(f"{direction}.taken_at") - F.col("taken_at")).alias(
                    "time_apart"
                ),
                F.col(f"{direction}.user_id").alias("control_id"),
                F.col("age").alias("control_age"),
            ),
        )
        for direction in ("earlier", "later")
    ]
    return (
        neighbours.where("is_case")
        .groupBy(F.col("user_id").alias("case_id"), "education_level", "case_age")
        .agg(F.min(F.least(*candidates)).alias("best"))
        .select(
            "case_id",
            "education_level",
            "case_age",
            "best.control_id",
            "best.control_age",
        )
    )


def compare_matched_pairs(results: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the mean index difference (case minus control) per education level.

    Uses the pairs from :func:`match_controls` in which both participants have an index. Pairs that
    share a control are not independent, so ``std_error`` is clustered by control. ``mean_age_gap``
    measures match quality, and ``most_cases_per_control`` measures reliance on a single control.
    """
    mean_index = F.avg(finite(F.col("grand_index"))).alias("index")
    participant_indexes = materialize(
        results.groupBy("user_id").agg(mean_index).dropna()
    )
    # Aggregate per control before joining its index to avoid skew: one may match most cases.
    control_totals = (
        matches.join(
            participant_indexes.withColumnRenamed("user_id", "case_id"), "case_id"
        )
        .groupBy("education_level", F.col("control_id").alias("user_id"))
        .agg(
            F.count("*").alias("cases"),
            F.sum(F.abs(F.col("case_age") - F.col("control_age"))).alias("age_gaps"),
            F.sum("index").alias("case_indexes"),
        )
        .join(participant_indexes, "user_id")
    )
    case_count = F.col("cases")
    difference_sum = F.col("case_indexes") - case_count * F.col("index")
    return control_totals.groupBy("education_level").agg(
        F.sum(case_count).alias("n_pairs"),
        F.count("*").alias("n_controls"),
        F.max(case_count).alias("most_cases_per_control"),
        ratio(F.col("age_gaps"), case_count).alias("mean_age_gap"),
        ratio(F.col("case_indexes"), case_count).alias("mean_case_index"),
        ratio(difference_sum, case_count).alias("mean_difference"),
        ratio_error(difference_sum, case_count).alias("std_error"),
    )


def _earliest_eligible_results(
    results: DataFrame, eligibility: Criteria, case_gender: str, control_gender: str
) -> DataFrame:
    """Return each participant's earliest eligible result, preferring case over control results."""
    eligible_results = filter_rows(results, eligibility).where(
        F.col("user_id").isNotNull()
        & F.col("taken_at").isNotNull()
        & is_finite(F.col("age"))
        & is_finite(F.col("education_level"))
        & F.col("gender").isin(case_gender, control_gender)
    )
    is_control = (F.col("gender") == control_gender).alias("is_control")
    earliest_result = F.min(
        F.struct(is_control, "taken_at", "age", "education_level")
    ).alias("first")
    return (
        eligible_results.groupBy("user_id")
        .agg(earliest_result)
        .select("user_id", "first.*")
        .withColumn("is_case", ~F.col("is_control"))
        .drop("is_control")
    )


def _nearest_ages(participants: DataFrame) -> DataFrame:
    """Return the nearest ``control_age`` per case education level and age. Ties yield two rows."""
    ages = participants.groupBy("education_level", "age").agg(
        F.bool_or("is_case").alias("has_case"),
        F.bool_or(~F.col("is_case")).alias("has_control"),
    )
    age = F.col("age")
    control_age = F.when(F.col("has_control"), age)
    neighbours = add_window_measures(
        ages,
        ["education_level"],
        ["age"],
        younger=previous_value(control_age),
        older=next_value(control_age),
    )
    candidate_ages = [control_age, F.col("younger"), F.col("older")]
    min_age_gap = F.least(*(F.abs(candidate - age) for candidate in candidate_ages))
    return (
        neighbours.where("has_case")
        .withColumn("control_age", F.explode(F.array(*candidate_ages)))
        .where(F.abs(F.col("control_age") - age) == min_age_gap)
        .select("education_level", "age", "control_age")
    )
