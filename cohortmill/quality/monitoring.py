"""Monitoring for silent changes to the daily cohort: late arrivals, withdrawals and score drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import SCORE_THRESHOLD, education_code
from cohortmill.functions.logic import is_true
from cohortmill.functions.times import day_of, hours, month_of, seconds_between
from cohortmill.operators import distribution
from cohortmill.operators.joins import summary_join
from cohortmill.operators.ordered import group_sum, running_sum, add_window_measures
from cohortmill.operators.sizing import materialise
from cohortmill.scores.catalogue import Catalogue, valid_results
from cohortmill.sources.workspace import materialize

# Hour of the day (UTC) at which the refresh runs.
REFRESH_HOUR = 6

_SUBTEST_MONTH_KEY = ("subtest_id", "taken_month")


def compute_arrival_lag(
    results: DataFrame, refresh_hour: int = REFRESH_HOUR
) -> DataFrame:
    """Compute arrival lag in seconds and count results that miss the next refresh, per test date.

    A negative lag indicates clock skew (the device's clock was ahead). Quantiles are exact.
    """
    taken_at = F.col("taken_at")
    received_at = F.col("received_at")
    next_run = _next_refresh_day(taken_at, refresh_hour).cast("timestamp_ntz") + hours(
        refresh_hour
    )
    lag_histogram = distribution.build_histogram(
        results.dropna(subset=["taken_at", "received_at"]).withColumn(
            "taken_on", day_of(taken_at)
        ),
        ["taken_on"],
        seconds_between(taken_at, received_at),
        F.count_if(received_at > next_run).alias("missed"),
    )
    return (
        distribution.add_cumulative_counts(lag_histogram, ["taken_on"])
        .groupBy("taken_on")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("value") < 0, F.col("n")).otherwise(0)).alias(
                "n_negative"
            ),
            F.sum("missed").alias("n_missed_run"),
            distribution.quantile(0.5).alias("median_lag"),
            distribution.quantile(0.95).alias("p95_lag"),
            F.max("value").alias("max_lag"),
        )
    )


def build_size_timeline(
    cohort: DataFrame,
    degrees: DataFrame,
    withdrawals: DataFrame,
    refresh_hour: int = REFRESH_HOUR,
) -> DataFrame:
    """Reconstruct the cohort size per education code as of each daily refresh.

    A result is added at the first refresh after it arrives and removed at the first refresh after
    its participant withdraws. Results with no arrival time count from the start, in an initial row
    with a null ``refresh_on``. Refreshes with no changes are omitted. Sizes are running sums of
    the deltas, so no refresh has to be replayed. ``n_decoded_rows`` is the row count that would be
    published and checked by the size audit, including join fan-out from duplicate lookup codes.
    """
    start_date = _next_refresh_day(F.col("received_at"), refresh_hour).alias("joins_on")
    end_date = _next_refresh_day(F.min("requested_at"), refresh_hour).alias("leaves_on")
    row_intervals = materialize(
        cohort.groupBy(education_code(), "user_id", start_date)
        .agg(F.count("*").alias("rows"))
        .join(withdrawals.groupBy("user_id").agg(end_date), "user_id", "left")
        .where(~is_true(F.col("leaves_on") <= F.col("joins_on")))
    )
    first_start_date = F.when(F.count("joins_on") == F.count("*"), F.min("joins_on"))
    participant_intervals = (
        row_intervals.where(F.col("user_id").isNotNull())
        .groupBy("education_level", "user_id", "leaves_on")
        .agg(first_start_date.alias("joins_on"), F.lit(1).alias("people"))
    )
    sign = F.col("sign")
    date_by_sign = F.create_map(F.lit(1), "joins_on", F.lit(-1), "leaves_on")
    deltas = (
        row_intervals.unionByName(participant_intervals, allowMissingColumns=True)
        .fillna(0, ["rows", "people"])
        .select("*", F.explode(date_by_sign).alias("sign", "refresh_on"))
        .where((sign > 0) | F.col("refresh_on").isNotNull())
        .groupBy("education_level", "refresh_on")
        .agg(
            F.sum(F.when(sign > 0, F.col("rows")).otherwise(0)).alias("rows_added"),
            F.sum(F.when(sign < 0, F.col("rows")).otherwise(0)).alias("rows_withdrawn"),
            F.sum(sign * F.col("people")).alias("people"),
        )
    )
    cohort_sizes = add_window_measures(
        deltas,
        ["education_level"],
        ["refresh_on"],
        n_rows=running_sum(F.col("rows_added") - F.col("rows_withdrawn")),
        n_participants=running_sum(F.col("people")),
    )
    lookup_counts = degrees.groupBy(education_code()).agg(F.count("*").alias("labels"))
    return (
        summary_join(cohort_sizes, lookup_counts, ["education_level"], "left")
        .withColumn("n_decoded_rows", F.col("n_rows") * F.coalesce("labels", F.lit(1)))
        .drop("people", "labels")
    )


def compute_score_drift(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute month-over-month drift per subtest: mean scores and Kolmogorov-Smirnov distance.

    Each monthly histogram is reused as the next month's baseline, so the results are scanned
    once and no self-join is needed.
    """
    n, offset = F.col("n"), F.col("months_ahead")
    paired_histograms = (
        _build_monthly_histograms(results, catalogue)
        .withColumn("months_ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            "subtest_id",
            F.add_months("taken_month", offset).alias("taken_month"),
            "value",
        )
        .agg(F.sum(n * (1 - offset)).alias("now"), F.sum(n * offset).alias("before"))
    )
    cumulative_counts = add_window_measures(
        paired_histograms,
        _SUBTEST_MONTH_KEY,
        ["value"],
        up_to_now=running_sum(F.col("now")),
        up_to_before=running_sum(F.col("before")),
        n_rows=group_sum(F.col("now")),
        n_previous=group_sum(F.col("before")),
    )
    cdf_diff = F.col("up_to_now") / F.col("n_rows") - F.col("up_to_before") / F.col(
        "n_previous"
    )
    return (
        cumulative_counts.where((F.col("n_rows") > 0) & (F.col("n_previous") > 0))
        .groupBy(*_SUBTEST_MONTH_KEY, "n_rows", "n_previous")
        .agg(
            (F.sum(F.col("now") * F.col("value")) / F.col("n_rows")).alias(
                "mean_score"
            ),
            (F.sum(F.col("before") * F.col("value")) / F.col("n_previous")).alias(
                "mean_previous"
            ),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
    )


def compute_equated_thresholds(
    results: DataFrame, catalogue: Catalogue, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Compute the equipercentile equivalent of ``threshold`` for each subtest and month.

    The equated threshold is the month's lowest score whose cumulative proportion reaches the
    subtest's overall failure rate (the share of results at or below ``threshold`` in all months).
    Also counts the results above the fixed and the equated threshold. Subtests whose results all
    fall on one side of the fixed threshold are excluded.
    """
    score, n = F.col("value"), F.col("n")
    histograms = materialise(_build_monthly_histograms(results, catalogue))
    failure_rates = (
        histograms.df.groupBy("subtest_id")
        .agg((F.sum(F.when(score <= threshold, n)) / F.sum(n)).alias("failing_share"))
        .where(F.col("failing_share") < 1)
    )
    cumulative_count = F.col("below") + n
    meets_quantile = cumulative_count / F.col("total") >= F.col("failing_share")
    return (
        summary_join(
            distribution.add_cumulative_counts(histograms, _SUBTEST_MONTH_KEY),
            failure_rates,
            ["subtest_id"],
        )
        .groupBy(*_SUBTEST_MONTH_KEY)
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(score > threshold, n).otherwise(0)).alias("n_above_fixed"),
            F.min(F.when(meets_quantile, score)).alias("equated_threshold"),
            (F.sum(n) - F.min(F.when(meets_quantile, cumulative_count))).alias(
                "n_above_equated"
            ),
        )
    )


def _next_refresh_day(timestamp: Column, refresh_hour: int) -> Column:
    """Return the date of the first daily refresh that starts strictly after ``timestamp``."""
    return F.date_add(day_of(timestamp - hours(refresh_hour)), 1)


def _build_monthly_histograms(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    results_with_month = (
        valid_results(results, catalogue)
        .where(F.col("taken_at").isNotNull())
        .withColumn("taken_month", month_of(F.col("taken_at")))
    )
    return distribution.build_histogram(
        results_with_month, _SUBTEST_MONTH_KEY, F.col("raw_score")
    )
