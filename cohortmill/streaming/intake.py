"""Streaming daily counts and deduplication of incoming results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmill.cohorts.definition import MAIN_STUDY
from cohortmill.functions.names import quoted
from cohortmill.functions.numbers import finite
from cohortmill.functions.times import day_of, hours
from cohortmill.operators.filters import Criteria, matches_criteria
from cohortmill.streaming import runs
from cohortmill.streaming.novelty import first_seen_now, with_batch_time
from cohortmill.streaming.tables import AppendOnlyTable, UpsertTable

LATE_AFTER_HOURS = 24

# Columns that may differ between duplicate deliveries of the same result.
DELIVERY_COLUMNS = ("received_at", "remark")


def start_daily_intake(
    results: DataFrame,
    folder: str,
    criteria: Criteria = MAIN_STUDY,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of results, cohort matches and late arrivals per test date and country.

    A late result updates the counts for the day it was taken. The state is one row per day and
    country, and each batch writes only the rows that changed.
    """
    is_late = F.col("received_at") > F.col("taken_at") + hours(LATE_AFTER_HOURS)
    counts = results.groupBy(
        day_of(F.col("taken_at")).alias("taken_on"), "country"
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(matches_criteria(results, criteria)).alias("n_cohort"),
        F.count_if(is_late).alias("n_late"),
        F.avg(finite(F.col("grand_index"))).alias("mean_index"),
    )
    table = _get_intake_table(results.sparkSession, folder)
    return runs.start_update_stream(counts, table.write_batch, folder, interval)


def read_daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current counts maintained by :func:`start_daily_intake`."""
    return _get_intake_table(spark, folder).read()


def start_distinct_results(
    results: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and append results, no matter how late the duplicates arrive.

    A result re-sent with a different score is not a duplicate. Rows with a null ``result_id``
    cannot be identified and are all kept. Aggregation is used instead of ``dropDuplicates``
    because it combines duplicates before the shuffle, avoiding skew from a heavily duplicated row.
    """
    payload_df = results.drop(*DELIVERY_COLUMNS)
    has_id = F.col("result_id").isNotNull()
    deduplicated_df = (
        with_batch_time(payload_df.where(has_id))
        .groupBy(
            *(_normalize_state_key(name, dtype) for name, dtype in payload_df.dtypes)
        )
        .agg(first_seen_now().alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
    table = AppendOnlyTable(results.sparkSession, folder)
    output_df = deduplicated_df.unionByName(payload_df.where(~has_id))
    return runs.start_update_stream(output_df, table.write_batch, folder, interval)


def read_distinct_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated rows written by :func:`start_distinct_results`."""
    return AppendOnlyTable(spark, folder).read()


def _get_intake_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, folder, ["taken_on", "country"])


def _normalize_state_key(name: str, dtype: str) -> Column:
    """Normalize -0.0 and NaN in a double column, because state store keys are compared bitwise."""
    value = F.col(quoted(name))
    if dtype == "double":
        value = F.nanvl(value + 0.0, F.lit(float("nan")))
    return value.alias(name)
