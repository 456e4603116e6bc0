"""Streaming jobs that maintain the cohort from new results and corrections to existing ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmill.cohorts.definition import (
    DOCUMENTED_COLUMNS,
    MAIN_STUDY,
    decode,
    build_decoded_cohort,
)
from cohortmill.functions.logic import is_true
from cohortmill.operators.filters import Criteria, matches_criteria
from cohortmill.plans.corrections import get_latest_changes, is_delete
from cohortmill.sources import storage
from cohortmill.sources.parquet import read_parquet
from cohortmill.streaming import runs
from cohortmill.streaming.tables import UpsertTable

_CORRECTED_COLUMNS = (
    "result_id",
    "education_level",
    *(name for name in DOCUMENTED_COLUMNS if name != "education_level"),
    "degree_description",
    "change_id",
    "in_cohort",
)


def start_extract(
    results: DataFrame,
    degrees: DataFrame,
    folder: str,
    criteria: Criteria = MAIN_STUDY,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the decoded cohort rows of each incoming file to a Parquet folder, exactly once.

    The job is stateless and needs no shuffle. It reports ``rows_read`` and ``rows_written`` as
    observed metrics.
    """
    input_df = results.observe("input", F.count("*").alias("rows_read"))
    cohort = build_decoded_cohort(input_df, degrees, criteria)
    output_df = cohort.observe("output", F.count("*").alias("rows_written"))
    return runs.start_append_stream(output_df, folder, interval)


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows committed by :func:`start_extract`."""
    return read_parquet(spark, storage.join(folder, "rows"))


def start_corrections(
    changes: DataFrame,
    results: DataFrame,
    degrees: DataFrame,
    folder: str,
    criteria: Criteria = MAIN_STUDY,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a stream of corrections to the cohort of ``results`` as inserts, updates and deletes.

    The state holds the latest change for each corrected result, so an older change that arrives
    late never overwrites a newer one. A result that leaves the cohort is stored as a tombstone
    with null values, which replaces its earlier rows. ``results`` is read on the first start only.
    """
    table = _get_corrected_table(changes.sparkSession, folder)
    defaults = {"change_id": F.lit(None).cast("bigint"), "in_cohort": F.lit(True)}
    initial_cohort = build_decoded_cohort(results, degrees, criteria).withColumns(
        defaults
    )
    table.start_from(initial_cohort.select(*_CORRECTED_COLUMNS))

    def upsert_changes(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumn(
            "in_cohort", ~is_delete() & is_true(matches_criteria(batch_df, criteria))
        )
        masked_columns = {
            name: F.when(F.col("in_cohort"), F.col(name)) for name in DOCUMENTED_COLUMNS
        }
        decoded_df = decode(flagged_df.withColumns(masked_columns), degrees)
        table.write_batch(decoded_df.select(*_CORRECTED_COLUMNS), batch_id)

    return runs.start_update_stream(
        get_latest_changes(changes), upsert_changes, folder, interval
    )


def read_corrected_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cohort from :func:`start_corrections`; uncorrected rows have null ``change_id``."""
    return (
        _get_corrected_table(spark, folder).read().where("in_cohort").drop("in_cohort")
    )


def _get_corrected_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, folder, ["result_id"])
