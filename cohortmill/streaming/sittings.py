"""A notice for each sitting, as soon as valid results for all its core subtests have arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmill.functions.logic import any_of, sum_of
from cohortmill.scores.catalogue import Catalogue, valid_results
from cohortmill.sources import storage
from cohortmill.streaming import runs
from cohortmill.streaming.novelty import first_seen_now, with_batch_time
from cohortmill.streaming.tables import AppendOnlyTable, UpsertTable

INPUT_COLUMNS = ("sitting_id", "subtest_id", "raw_score", "taken_at")


def start_completed_sittings(
    results: DataFrame, catalogue: Catalogue, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track every sitting's core subtests, and write one notice in the batch that completes it.

    A sitting's state has a fixed size however many rows it gets, and is kept for good: its results
    may arrive months apart, and one that is sent again must not announce it a second time.
    """
    of_subtest = [
        F.col("subtest_id") == subtest.subtest_id for subtest in catalogue.core
    ]
    valid = valid_results(results.select(*INPUT_COLUMNS), catalogue)
    used = valid.where(catalogue.is_core() & F.col("sitting_id").isNotNull())
    n_core = sum_of(F.bool_or(condition).cast("int") for condition in of_subtest).cast(
        "long"
    )
    progress = (
        with_batch_time(used)
        .groupBy("sitting_id")
        .agg(
            n_core.alias("n_core"),
            (n_core == len(catalogue.core)).alias("is_complete"),
            F.min("taken_at").alias("started_at"),
            F.max("taken_at").alias("ended_at"),
            any_of(map(first_seen_now, of_subtest)).alias("gained_subtest"),
        )
    )
    spark = results.sparkSession

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        try:
            _get_sittings_table(spark, folder).write_batch(
                changed.drop("gained_subtest"), batch_id
            )
            completed = changed.where(F.col("is_complete") & F.col("gained_subtest"))
            this_batch = F.lit(batch_id).cast("long").alias("batch_id")
            notices = completed.select(
                "sitting_id", "started_at", "ended_at", this_batch
            )
            _get_notices_table(spark, folder).write_batch(notices, batch_id)
        finally:
            changed.unpersist()

    return runs.start_update_stream(progress, store, folder, interval)


def read_sittings(spark: SparkSession, folder: str) -> DataFrame:
    """Every sitting that has a valid core result so far, complete or not."""
    return _get_sittings_table(spark, folder).read()


def read_completion_notices(spark: SparkSession, folder: str) -> DataFrame:
    """One notice per completed sitting, with the batch that completed it."""
    return _get_notices_table(spark, folder).read()


def _get_sittings_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, storage.join(folder, "sittings"), ["sitting_id"])


def _get_notices_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, storage.join(folder, "notices"))
