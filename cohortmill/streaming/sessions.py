"""Streaming sessionization of each user's test results.

Spark's ``session_window`` sends all of a user's rows to one task, and on a stream it must either
drop late rows or emit every session in every batch. Here rows are pre-aggregated into *activity
intervals*: one per sitting and time bucket (``slot``), where a bucket is as long as the session
gap. A user's rows in one bucket always share a session, so only the buckets need sorting.

Sessions are stored per user and *day* of 48 buckets, and a batch recomputes only the affected days.
Its cost therefore does not depend on the stream's age, even for a shared login that is always
active. The few sessions that reach a day boundary are merged across it on read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmill.functions.times import epoch_seconds, seconds_between
from cohortmill.operators.joins import lookup_join, summary_join
from cohortmill.operators.sizing import materialise
from cohortmill.sources import storage
from cohortmill.sources.workspace import materialize
from cohortmill.streaming import runs
from cohortmill.streaming.tables import AppendOnlyTable, UpsertTable

GAP_SECONDS = 30 * 60
INPUT_COLUMNS = ("user_id", "sitting_id", "taken_at")

_SLOTS_PER_DAY = 48
_LOGIN_DAY_KEYS = ("user_id", "day")
_SESSION_COLUMNS = ("user_id", "started_at", "ended_at", "n_rows", "n_sittings")


def start_testing_sessions(
    results: DataFrame,
    folder: str,
    gap_seconds: int = GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a sessions table; inactivity longer than ``gap_seconds`` starts a new session.

    A late result can extend a session or merge two. The gap must not change between restarts.
    """
    spark = results.sparkSession
    activity_table = AppendOnlyTable(
        spark, storage.join(folder, "activity"), partition_by="week"
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_intervals = materialize(
            _aggregate_activity_intervals(batch_df, gap_seconds)
        )
        activity_table.write_batch(new_intervals, batch_id)
        affected_df = materialize(
            _get_intervals_for_affected_days(activity_table.read(), new_intervals)
        )
        _get_sessions_table(spark, folder).write_batch(
            _sessionize_by_day(affected_df, gap_seconds), batch_id
        )

    valid_df = results.where(
        F.col("user_id").isNotNull() & F.col("taken_at").isNotNull()
    )
    return runs.start_update_stream(
        valid_df.select(*INPUT_COLUMNS), update_sessions, folder, interval
    )


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sessions, including those still open."""
    daily_sessions = _get_sessions_table(spark, folder).read()
    boundary_df = daily_sessions.where("at_edge").withColumnRenamed(
        "started_at", "first_at"
    )
    boundary_df = _with_session_start(
        boundary_df.withColumn("slot", _time_bucket("first_at")), ["user_id"]
    )
    merged_df = boundary_df.groupBy("user_id", "started_at").agg(*_session_aggregates())
    return (
        daily_sessions.where("NOT at_edge")
        .select(*_SESSION_COLUMNS)
        .unionByName(merged_df)
    )


def _aggregate_activity_intervals(results: DataFrame, gap_seconds: int) -> DataFrame:
    return (
        results.withColumn("gap", F.lit(gap_seconds))
        .groupBy("user_id", _time_bucket("taken_at").alias("slot"), "sitting_id")
        .agg(
            F.min("taken_at").alias("first_at"),
            F.max("taken_at").alias("ended_at"),
            F.count("*").alias("n_rows"),
        )
        .withColumn("day", F.floor(F.col("slot") / _SLOTS_PER_DAY))
        .withColumn("week", F.floor(F.col("day") / 7))
    )


def _get_intervals_for_affected_days(
    activity: DataFrame, new_intervals: DataFrame
) -> DataFrame:
    """Return stored intervals for user-days with new activity, pruning other week partitions."""
    affected_days = materialise(
        new_intervals.select(*_LOGIN_DAY_KEYS, "week").distinct()
    )
    affected_weeks = affected_days.df.agg(F.collect_set("week")).first()[0]
    pruned_df = activity.where(F.col("week").isin(affected_weeks))
    return lookup_join(
        pruned_df, affected_days.select(*_LOGIN_DAY_KEYS), _LOGIN_DAY_KEYS, "left_semi"
    )


def _sessionize_by_day(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate activity intervals into sessions within each day.

    A session at a day boundary (``at_edge``) keeps one row per sitting, so that a sitting that
    continues into the next day is not double-counted.
    """
    sessionized_df = _with_session_start(
        intervals.withColumn("gap", F.lit(gap_seconds)), _LOGIN_DAY_KEYS
    )
    boundary_sitting_id = F.when(F.col("at_edge"), F.col("sitting_id")).alias(
        "sitting_id"
    )
    sessions = sessionized_df.groupBy(
        *_LOGIN_DAY_KEYS, "gap", "started_at", "at_edge", boundary_sitting_id
    )
    return sessions.agg(*_session_aggregates())


def _with_session_start(
    intervals: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Add the session's start (``started_at``) and day boundary flag (``at_edge``) to intervals."""
    slot_window = Window.partitionBy(*partition_keys).orderBy("slot")
    idle_seconds = seconds_between(
        F.lag("ended_at").over(slot_window), F.col("first_at")
    )
    is_boundary_slot = F.pmod("slot", F.lit(_SLOTS_PER_DAY)).isin(0, _SLOTS_PER_DAY - 1)
    slots = (
        intervals.groupBy(*partition_keys, "slot", "gap")
        .agg(F.min("first_at").alias("first_at"), F.max("ended_at").alias("ended_at"))
        .withColumn(
            "opening",
            F.when(
                idle_seconds.isNull() | (idle_seconds > F.col("gap")), F.col("first_at")
            ),
        )
        .withColumn("started_at", F.max("opening").over(slot_window))
        .withColumn(
            "at_edge",
            F.max(is_boundary_slot).over(
                Window.partitionBy(*partition_keys, "started_at")
            ),
        )
        .select("user_id", "slot", "started_at", "at_edge")
    )
    return summary_join(intervals.drop("at_edge"), slots, ["user_id", "slot"])


def _time_bucket(time_column: str) -> Column:
    return F.floor(epoch_seconds(F.col(time_column)) / F.col("gap"))


def _session_aggregates() -> list[Column]:
    return [
        F.max("ended_at").alias("ended_at"),
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("sitting_id").alias("n_sittings"),
    ]


def _get_sessions_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, storage.join(folder, "sessions"), _LOGIN_DAY_KEYS)
