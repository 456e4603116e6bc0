"""Merge the change feed of result corrections into a table, or build an SCD Type 2 history from it.

The feed is delivered at least once and out of order. Only ``change_id`` orders changes reliably,
since ``changed_at`` comes from the editors' own clocks.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import DOCUMENTED_COLUMNS
from cohortmill.functions.logic import is_true
from cohortmill.functions.times import timestamp_ntz_literal
from cohortmill.operators.joins import lookup_join
from cohortmill.operators.ordered import (
    next_value,
    running_max,
    running_sum,
    add_window_measures,
)
from cohortmill.operators.ranking import last_per_key
from cohortmill.operators.sizing import SizedTable, materialise
from cohortmill.sources import storage
from cohortmill.sources.catalog import TableTarget, read_current, replace_table
from cohortmill.sources.workspace import short_lived_scratch
from cohortmill.tally import ObservedMetrics

log = logging.getLogger(__name__)

_DELETES_SCHEMA = "result_id bigint, change_id bigint"


@dataclass(frozen=True)
class MergeReport:
    """The number of results (not rows) inserted, updated and deleted by a merge."""

    inserted: int
    updated: int
    deleted: int


def is_delete() -> Column:
    """Return whether a change is a delete. Every other operation is an upsert."""
    return F.col("op") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each result from a batch or streaming DataFrame."""
    projected_df = changes.select("result_id", *DOCUMENTED_COLUMNS, "change_id", "op")
    return last_per_key(projected_df, ["result_id"], ["change_id"])


@short_lived_scratch()
def merge_corrections(changes: DataFrame, target: TableTarget) -> MergeReport:
    """Merge the change feed into a published results table.

    All stored rows of a corrected result are replaced by one row with the latest change's values
    and ``change_id``, or removed for a delete. Changes already applied are skipped, so the merge is
    idempotent. Deletes are stored as tombstones alongside the table, so a late-arriving older
    change cannot restore a deleted result.

    The output is a new table version, so a failed merge leaves the previous one readable. No
    version is written if no rows change, except on the first merge, which must add ``change_id``.
    """
    spark = changes.sparkSession
    current_df = read_current(spark, target)
    is_first_merge = "change_id" not in current_df.columns
    if is_first_merge:
        current_df = current_df.withColumn("change_id", F.lit(None).cast("bigint"))

    latest_changes = materialise(get_latest_changes(changes))
    known_ids_df = current_df.select(
        "result_id", "change_id", F.lit(True).alias("is_stored")
    )
    tombstones_path = storage.join(target.folder, "deletes")
    if storage.exists(spark, tombstones_path):
        tombstones_df = spark.read.schema(_DELETES_SCHEMA).parquet(tombstones_path)
        known_ids_df = known_ids_df.unionByName(
            tombstones_df.withColumn("is_stored", F.lit(False))
        )
    applied_df = (
        lookup_join(
            known_ids_df, latest_changes.select("result_id"), ["result_id"], "left_semi"
        )
        .groupBy("result_id")
        .agg(
            F.bool_or("is_stored").alias("is_stored"),
            F.max(F.when(F.col("is_stored"), F.col("change_id"))).alias("last_stored"),
            F.max("change_id").alias("last_known"),
        )
    )
    is_stored = is_true(F.col("is_stored"))
    last_applied_id = F.when(is_stored, F.col("last_stored")).otherwise(
        F.col("last_known")
    )
    is_pending = last_applied_id.isNull() | (last_applied_id < F.col("change_id"))
    metrics = ObservedMetrics(
        inserted=~is_delete() & ~is_stored,
        updated=~is_delete() & is_stored,
        deleted=is_delete() & is_stored,
        to_remember=is_delete(),
    )
    pending = materialise(
        metrics.watch(
            latest_changes.df.join(applied_df, "result_id", "left").where(is_pending)
        )
    )
    if metrics["to_remember"]:
        id_cols = (F.col(name).cast("bigint") for name in ("result_id", "change_id"))
        pending.df.where(is_delete()).select(*id_cols).write.parquet(
            tombstones_path, mode="append"
        )
    if (
        is_first_merge
        or metrics["inserted"]
        or metrics["updated"]
        or metrics["deleted"]
    ):
        replace_table(_apply_changes(current_df, pending).to(current_df.schema), target)

    report = MergeReport(metrics["inserted"], metrics["updated"], metrics["deleted"])
    log.info("Merged corrections into %s: %s", target.name, report)
    return report


def build_result_history(changes: DataFrame) -> DataFrame:
    """Return one row per version of each corrected result, with its validity period.

    A change takes effect at the running maximum of ``changed_at``, so periods never overlap even
    with clock skew. A delete closes the current period without opening a new one.
    """
    versions_df = _add_validity_periods(changes).where(~is_delete())
    return versions_df.select(
        "change_id",
        "result_id",
        F.col("version_no").cast("int"),
        *DOCUMENTED_COLUMNS,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def history_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the version of each corrected result that was in effect at ``as_of``."""
    not_ended = F.col("valid_to").isNull() | (
        F.col("valid_to") > timestamp_ntz_literal(as_of)
    )
    return history.where(
        (F.col("valid_from") <= timestamp_ntz_literal(as_of)) & not_ended
    )


def results_as_of(results: DataFrame, changes: DataFrame, as_of: date) -> DataFrame:
    """Return a point-in-time snapshot of the results, with the documented columns.

    Takes the uncorrected ``results`` received by ``as_of`` and applies the changes in effect at
    that time. A result with a null ``received_at`` is treated as known from the start.
    ``change_id`` is null for rows that had not yet been corrected.
    """
    output_cols = ["result_id", *DOCUMENTED_COLUMNS]
    effective_changes = materialise(
        history_as_of(_add_validity_periods(changes), as_of).select(
            *output_cols, "change_id", "op"
        )
    )
    is_received = F.col("received_at").isNull() | (
        F.col("received_at") <= timestamp_ntz_literal(as_of)
    )
    return _apply_changes(
        results.where(is_received).select(*output_cols), effective_changes
    )


def _apply_changes(results: DataFrame, latest_changes: SizedTable) -> DataFrame:
    """Apply upserts and deletes by ``result_id``, leaving all other results unchanged."""
    unchanged_df = lookup_join(
        results, latest_changes.select("result_id"), ["result_id"], "left_anti"
    )
    upserts_df = latest_changes.df.where(~is_delete()).select(
        "result_id", *DOCUMENTED_COLUMNS, "change_id"
    )
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)


def _add_validity_periods(changes: DataFrame) -> DataFrame:
    """Add ``valid_from``, ``valid_to`` and ``version_no`` to distinct changes, deletes included."""
    timeline_df = add_window_measures(
        changes.distinct(),
        ["result_id"],
        ["change_id"],
        version_no=running_sum((~is_delete()).cast("long")),
        valid_from=running_max(F.col("changed_at")),
        valid_to=next_value(F.col("changed_at")),
    )
    valid_to = F.when(
        F.col("valid_to").isNotNull(), F.greatest("valid_from", "valid_to")
    )
    return timeline_df.withColumn("valid_to", valid_to)
