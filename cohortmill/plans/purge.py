"""Purge participants who withdrew consent from tables and their historical versions."""

import logging
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.operators.joins import lookup_join
from cohortmill.operators.sizing import SizedTable, materialise
from cohortmill.plans.publish import ValidationError
from cohortmill.sources import catalog, storage
from cohortmill.sources.catalog import TableTarget
from cohortmill.sources.journal import Journal
from cohortmill.sources.parquet import read_parquet, write_parquet
from cohortmill.sources.workspace import (
    materialize,
    get_checkpoint_root,
    short_lived_scratch,
)

log = logging.getLogger(__name__)


def get_withdrawn_participants(withdrawals: DataFrame) -> SizedTable:
    """Materialize one row per withdrawn participant with their earliest request time."""
    first_request = F.min("requested_at").alias("first_requested_at")
    return materialise(withdrawals.groupBy("user_id").agg(first_request))


def exclude_participants(rows: DataFrame, participants: SizedTable) -> DataFrame:
    """Filter out the given participants' rows, keeping rows with a null ``user_id``."""
    remaining_rows = lookup_join(
        rows, participants.select("user_id"), ["user_id"], "left_anti"
    )
    return remaining_rows.to(rows.schema)


def purge_withdrawn(
    withdrawals: DataFrame, tables: Mapping[str, TableTarget]
) -> DataFrame:
    """Delete all rows of withdrawn participants from the published tables.

    No version is dropped: each stays readable with its remaining rows, so studies remain
    reproducible as far as consent allows. Returns one deletion receipt per participant, with a
    ``<label>_removed`` count for each label in ``tables``. Raises :class:`ValidationError` if
    any of their rows are still present after the purge.

    The purge is idempotent: rerunning it after a failure or interruption returns the same receipts.
    """
    for target in tables.values():
        if catalog.get_current_version(withdrawals.sparkSession, target) is None:
            raise LookupError(
                f"{target.folder} has no history by which to find all its copies"
            )
    withdrawn = get_withdrawn_participants(withdrawals)
    receipts = withdrawn.df
    for label, target in tables.items():
        removed_counts = _count_rows_to_purge(target, withdrawn).withColumnRenamed(
            "count", f"{label}_removed"
        )
        _purge_table(target, withdrawn)
        receipts = receipts.join(removed_counts, "user_id", "left")
    return receipts.fillna(0, [f"{label}_removed" for label in tables])


def _count_rows_to_purge(target: TableTarget, withdrawn: SizedTable) -> DataFrame:
    """Count rows per withdrawn participant, using the previous purge's count if none remain.

    The counts are checkpointed in the shared workspace so a rerun can recover them after deletion.
    """
    spark = withdrawn.df.sparkSession
    table_id = uuid.uuid5(
        uuid.NAMESPACE_URL, storage.qualify_path(spark, target.folder)
    ).hex
    journal = Journal(
        spark, storage.join(get_checkpoint_root(spark), "purge-counts", table_id)
    )
    counts = (
        _filter_by_participants(catalog.read_current(spark, target), withdrawn)
        .groupBy("user_id")
        .count()
    )
    if last_entry := journal.last():
        previous_counts = read_parquet(
            spark, storage.join(journal.folder, last_entry["counts"])
        )
        counts = counts.join(
            previous_counts.toDF("user_id", "earlier"), "user_id", "full"
        ).select("user_id", F.coalesce("count", "earlier").alias("count"))
    checkpoint_name = uuid.uuid4().hex
    stored_counts = write_parquet(counts, storage.join(journal.folder, checkpoint_name))
    journal.append({"counts": checkpoint_name})
    return stored_counts


def _purge_table(target: TableTarget, withdrawn: SizedTable) -> None:
    """Purge affected versions (newest first), then unused folders, and verify the deletion."""
    spark = withdrawn.df.sparkSession
    dfs_by_folder = _copies(spark, target)
    for version in reversed(catalog.list_versions(spark, target)):
        rows = dfs_by_folder.pop(version.folder(target), None)
        if rows is not None and not _filter_by_participants(rows, withdrawn).isEmpty():
            catalog.rewrite_version(
                exclude_participants(rows, withdrawn), target, version
            )
    # Always rewrite unused folders, because they may contain files that readers skip.
    for folder, rows in dfs_by_folder.items():
        with short_lived_scratch():
            write_parquet(materialize(exclude_participants(rows, withdrawn)), folder)

    residual_dfs = [
        _filter_by_participants(df, withdrawn) for df in _copies(spark, target).values()
    ]
    if not reduce(DataFrame.union, residual_dfs).isEmpty():
        raise ValidationError(
            f"{target.folder} still holds rows of withdrawn participants"
        )
    log.info("Purged all %d copies of %s", len(residual_dfs), target.name)


def _copies(spark: SparkSession, target: TableTarget) -> dict[str, DataFrame]:
    """Map the table's data folders to DataFrames, skipping those without a ``user_id`` column."""
    versions = catalog.list_versions(spark, target, with_expired=True)
    schemas = {version.folder(target): version.struct_type for version in versions}
    current_schema = catalog.read_current(spark, target).schema
    dfs_by_folder = {
        folder: read_parquet(spark, folder, schemas.get(folder, current_schema))
        for folder in catalog.list_data_folders(spark, target)
    }
    return {
        folder: df
        for folder, df in dfs_by_folder.items()
        if "user_id" in map(str.lower, df.columns)
    }


def _filter_by_participants(rows: DataFrame, participants: SizedTable) -> DataFrame:
    user_ids = participants.select("user_id")
    return lookup_join(rows.select("user_id"), user_ids, ["user_id"], "left_semi")
