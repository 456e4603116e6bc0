"""Compact a published table into evenly sized files that are sorted for lookups.

Tables are written without a shuffle, so they inherit the input partitioning: many unevenly sized
files, with each participant spread across all of them. After compaction, Parquet statistics let a
query for one participant skip nearly every file.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.operators.inspection import content_digest
from cohortmill.plans.publish import ValidationError
from cohortmill.sources.catalog import TableTarget, read_current, replace_table

log = logging.getLogger(__name__)

SORT_ORDER = ("user_id", "taken_at")


@dataclass(frozen=True)
class CompactionReport:
    """The table's row count, and its file counts before and after compaction."""

    rows: int
    files_before: int
    files_after: int


def compact_table(
    spark: SparkSession,
    target: TableTarget,
    sort_by: Sequence[str] = SORT_ORDER,
    files: int | None = None,
) -> CompactionReport:
    """Rewrite the table as a new version, range-partitioned and sorted by ``sort_by``.

    If ``files`` is omitted, adaptive query execution chooses the file count. The new version is
    published only after it has been read back and verified to contain the same rows.
    """
    current_df = read_current(spark, target)
    expected_digest = content_digest(current_df)
    files_before = len(current_df.inputFiles())

    def validate_digest(staged_df: DataFrame) -> None:
        if content_digest(staged_df) != expected_digest:
            raise ValidationError(f"compacting would change the rows of {target.name}")

    # Append the input partition ID so that even a heavily skewed key is split across files.
    range_keys = [*sort_by, "_input"]
    salted_df = current_df.withColumn("_input", F.spark_partition_id())
    partitioned_df = (
        salted_df.repartitionByRange(files, *range_keys)
        if files
        else salted_df.repartitionByRange(*range_keys)
    )
    replace_table(
        partitioned_df.drop("_input").sortWithinPartitions(*sort_by),
        target,
        validate_digest,
    )

    files_after = len(read_current(spark, target).inputFiles())
    report = CompactionReport(expected_digest.row_count, files_before, files_after)
    log.info("Compacted %s: %s", target.name, report)
    return report
