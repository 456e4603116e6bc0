"""Expire old table versions from daily refreshes and clean up after interrupted refreshes.

Versions are marked expired in the history first, so even if expiry is interrupted, each version is
either intact or unavailable to all readers. The library deletes only folders it created in the
same run. Folders from earlier runs are reported instead, and the storage owner can safely delete
them.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cohortmill.sources import catalog, storage
from cohortmill.sources.catalog import TableTarget

log = logging.getLogger(__name__)

KEEP_LAST = 2


@dataclass(frozen=True)
class ExpiryReport:
    """The expired versions, the storage freed, and the unused folders that remain."""

    expired: list[int]
    files_freed: int
    bytes_freed: int
    folders_left: list[str]
    bytes_left: int


def expire_versions(
    spark: SparkSession, target: TableTarget, keep_last: int = KEEP_LAST
) -> ExpiryReport:
    """Expire all versions except the current one and the ``keep_last`` most recently published.

    Reads no table data. The operation is idempotent and safe to rerun after an interruption.
    A publish in progress in this run is unaffected; as with any table change, the caller must
    prevent concurrent publishes from other processes.
    """
    if keep_last < 0:
        raise ValueError("keep_last must not be negative")
    if target.provider != "parquet":
        raise ValueError(f"the versions of {target.name} are kept by {target.provider}")
    current = catalog.get_current_version(spark, target)
    newest_first = catalog.list_versions(spark, target)[::-1]
    expired = sorted(
        version.number for version in newest_first[keep_last:] if version != current
    )
    if expired:
        catalog.mark_versions_expired(spark, target, expired)

    files_freed = 0
    bytes_freed = 0
    remaining_sizes = {}
    for folder in catalog.list_unused_folders(spark, target):
        file_count, size_bytes = storage.get_folder_usage(spark, folder)
        if catalog.remove_if_own(spark, folder):
            files_freed += file_count
            bytes_freed += size_bytes
        else:
            remaining_sizes[folder] = size_bytes
    report = ExpiryReport(
        expired,
        files_freed,
        bytes_freed,
        list(remaining_sizes),
        sum(remaining_sizes.values()),
    )
    log.info("Expired versions of %s: %s", target.name, report)
    return report
