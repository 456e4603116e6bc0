"""Tests for table version expiry: deletion, retention and recovery after interruption."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from cohortmill.plans.expiry import ExpiryReport, expire_versions
from cohortmill.plans.purge import purge_withdrawn
from cohortmill.sources import catalog
from cohortmill.sources.journal import Journal
from tests.building import NOON, Result, results, table

EMPTY_REPORT = ExpiryReport([], 0, 0, [], 0)


def publish(spark, target, n_versions):
    """Publish versions 1 to ``n_versions``, where version N has N rows, and return their paths."""
    for n_rows in range(1, n_versions + 1):
        catalog.replace_table(spark.range(n_rows, numPartitions=1), target)
    return [version.folder(target) for version in catalog.list_versions(spark, target)]


def count_rows_by_version(spark, target):
    return {
        v.number: v.read(spark, target).count()
        for v in catalog.list_versions(spark, target)
    }


def get_file_sizes(*folders):
    return [
        file.stat().st_size for folder in folders for file in Path(folder).glob("[!.]*")
    ]


def test_expiry_retains_current_and_latest_versions_and_ignores_other_tables(
    spark, target
):
    other_target = replace(target, table="neighbour")
    publish(spark, other_target, 3)
    v2_dir = publish(spark, target, 4)[1]
    catalog.roll_back(spark, target, 1)
    sizes = get_file_sizes(v2_dir)

    assert expire_versions(spark, target) == ExpiryReport(
        [2], len(sizes), sum(sizes), [], 0
    )
    assert not Path(v2_dir).exists()
    assert count_rows_by_version(spark, target) == {1: 1, 3: 3, 4: 4}
    assert count_rows_by_version(spark, other_target) == {1: 1, 2: 2, 3: 3}
    assert catalog.read_table(spark, target).count() == 1
    assert expire_versions(spark, target) == EMPTY_REPORT


def test_expiry_is_noop_within_retention_limit_and_rejects_invalid_arguments(
    spark, target
):
    assert expire_versions(spark, target) == EMPTY_REPORT
    publish(spark, target, 2)
    assert expire_versions(spark, target, keep_last=5) == EMPTY_REPORT
    with pytest.raises(ValueError, match="negative"):
        expire_versions(spark, target, keep_last=-1)
    with pytest.raises(ValueError, match="current version"):
        catalog.mark_versions_expired(spark, target, [2])


def test_expired_version_numbers_are_not_reused(spark, target):
    publish(spark, target, 3)
    expire_versions(spark, target)
    catalog.roll_back(spark, target, 2)
    catalog.replace_table(spark.range(4), target)
    assert count_rows_by_version(spark, target) == {2: 2, 3: 3, 4: 4}


def test_versions_from_previous_run_are_expired_and_reported_but_not_deleted(
    spark, target, monkeypatch
):
    v1_dir = publish(spark, target, 3)[0]
    sizes = get_file_sizes(v1_dir)
    monkeypatch.setattr(catalog, "_removers", {})

    assert expire_versions(spark, target) == ExpiryReport(
        [1], 0, 0, [v1_dir], sum(sizes)
    )
    assert get_file_sizes(v1_dir) == sizes
    for operation in (catalog.read_version, catalog.roll_back):
        with pytest.raises(LookupError, match="expired"):
            operation(spark.newSession(), target, 1)


def test_expiry_deletes_orphaned_files_and_preserves_in_progress_publish(
    spark, target, monkeypatch
):
    publish(spark, target, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "last", MagicMock(side_effect=InterruptedError))
        catalog.replace_table(spark.range(9), target)
    (orphaned_dir,) = catalog.list_unused_folders(spark, target)
    sizes, reports = get_file_sizes(orphaned_dir), []

    def expire_during_publish(_):
        reports.append(expire_versions(spark, target))

    catalog.replace_table(spark.range(2), target, expire_during_publish)
    assert reports == [ExpiryReport([], len(sizes), sum(sizes), [], 0)]
    assert count_rows_by_version(spark, target) == {1: 1, 2: 2}


def test_interrupted_expiry_completes_on_retry(spark, target, monkeypatch):
    *old_dirs, current_dir = publish(spark, target, 3)
    sizes = get_file_sizes(*old_dirs)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "remove_if_own", MagicMock(side_effect=InterruptedError))
        expire_versions(spark, target, keep_last=1)
    assert count_rows_by_version(spark, target) == {3: 3}

    retry_report = expire_versions(spark, target, keep_last=1)
    assert retry_report == ExpiryReport([], len(sizes), sum(sizes), [], 0)
    assert catalog.list_data_folders(spark, target) == [current_dir]


def test_purge_includes_expired_files_with_different_schema(spark, target, monkeypatch):
    results_df = results(spark, [Result(user_id=1), Result(user_id=2)])
    catalog.replace_table(results_df.withColumn("age", F.lit("NA")), target)
    catalog.replace_table(results_df, target)
    monkeypatch.setattr(catalog, "_removers", {})
    (expired_dir,) = expire_versions(spark, target, keep_last=1).folders_left

    purge_withdrawn(table(spark, "withdrawals", [(1, NOON)]), {"cohort": target})
    assert spark.read.parquet(expired_dir).select("user_id", "age").collect() == [
        (2, "NA")
    ]
    assert count_rows_by_version(spark, target) == {2: 1}
