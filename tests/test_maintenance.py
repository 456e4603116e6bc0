"""Tests for table maintenance: quality gate, incremental loads, rebuilds, corrections and purges."""

import itertools
from dataclasses import astuple, replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortmill.cohorts.definition import select_cohort
from cohortmill.plans import compaction, corrections, purge, queries
from cohortmill.plans.corrections import MergeReport, merge_corrections
from cohortmill.plans.gate import load_gate_decisions, audit_and_publish
from cohortmill.plans.incremental import IncrementalTable
from cohortmill.plans.partitions import rebuild_affected_partitions, write_by_date
from cohortmill.plans.publish import ValidationError
from cohortmill.plans.purge import purge_withdrawn
from cohortmill.quality.monitoring import build_size_timeline
from cohortmill.sources import catalog
from cohortmill.sources.parquet import load_tables, write_parquet
from tests.building import DEGREES, NOON, Change, Result, results, table
from tests.comparing import assert_same_rows


def get_parquet_mtimes(folder):
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")}


def month_start(month):
    return datetime(2024, month, 1)


def test_gate_rejects_empty_and_undersized_candidates(spark, target, degrees):
    for row_count, published, expected_count in [
        (10, True, 10),
        (9, True, 9),
        (8, False, 9),
        (0, False, 9),
    ]:
        decision = audit_and_publish(
            results(spark, [Result()] * row_count), degrees, target
        )
        assert (decision.candidate_rows, decision.published) == (row_count, published)
        assert spark.table(target.name).count() == expected_count
    assert [
        decision.previous_rows for decision in load_gate_decisions(spark, target)
    ] == [0, 10, 9, 9]


def test_gate_counts_join_fan_out_and_missing_labels(spark, target):
    lookup_df = table(spark, "degrees", [*DEGREES, (7, None)])
    results_df = results(
        spark, [Result(), Result(education_level=12.0), Result(gender="m")]
    )
    assert astuple(audit_and_publish(results_df, lookup_df, target)) == (
        3,
        1,
        2,
        0,
        True,
    )


def test_incremental_loads_append_and_resume_without_loss_or_duplicates(
    spark, tmp_path
):
    arrival_times = [
        month_start(1),
        month_start(4),
        month_start(4),
        month_start(9),
        None,
    ]
    results_df = results(spark, [Result(received_at=ts) for ts in arrival_times])
    folder = str(tmp_path)
    IncrementalTable(spark, folder).append(results_df, month_start(4))
    first_load_mtimes = get_parquet_mtimes(folder)

    IncrementalTable(spark, folder).write_load(results_df, month_start(7))
    assert IncrementalTable(spark, folder).read().count() == 1

    resumed_table = IncrementalTable(spark, folder)
    for received_before in (month_start(7), None):
        assert resumed_table.append(results_df, received_before).rows == 2
        assert resumed_table.append(results_df, received_before) is None
    loaded_df = resumed_table.read().select("received_at", "load_no")
    assert_same_rows(loaded_df, zip(arrival_times, [1, 2, 2, 3, 3]))
    assert first_load_mtimes.items() <= get_parquet_mtimes(folder).items()


def test_incremental_loads_continue_after_unbounded_load(spark, tmp_path):
    incremental_table = IncrementalTable(spark, str(tmp_path))
    rows = [Result(received_at=NOON), Result(received_at=None)]
    incremental_table.append(results(spark, rows))
    rows += [
        Result(received_at=NOON + timedelta(microseconds=1)),
        Result(received_at=None),
    ]
    incremental_table.append(results(spark, rows))
    assert [load.rows for load in incremental_table.loads()] == [2, 2]
    assert_same_rows(incremental_table.read().drop("load_no"), rows)


def test_timestamp_ties_and_clock_skew_do_not_drop_rows(spark, tmp_path):
    incremental_table = IncrementalTable(spark, str(tmp_path))
    rows = []
    batches = [
        ([NOON], None),
        ([NOON, datetime(2099, 1, 1)], None),
        ([month_start(6), month_start(8), None], month_start(7)),
        ([month_start(7), month_start(8)], None),
    ]
    for arrival_times, received_before in batches:
        rows += [Result(received_at=ts) for ts in arrival_times]
        incremental_table.append(results(spark, rows), received_before)
    assert [load.rows for load in incremental_table.loads()] == [1, 2, 1, 4]
    assert_same_rows(incremental_table.read().drop("load_no"), rows)


def test_late_arriving_results_rebuild_only_affected_partitions(spark, tmp_path):
    initial_rows = [Result(taken_at=month_start(month)) for month in (1, 2)]
    late_rows = [Result(taken_at=ts) for ts in (month_start(2), month_start(3), None)]
    folder = str(tmp_path / "by-date")
    write_by_date(results(spark, initial_rows), folder)
    unaffected_mtimes = get_parquet_mtimes(f"{folder}/taken_on=2024-01-01")

    report = rebuild_affected_partitions(
        results(spark, initial_rows + late_rows), results(spark, late_rows), folder
    )
    assert_same_rows(
        report,
        [
            (date(2024, 1, 1), 1, 1, False),
            (date(2024, 2, 1), 1, 2, True),
            (date(2024, 3, 1), 0, 1, True),
            (None, 0, 1, True),
        ],
    )
    rebuild_affected_partitions(
        results(spark, initial_rows + late_rows), results(spark, late_rows), folder
    )
    assert_same_rows(
        spark.read.parquet(folder).drop("taken_on"), initial_rows + late_rows
    )
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_parquet_mtimes(folder).items()
    )


def test_merge_counts_affected_results_and_skips_applied_changes(spark, target):
    existing_rows = [
        Result(result_id=result_id, remark="kept") for result_id in (1, 1, 2, 3, None)
    ]
    catalog.replace_table(results(spark, existing_rows), target)
    change_feed = [
        Change(5, 1, age=50.0),
        Change(4, 1),
        Change(6, 2, "delete"),
        Change(7, 8),
    ]
    change_feed += [Change(8, 9, "delete"), Change(7, 8)]

    def merge(changes):
        report = merge_corrections(table(spark, "battery_changes", changes), target)
        upserted_rows = [(1, 50.0, None, 5), (8, 45.0, None, 7)]
        unchanged_rows = [(3, 45.0, "kept", None), (None, 45.0, "kept", None)]
        merged_df = spark.table(target.name).select(
            "result_id", "age", "remark", "change_id"
        )
        assert_same_rows(merged_df, upserted_rows + unchanged_rows)
        return report

    assert merge(change_feed) == MergeReport(inserted=1, updated=1, deleted=1)
    stale_changes = [Change(4, 1), Change(3, 2), Change(2, 9)]
    assert (
        merge(change_feed)
        == merge(stale_changes)
        == merge([Change(9, 7, "delete")])
        == MergeReport(0, 0, 0)
    )
    assert len(catalog.list_data_folders(spark, target)) == 2


@pytest.mark.parametrize("order", [1, -1])
def test_merge_is_independent_of_batch_order(spark, target, order):
    catalog.replace_table(
        results(spark, [Result(result_id=1), Result(result_id=2)]), target
    )
    earlier_batch = [Change(1, 1), Change(2, 2, "delete"), Change(3, 3)]
    later_batch = [Change(4, 1, "delete"), Change(5, 2), Change(6, 3, "delete")]
    for batch in [earlier_batch, later_batch][::order]:
        merge_corrections(table(spark, "battery_changes", batch), target)
    assert_same_rows(
        spark.table(target.name).select("result_id", "change_id"), [(2, 5)]
    )


def test_failed_merge_leaves_table_unchanged(spark, target, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    catalog.replace_table(results(spark, [Result()]), target)
    monkeypatch.setattr(catalog, "write_parquet", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        merge_corrections(
            table(spark, "battery_changes", [Change(op="delete")]), target
        )
    assert_same_rows(spark.table(target.name), [Result()])


def test_history_supports_point_in_time_reads(spark):
    change_feed = [
        Change(1, changed_at=month_start(2)),
        Change(2, changed_at=month_start(1)),
        Change(3, op="delete", changed_at=month_start(4)),
        Change(4, changed_at=month_start(6)),
    ]
    history_df = corrections.build_result_history(
        table(spark, "battery_changes", change_feed)
    )
    for month, expected in {1: [], 2: [(2,)], 4: [], 7: [(4,)]}.items():
        snapshot_df = corrections.history_as_of(history_df, month_start(month))
        assert_same_rows(snapshot_df.select("change_id"), expected)


def test_results_as_of_excludes_later_arrivals_and_changes(spark):
    results_df = results(
        spark, [Result(result_id=i, received_at=month_start(i)) for i in (1, 3)]
    )
    change_feed = [
        Change(7, age=50.0, changed_at=month_start(2)),
        Change(8, 1, "delete", month_start(4)),
    ]
    changes_df = table(spark, "battery_changes", change_feed)
    expected_by_month = {
        1: [(1, 45.0, None)],
        3: [(1, 50.0, 7), (3, 45.0, None)],
        4: [(3, 45.0, None)],
    }
    for month, expected in expected_by_month.items():
        snapshot_df = corrections.results_as_of(
            results_df, changes_df, month_start(month)
        )
        assert_same_rows(snapshot_df.select("result_id", "age", "change_id"), expected)


def test_cohort_as_of_future_date_matches_merged_cohort(spark, awkward_tables):
    merged_cohort_df = select_cohort(queries.corrections_merge(spark, awkward_tables))
    assert_same_rows(
        queries.cohort_as_of(spark, awkward_tables, date(2100, 1, 1)), merged_cohort_df
    )


def test_timeline_ends_at_published_row_count_without_withdrawals(
    spark, awkward_tables
):
    results_df, degrees_df = load_tables(spark, awkward_tables, "battery", "degrees")
    timeline_df = build_size_timeline(
        select_cohort(results_df), degrees_df, table(spark, "withdrawals", [])
    )
    sorted_rows = timeline_df.orderBy("refresh_on").collect()
    latest_counts = {row.education_level: row.n_decoded_rows for row in sorted_rows}
    assert (
        sum(latest_counts.values())
        == queries.table_row_count(spark, awkward_tables).first().row_count
    )


def test_compaction_sorts_across_files_and_splits_skewed_key(spark, target):
    df = spark.range(4000, numPartitions=20).selectExpr(
        "if(id % 4 = 0, id % 997, 0) AS user_id"
    )
    catalog.replace_table(df, target)
    report = compaction.compact_table(spark, target, ["user_id"], files=4)

    assert astuple(report) == (4000, 20, 4)
    data_files = spark.table(target.name).inputFiles()
    ids_per_file = sorted(
        pq.read_table(file)["user_id"].to_pylist() for file in data_files
    )
    assert sum(ids_per_file, []) == sorted(row.user_id for row in df.collect())
    assert max(map(len, ids_per_file)) < 1500


def test_compaction_is_not_published_if_rows_change(spark, target, monkeypatch):
    def replace_with_missing_row(df, *args):
        catalog.replace_table(df.limit(1), *args)

    catalog.replace_table(results(spark, [Result(), Result()]), target)
    monkeypatch.setattr(compaction, "replace_table", replace_with_missing_row)
    with pytest.raises(ValidationError):
        compaction.compact_table(spark, target)
    assert spark.table(target.name).count() == 2


def test_purge_removes_only_withdrawn_users_from_all_files(spark, target):
    def build_results(*user_ids):
        return results(spark, [Result(user_id=user_id) for user_id in user_ids])

    catalog.replace_table(build_results(1, 2).drop("remark"), target)
    catalog.replace_table(build_results(1, 1, 2, 3, None), target)
    # Simulate the orphan files left when a publish process is killed mid-write.
    build_results(1).write.parquet(f"{target.folder}/data/abandoned/_temporary")

    withdrawals = [(1, month_start(3)), (1, month_start(2)), (9, NOON)]
    receipts_df = purge_withdrawn(
        table(spark, "withdrawals", withdrawals), {"results": target}
    )

    assert_same_rows(receipts_df, [(1, month_start(2), 2), (9, NOON, 0)])
    assert_same_rows(spark.table(target.name), build_results(2, 3, None))
    assert_same_rows(
        catalog.read_version(spark, target, 1), build_results(2).drop("remark")
    )
    assert len(catalog.list_data_folders(spark, target)) == 3
    for file in get_parquet_mtimes(target.warehouse):
        assert 1 not in pq.read_table(file)["user_id"].to_pylist()


@pytest.mark.parametrize("failing_write", range(5))
def test_purge_can_be_retried_after_any_write_failure(
    spark, target, monkeypatch, failing_write
):
    versions = [[1, 2, 3], [1, 1, 4]]
    for user_ids in versions:
        catalog.replace_table(
            results(spark, [Result(user_id) for user_id in user_ids]), target
        )
    withdrawals_df = table(spark, "withdrawals", [(1, NOON)])
    write_counter = itertools.count()

    def write_or_fail_midway(df, *args):
        if next(write_counter) == failing_write:
            write_parquet(df.limit(0), *args)
            raise OSError("disk full")
        return write_parquet(df, *args)

    for module in (catalog, purge):
        monkeypatch.setattr(module, "write_parquet", write_or_fail_midway)
    with pytest.raises(OSError, match="disk full"):
        purge_withdrawn(withdrawals_df, {"results": target})
    assert_same_rows(
        purge_withdrawn(withdrawals_df, {"results": target}), [(1, NOON, 2)]
    )
    assert_same_rows(catalog.read_version(spark, target, 1), [Result(2), Result(3)])
    assert_same_rows(spark.table(target.name), [Result(4)])


def test_purge_makes_no_changes_if_any_table_is_missing(spark, target):
    catalog.replace_table(results(spark, [Result()]), target)
    tables = {"results": target, "other": replace(target, table="misspelled")}
    with pytest.raises(LookupError, match="misspelled"):
        purge_withdrawn(table(spark, "withdrawals", [(1, NOON)]), tables)
    assert spark.table(target.name).count() == 1
