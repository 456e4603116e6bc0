"""Test streaming jobs with restarts, replayed batches and late or out-of-order rows."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cohortmill.operators.bounded import create_local_table
from cohortmill.sources import storage, workspace
from cohortmill.streaming import cohort, intake, queries, runs, sessions, sittings
from cohortmill.streaming.tables import AppendOnlyTable, UpsertTable
from tests.building import (
    CSV_HEADER,
    NAN,
    NOON,
    SCHEMAS,
    Change,
    Result,
    results,
    table,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the landing directory and run a job from its checkpoint until caught up."""

    def run(start_job, rows, table_name="battery"):
        landing_dir = str(tmp_path / "landing")
        if rows:
            table(spark, table_name, rows).write.parquet(landing_dir, mode="append")
        return runs.await_observed_counts(
            start_job(runs.read_landing_stream(spark, landing_dir, SCHEMAS[table_name]))
        )

    return run


@pytest.fixture
def deliver_with_a_crash(deliver, monkeypatch):
    """Like ``deliver``, but inject a failure right after the first write and restart the job."""

    def run(start_job, rows, table_name="battery"):
        original_write_batch = AppendOnlyTable.write_batch

        def write_then_fail(*args):
            original_write_batch(*args)
            raise InterruptedError("stopped on purpose")

        with monkeypatch.context() as patch:
            patch.setattr(AppendOnlyTable, "write_batch", write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                deliver(start_job, rows, table_name)
        deliver(start_job, [], table_name)

    return run


def minutes_past_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def test_extract_appends_each_file_once_and_reports_row_counts(
    spark, deliver, degrees, folder
):
    def start_job(stream):
        return cohort.start_extract(stream, degrees, folder)

    counts = deliver(start_job, [Result(), Result(), Result(gender="m")])
    assert (counts["rows_read"], counts["rows_written"]) == (3, 2)
    assert deliver(start_job, [])["rows_read"] == 0
    assert deliver(start_job, [Result(taken_at=None)])["rows_written"] == 1
    assert cohort.read_extract(spark, folder).count() == 3


def test_running_extract_ingests_new_csv_files(spark, tmp_path, degrees, folder):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    schema = results(spark, []).select(*CSV_HEADER.split(",")).schema
    stream = runs.read_landing_stream(spark, str(landing_dir), schema, "csv")
    query = cohort.start_extract(stream, degrees, folder, interval="100 milliseconds")
    try:
        for user_id in (1, 2):
            (tmp_path / "upload").write_text(
                f"{CSV_HEADER}\n{user_id},45,f,7,US,350,100\n"
            )
            (tmp_path / "upload").rename(landing_dir / f"{user_id}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(cohort.read_extract(spark, folder).select("user_id"), [(1,), (2,)])


def test_late_result_updates_daily_intake_once(
    spark, deliver, deliver_with_a_crash, folder
):
    def start_job(stream):
        return intake.start_daily_intake(stream, folder)

    deliver(
        start_job,
        [
            Result(grand_index=90.0),
            Result(taken_at=None, country=None, grand_index=NAN),
        ],
    )
    deliver_with_a_crash(
        start_job, [Result(gender="m", received_at=NOON + timedelta(days=200))]
    )
    assert_same_rows(
        intake.read_daily_intake(spark, folder),
        [(NOON.date(), "US", 2, 1, 1, 95.0), (None, None, 1, 0, 0, None)],
    )


def test_deduplicates_results_across_restarts(
    spark, deliver, deliver_with_a_crash, folder
):
    def start_job(stream):
        return intake.start_distinct_results(stream, folder)

    original = Result(age=NAN, raw_score=0.0)
    null_id_row = Result(result_id=None)
    duplicate = original._replace(
        age=-NAN, raw_score=-0.0, received_at=None, remark="again"
    )
    rescored = original._replace(raw_score=1.0)
    deliver(start_job, [original, original, null_id_row])
    deliver_with_a_crash(start_job, [duplicate, rescored, null_id_row])
    deliver(start_job, [rescored])
    expected = [row[:11] for row in (original, rescored, null_id_row, null_id_row)]
    assert_same_rows(intake.read_distinct_results(spark, folder), expected)


def test_corrections_ignore_stale_changes(
    spark, deliver, deliver_with_a_crash, degrees, folder
):
    snapshot_df = results(
        spark, [Result(result_id=result_id) for result_id in (1, 2, 2, 3, None)]
    )

    def start_job(stream):
        return cohort.start_corrections(stream, snapshot_df, degrees, folder)

    first_batch = [Change(10, 1, "delete"), Change(11, 2, age=20.0), Change(12, 4)]
    second_batch = [Change(5, 1), Change(6, 2), Change(13, 4, age=60.0)]
    deliver(start_job, first_batch, "battery_changes")
    deliver_with_a_crash(start_job, second_batch, "battery_changes")
    assert_same_rows(
        cohort.read_corrected_cohort(spark, folder).select(
            "result_id", "age", "change_id"
        ),
        [(3, 45.0, None), (None, 45.0, None), (4, 60.0, 13)],
    )


def test_sitting_completion_notice_is_emitted_once_in_completing_batch(
    spark, deliver, deliver_with_a_crash, catalogue, folder
):
    def start_job(stream):
        return sittings.start_completed_sittings(stream, catalogue, folder)

    def make_sitting(sitting_id, *subtest_ids):
        return [
            Result(sitting_id=sitting_id, subtest_id=subtest_id)
            for subtest_id in subtest_ids
        ]

    deliver(
        start_job,
        make_sitting(1, 1, 2, 3)
        + make_sitting(2, 3)
        + [Result(sitting_id=2, raw_score=-1.0)],
    )
    deliver(start_job, make_sitting(1, 1, 2, 3) + make_sitting(2, 2, 4))
    deliver_with_a_crash(start_job, make_sitting(2, 1, 2) + make_sitting(3, 1))
    deliver(start_job, make_sitting(2, 1))
    notices_df = sittings.read_completion_notices(spark, folder)
    assert_same_rows(notices_df.select("sitting_id", "batch_id"), [(1, 0), (2, 2)])
    progress_df = sittings.read_sittings(spark, folder).select(
        "sitting_id", "n_core", "is_complete"
    )
    assert_same_rows(progress_df, [(1, 3, True), (2, 3, True), (3, 1, False)])


def test_late_result_merges_two_sessions(spark, deliver, deliver_with_a_crash, folder):
    def start_job(stream):
        return sessions.start_testing_sessions(stream, folder)

    def make_result(minutes, **overrides):
        return Result(taken_at=minutes_past_noon(minutes), **overrides)

    deliver(
        start_job,
        [make_result(0), make_result(60), make_result(91), make_result(0, user_id=2)],
    )
    assert sessions.read_sessions(spark, folder).count() == 4
    deliver_with_a_crash(start_job, [make_result(30, sitting_id=2)])
    assert_same_rows(
        sessions.read_sessions(spark, folder),
        [
            (1, NOON, minutes_past_noon(60), 3, 2),
            (1, minutes_past_noon(91), minutes_past_noon(91), 1, 1),
            (2, NOON, NOON, 1, 1),
        ],
    )


def test_late_result_merges_two_sessions_across_midnight(spark, deliver, folder):
    def start_job(stream):
        return sessions.start_testing_sessions(stream, folder)

    before_midnight, late_event_time, after_midnight = (
        minutes_past_noon(minutes) for minutes in (685, 712, 740)
    )
    deliver(
        start_job, [Result(taken_at=before_midnight), Result(taken_at=after_midnight)]
    )
    deliver(start_job, [Result(taken_at=late_event_time, sitting_id=None)])
    assert_same_rows(
        sessions.read_sessions(spark, folder),
        [(1, before_midnight, after_midnight, 3, 1)],
    )


def test_work_per_batch_does_not_grow_with_hot_key_history(
    spark, deliver, folder, monkeypatch
):
    scanned_row_counts = []
    original_lookup_join = sessions.lookup_join

    def count_and_join(state_df, *args):
        scanned_row_counts.append(state_df.count())
        return original_lookup_join(state_df, *args)

    monkeypatch.setattr(sessions, "lookup_join", count_and_join)
    rows_per_week = 7 * 48
    event_times = [
        minutes_past_noon(720 + 30 * slot) for slot in range(10 * rows_per_week)
    ]
    for start in range(0, len(event_times), rows_per_week):
        rows = [
            Result(taken_at=event_time)
            for event_time in event_times[start : start + rows_per_week]
        ]
        deliver(lambda stream: sessions.start_testing_sessions(stream, folder), rows)

    part_row_counts = (
        spark.read.parquet(f"{folder}/sessions/rows").groupBy("part").count().collect()
    )
    assert scanned_row_counts == [rows_per_week] * 10
    assert sorted(row_count for _, row_count in part_row_counts) == [7] * 10 + [8 * 7]
    assert_same_rows(
        sessions.read_sessions(spark, folder),
        [(1, event_times[0], event_times[-1], 3360, 1)],
    )


def test_append_only_compaction_does_not_drop_or_duplicate_rows(spark, folder):
    append_table = AppendOnlyTable(spark, folder, parts_per_merge=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        append_table.write_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(append_table.read(), spark.range(5))
    assert (
        len({file.rpartition("/")[0] for file in append_table.read().inputFiles()}) == 2
    )


def test_batch_cleans_up_temporary_tables(spark, deliver, folder):
    entries_before = storage.list_folder(
        spark, workspace.get_checkpoint_root(spark)
    ).keys()
    deliver(lambda stream: sessions.start_testing_sessions(stream, folder), [Result()])
    assert (
        storage.list_folder(spark, workspace.get_checkpoint_root(spark)).keys()
        == entries_before
    )


def test_upsert_compaction_limits_parts_read_and_preserves_rows(spark, folder):
    upsert_table = UpsertTable(spark, folder, ["key"], parts_per_merge=2)
    expected = {}
    for batch_id, key in enumerate([1, None, 1, 2, None, 3]):
        expected[key] = [(key, batch_id), (key, batch_id)]
        upsert_table.write_batch(
            create_local_table(spark, expected[key], "key int, value int"), batch_id
        )
        assert_same_rows(upsert_table.read(), sum(expected.values(), []))
    table_files = [file for file in upsert_table.read().inputFiles() if folder in file]
    assert len({file.rpartition("/")[0] for file in table_files}) == 2


def test_replay_rejects_folder_already_in_use(spark, small_tables, tmp_path):
    (tmp_path / "checkpoint").mkdir()
    with pytest.raises(FileExistsError):
        queries.stream_daily_intake(spark, small_tables, str(tmp_path))
