"""Tests for the daily refresh: reruns, failures and concurrent runs. All exports are synthetic."""

import os
import time
from dataclasses import replace
from pathlib import Path

import pytest

from cohortmill.plans import exclusion
from cohortmill.plans.exclusion import StageLockedError, lease, lock_folder, sole_access
from cohortmill.plans.gate import load_gate_decisions
from cohortmill.plans.refresh import (
    RefreshConfig,
    RefreshError,
    load_run_history,
    run_refresh,
)
from tests.building import write_export


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(exclusion, "sleep", sleep_durations.append)
    return sleep_durations


def get_output_row_counts(spark, config):
    return (
        spark.read.parquet(config.output).count(),
        spark.table(config.target.name).count(),
    )


def test_rerun_overwrites_instead_of_appending(spark, config):
    write_export(config, 5)
    run_refresh(spark, config)
    write_export(config, 3)
    report = run_refresh(spark, config)
    assert get_output_row_counts(spark, config) == (3, 3)
    assert report.outcome == "succeeded"
    assert list(report.stage_rows.values()) == [4, 1, 3, 3, 3, 3]


def test_failed_run_reports_stage_preserves_table_and_needs_no_cleanup(spark, config):
    def interrupt(_):
        raise InterruptedError("stopped on purpose")

    write_export(config, 2)
    run_refresh(spark, config)
    write_export(config, 4)
    with pytest.raises(RefreshError, match="failed to extract.*absent.csv"):
        run_refresh(spark, replace(config, results_file="absent.csv"))
    assert get_output_row_counts(spark, config) == (2, 2)
    with pytest.raises(RefreshError, match="failed to publish.*stopped on purpose"):
        run_refresh(spark, config, interrupt)
    assert get_output_row_counts(spark, config) == (4, 2)
    run_refresh(spark, config)
    assert get_output_row_counts(spark, config) == (4, 4)

    runs = load_run_history(spark, config)
    assert [run["failed_stage"] for run in runs] == [None, "extract", "publish", None]
    assert len({run["run_name"] for run in runs}) == 4


def test_environments_use_separate_locations():
    dev, prod = (
        RefreshConfig.for_environment(name, "hdfs://lake/") for name in ("dev", "prod")
    )
    assert (
        prod.locate(prod.results_file).path == "hdfs://lake/prod/source/raw/results.csv"
    )
    assert dev.output != prod.output
    assert (
        dev.target.name != prod.target.name and dev.target.folder != prod.target.folder
    )
    with pytest.raises(ValueError, match="environment"):
        RefreshConfig.for_environment("test", "hdfs://lake")


def test_gated_refresh_preserves_table_when_export_is_truncated(spark, config):
    gated_config = replace(config, min_percent=90)
    write_export(config, 10)
    run_refresh(spark, gated_config)
    write_export(config, 8)
    with pytest.raises(RefreshError, match="failed to publish: Refused: 8 rows"):
        run_refresh(spark, gated_config)
    assert get_output_row_counts(spark, config) == (8, 10)
    assert [
        decision.published for decision in load_gate_decisions(spark, config.target)
    ] == [True, False]


@pytest.mark.parametrize("stage", ["extract", "publish"])
def test_locked_stage_is_retried_three_times_with_exponential_backoff(
    spark, config, waits, stage
):
    write_export(config, 1)
    locked_path = config.output if stage == "extract" else config.target.folder
    with lease(spark, locked_path), pytest.raises(
        RefreshError, match=f"to {stage}: StageBusy"
    ):
        run_refresh(spark, config)
    assert waits == [60, 120, 240] and not Path(locked_path).exists()
    assert run_refresh(spark, config).outcome == "succeeded"


def test_extract_is_blocked_during_publish(spark, config):
    def assert_extract_locked(_):
        with pytest.raises(StageLockedError), lease(spark, config.output):
            pass

    write_export(config, 1)
    run_refresh(spark, config, assert_extract_locked)


def test_non_lock_errors_are_not_retried(spark, tmp_path, waits):
    folder = str(tmp_path / "out")
    with pytest.raises(InterruptedError), sole_access(spark, folder):
        raise InterruptedError
    assert waits == [] and not list(Path(lock_folder(folder)).iterdir())


def test_expired_lock_file_is_ignored_and_not_deleted(spark, tmp_path, waits):
    folder = str(tmp_path / "out")
    lock_file = Path(lock_folder(folder), "killed-run")
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    os.utime(lock_file, (0, time.time() - 2 * exclusion.LEASE_SECONDS))
    with sole_access(spark, folder):
        pass
    assert waits == [] and lock_file.exists()


def test_long_running_stage_renews_lease(spark, tmp_path):
    folder = str(tmp_path / "out")
    with lease(spark, folder, seconds=2):
        time.sleep(3)
        with pytest.raises(StageLockedError), lease(spark, folder, seconds=2):
            pass
