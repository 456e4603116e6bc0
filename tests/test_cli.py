"""End-to-end tests for each CLI command's stored and printed output. All inputs are synthetic."""

import json
from dataclasses import replace
from datetime import datetime

import pytest

from cohortmill import cli
from cohortmill.sources import catalog
from tests import building
from tests.building import CSV_HEADER, NOON, Change, Result, write_export, results
from tests.comparing import assert_same_rows

JULY = datetime(2024, 7, 1)


@pytest.fixture
def run(spark, capsys):
    """Run a command, check its exit status and return its stdout, parsed if it is JSON."""

    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith(("{", "[")) else stdout

    return run_command


@pytest.fixture
def tables(tmp_path):
    building.write_tables(
        tmp_path,
        battery=[
            Result(),
            Result(),
            Result(2, result_id=2, taken_at=JULY, received_at=JULY),
        ],
        battery_changes=[Change(result_id=2, op="delete")],
        withdrawals=[(1, NOON)],
        degrees=building.DEGREES,
        subtests=building.SUBTESTS,
    )
    (tmp_path / "degrees.csv").write_text("education_level,description\n7,Doctor\n")
    return tmp_path


def make_target_args(target):
    return [
        "--warehouse",
        target.warehouse,
        "--database",
        target.database,
        "--table",
        target.table,
    ]


def test_refresh_runs_versions_rollback_and_expire_commands(run, config, tmp_path):
    common_args = [tmp_path, "--database", config.database]
    assert run("refresh", *common_args, status=1)["failed_stage"] == "extract"
    for member_count in (2, 3):
        write_export(config, member_count)
        assert run("refresh", *common_args)["rows"]["published"] == member_count
    write_export(config, 1)
    run("refresh", *common_args, "--min-percent", 50, status=1)

    failed_stages = [
        run_record["failed_stage"] for run_record in run("runs", *common_args)
    ]
    assert failed_stages == ["extract", None, None, "publish"]
    run("rollback", 1, *make_target_args(config.target))
    assert (
        run("versions", *make_target_args(config.target))
        == "1\t2 rows\tcurrent\n2\t3 rows\n"
    )
    assert run("expire", "--keep-last", 0, *make_target_args(config.target))[
        "expired"
    ] == [2]
    assert run("versions", *make_target_args(config.target)) == "1\t2 rows\tcurrent\n"


def test_extract_and_publish_run_as_separate_commands(run, config, target):
    write_export(config, 12)
    inputs = [
        config.locate(file).path for file in (config.results_file, config.degrees_file)
    ]
    assert (
        run("extract", *inputs, config.output, "--schema", "user_id bigint")[
            "joined_rows"
        ]
        == 12
    )
    report = run("publish", config.output, *make_target_args(target))
    assert (report["row_count"], len(report["sample"])) == (12, 10)


def test_csv_options_are_passed_to_results_reader(run, tables):
    (tables / "results.csv").write_text(f"{CSV_HEADER}\n1,nan,f,7,US,350,100\n")
    extract_args = [
        "extract",
        tables / "results.csv",
        tables / "degrees.csv",
        tables / "out",
    ]
    extract_args += ["--schema", "age double"]
    assert run(*extract_args)["joined_rows"] == 0
    assert run(*extract_args, "--csv-option", "nanValue", "nan")["joined_rows"] == 1


def test_merge_compact_and_purge_commands(run, spark, tables, target):
    other_target = replace(target, table="other")
    catalog.replace_table(spark.read.parquet(str(tables / "battery.parquet")), target)
    catalog.replace_table(results(spark, [Result(), Result(3)]), other_target)

    assert (
        run("merge", tables / "battery_changes.parquet", *make_target_args(target))[
            "deleted"
        ]
        == 1
    )
    assert run("compact", "--files", 1, *make_target_args(target))["rows"] == 2
    receipts_path = tables / "receipts"
    run(
        "purge",
        tables / "withdrawals.parquet",
        receipts_path,
        *make_target_args(target),
        "--table",
        "other",
    )
    assert_same_rows(spark.read.parquet(str(receipts_path)), [(1, NOON, 2, 1)])
    assert_same_rows(spark.table(other_target.name), [Result(3)])


def test_load_files_in_lenient_and_strict_modes(run, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("first.csv", "again.csv"):
        (landing / name).write_text(
            f"{CSV_HEADER}\n1,45,f,7,US,350,100\n2,NA,f,7,US,350,100\n"
        )
    assert run("load-files", landing, tmp_path / "lenient") == {"loaded": 4}
    strict_report = run(
        "load-files", landing, tmp_path / "strict", "--strict", "--skip-repeats"
    )
    assert strict_report == {"loaded": 1, "quarantined": 1}


def test_append_loads_only_new_rows(run, tables):
    append_args = [
        "append",
        tables / "battery.parquet",
        tables / "degrees.csv",
        tables / "out",
    ]
    assert run(*append_args, "--received-before", "2024-06-01")["rows"] == 2
    assert [run(*append_args)["rows"] for _ in range(2)] == [1, 0]


def test_by_date_writes_partitions_and_rebuilds_those_with_late_data(run, tables):
    by_date_args = [
        "by-date",
        tables / "battery.parquet",
        tables / "degrees.csv",
        tables / "out",
    ]
    assert run(*by_date_args) == {"rows": 3}
    assert run(*by_date_args, "--late-since", "2024-06-01") == {
        "rows": 3,
        "rebuilt_dates": 1,
    }


@pytest.mark.parametrize(
    ("job", "rows"),
    dict(cohort=3, corrections=2, intake=2, distinct=2, sittings=1, sessions=2).items(),
)
def test_stream_and_snapshot_commands(run, tables, job, rows):
    landing = tables / ("battery_changes.*" if job == "corrections" else "battery.*")
    report = run(
        "stream", job, tables / "job", "--landing", landing, "--tables", tables
    )
    assert report["batches"] == 1
    assert run("snapshot", job, tables / "job", tables / "copy") == {"rows": rows}


def test_list_and_query_commands(run, spark, small_tables, tmp_path):
    assert "cohort_attrition" in run("list")
    assert "sole_failures" in run("query", "cohort_attrition", small_tables)
    run("query", "cohort_attrition", small_tables, "--output", tmp_path / "attrition")
    assert spark.read.parquet(str(tmp_path / "attrition")).count() == 5
