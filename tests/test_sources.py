"""Tests for readers, writers and the shared workspace."""

from types import SimpleNamespace

import pytest

from cohortmill.sources import storage, workspace
from cohortmill.sources.csv import CsvSource, read_back, read_csv, write_csv
from cohortmill.sources.journal import Journal
from cohortmill.sources.parquet import write_partitioned
from tests.building import INF, NAN, NOON, Result, results
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "remarks",
    [
        [
            ' a, "b" ',
            "c:\\",
            '\\"',
            " ",
            "\t",
            "#",
            "NA",
            "null",
            "🙂",
            "x" * 100_000,
            None,
        ],
        ["one\ntwo", "one\r\ntwo", "\r", '"\n"', "plain"],
    ],
    ids=["one line", "line breaks"],
)
def test_csv_round_trip_preserves_values(spark, tmp_path, remarks):
    rows = [Result(remark=remark) for remark in remarks]
    rows += [
        Result(
            user_id=2**63 - 1, age=NAN, raw_score=INF, grand_index=-INF, country="NA"
        )
    ]
    rows += [Result(age=0.1 + 0.2, education_level=1e12), Result(*[None] * 13)]
    csv_source = write_csv(results(spark, rows), str(tmp_path / "export"))
    assert_same_rows(read_csv(spark, csv_source), rows, tolerance=0)


def test_lossless_read_preserves_empty_strings_nulls_and_microseconds(spark, tmp_path):
    rows = [
        Result(gender=""),
        Result(gender=None, taken_at=NOON.replace(microsecond=10)),
    ]
    assert_same_rows(
        read_back(spark, write_csv(results(spark, rows), str(tmp_path / "out"))), rows
    )


def test_csv_files_stay_splittable_without_line_breaks(spark, tmp_path):
    assert (
        "multiLine"
        not in write_csv(results(spark, [Result()]), str(tmp_path / "out")).options
    )


def test_read_csv_raises_when_schema_column_is_missing_from_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\n")
    with pytest.raises(ValueError, match="lacks y"):
        read_csv(spark, CsvSource(str(tmp_path), "x int, y int"))


def test_read_csv_rejects_mismatched_headers_instead_of_swapping_columns(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, CsvSource(str(tmp_path), "x int, y int")).collect()


def test_schema_inference_uses_timestamp_ntz_and_preserves_session_config(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("id,at\n5000000000,2024-03-10T02:30:00\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("id", "bigint"),
        ("at", "timestamp_ntz"),
    ]
    assert spark.conf.get("spark.sql.timestampType") == "TIMESTAMP_LTZ"


def test_partitioned_write_supports_static_and_dynamic_overwrite(spark, tmp_path):
    def write(countries, **options):
        results_df = results(spark, [Result(country=country) for country in countries])
        written_df = write_partitioned(
            results_df, str(tmp_path / "out"), ["country"], **options
        )
        return written_df.select("country")

    write(["US", "US", "CA"])
    assert_same_rows(
        write(["US", None], keep_other_partitions=True), [("US",), ("CA",), (None,)]
    )
    assert_same_rows(write(["NZ"]), [("NZ",)])


def test_journal_is_persistent_and_append_only(spark, tmp_path):
    folder = str(tmp_path / "journal")
    assert Journal(spark, folder).last() is None
    for number in range(11):
        Journal(spark, folder, compressed=number % 3 == 1).append({"number": number})
        assert Journal(spark, folder).last() == {"number": number}
    assert Journal(spark, folder).entries() == [
        {"number": number} for number in range(11)
    ]
    with pytest.raises(FileExistsError):
        storage.write_json(spark, storage.join(folder, "00000001.json"), {})


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = workspace.materialize(spark.range(3))
    root = storage.qualify_path(spark, workspace.get_checkpoint_root(spark))
    assert all(
        storage.qualify_path(spark, file).startswith(root)
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_short_lived_scratch_removes_only_data_created_in_scope(spark):
    earlier_folder = workspace.create_scratch_folder(spark)
    with workspace.short_lived_scratch():
        (temp_file,) = workspace.materialize(
            spark.range(1, numPartitions=1)
        ).inputFiles()
        assert storage.exists(spark, temp_file)
    later_folder = workspace.create_scratch_folder(spark)
    assert not storage.exists(spark, temp_file)
    assert storage.exists(spark, earlier_folder) and storage.exists(spark, later_folder)


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
