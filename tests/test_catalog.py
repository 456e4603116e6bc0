"""Tests for table publishing: replacement, properties, versioning and failure recovery."""

import itertools
from contextlib import suppress
from dataclasses import replace
from unittest.mock import MagicMock, call

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import VALIDATION_COLUMNS, build_decoded_cohort
from cohortmill.plans import queries
from cohortmill.plans.publish import ValidationError, run_publish
from cohortmill.plans.versions import describe_versions
from cohortmill.sources import catalog
from cohortmill.sources.journal import Journal
from cohortmill.sources.parquet import write_parquet
from tests.building import NOON, Result, results
from tests.comparing import assert_same_rows


def participants(spark, count):
    return results(spark, [Result(user_id=user_id) for user_id in range(count)])


@pytest.mark.parametrize("count", [0, 25])
def test_table_matches_source_folder_after_each_publish(
    spark, tmp_path, target, degrees, count
):
    folder = str(tmp_path / "processed")
    processed_df = write_parquet(
        build_decoded_cohort(participants(spark, count), degrees), folder
    )
    for _ in range(2):
        report = run_publish(spark, folder, target)
        assert report.folder_rows == report.row_count == count
        sample_columns = [tuple(row.asDict()) for row in report.sample]
        assert sample_columns == [VALIDATION_COLUMNS] * min(count, 10)
        assert spark.table(target.name).schema == processed_df.schema
        assert_same_rows(spark.table(target.name), processed_df)
    assert_same_rows(spark.sql("SELECT * FROM cohort_processed"), processed_df)


def test_replace_overwrites_rows_and_schema_without_affecting_other_tables(
    spark, target
):
    other_target = replace(target, table="neighbour")
    catalog.replace_table(spark.range(2), other_target)
    catalog.replace_table(participants(spark, 5), target)
    catalog.replace_table(
        spark.sql("SELECT 'x' AS `odd name`, array(1) AS user_id"), target
    )
    assert spark.table(target.name).columns == ["odd name", "user_id"]
    assert_same_rows(spark.table(target.name), [("x", [1])])
    assert spark.table(other_target.name).count() == 2


def test_sets_table_properties_and_applies_compression_codec(spark, target):
    properties = {catalog.DATA_CODEC_KEY: "zstd", "note": "it's \\ ${quoted}"}
    catalog.replace_table(
        spark.range(1, numPartitions=1), replace(target, properties=properties)
    )
    stored_properties = dict(spark.sql(f"SHOW TBLPROPERTIES {target.name}").collect())
    assert properties.items() <= stored_properties.items()
    (file,) = spark.table(target.name).inputFiles()
    assert target.folder in file
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_warehouse_path_supports_quotes_and_spaces(spark, target):
    target = replace(target, warehouse=target.warehouse + "/it's 100% here")
    for count in (2, 3):
        catalog.replace_table(spark.range(count), target)
        assert spark.table(target.name).count() == count


def test_failed_write_preserves_previous_version(spark, target):
    catalog.replace_table(spark.range(3), target)
    fails_on_last_row = F.assert_true(F.col("id") < 8, "broken on purpose").isNull()
    with pytest.raises(Exception, match="broken on purpose"):
        catalog.replace_table(spark.range(9).where(fails_on_last_row), target)
    assert spark.table(target.name).count() == 3
    assert len(catalog.list_versions(spark, target)) == 1


def test_audit_sees_staged_rows_while_readers_see_previous_version(spark, target):
    catalog.replace_table(spark.range(3), target)
    observed_counts = []

    def audit(staged_df):
        observed_counts.extend([staged_df.count(), spark.table(target.name).count()])

    catalog.replace_table(spark.range(5), target, audit)
    assert observed_counts == [5, 3]


def test_rollback_keeps_versions_readable_and_version_numbers_are_not_reused(
    spark, target
):
    for count in (1, 2, 3):
        catalog.replace_table(participants(spark, count), target)
    catalog.roll_back(spark, target, 2)
    expected = {"v1": 1, "v2": 2, "v3": 3, "current": 2}
    versions_df = describe_versions(spark, target)
    assert_same_rows(versions_df, [(name, n, n, NOON) for name, n in expected.items()])

    catalog.replace_table(participants(spark, 4), target)
    assert [version.number for version in catalog.list_versions(spark, target)] == [
        1,
        2,
        3,
        4,
    ]
    with pytest.raises(LookupError):
        catalog.roll_back(spark, target, 9)


def test_missing_catalog_entry_is_restored_from_storage(spark, target):
    catalog.replace_table(spark.range(1), target)
    catalog.replace_table(participants(spark, 2), target)
    catalog.roll_back(spark, target, 1)
    spark.sql(f"DROP TABLE {target.name}")
    assert_same_rows(catalog.read_table(spark, target), [(0,)])


def replace_with_injected_failure(df, target, monkeypatch, fail_at, is_killed):
    """Fail catalog or journal write number `fail_at`, and all later ones if `is_killed`."""
    step_counter = itertools.count()
    sql = df.sparkSession.sql

    def inject_failure(action):
        def wrapper(*args):
            step = next(step_counter)
            if step == fail_at or (is_killed and step > fail_at):
                raise InterruptedError
            return action(*args)

        return wrapper

    def run_sql(statement):
        return (sql if statement.startswith("DESCRIBE") else inject_failure(sql))(
            statement
        )

    with monkeypatch.context() as patch, suppress(InterruptedError):
        patch.setattr(df.sparkSession, "sql", run_sql)
        patch.setattr(Journal, "append", inject_failure(Journal.append))
        catalog.replace_table(df, target)
        return False
    return True


@pytest.mark.parametrize("is_killed", [False, True], ids=["error", "killed"])
@pytest.mark.parametrize("column", ["id", "renamed"])
def test_failure_at_any_step_preserves_previous_rows(
    spark, target, monkeypatch, column, is_killed
):
    catalog.replace_table(spark.range(2), target)
    new_df, fail_at = spark.range(3).toDF(column), 0
    while replace_with_injected_failure(
        new_df, target, monkeypatch, fail_at, is_killed
    ):
        actual_df = (
            catalog.read_table(spark, target) if is_killed else spark.table(target.name)
        )
        assert (actual_df.columns, actual_df.count()) == (["id"], 2)
        fail_at += 1
    assert fail_at >= 3 and spark.table(target.name).count() == 3
    assert len(catalog.list_data_folders(spark, target)) == 2


def test_crash_during_first_publish_leaves_table_unpublished(
    spark, target, monkeypatch
):
    assert replace_with_injected_failure(
        spark.range(3), target, monkeypatch, 3, is_killed=True
    )
    assert not catalog.is_published(spark, target)


@pytest.mark.parametrize("column", ["id", "renamed"])
def test_reader_sees_version_published_through_another_catalog(
    spark, target, monkeypatch, column
):
    reader_session = spark.newSession()
    for count in (1, 2):
        catalog.replace_table(spark.range(count), target)
        assert catalog.read_table(reader_session, target).count() == count
    with monkeypatch.context() as separate_catalog_patch:
        separate_catalog_patch.setattr(catalog, "_point_name_at", MagicMock())
        catalog.replace_table(spark.range(3).toDF(column), target)
    actual_df = catalog.read_table(reader_session, target)
    assert (actual_df.columns, actual_df.count()) == ([column], 3)


def test_row_count_mismatch_aborts_publish(spark, tmp_path, target, monkeypatch):
    catalog.replace_table(spark.range(2), target)
    write_parquet(spark.range(5), str(tmp_path / "processed"))
    monkeypatch.setattr(
        catalog, "write_parquet", lambda *args: write_parquet(*args).limit(4)
    )
    with pytest.raises(ValidationError):
        run_publish(spark, str(tmp_path / "processed"), target)
    assert spark.table(target.name).count() == 2


def test_replace_rejects_managed_table_and_preserves_its_data(spark, target):
    catalog.ensure_database(spark, target)
    spark.range(3).write.saveAsTable(target.name)
    with pytest.raises(ValueError, match="no external table"):
        catalog.replace_table(participants(spark, 1), target)
    assert spark.table(target.name).count() == 3


def test_table_format_provider_uses_native_create_or_replace(
    spark, target, monkeypatch
):
    monkeypatch.setattr(catalog, "ensure_database", MagicMock())
    df, writer = MagicMock(), MagicMock()
    df.writeTo.return_value = writer.using.return_value = (
        writer.tableProperty.return_value
    ) = writer
    catalog.replace_table(df, replace(target, catalog="lake", provider="iceberg"))
    df.writeTo.assert_called_once_with(f"`lake`.`{target.database}`.`cohort`")
    writer.using.assert_called_once_with("iceberg")
    assert call("location", target.folder) in writer.tableProperty.call_args_list
    writer.createOrReplace.assert_called_once()


def test_preview_returns_ten_rows_from_published_table(spark, small_tables):
    preview_df = queries.preview_limit(spark, small_tables)
    assert preview_df.count() == 10
    assert preview_df.exceptAll(
        queries.publish_and_validate(spark, small_tables)
    ).isEmpty()
