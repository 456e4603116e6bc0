"""End-to-end entry points for the storage and refresh jobs.

Each function takes a session and a directory of ``<name>.parquet`` tables, performs its job's
writes, and returns rows read back from storage. Output goes to ``output_dir``, or to a new
directory in the shared workspace. For jobs that read CSV, the input tables are first exported
to CSV losslessly.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import (
    DOCUMENTED_COLUMNS,
    VALIDATION_COLUMNS,
    build_decoded_cohort,
    select_cohort,
)
from cohortmill.functions.times import timestamp_ntz_literal
from cohortmill.operators import inspection
from cohortmill.operators.bounded import create_local_table
from cohortmill.plans import corrections, purge
from cohortmill.plans.compaction import compact_table
from cohortmill.plans.extract import run_extract
from cohortmill.plans.publish import SAMPLE_ROWS, run_publish
from cohortmill.plans.refresh import RefreshConfig, run_refresh
from cohortmill.sources import catalog, storage
from cohortmill.sources.catalog import TableTarget
from cohortmill.sources.csv import CsvSource, read_csv, write_csv
from cohortmill.sources.parquet import (
    load_table,
    load_tables,
    read_parquet,
    write_parquet,
)
from cohortmill.sources.workspace import (
    generate_database_name,
    make_unique_target,
    materialize,
    resolve_output_folder,
    create_scratch_folder,
    get_checkpoint_root,
    short_lived_scratch,
)

LAST_REFRESH = date(2024, 12, 1)


@short_lived_scratch()
def cohort_etl(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the CSV-to-Parquet extract job and return the decoded cohort."""
    output_path = resolve_output_folder(spark, "cohort", output_dir)
    results, degrees = (
        _export_to_csv(spark, tables_dir, name) for name in ("battery", "degrees")
    )
    run_extract(spark, results, degrees, output_path)
    return read_parquet(spark, output_path)


def publish_and_validate(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the processed cohort and return the table's validation columns."""
    output_root = resolve_output_folder(spark, "publish", output_dir)
    processed_path = storage.join(output_root, "processed")
    write_parquet(_load_cohort(spark, tables_dir), processed_path)
    target = make_unique_target(spark, "cohort", storage.join(output_root, "warehouse"))
    run_publish(spark, processed_path, target)
    return catalog.read_table(spark, target).select(*VALIDATION_COLUMNS)


@short_lived_scratch()
def stage_row_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a refresh and return the row count at each stage, from raw CSV to published table."""
    config = RefreshConfig(
        source_root=get_checkpoint_root(spark),
        destination_root=resolve_output_folder(spark, "refresh", output_dir),
        results_file=_export_to_csv(spark, tables_dir, "battery"),
        degrees_file=_export_to_csv(spark, tables_dir, "degrees"),
        database=generate_database_name(),
    )
    report = run_refresh(spark, config)
    return create_local_table(
        spark, report.stage_rows.items(), "stage string, row_count bigint"
    )


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the results from CSV using the header row and schema inference."""
    csv_source = _export_to_csv(spark, tables_dir, "battery")
    return read_csv(spark, CsvSource(csv_source.path, options=csv_source.options))


def csv_lookup_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the education lookup CSV with schema inference, keeping quotes and commas in labels."""
    csv_source = _export_to_csv(spark, tables_dir, "degrees")
    return read_csv(spark, CsvSource(csv_source.path, options=csv_source.options))


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the results from Parquet using the stored schema."""
    return load_table(spark, tables_dir, "battery")


def parquet_overwrite_sink(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the decoded cohort as Snappy Parquet, overwriting any existing output."""
    return write_parquet(
        _load_cohort(spark, tables_dir),
        resolve_output_folder(spark, "cohort", output_dir),
    )


def temp_view_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the decoded cohort as the temp view ``decoded_cohort`` and read from it."""
    return catalog.register_view(_load_cohort(spark, tables_dir), "decoded_cohort")


def ensure_database(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cohort, repeat the idempotent database creation, and return the row count."""
    target = _publish_cohort(spark, tables_dir, output_dir)
    catalog.ensure_database(spark, target)
    table_name = F.lit(target.table).alias("table_name")
    return inspection.row_count(catalog.read_table(spark, target)).select(
        table_name, "row_count"
    )


def replace_table_as_select(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the published cohort's data and schema with the result of a query on that table."""
    target = _publish_cohort(spark, tables_dir, output_dir)
    query = (
        f"SELECT degree_description, count(*) AS n_rows FROM {target.name} GROUP BY ALL"
    )
    catalog.replace_table(spark.sql(query), target)
    return catalog.read_table(spark, target)


def table_location_properties(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cohort's table properties and the number of rows stored under its location."""
    target = _publish_cohort(spark, tables_dir, output_dir)
    table_subpath = f"/{target.database}/{target.table}/"
    location_row_count = F.count_if(
        F.col("_metadata.file_path").contains(table_subpath)
    )
    location_stats = catalog.read_table(spark, target).select(
        F.lit("rows_in_table_folder").alias("key"),
        location_row_count.cast("string").alias("value"),
    )
    properties = spark.sql(f"SHOW TBLPROPERTIES {target.name}")
    return properties.where(F.col("key").isin(*target.properties)).unionByName(
        location_stats
    )


def catalog_table_scan(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cohort and read the full table by its qualified name."""
    return catalog.read_table(spark, _publish_cohort(spark, tables_dir, output_dir))


def table_row_count(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the row count of the published cohort."""
    return inspection.row_count(catalog_table_scan(spark, tables_dir, output_dir))


def distinct_values(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return distinct gender, country and degree combinations to verify the cohort filter."""
    cohort = catalog_table_scan(spark, tables_dir, output_dir)
    return inspection.distinct_values(
        cohort, ["gender", "country", "degree_description"]
    )


def preview_limit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation columns for ten arbitrary rows of the published cohort."""
    cohort = catalog_table_scan(spark, tables_dir, output_dir)
    return inspection.preview(cohort, VALIDATION_COLUMNS, SAMPLE_ROWS)


def refresh_diff(
    spark: SparkSession, tables_dir: str, last_refresh: date = LAST_REFRESH
) -> DataFrame:
    """Return the cohort changes a refresh would apply due to new results and withdrawals."""
    results = load_table(spark, tables_dir, "battery").select(
        *DOCUMENTED_COLUMNS, "received_at"
    )
    cohort = materialize(select_cohort(results))
    withdrawn = purge.get_withdrawn_participants(
        load_table(spark, tables_dir, "withdrawals")
    )
    old_cohort = cohort.where(
        F.col("received_at") < timestamp_ntz_literal(last_refresh)
    )
    new_cohort = purge.exclude_participants(
        cohort.select(*DOCUMENTED_COLUMNS), withdrawn
    )
    return inspection.multiset_diff(old_cohort, new_cohort, list(DOCUMENTED_COLUMNS))


def corrections_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrections change feed into the results table and return the updated table."""
    target = make_unique_target(spark, "results", output_dir)
    catalog.replace_table(load_table(spark, tables_dir, "battery"), target)
    corrections.merge_corrections(
        load_table(spark, tables_dir, "battery_changes"), target
    )
    return catalog.read_table(spark, target).select(
        "result_id", *DOCUMENTED_COLUMNS, "change_id"
    )


def result_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the version history of each corrected result."""
    history = corrections.build_result_history(
        load_table(spark, tables_dir, "battery_changes")
    )
    return write_parquet(
        history, resolve_output_folder(spark, "result-history", output_dir)
    )


def cohort_as_of(
    spark: SparkSession, tables_dir: str, time: date = LAST_REFRESH
) -> DataFrame:
    """Return the cohort as of ``time``, excluding later arrivals and corrections."""
    results, changes = load_tables(spark, tables_dir, "battery", "battery_changes")
    # Each change replaces the full row, so it is safe to filter the results to the cohort first.
    return select_cohort(
        corrections.results_as_of(select_cohort(results), changes, time)
    )


def table_compaction(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the published cohort into evenly sized files sorted by participant."""
    target = _publish_cohort(spark, tables_dir, output_dir)
    compact_table(spark, target)
    return catalog.read_table(spark, target)


def withdrawal_purge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Purge withdrawn participants from the results and cohort tables and return the receipts."""
    results_target = make_unique_target(spark, "results", output_dir)
    cohort_target = TableTarget(
        results_target.warehouse, results_target.database, "cohort"
    )
    catalog.replace_table(load_table(spark, tables_dir, "battery"), results_target)
    catalog.replace_table(_load_cohort(spark, tables_dir), cohort_target)
    withdrawals = load_table(spark, tables_dir, "withdrawals")
    return purge.purge_withdrawn(
        withdrawals, {"results": results_target, "cohort": cohort_target}
    )


def _export_to_csv(spark: SparkSession, tables_dir: str, name: str) -> CsvSource:
    return write_csv(
        load_table(spark, tables_dir, name),
        storage.join(create_scratch_folder(spark), name),
    )


def _load_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_decoded_cohort(*load_tables(spark, tables_dir, "battery", "degrees"))


def _publish_cohort(
    spark: SparkSession, tables_dir: str, warehouse: str | None
) -> TableTarget:
    target = make_unique_target(spark, "cohort", warehouse)
    catalog.replace_table(_load_cohort(spark, tables_dir), target)
    return target
