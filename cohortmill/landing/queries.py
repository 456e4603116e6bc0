"""Job entry points for loading and auditing landed CSV files.

Each function takes a Spark session and a directory of tables stored as ``<name>.parquet``. Output
is written to ``output_dir``, or by default to a new folder in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.cohorts.definition import DOCUMENTED_COLUMNS, decode
from cohortmill.landing import deliveries, headers, loading
from cohortmill.sources.parquet import load_table, load_tables, write_parquet
from cohortmill.sources.workspace import resolve_output_folder


def raw_files_load(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all landed files into one typed table, regardless of column order or field count."""
    typed_rows = loading.load_leniently(load_table(spark, tables_dir, "battery_lines"))
    stored = write_parquet(
        typed_rows, resolve_output_folder(spark, "landed-results", output_dir)
    )
    return stored.select("file_path", "line_no", *DOCUMENTED_COLUMNS)


def raw_files_cohort_etl(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and decode the cohort from the landed files, with each row's source file and line."""
    lines, degrees = load_tables(spark, tables_dir, "battery_lines", "degrees")
    cohort = decode(loading.load_cohort(lines), degrees)
    stored = write_parquet(
        cohort, resolve_output_folder(spark, "landed-cohort", output_dir)
    )
    documented_columns = [name for name in stored.columns if name in DOCUMENTED_COLUMNS]
    return stored.select(
        *documented_columns, "degree_description", "file_path", "line_no"
    )


def csv_quarantine_load(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a strict load and return the quarantined lines with their rejection reasons."""
    lines = load_table(spark, tables_dir, "battery_lines")
    return loading.load_strictly(
        lines, resolve_output_folder(spark, "strict-load", output_dir)
    ).quarantined


def csv_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how each landed file's header differs from the documented schema."""
    return headers.audit_headers(load_table(spark, tables_dir, "battery_lines"))


def csv_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each landed file's column types from all of its values."""
    return headers.infer_column_types(load_table(spark, tables_dir, "battery_lines"))


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify landed files that duplicate an earlier upload."""
    return deliveries.find_duplicate_files(
        load_table(spark, tables_dir, "battery_lines")
    )


def truncated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify truncated uploads: landed files whose records are a prefix of another file's."""
    return deliveries.find_truncated_files(
        load_table(spark, tables_dir, "battery_lines")
    )
