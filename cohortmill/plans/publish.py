"""The publish job: load a processed Parquet folder into a catalog table and validate it."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from cohortmill.cohorts.definition import VALIDATION_COLUMNS
from cohortmill.operators.inspection import preview, row_count
from cohortmill.sources.catalog import (
    Audit,
    TableTarget,
    read_table,
    register_view,
    replace_table,
)
from cohortmill.sources.parquet import read_parquet
from cohortmill.tally import ObservedMetrics

log = logging.getLogger(__name__)

SAMPLE_ROWS = 10


class ValidationError(RuntimeError):
    """Raised when a written table does not match its source data."""


@dataclass(frozen=True)
class PublishReport:
    """The source folder's row count and schema, and the published table's row count and sample.

    The sample contains participant data and is therefore excluded from logs.
    """

    folder_rows: int
    schema: str
    row_count: int
    sample: list[Row] = field(repr=False)


def run_publish(
    spark: SparkSession, folder: str, target: TableTarget, *audits: Audit
) -> PublishReport:
    """Create or replace a table with the rows and schema of a Parquet folder, then validate it.

    The folder stays available to SQL as the view ``<table>_processed``. The table gets its own
    copy of the rows, so it remains readable while the next extract overwrites the folder. The row
    count is validated on the staged copy, and again through the catalog after publishing.
    """
    processed_df = register_view(
        read_parquet(spark, folder), f"{target.table}_processed"
    )
    source_metrics = ObservedMetrics()

    def validate_row_count(staged_df: DataFrame) -> None:
        if (staged_count := staged_df.count()) != source_metrics.rows:
            raise ValidationError(
                f"{target.name} would have {staged_count} rows, {folder} {source_metrics.rows}"
            )

    default_audits = [validate_row_count] if target.provider == "parquet" else []
    replace_table(source_metrics.watch(processed_df), target, *default_audits, *audits)

    published_df = read_table(spark, target)
    sample_cols = [
        name for name in VALIDATION_COLUMNS if name in published_df.columns
    ] or published_df.columns
    report = PublishReport(
        folder_rows=source_metrics.rows,
        schema=processed_df.schema.simpleString(),
        row_count=row_count(published_df).first().row_count,
        sample=preview(published_df, sample_cols, SAMPLE_ROWS).collect(),
    )
    if report.row_count != source_metrics.rows:
        raise ValidationError(
            f"{target.name} has {report.row_count} rows, {folder} {source_metrics.rows}"
        )
    log.info("Published %s as %s: %s", folder, target.name, report)
    return report
