"""The extract job: read the CSV exports and write the decoded cohort to a Parquet folder."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cohortmill.cohorts.definition import MAIN_STUDY, decode, select_cohort
from cohortmill.operators.filters import Criteria
from cohortmill.sources.csv import CsvSource, read_csv
from cohortmill.sources.parquet import write_parquet
from cohortmill.sources.workspace import materialize, short_lived_scratch
from cohortmill.tally import ObservedMetrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    """The row count at each stage of an extract, and the output schema."""

    raw_rows: int
    lookup_rows: int
    filtered_rows: int
    joined_rows: int
    schema: str


@short_lived_scratch()
def run_extract(
    spark: SparkSession,
    results_csv: CsvSource | str,
    degrees_csv: CsvSource | str,
    output: str,
    criteria: Criteria = MAIN_STUDY,
) -> ExtractReport:
    """Filter results to the cohort, decode them and overwrite ``output`` with Snappy Parquet.

    The cohort is staged in the shared workspace first, so a missing input or a failed read leaves
    the output folder unchanged. Row counts are collected as observed metrics: the results are read
    once with an explicit schema or twice with schema inference, and are never shuffled.
    """
    results_df = read_csv(spark, results_csv)
    degrees_df = read_csv(spark, degrees_csv)

    raw_metrics = ObservedMetrics()
    filtered_metrics = ObservedMetrics()
    joined_metrics = ObservedMetrics()
    cohort_df = filtered_metrics.watch(
        select_cohort(raw_metrics.watch(results_df), criteria)
    )
    output_df = write_parquet(
        materialize(joined_metrics.watch(decode(cohort_df, degrees_df))), output
    )

    report = ExtractReport(
        raw_rows=raw_metrics.rows,
        lookup_rows=degrees_df.count(),
        filtered_rows=filtered_metrics.rows,
        joined_rows=joined_metrics.rows,
        schema=output_df.schema.simpleString(),
    )
    log.info("Extracted the cohort to %s: %s", output, report)
    return report
