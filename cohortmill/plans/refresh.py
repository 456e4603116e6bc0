"""Daily refresh pipeline that runs the extract and publish stages from a single config."""

import logging
import uuid
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Any, Self
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from cohortmill.cohorts.definition import MAIN_STUDY
from cohortmill.operators.filters import Criteria
from cohortmill.plans.exclusion import INITIAL_BACKOFF_SECONDS, sole_access
from cohortmill.plans.extract import ExtractReport, run_extract
from cohortmill.plans.gate import make_size_audit
from cohortmill.plans.publish import PublishReport, run_publish
from cohortmill.sources import storage
from cohortmill.sources.catalog import Audit, TableTarget
from cohortmill.sources.csv import CsvSource
from cohortmill.sources.journal import Journal

log = logging.getLogger(__name__)

ENVIRONMENTS = ("dev", "staging", "prod")


@dataclass(frozen=True)
class RefreshConfig:
    """Source and destination settings for a refresh. Input paths are relative to ``source_root``.

    If ``min_percent`` is set, the cohort is published only if it is non-empty and has at least
    that percentage of the current table's row count.
    """

    source_root: str
    destination_root: str
    results_file: CsvSource | str = "raw/results.csv"
    degrees_file: CsvSource | str = "raw/degrees.csv"
    output_prefix: str = "processed/cohort"
    database: str = "studies"
    table: str = "cohort"
    catalog: str | None = None
    provider: str = "parquet"
    criteria: Criteria = MAIN_STUDY
    min_percent: int | None = None
    first_retry_wait: float = INITIAL_BACKOFF_SECONDS

    @classmethod
    def for_environment(cls, environment: str, base: str, **overrides: Any) -> Self:
        """Build a config with the ``dev``, ``staging`` or ``prod`` defaults under a base URI."""
        if environment not in ENVIRONMENTS:
            raise ValueError(
                f"environment must be one of {ENVIRONMENTS}, not {environment!r}"
            )
        defaults = {
            "source_root": storage.join(base, environment, "source"),
            "destination_root": storage.join(base, environment, "published"),
            "database": f"studies_{environment}",
        }
        return cls(**{**defaults, **overrides})

    @property
    def output(self) -> str:
        """The path of the processed Parquet output."""
        return storage.join(self.destination_root, self.output_prefix)

    @property
    def target(self) -> TableTarget:
        """The target table of the publish stage."""
        warehouse = storage.join(self.destination_root, "warehouse")
        return TableTarget(
            warehouse, self.database, self.table, self.catalog, self.provider
        )

    def locate(self, file: CsvSource | str) -> CsvSource:
        """Resolve an input file against ``source_root``, leaving absolute paths unchanged."""
        source = CsvSource(file) if isinstance(file, str) else file
        if source.path.startswith("/") or urlsplit(source.path).scheme:
            return source
        return replace(source, path=storage.join(self.source_root, source.path))


@dataclass(frozen=True)
class RefreshReport:
    """The outcome of a refresh run, with a report for each completed stage."""

    run_name: str
    extract: ExtractReport | None = None
    publish: PublishReport | None = None
    error: str | None = None

    @property
    def failed_stage(self) -> str | None:
        """The stage that failed (``extract`` or ``publish``), or None if the run succeeded."""
        if self.error is None:
            return None
        return "extract" if self.extract is None else "publish"

    @property
    def outcome(self) -> str:
        """The run status: ``succeeded`` or ``failed``."""
        return "succeeded" if self.error is None else "failed"

    @property
    def stage_rows(self) -> dict[str, int]:
        """The row counts recorded by each completed stage."""
        counts = {}
        if self.extract:
            counts["raw"] = self.extract.raw_rows
            counts["lookup"] = self.extract.lookup_rows
            counts["filtered"] = self.extract.filtered_rows
            counts["joined"] = self.extract.joined_rows
        if self.publish:
            counts["read_back"] = self.publish.folder_rows
            counts["published"] = self.publish.row_count
        return counts

    def summary(self) -> dict[str, Any]:
        """Return a serializable run summary with no participant data."""
        return {
            "run_name": self.run_name,
            "outcome": self.outcome,
            "failed_stage": self.failed_stage,
            "error": self.error,
            "rows": self.stage_rows,
        }


class RefreshError(RuntimeError):
    """Raised when a refresh fails. ``report`` contains the failed stage and the error."""

    def __init__(self, report: RefreshReport) -> None:
        super().__init__(
            f"{report.run_name} failed to {report.failed_stage}: {report.error}"
        )
        self.report = report


def run_refresh(
    spark: SparkSession, config: RefreshConfig, *audits: Audit
) -> RefreshReport:
    """Extract the cohort to the processed folder, then publish it if the extract succeeded.

    Both stages overwrite their output rather than append, so a failed or interrupted run is safe
    to retry. Readers see the previous table until the publish completes and passes its audits.
    Raises :class:`RefreshError` on failure.
    """
    report = RefreshReport(
        f"refresh-{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:6]}"
    )
    results = config.locate(config.results_file)
    degrees = config.locate(config.degrees_file)
    try:
        # Hold the lock across both stages so another extract can't overwrite the data mid-publish.
        with sole_access(spark, config.output, config.first_retry_wait):
            extract_report = run_extract(
                spark, results, degrees, config.output, config.criteria
            )
            report = replace(report, extract=extract_report)
            report = replace(
                report, publish=_publish(spark, config, extract_report, *audits)
            )
    except Exception as error:
        report = replace(report, error=f"{type(error).__name__}: {error}")
        _record_run(spark, config, report)
        raise RefreshError(report) from error
    _record_run(spark, config, report)
    return report


def load_run_history(
    spark: SparkSession, config: RefreshConfig
) -> list[dict[str, Any]]:
    """Return all run summaries for the configured table, oldest first."""
    return _run_log(spark, config).entries()


def _publish(
    spark: SparkSession,
    config: RefreshConfig,
    extract_report: ExtractReport,
    *audits: Audit,
) -> PublishReport:
    if config.min_percent is not None:
        audits += (
            make_size_audit(
                config.target, lambda: extract_report.filtered_rows, config.min_percent
            ),
        )
    with sole_access(spark, config.target.folder, config.first_retry_wait):
        return run_publish(spark, config.output, config.target, *audits)


def _record_run(
    spark: SparkSession, config: RefreshConfig, report: RefreshReport
) -> None:
    log.log(
        logging.INFO if report.error is None else logging.ERROR, "%s", report.summary()
    )
    _run_log(spark, config).append(report.summary())


def _run_log(spark: SparkSession, config: RefreshConfig) -> Journal:
    folder = storage.join(
        config.destination_root, "runs", config.database, config.table
    )
    return Journal(spark, folder)
