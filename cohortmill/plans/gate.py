"""Write-audit-publish: prevent an empty or truncated export from replacing the published cohort."""

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import MAIN_STUDY, decode, select_cohort
from cohortmill.operators.filters import Criteria
from cohortmill.sources import storage
from cohortmill.sources.catalog import (
    Audit,
    TableTarget,
    is_published,
    read_current,
    replace_table,
)
from cohortmill.sources.journal import Journal
from cohortmill.tally import ObservedMetrics

log = logging.getLogger(__name__)

MIN_PERCENT = 90


@dataclass(frozen=True)
class GateDecision:
    """Audit metrics for a candidate version, and whether it was approved for publishing.

    ``fan_out_rows`` were added by duplicate lookup keys; ``unlabelled_rows`` have no label.
    """

    candidate_rows: int
    fan_out_rows: int
    unlabelled_rows: int
    previous_rows: int
    published: bool


class Refused(RuntimeError):
    """Raised when a candidate has too few rows to replace the table."""


def make_size_audit(
    target: TableTarget,
    get_cohort_count: Callable[[], int],
    min_percent: int = MIN_PERCENT,
) -> Audit:
    """Build an audit requiring a non-empty candidate with at least ``min_percent`` of current rows.

    The audit always records its decision and raises :class:`Refused` on failure.
    ``get_cohort_count`` is called after the write and returns the row count before decoding.
    """

    def audit(candidate_df: DataFrame) -> None:
        spark = candidate_df.sparkSession
        previous_count = (
            read_current(spark, target).count() if is_published(spark, target) else 0
        )
        row_count, labelled_count = candidate_df.agg(
            F.count("*"), F.count("degree_description")
        ).first()
        decision = GateDecision(
            candidate_rows=row_count,
            fan_out_rows=row_count - get_cohort_count(),
            unlabelled_rows=row_count - labelled_count,
            previous_rows=previous_count,
            published=row_count > 0 and 100 * row_count >= min_percent * previous_count,
        )
        _decision_log(spark, target).append(asdict(decision))
        if not decision.published:
            log.warning("Refused a candidate for %s: %s", target.name, decision)
            raise Refused(
                f"{row_count} rows may not replace the {previous_count} of {target.name}"
            )

    return audit


def audit_and_publish(
    results: DataFrame,
    degrees: DataFrame,
    target: TableTarget,
    criteria: Criteria = MAIN_STUDY,
    min_percent: int = MIN_PERCENT,
) -> GateDecision:
    """Publish the decoded cohort if it passes :func:`make_size_audit`, and return the decision.

    The candidate is written once to a staging location, and the audit reads those same files. A
    rejected candidate leaves the table unchanged.
    """
    cohort_metrics = ObservedMetrics()
    decoded_df = decode(cohort_metrics.watch(select_cohort(results, criteria)), degrees)
    with suppress(Refused):
        replace_table(
            decoded_df,
            target,
            make_size_audit(target, lambda: cohort_metrics.rows, min_percent),
        )
    return GateDecision(**_decision_log(results.sparkSession, target).last())


def load_gate_decisions(spark: SparkSession, target: TableTarget) -> list[GateDecision]:
    """Return all audit decisions for a table, oldest first."""
    return [GateDecision(**entry) for entry in _decision_log(spark, target).entries()]


def _decision_log(spark: SparkSession, target: TableTarget) -> Journal:
    return Journal(spark, storage.join(target.folder, "decisions"))
