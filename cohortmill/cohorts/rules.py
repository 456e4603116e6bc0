"""Rule-based cohort assignment, with one cohort per row of the study configuration table.

A rule has a ``cohort_name``, required values for ``gender`` and ``country``, and exclusive lower
bounds ``age_above``, ``education_above`` and ``score_above``. A null field applies no filter. Each
result is evaluated against all rules in a single pass, without a join.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import decode
from cohortmill.functions import bitsets
from cohortmill.functions.constants import constant_array
from cohortmill.operators.bounded import collect_bounded, create_local_table
from cohortmill.operators.columns import select_columns
from cohortmill.operators.filters import GreaterThan, Criteria, Equals
from cohortmill.operators.membership import (
    RULE_NO,
    RULES_MET,
    explode_rules,
    mark_rules,
    count_units_by_rules,
)
from cohortmill.sources.parquet import load_table, write_partitioned

log = logging.getLogger(__name__)

MAX_RULES = 1_000

_REQUIRED_VALUES = ("gender", "country")
_LOWER_BOUNDS = {
    "age_above": "age",
    "education_above": "education_level",
    "score_above": "raw_score",
}
_OVERLAP = "cohort_a string, cohort_b string, n_a bigint, n_b bigint, n_both bigint"

Cohorts = Mapping[str, Criteria]


@dataclass(frozen=True)
class CohortsExtract:
    """The rows written for all cohorts, and the row counts by cohort name."""

    rows: DataFrame
    row_counts: dict[str, int]


def cohorts_from_rules(rules: DataFrame) -> Cohorts:
    """Collect each cohort's criteria from a rules table, which does not grow with the results."""
    rule_rows = collect_bounded(rules, MAX_RULES, "cohort rules")
    return {rule.cohort_name: _criteria(rule) for rule in rule_rows}


def load_cohorts(spark: SparkSession, tables_dir: str) -> Cohorts:
    """Load the cohort definitions from the ``cohort_rules`` table in ``tables_dir``."""
    return cohorts_from_rules(load_table(spark, tables_dir, "cohort_rules"))


def assign_cohorts(results: DataFrame, cohorts: Cohorts) -> DataFrame:
    """Return one row per result and matching cohort, with ``cohort_name`` as the first column."""
    members = explode_rules(mark_rules(results, list(cohorts.values())), len(cohorts))
    cohort_name = F.get(constant_array(cohorts, "string"), RULE_NO).alias("cohort_name")
    return members.select(cohort_name, "*").drop(RULES_MET, RULE_NO)


def count_by_cohort(members: DataFrame, cohorts: Cohorts) -> dict[str, int]:
    """Count the rows of ``members`` by ``cohort_name``, returning 0 for empty cohorts."""
    counts = dict(
        collect_bounded(members.groupBy("cohort_name").count(), len(cohorts), "cohorts")
    )
    return {name: counts.get(name, 0) for name in sorted(cohorts)}


def extract_cohorts(
    results: DataFrame, cohorts: Cohorts, degrees: DataFrame, output_path: str
) -> CohortsExtract:
    """Decode all cohorts and overwrite ``output_path``, partitioned by cohort, with no shuffle."""
    decoded = decode(assign_cohorts(results, cohorts), degrees)
    # An empty partition value is read back as null. Cohort names are never null, so restore "".
    written = write_partitioned(decoded, output_path, ["cohort_name"]).fillna(
        "", ["cohort_name"]
    )
    row_counts = count_by_cohort(written, cohorts)
    log.info("Extracted %d cohorts to %s: %s", len(row_counts), output_path, row_counts)
    columns = ["cohort_name", *decoded.drop("cohort_name").columns]
    return CohortsExtract(select_columns(written, columns), row_counts)


def cohort_overlap(results: DataFrame, cohorts: Cohorts) -> DataFrame:
    """Compute the shared participant count and Jaccard index for each pair of cohorts."""
    names = sorted(cohorts)
    overlap = _shared_participants(results, [cohorts[name] for name in names])
    pairs = [
        (names[a], names[b], overlap[a][a], overlap[b][b], overlap[a][b])
        for a, b in combinations(range(len(names)), 2)
    ]
    jaccard = F.try_divide("n_both", F.col("n_a") + F.col("n_b") - F.col("n_both"))
    return create_local_table(results.sparkSession, pairs, _OVERLAP).withColumn(
        "jaccard", jaccard
    )


def _shared_participants(
    results: DataFrame, cohorts: list[Criteria]
) -> list[list[int]]:
    """Build the co-occurrence matrix of participant counts, with cohort sizes on the diagonal.

    Each participant is reduced to a bitset with one bit per cohort. Participants are counted per
    distinct bitset, and those counts are summed into the matrix.
    """
    cohort_indices = range(len(cohorts))
    bitset_counts = count_units_by_rules(
        mark_rules(results, cohorts), "user_id", len(cohorts)
    )
    overlap_aggs = (
        F.sum(
            F.when(bitsets.contains(F.col(RULES_MET), j), F.col("count")).otherwise(0)
        )
        for j in cohort_indices
    )
    matrix = (
        explode_rules(bitset_counts, len(cohorts))
        .groupBy(RULE_NO)
        .agg(F.array(*overlap_aggs))
    )
    rows = dict(collect_bounded(matrix, len(cohorts), "cohorts"))
    return [rows.get(i, [0] * len(cohorts)) for i in cohort_indices]


def _criteria(rule: Row) -> Criteria:
    fields = {name: value for name, value in rule.asDict().items() if value is not None}
    return (
        *(
            Equals(column, fields[column])
            for column in _REQUIRED_VALUES
            if column in fields
        ),
        *(
            GreaterThan(column, fields[name])
            for name, column in _LOWER_BOUNDS.items()
            if name in fields
        ),
    )
