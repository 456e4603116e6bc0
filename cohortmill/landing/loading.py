"""Parse landed lines into typed tables, either leniently or with invalid lines quarantined."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import DOCUMENTED_COLUMNS, MAIN_STUDY, select_cohort
from cohortmill.functions.constants import constant_array
from cohortmill.functions.csv_fields import has_bad_quotes, parse_field, split_fields
from cohortmill.functions.logic import all_of, any_of
from cohortmill.landing.headers import file_headers, header_names
from cohortmill.operators.bounded import collect_bounded
from cohortmill.operators.filters import Criteria, Equals
from cohortmill.operators.joins import lookup_join
from cohortmill.sources import storage
from cohortmill.sources.parquet import write_parquet, write_partitioned
from cohortmill.sources.workspace import materialize

log = logging.getLogger(__name__)

# Maximum table width. Exceeding this many distinct header names raises an error.
MAX_COLUMNS = 20_000

_NUMERIC_COLUMNS = {
    name: dtype for name, dtype in DOCUMENTED_COLUMNS.items() if dtype != "string"
}
_LINEAGE_COLUMNS = ("file_path", "line_no")
_OUTCOME_COLUMNS = ("reason", "line_text", "outcome")
_ADDED_COLUMNS = (
    *_LINEAGE_COLUMNS,
    *_OUTCOME_COLUMNS,
    "other_fields",
    "degree_description",
    "_salt",
)
_RESERVED_NAMES = ("", *DOCUMENTED_COLUMNS, *_ADDED_COLUMNS)


@dataclass(frozen=True)
class StrictLoadResult:
    """The three outputs written by a strict load."""

    accepted: DataFrame
    quarantined: DataFrame
    counts_by_file: DataFrame


def load_leniently(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a typed row, tolerating malformed lines and values.

    Columns are matched case-insensitively against each file's header. Absent columns, missing or
    empty fields and malformed numbers become null; fields beyond the header are dropped.

    Every column in a header is preserved. Undocumented columns are loaded as strings, and reserved
    names get a numeric suffix, as in ``reason_2``. If a header has duplicate names, the values of
    the later occurrences are stored in ``other_fields``.
    """
    bound_lines, typed_columns = _bind_to_headers(lines, F.col("line_text") != "")
    return bound_lines.select(*typed_columns)


def load_cohort(lines: DataFrame, criteria: Criteria = MAIN_STUDY) -> DataFrame:
    """Return the rows of :func:`load_leniently` that meet the criteria.

    Lines that lack a required substring are filtered out before they are split or shuffled.
    """
    line = F.col("line_text")
    prefilters = [
        line.contains(substring)
        for criterion in criteria
        if isinstance(criterion, Equals)
        and DOCUMENTED_COLUMNS.get(criterion.column) == "string"
        for substring in criterion.value.split('"')
    ]
    bound_lines, typed_columns = _bind_to_headers(lines, line != "", *prefilters)
    return select_cohort(bound_lines.select(*typed_columns), criteria)


def load_strictly(lines: DataFrame, output_dir: str) -> StrictLoadResult:
    """Write valid data lines as typed rows and quarantine the rest unchanged, with a reason.

    A single pass writes both ``lines/outcome=accepted`` and ``lines/outcome=quarantined`` under
    ``output_dir``, so each line is in exactly one partition. ``counts_by_file`` is written last.
    """
    bound_lines, typed_columns = _bind_to_headers(lines)
    is_rejected = F.col("reason").isNotNull()
    classified = bound_lines.withColumn("reason", _rejection_reason()).select(
        *typed_columns,
        "reason",
        F.when(is_rejected, F.col("line_text")).alias("line_text"),
        F.when(is_rejected, "quarantined").otherwise("accepted").alias("outcome"),
    )
    stored = write_partitioned(
        classified, storage.join(output_dir, "lines"), ["outcome"]
    )
    accepted = stored.where(F.col("outcome") == "accepted").drop(*_OUTCOME_COLUMNS)
    quarantined = stored.where(F.col("outcome") == "quarantined").select(
        *_LINEAGE_COLUMNS, "reason", "line_text"
    )
    report_path = storage.join(output_dir, "counts_by_file")
    counts = write_parquet(_count_by_file(lines, quarantined), report_path)
    log.info(
        "Loaded the landed files; each one's accepted and rejected lines are in %s",
        report_path,
    )
    return StrictLoadResult(accepted, quarantined, counts)


def _count_by_file(lines: DataFrame, quarantined: DataFrame) -> DataFrame:
    line_counts = lines.groupBy("file_path").agg((F.count("*") - 1).alias("data_lines"))
    rejected_counts = quarantined.groupBy("file_path").agg(
        F.count("*").alias("rejected")
    )
    accepted_count = (F.col("data_lines") - F.col("rejected")).alias("accepted")
    counts = line_counts.join(rejected_counts, "file_path", "left").fillna(0)
    return counts.select("file_path", accepted_count, "rejected")


def _bind_to_headers(
    lines: DataFrame, *predicates: Column
) -> tuple[DataFrame, list[Column]]:
    """Return matching data lines, split and joined to their file layout, and the typed columns."""
    headers = materialize(file_headers(lines).withColumn("names", header_names()))
    column_mapping = {name: name for name in DOCUMENTED_COLUMNS} | _extra_columns(
        headers
    )
    types = {
        column: DOCUMENTED_COLUMNS.get(name, "string")
        for name, column in column_mapping.items()
    }
    positions = F.transform(
        constant_array(column_mapping, "string"),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    layouts = headers.withColumn("positions", positions).withColumn(
        "unbound",
        F.array_except(F.sequence(F.lit(0), F.size("names") - 1), "positions"),
    )
    # Split before the join so that a downstream filter does not re-split each line per condition.
    split_lines = lines.where(all_of(predicates)).withColumn(
        "fields", split_fields(F.col("line_text"))
    )
    bound_lines = lookup_join(split_lines, layouts, ["file_path"]).where(
        F.col("line_no") > F.col("header_no")
    )

    def parse_unbound_field(position: Column) -> Column:
        value = parse_field(F.get("fields", position), "string")
        return F.struct(F.get("names", position).alias("name"), value.alias("value"))

    return bound_lines, [
        *map(F.col, _LINEAGE_COLUMNS),
        *(
            parse_field(_field(i), dtype).alias(name)
            for i, (name, dtype) in enumerate(types.items())
        ),
        F.transform("unbound", parse_unbound_field).alias("other_fields"),
    ]


def _extra_columns(headers: DataFrame) -> dict[str, str]:
    """Map undocumented header names to column names, adding a numeric suffix on collision."""
    names = headers.select(F.explode("names").alias("name")).distinct()
    all_names = {
        row.name
        for row in collect_bounded(names, MAX_COLUMNS, "different header names")
    }
    extra_names = sorted(all_names - DOCUMENTED_COLUMNS.keys())
    column_mapping = {}
    used_names = {name.upper() for name in _RESERVED_NAMES}
    extra_names_upper = {name.upper() for name in extra_names}
    for name in extra_names:
        column, suffix = name, 1
        while column.upper() in used_names or (
            suffix > 1 and column.upper() in extra_names_upper
        ):
            suffix += 1
            column = f"{name}_{suffix}"
        column_mapping[name] = column
        used_names.add(column.upper())
    return column_mapping


def _field(column_index: int) -> Column:
    return F.get("fields", F.col("positions")[column_index])


def _rejection_reason() -> Column:
    """Return the first validation rule that a bound line fails, or null if it is valid."""

    def is_malformed(field: Column, dtype: str) -> Column:
        return (field != "") & parse_field(field, dtype).isNull()

    def is_malformed_duplicate(position: Column) -> Column:
        return any_of(
            (F.get("names", position) == name)
            & is_malformed(F.get("fields", position), dtype)
            for name, dtype in _NUMERIC_COLUMNS.items()
        )

    has_bad_number = any_of(
        is_malformed(_field(i), dtype)
        for i, (name, dtype) in enumerate(DOCUMENTED_COLUMNS.items())
        if name in _NUMERIC_COLUMNS
    ) | F.exists("unbound", is_malformed_duplicate)
    line = F.col("line_text")
    return (
        F.when(line == "", "blank")
        .when(line == F.col("header"), "repeated_header")
        .when(has_bad_quotes(line), "bad_quotes")
        .when(F.size("fields") != F.size("names"), "field_count")
        .when(has_bad_number, "bad_number")
    )
