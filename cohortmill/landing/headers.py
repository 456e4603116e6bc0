"""Header validation and column type inference for landed CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import DOCUMENTED_COLUMNS
from cohortmill.functions.csv_fields import narrowest_type, split_fields
from cohortmill.functions.logic import sum_of
from cohortmill.sources.workspace import materialize

_TYPES_WIDEST_FIRST = ("string", "double", "bigint", "int")


def file_headers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per file with its ``header_no``, ``header`` and any extra aggregates.

    An aggregate with a string buffer, such as ``min_by``, makes Spark sort all lines. To avoid
    that, compute the header line numbers first, then join to the few lines in that range.
    """
    join_keys = ["file_path", "header_no"]
    header_no = F.min("line_no").alias("header_no")
    file_stats = materialize(lines.groupBy("file_path").agg(header_no, *extra_aggs))
    leading_lines = lines.where(
        F.col("line_no") <= file_stats.agg(F.max("header_no")).scalar()
    )
    candidates = leading_lines.select("file_path", "line_no", "line_text").toDF(
        *join_keys, "header"
    )
    return candidates.join(file_stats, join_keys)


def header_names() -> Column:
    """Parse ``header`` into an array of names, unquoted and lowercased but not trimmed."""
    return F.transform(split_fields(F.col("header")), F.lower)


def audit_headers(
    lines: DataFrame, expected: Sequence[str] = tuple(DOCUMENTED_COLUMNS)
) -> DataFrame:
    """Compare each file's header with the expected column names.

    ``fits_schema`` is true if the file can safely be read by column position. ``reordered`` is
    true if the expected columns that are present appear in a different order.
    """
    expected_names = F.lit(list(expected))
    names = F.col("names")
    unexpected_names = F.filter(names, lambda name: ~name.isin(*expected))
    headers = file_headers(
        lines, F.count_if(F.col("line_text") != "").alias("filled_lines")
    )
    return headers.withColumn("names", header_names()).select(
        "file_path",
        F.array_join(F.array_except(expected_names, names), ",").alias(
            "missing_columns"
        ),
        F.array_join(unexpected_names, ",").alias("extra_columns"),
        (
            F.array_intersect(names, expected_names)
            != F.array_intersect(expected_names, names)
        ).alias("reordered"),
        (F.slice(names, 1, len(expected)) == expected_names).alias("fits_schema"),
        (F.col("filled_lines") - (F.col("header") != "").cast("int")).alias(
            "data_lines"
        ),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and column.

    ``n_text`` counts non-numeric values, which shows where a few placeholders such as ``NA`` widen
    a numeric column to string. Counts are computed over all lines and the header's contribution is
    then subtracted, which avoids joining every line to its file's header.
    """
    column_keys = ["file_path", "column_no"]
    is_type = {dtype: F.col("kind").eqNullSafe(dtype) for dtype in _TYPES_WIDEST_FIRST}
    type_counts = (
        _typed_fields(lines, "line_text")
        .groupBy(*column_keys)
        .agg(*(F.count_if(is_type[dtype]).alias(f"n_{dtype}") for dtype in is_type))
    )
    data_counts = {
        dtype: F.col(f"n_{dtype}") - is_type[dtype].cast("int") for dtype in is_type
    }
    widest_type = F.coalesce(
        *(F.when(n > 0, dtype) for dtype, n in data_counts.items()), F.lit("string")
    )
    return (
        _typed_fields(file_headers(lines), "header")
        .join(type_counts, column_keys)
        .select(
            *column_keys,
            F.col("field").alias("column_name"),
            widest_type.alias("inferred_type"),
            sum_of(data_counts.values()).alias("n_values"),
            data_counts["string"].alias("n_text"),
        )
    )


def _typed_fields(lines: DataFrame, text_column: str) -> DataFrame:
    """Explode lines into one row per ``field``, with its ``column_no`` and type (``kind``)."""
    fields = F.posexplode_outer(split_fields(F.col(text_column))).alias(
        "position", "field"
    )
    return lines.select("file_path", fields).withColumns(
        {"column_no": F.col("position") + 1, "kind": narrowest_type(F.col("field"))}
    )
