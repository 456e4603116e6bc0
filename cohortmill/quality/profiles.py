"""Data profiling for the export: column statistics, null patterns and education lookup coverage."""

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from cohortmill.functions.names import quoted
from cohortmill.functions.numbers import finite, is_finite, truncate_to_int
from cohortmill.functions.times import epoch_seconds
from cohortmill.operators.bounded import create_local_table


def build_column_profile(df: DataFrame) -> DataFrame:
    """Compute null, non-finite and exact distinct counts, plus min and max, for each column.

    Min and max use finite values for numbers, length for strings, and epoch seconds for dates and
    timestamps. Columns of the same type share an aggregation, so each column is scanned once and
    its values are counted map-side before the shuffle.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[_profiled_type(field)].append(field.name)
    profiles = [
        _profile_columns(df, names, dtype) for dtype, names in columns_by_type.items()
    ]
    return (
        create_local_table(df.sparkSession, zip(df.columns), "column_name string")
        .join(reduce(DataFrame.union, profiles), "column_name", "left")
        .fillna(0, ["n_rows", "n_null", "n_nonfinite", "n_distinct"])
    )


def count_missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows per combination of null columns; an empty string denotes complete rows.

    Columns that are null together suggest a common cause, such as a skipped questionnaire page.
    """
    null_flags = [
        F.col(quoted(name)).isNull().alias(f"gap_{i}")
        for i, name in enumerate(df.columns)
    ]
    name_exprs = [F.when(F.col(f"gap_{i}"), name) for i, name in enumerate(df.columns)]
    missing_columns = F.array_compact(F.array(*name_exprs))
    patterns = df.groupBy(*null_flags).agg(F.count("*").alias("n_rows"))
    return patterns.select(
        F.array_join(missing_columns, ",").alias("missing_columns"),
        F.array_size(missing_columns).alias("n_missing"),
        "n_rows",
    )


def audit_lookup_coverage(results: DataFrame, degrees: DataFrame) -> DataFrame:
    """Report the fact, lookup and joined row counts and the match status per education code."""
    level = F.col("education_level")
    code = truncate_to_int(level)
    fact_counts = results.groupBy(code.alias("code")).agg(
        F.count("*").alias("fact_rows"),
        F.count_if(level != code).alias("fractional_rows"),
    )
    lookup_counts = degrees.groupBy(code.alias("code")).agg(
        F.count("*").alias("lookup_rows"), F.count("description").alias("labels")
    )
    count_columns = ["fact_rows", "lookup_rows", "fractional_rows", "labels"]
    is_null_code = F.col("code").isNull()
    fact_rows = F.col("fact_rows")
    lookup_rows = F.col("lookup_rows")
    status = (
        F.when(is_null_code, "no_code")
        .when(fact_rows == 0, "unused")
        .when(lookup_rows == 0, "unmatched")
        .when(lookup_rows > 1, "ambiguous")
        .when(F.col("labels") == 0, "unlabelled")
        .otherwise("ok")
    )
    join_fanout = F.when(is_null_code, 1).otherwise(F.greatest(lookup_rows, F.lit(1)))
    return (
        fact_counts.unionByName(lookup_counts, allowMissingColumns=True)
        .fillna(0, count_columns)
        .groupBy("code")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumns({"joined_rows": fact_rows * join_fanout, "status": status})
        .drop("labels")
    )


def _profile_columns(df: DataFrame, column_names: list[str], dtype: str) -> DataFrame:
    values = F.array(*(F.col(quoted(name)).cast(dtype) for name in column_names))
    value, n = F.col("value"), F.col("count")
    is_nonfinite = ~is_finite(value) if dtype == "double" else F.lit(False)
    return (
        df.select(F.posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
        .groupBy(F.get(F.lit(column_names), "position").alias("column_name"))
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(value.isNull(), n)).alias("n_null"),
            F.sum(F.when(is_nonfinite, n)).alias("n_nonfinite"),
            F.count(value).alias("n_distinct"),
            _range_bound(F.min, value, dtype).alias("min_value"),
            _range_bound(F.max, value, dtype).alias("max_value"),
        )
    )


def _profiled_type(field: StructField) -> str:
    """Return the widest type in the field's type family, so casting preserves distinct values."""
    match field.dataType:
        case IntegralType():
            return "bigint"
        case DecimalType() | TimestampType():
            return field.dataType.simpleString()
        case FractionalType():
            return "double"
        case TimestampNTZType() | DateType():
            return "timestamp_ntz"
        case _:
            return "string"


def _range_bound(
    agg_func: Callable[[Column], Column], value: Column, dtype: str
) -> Column:
    """Return an aggregate expression for a column's min or max as a number."""
    match dtype:
        case "double":
            return agg_func(finite(value))
        case "string":
            return agg_func(F.length(value)).cast("double")
        case "timestamp_ntz":
            return epoch_seconds(agg_func(value))
        case _:
            return agg_func(value).cast("double")
