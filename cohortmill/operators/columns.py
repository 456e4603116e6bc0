"""Column-level transformations that preserve column order and leave other columns unchanged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.names import quoted
from cohortmill.functions.numbers import as_number, truncate_to_int


def recode_value(value: Column, labels: Mapping[str, str]) -> Column:
    """Map exactly matching codes to labels; other values, including null, pass through."""
    text = value.cast("string")
    result = text
    for code, label in reversed(list(labels.items())):
        result = F.when(text == code, label).otherwise(result)
    return result


def recode(df: DataFrame, column: str, labels: Mapping[str, str]) -> DataFrame:
    """Replace the codes in a column with their labels."""
    return df.withColumn(column, recode_value(F.col(column), labels))


def cast_key(df: DataFrame, column: str) -> DataFrame:
    """Cast a join key to integer: 7.9 and ``'7.0'`` become 7; NaN and ``'NA'`` become null."""
    return df.withColumn(column, truncate_to_int(as_number(df, column)))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving order. Unlike ``withColumnsRenamed``, raise if one is missing."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in new_names if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise ValueError(
            f"cannot rename {missing_columns}: the columns are {df.columns}"
        )
    return df.withColumnsRenamed(dict(new_names))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns in the given order. Names are quoted, so they may contain dots."""
    return df.select(*map(quoted, columns))
