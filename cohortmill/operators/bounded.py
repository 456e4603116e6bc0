"""Helpers through which all small, bounded row transfers to and from the driver should go."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


class RowLimitExceededError(ValueError):
    """Raised when a DataFrame exceeds the row limit for collecting it to the driver."""


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising rather than truncating above ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise RowLimitExceededError(f"expected at most {max_rows} {description}")
    return rows


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has planner size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows]) for i, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
