"""Measure table sizes from their data to decide whether a broadcast is safe.

File sizes and planner estimates are unreliable: a few kilobytes of Parquet can hold a billion rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cohortmill.functions.logic import sum_of
from cohortmill.functions.names import quoted
from cohortmill.sources.workspace import materialize
from cohortmill.tally import ObservedMetrics

_WORD_BYTES = 8
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class SizedTable:
    """A table that is cheap to re-read, with upper bounds on its row count and size in bytes.

    ``content_bytes`` holds the size of each variable-width column beyond one word per row.
    """

    df: DataFrame
    rows: int
    content_bytes: Mapping[str, int]

    @property
    def bytes(self) -> int:
        """The uncompressed size of the rows."""
        word_count = self.rows * (len(self.df.columns) + 1)
        return word_count * _WORD_BYTES + sum(self.content_bytes.values())

    def select(self, *columns: str) -> Self:
        """Select columns, keeping only their sizes."""
        sizes = {
            name: size for name, size in self.content_bytes.items() if name in columns
        }
        return replace(
            self, df=self.df.select(*map(quoted, columns)), content_bytes=sizes
        )

    def rename(self, new_names: Mapping[str, str]) -> Self:
        """Rename columns, preserving their sizes."""
        sizes = {
            new_names.get(name, name): size for name, size in self.content_bytes.items()
        }
        return replace(
            self, df=self.df.withColumnsRenamed(dict(new_names)), content_bytes=sizes
        )

    def where(self, condition: Column | str) -> Self:
        """Filter rows, keeping the unfiltered sizes as upper bounds."""
        return replace(self, df=self.df.where(condition))


def measure_table(df: DataFrame) -> SizedTable:
    """Measure the size of a stored table in a single pass."""
    size_exprs = _content_bytes_by_column(df)
    row_count, *sizes = df.agg(F.count("*"), *map(F.sum, size_exprs.values())).first()
    return SizedTable(
        df, row_count, {name: size or 0 for name, size in zip(size_exprs, sizes)}
    )


def materialise(df: DataFrame) -> SizedTable:
    """Materialise a DataFrame to shared storage, measuring its size during the write."""
    size_exprs = _content_bytes_by_column(df)
    metrics = ObservedMetrics(
        **{f"bytes_{i}": size for i, size in enumerate(size_exprs.values())}
    )
    stored_df = materialize(metrics.watch(df))
    sizes = {name: metrics[f"bytes_{i}"] for i, name in enumerate(size_exprs)}
    return SizedTable(stored_df, metrics.rows, sizes)


def _content_bytes_by_column(df: DataFrame) -> dict[str, Column]:
    return {
        field.name: _content_bytes(F.col(quoted(field.name)), field.dataType)
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    }


def _content_bytes(value: Column, data_type: DataType) -> Column:
    """Return the size of a value in bytes, excluding its fixed-width word."""
    match data_type:
        case StringType() | BinaryType():
            size = F.octet_length(value)
        case StructType():
            size = sum_of(
                _WORD_BYTES + _content_bytes(value[f.name], f.dataType)
                for f in data_type
            )
        case MapType():
            size = _content_bytes(F.map_keys(value), ArrayType(data_type.keyType))
            size += _content_bytes(F.map_values(value), ArrayType(data_type.valueType))
        case ArrayType(elementType=element_type) if isinstance(
            element_type, _VARIABLE_WIDTH
        ):
            size = F.aggregate(
                value,
                F.array_size(value).cast("long") * _WORD_BYTES,
                lambda acc, item: acc + _content_bytes(item, element_type),
            )
        case ArrayType():
            size = F.array_size(value).cast("long") * _WORD_BYTES
        case _:
            size = F.lit(0)
    return F.coalesce(size.cast("long"), F.lit(0))
