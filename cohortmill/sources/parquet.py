"""Helpers for reading and writing Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortmill.session import temporary_settings
from cohortmill.sources import storage

COMPRESSION = "snappy"

# Opening a file has a fixed cost, so disable AQE coalescing to write small files in parallel.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder, using its stored schema unless one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return read_parquet(spark, storage.join(tables_dir, f"{name}.parquet"))


def load_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``tables_dir``, in the order given."""
    return [load_table(spark, tables_dir, name) for name in names]


def write_parquet(
    df: DataFrame, path: str, compression: str = COMPRESSION
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written data.

    The write adds no shuffle, and an empty DataFrame is stored with its schema.
    """
    df.write.parquet(path, mode="overwrite", compression=compression)
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    *,
    keep_other_partitions: bool = False,
    gather: bool = False,
    compression: str = COMPRESSION,
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_columns`` and return the full dataset at ``path``.

    The whole dataset is overwritten by default. ``keep_other_partitions`` switches to dynamic
    partition overwrite, which replaces only the partitions present in ``df``.

    By default each task writes a file to every partition it has rows for, which avoids a shuffle
    and works well for a few partitions. For many partitions, set ``gather`` to rebalance first:
    a small partition gets one file, and AQE splits a large one across tasks according to its size.
    """
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    output_df = df.hint("rebalance", *partition_columns) if gather else df
    with temporary_settings(df.sparkSession, _NO_COALESCE_CONF if gather else {}):
        output_df.write.option("partitionOverwriteMode", overwrite_mode).parquet(
            path,
            mode="overwrite",
            partitionBy=list(partition_columns),
            compression=compression,
        )
    return read_parquet(df.sparkSession, path, df.schema)
