"""Partition a table by test date and rebuild only the partitions with late-arriving results."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.times import day_of, timestamp_ntz_literal
from cohortmill.operators.joins import lookup_join
from cohortmill.operators.sizing import materialise
from cohortmill.sources.parquet import read_parquet, write_partitioned
from cohortmill.sources.workspace import materialize

PARTITION_COLUMN = "taken_on"


def write_by_date(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite a folder with ``df``, using one partition per ``taken_at`` date and one for null."""
    return write_partitioned(
        _add_partition_column(df), folder, [PARTITION_COLUMN], gather=True
    )


def filter_received_since(df: DataFrame, since: date) -> DataFrame:
    """Return rows received at or after ``since``, plus those with a null ``received_at``."""
    return df.where(
        F.col("received_at").isNull()
        | (F.col("received_at") >= timestamp_ntz_literal(since))
    )


def rebuild_affected_partitions(
    source_df: DataFrame, late_df: DataFrame, folder: str
) -> DataFrame:
    """Rebuild from ``source_df`` every date partition that has rows in ``late_df``.

    Other partitions are left unchanged. Whole partitions are overwritten and nothing is appended,
    so the rebuild is idempotent. Returns one row per stored date, with its row counts before and
    after and whether it was ``rebuilt``.
    """
    dated_df = _add_partition_column(source_df)
    stored_df = read_parquet(source_df.sparkSession, folder, dated_df.schema)
    counts_before_df = materialize(_count_by_date(stored_df, "rows_before"))
    affected_dates = materialise(
        _count_by_date(_add_partition_column(late_df), "late_rows")
    )
    replacement_df = lookup_join(
        dated_df, affected_dates, [PARTITION_COLUMN], "left_semi", nulls_match=True
    )
    updated_df = write_partitioned(
        replacement_df,
        folder,
        [PARTITION_COLUMN],
        keep_other_partitions=True,
        gather=True,
    )

    return (
        _count_by_date(updated_df, "rows_after")
        .unionByName(counts_before_df, allowMissingColumns=True)
        .unionByName(affected_dates.df, allowMissingColumns=True)
        .fillna(0)
        .groupBy(PARTITION_COLUMN)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
            (F.sum("late_rows") > 0).alias("rebuilt"),
        )
    )


def _add_partition_column(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, day_of(F.col("taken_at")))


def _count_by_date(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(PARTITION_COLUMN).agg(F.count("*").alias(count_col))
