"""Exact ranks, quantiles and moments of a value within groups of any size.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. This module
instead counts rows per value, which allows map-side aggregation, and then computes cumulative
counts in blocks. The aggregate expressions apply to the output of :func:`add_cumulative_counts`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.operators.ordered import group_sum, running_sum, add_window_measures
from cohortmill.operators.sizing import SizedTable


def build_histogram(
    df: DataFrame, group_by: Sequence[str], value: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute the row count ``n`` and any extra aggregates per group and ``value``."""
    return df.groupBy(*group_by, value.alias("value")).agg(
        F.count("*").alias("n"), *extra_aggs
    )


def compute_moments(histogram: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``total``, ``mean``, sample ``deviation``, ``lowest`` and ``highest`` per group.

    Spark's variance is numerically stable but unweighted, so histogram values with the same
    frequency are aggregated first. N rows have fewer than sqrt(2 N) distinct frequencies, which
    bounds the window partition size.
    """
    n_rows = F.col("rows")
    partial_mean = F.col("part_mean")
    window = Window.partitionBy(*group_by)
    sum_squares = F.sum(
        n_rows * (F.col("variance") + F.pow(partial_mean - F.col("overall"), 2))
    )
    sum_squares = F.when(F.min("lowest") < F.max("highest"), sum_squares).otherwise(0.0)
    return (
        histogram.groupBy(*group_by, "n")
        .agg(
            F.sum("n").alias("rows"),
            F.avg("value").alias("part_mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .withColumn(
            "overall",
            F.sum(n_rows * partial_mean).over(window) / F.sum(n_rows).over(window),
        )
        .groupBy(*group_by)
        .agg(
            F.sum(n_rows).alias("total"),
            F.max("overall").alias("mean"),
            F.sqrt(F.try_divide(sum_squares, F.sum(n_rows) - 1)).alias("deviation"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def add_cumulative_counts(
    histogram: DataFrame | SizedTable, group_by: Sequence[str]
) -> DataFrame:
    """Add the row count ``below`` each value, and the group's ``total`` and ``mean``.

    Rows with a null value are retained with their extra aggregates, but do not contribute to
    any of the three columns.
    """
    return add_window_measures(
        histogram,
        group_by,
        ["value"],
        below=running_sum(_weight()),
        total=group_sum(_weight()),
        mean=group_sum(F.col("n") * F.col("value")),
    ).withColumns(
        {"below": F.col("below") - _weight(), "mean": F.try_divide("mean", "total")}
    )


def quantile(share: float) -> Column:
    """Return an aggregate for the exact quantile.

    The value is linearly interpolated at the zero-based position ``share * (total - 1)``.
    """
    position = share * (F.col("total") - 1)
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def group_mean() -> Column:
    """Return an aggregate for the group mean."""
    return F.max("mean")


def sample_deviation() -> Column:
    """Return an aggregate for the sample standard deviation.

    The result is null for a single row and exactly 0 when all values are equal.
    """
    sum_squares = F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), 2))
    sum_squares = F.when(F.count("value") > 1, sum_squares).otherwise(0.0)
    return F.when(F.max("total") > 1, F.sqrt(sum_squares / (F.max("total") - 1)))


def _weight() -> Column:
    return F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)


def _value_at(position: Column) -> Column:
    return F.max(F.when(F.col("below") <= position, F.col("value")))
