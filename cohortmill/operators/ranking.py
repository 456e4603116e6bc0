"""Top-N and deduplication operators that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.names import quoted


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit in
    every map task too, so at most ``n`` rows per group and task are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order``, with any ``extra_aggs`` as additional columns.

    Ties are broken by the greater value in the first column that differs, so the result is
    independent of input order. Using an aggregate allows map-side combining and streaming input.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    max_row = F.max(F.struct(*map(quoted, [*order, *value_cols]))).alias("_greatest")
    aggregated_df = df.groupBy(*keys).agg(max_row, *extra_aggs)
    columns = [
        quoted(name) if name in keys else quoted("_greatest", name)
        for name in df.columns
    ]
    return aggregated_df.select(*columns, *aggregated_df.columns[len(keys) + 1 :])
