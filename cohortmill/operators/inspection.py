"""DataFrame inspection helpers: row counts, checksums, previews, distinct values and diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortmill.functions.names import quoted
from cohortmill.operators.columns import select_columns


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with ``row_count``, even for empty input."""
    return df.agg(F.count("*").alias("row_count"))


def content_digest(df: DataFrame) -> Row:
    """Return the ``row_count`` and a ``checksum`` of all values, independent of row order."""
    columns = [F.col(quoted(name)) for name in df.columns]
    # xxhash64 skips nulls, so also hash null indicators to capture which columns are null.
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    checksum = F.sum(row_hash.cast("decimal(20,0)")).alias("checksum")
    return df.agg(F.count("*").alias("row_count"), checksum).first()


def preview(
    df: DataFrame, columns: Sequence[str], n: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` from the first ``n`` rows, which are arbitrary without ``order_by``."""
    ordered_df = df.orderBy(*order_by) if order_by else df
    return select_columns(ordered_df, columns).limit(n)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct value combinations in ``columns``, including nulls."""
    return select_columns(df, columns).distinct()


def multiset_diff(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the value combinations whose row counts differ between two DataFrames.

    No primary key is required. A union and a single aggregation replace a join, so nulls and NaN
    each compare equal to themselves and duplicates are combined before the shuffle.
    """
    combined_df = (
        select_columns(old_df, columns)
        .withColumn("_is_new", F.lit(False))
        .unionByName(select_columns(new_df, columns).withColumn("_is_new", F.lit(True)))
    )
    n_old, n_new = F.col("n_old"), F.col("n_new")
    change_kind = (
        F.when(n_old == 0, "added").when(n_new == 0, "removed").otherwise("recounted")
    )
    return (
        combined_df.groupBy(*map(quoted, columns))
        .agg(
            F.count_if(~F.col("_is_new")).alias("n_old"),
            F.count_if("_is_new").alias("n_new"),
        )
        .where(n_old != n_new)
        .withColumn("change_kind", change_kind)
    )
