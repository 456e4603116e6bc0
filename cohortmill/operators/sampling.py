"""Reproducible stratified sampling with a fixed sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.draws import exponential
from cohortmill.operators.joins import join_summaries
from cohortmill.operators.ranking import top_n_per_group


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows without replacement from each stratum, or all rows if it has fewer.

    Adds ``draw_no`` and ``stratum_rows``. Each row is assigned a random arrival time, and the
    earliest are selected. The times depend only on the seed and the row values, so input order and
    partitioning do not matter. Duplicate rows are counted first, and only the earliest ``size``
    arrivals are generated per distinct row: with ``k`` copies remaining, the time to the next
    arrival is exponentially distributed with mean ``1 / k`` (Renyi, 1953).
    """
    row_json = F.to_json(F.struct(*df.columns))
    row_hash = F.col("_row")
    copy_count = F.col("_copies")
    arrival_time = F.aggregate(
        F.sequence(F.lit(0), F.col("_copy")),
        F.lit(0.0),
        lambda acc, i: acc + exponential(seed, row_hash, i) / (copy_count - i),
    )
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    arrivals_df = (
        counts_df.withColumn("_row", F.xxhash64(row_json))
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(0), F.least(copy_count, F.lit(size)) - 1)),
        )
        .withColumn("_arrival", arrival_time)
    )
    sample_df = top_n_per_group(
        arrivals_df, strata, ["_arrival", "_row"], size, "draw_no"
    )
    sizes_df = counts_df.groupBy(*strata).agg(F.sum(copy_count).alias("stratum_rows"))
    value_cols = df.drop(*strata).columns
    return join_summaries(sample_df, sizes_df, strata).select(
        *strata, "draw_no", "stratum_rows", *value_cols
    )
