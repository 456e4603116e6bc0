"""Version summaries for a published table, used to pick a version for time travel or rollback."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.sources.catalog import (
    TableTarget,
    list_versions,
    read_table,
    read_version,
)


def describe_versions(spark: SparkSession, target: TableTarget) -> DataFrame:
    """Return the row count, participant count and latest arrival time of each table version.

    Versions are labelled ``v1``, ``v2``, ..., with an extra row for the ``current`` table.
    """
    dfs_by_version = {
        f"v{version.number}": read_version(spark, target, version.number)
        for version in list_versions(spark, target)
    }
    dfs_by_version["current"] = read_table(spark, target)
    summaries = [
        df.select(
            F.lit(version_name).alias("version_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_participants"),
            F.max("received_at").alias("last_received_at"),
        )
        for version_name, df in dfs_by_version.items()
    ]
    return reduce(DataFrame.unionByName, summaries)
