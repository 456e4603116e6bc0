"""Read the text files in a landing folder into a table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.operators.joins import summary_join
from cohortmill.operators.ordered import running_sum, add_window_measures
from cohortmill.sources.workspace import materialize


def read_lines(spark: SparkSession, folder: str, pattern: str = "*.csv*") -> DataFrame:
    """Read matching files recursively as ``file_path``, zero-based ``line_no`` and ``line_text``.

    Large files are read in parallel splits. Each task numbers its own lines, and the numbers are
    then offset by the line count of the preceding splits, which avoids sorting the lines.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(
            folder, recursiveFileLookup=True, pathGlobFilter=pattern
        ).select(
            *(f"_metadata.{name}" for name in split_keys),
            F.monotonically_increasing_id().alias("read_no"),
            F.col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("n"), F.max("read_no").alias("last_read")
    )
    offsets = add_window_measures(
        split_stats, split_keys[:1], split_keys[1:], end=running_sum(F.col("n"))
    ).select(*split_keys, (F.col("end") - 1 - F.col("last_read")).alias("shift"))
    return summary_join(lines, offsets, split_keys).select(
        "file_path", (F.col("read_no") + F.col("shift")).alias("line_no"), "line_text"
    )
