"""Detect which groups of a streaming aggregation first appear in the current micro-batch.

An aggregation in update mode emits a group's new state but not its previous one. Adding the batch
timestamp to each row identifies new groups without custom state: a group is new if its minimum and
maximum timestamps both equal the current batch's. Spark checkpoints the batch timestamp, so a
replayed batch produces the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.logic import is_true

_BATCH_TIME_COLUMN = "_batch_time"


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the batch timestamp column required by :func:`first_seen_now`."""
    return stream.withColumn(_BATCH_TIME_COLUMN, F.current_timestamp())


def first_seen_now(condition: Column | None = None) -> Column:
    """Return an aggregate expression that is true if the group first appears in this batch.

    If ``condition`` is given, only matching rows are considered.
    """
    batch_time = (
        F.col(_BATCH_TIME_COLUMN)
        if condition is None
        else F.when(condition, F.col(_BATCH_TIME_COLUMN))
    )
    now = F.current_timestamp()
    return is_true((F.min(batch_time) == now) & (F.max(batch_time) == now))
