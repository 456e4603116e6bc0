"""Metrics collected during an existing action, without an extra pass over the data."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ObservedMetrics:
    """A row count and optional named sums, observed at one point in a query plan.

    Summing a boolean condition counts the matching rows. Reading a metric blocks until an action
    has run on the observed DataFrame.
    """

    def __init__(self, **metrics: Column) -> None:
        self._observation = Observation()
        self._sums = [
            F.sum(expr.cast("long")).alias(name) for name, expr in metrics.items()
        ]

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached and its rows unchanged."""
        return df.observe(self._observation, F.count("*").alias("rows"), *self._sums)

    @property
    def rows(self) -> int:
        """The observed row count."""
        return self["rows"]

    def __getitem__(self, name: str) -> int:
        return self._observation.get[name] or 0
