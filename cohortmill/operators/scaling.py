"""Z-score standardisation: centre columns on their mean and divide by their standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scale:
    """The mean and sample standard deviation of a non-constant column."""

    column: str
    mean: float
    deviation: float

    def z(self) -> Column:
        """Return the column's z-score."""
        return (F.col(self.column) - self.mean) / self.deviation


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit a scale for each non-constant column in a single pass, ignoring nulls."""
    if not columns:
        return {}
    agg_exprs = [
        F.when(
            F.min(name) < F.max(name), F.array(F.avg(name), F.stddev_samp(name))
        ).alias(name)
        for name in columns
    ]
    col_stats = df.agg(*agg_exprs).first().asDict()
    return {
        name: Scale(name, *stats)
        for name, stats in col_stats.items()
        if stats and stats[1] > 0
    }
