"""Ratio estimators for the mean of clustered observations, such as results per participant.

Both aggregates expect one row per cluster, with its ``total`` and its ``size`` or weight.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(total: Column, size: Column) -> Column:
    """Aggregate function: return the mean over all observations, or null if there are none."""
    return F.try_divide(F.sum(total), F.sum(size))


def ratio_error(total: Column, size: Column) -> Column:
    """Aggregate function: return the cluster-robust standard error of :func:`ratio`.

    Uses Taylor linearisation (Cochran, 1977, chapter 6). Returns null for a single cluster.
    """
    mean = ratio(total, size)
    residual_variance = (
        F.var_samp(total)
        - 2 * mean * F.covar_samp(total, size)
        + mean * mean * F.var_samp(size)
    )
    return F.try_divide(F.sqrt(F.count("*") * F.abs(residual_variance)), F.sum(size))
