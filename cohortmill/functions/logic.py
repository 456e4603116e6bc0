"""Row-wise reductions over a variable number of expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms, or 0 if there are none."""
    return reduce(operator.add, terms, F.lit(0))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def mean_of(values: Iterable[Column]) -> Column:
    """Return the row-wise mean of the non-null values, or null if there are none."""
    values = list(values)
    total = sum_of(F.coalesce(value, F.lit(0.0)) for value in values)
    return F.try_divide(
        total, sum_of(value.isNotNull().cast("int") for value in values)
    )
