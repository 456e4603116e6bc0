"""Declarative row criteria, so that filters, counts and flow charts share one definition."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.logic import all_of
from cohortmill.functions.numbers import as_number, exceeds


@dataclass(frozen=True, order=True)
class Equals:
    """Exact string match, sensitive to case and whitespace. Null never matches."""

    column: str
    value: str

    def condition(self, df: DataFrame) -> Column:
        """Return the criterion as a boolean expression on ``df``."""
        return F.col(self.column).cast("string") == self.value

    def implies(self, other: Self) -> bool:
        """Return whether every row that matches this criterion also matches ``other``."""
        return self == other


@dataclass(frozen=True, order=True)
class GreaterThan:
    """Exclusive lower bound. Null and non-numeric values do not match, but NaN does."""

    column: str
    bound: float

    def condition(self, df: DataFrame) -> Column:
        """Return the criterion as a boolean expression on ``df``."""
        return exceeds(as_number(df, self.column), self.bound)

    def implies(self, other: Self) -> bool:
        """Return whether every row that matches this criterion also matches ``other``."""
        return self.column == other.column and self.bound >= other.bound


Criterion = Equals | GreaterThan
Criteria = Sequence[Criterion]


def matches_criteria(df: DataFrame, criteria: Criteria) -> Column:
    """Return a predicate for the rows of ``df`` that match all criteria."""
    return all_of(criterion.condition(df) for criterion in criteria)


def filter_rows(df: DataFrame, criteria: Criteria) -> DataFrame:
    """Return the rows that match all criteria, preserving duplicates."""
    return df.where(matches_criteria(df, criteria))
