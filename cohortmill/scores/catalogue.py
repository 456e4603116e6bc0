"""The subtest catalogue, with helpers to validate results and aggregate by sitting or attempt."""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from operator import attrgetter
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.constants import constant_array
from cohortmill.operators.bounded import collect_bounded
from cohortmill.sources.parquet import load_tables

MAX_SUBTESTS = 1_000


@dataclass(frozen=True, order=True)
class Subtest:
    """A catalogue entry. ``min_score`` and ``max_score`` are both inclusive."""

    subtest_id: int
    skill_area: str
    is_core: bool
    lower_is_better: bool
    min_score: int
    max_score: int

    @property
    def column(self) -> str:
        """The name of this subtest's column in a table with one row per sitting."""
        return f"score_{self.subtest_id}"

    @property
    def direction(self) -> int:
        """The sign (1 or -1) that orients scores so that higher is better."""
        return -1 if self.lower_is_better else 1

    def is_valid(self) -> Column:
        """Return whether a result belongs to this subtest and its score is in range."""
        in_range = F.col("raw_score").between(self.min_score, self.max_score)
        return (F.col("subtest_id") == self.subtest_id) & in_range


@dataclass(frozen=True)
class Catalogue:
    """Subtest metadata, inlined as literals so that validating results needs no join."""

    subtests: tuple[Subtest, ...]

    @classmethod
    def from_table(cls, subtests: DataFrame) -> Self:
        """Collect the catalogue to the driver. Its size is independent of the number of results."""
        selected_df = subtests.select(*(field.name for field in fields(Subtest)))
        rows = collect_bounded(selected_df, MAX_SUBTESTS, "subtests in the catalogue")
        return cls(tuple(sorted(Subtest(*row) for row in rows)))

    @property
    def core(self) -> tuple[Subtest, ...]:
        """The subtests required for a complete sitting."""
        return tuple(subtest for subtest in self.subtests if subtest.is_core)

    def is_listed(self) -> Column:
        """Return whether a result's ``subtest_id`` is in the catalogue; null if the ID is null."""
        return _is_in_subtests(self.subtests)

    def is_core(self) -> Column:
        """Return whether a result belongs to a core subtest."""
        return _is_in_subtests(self.core)

    def is_valid(self) -> Column:
        """Return whether a score is in range; null for a null score or an unknown subtest."""
        return F.col("raw_score").between(*self._range())

    def share_of_range(self) -> Column:
        """Min-max scale a score by its subtest's range, from 0 (worst) to 1 (best)."""
        low, high = self._range()
        return 0.5 + self.direction() * (
            F.try_divide(F.col("raw_score") - low, high - low) - 0.5
        )

    def direction(self) -> Column:
        """Return the sign (1 or -1) that orients each row's score so that higher is better."""
        return self._of_subtest("direction")

    def _range(self) -> tuple[Column, Column]:
        return self._of_subtest("min_score"), self._of_subtest("max_score")

    def _of_subtest(self, attribute: str) -> Column:
        ids = constant_array(
            (subtest.subtest_id for subtest in self.subtests), "bigint"
        )
        values = constant_array(map(attrgetter(attribute), self.subtests), "double")
        return F.try_element_at(F.map_from_arrays(ids, values), "subtest_id")


def load_results_and_catalogue(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, Catalogue]:
    """Load the results and catalogue used by every scoring job from ``tables_dir``."""
    results, subtests = load_tables(spark, tables_dir, "battery", "subtests")
    return results, Catalogue.from_table(subtests)


def valid_results(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return results with a known subtest and an in-range score, without deduplicating."""
    return results.where(catalogue.is_listed() & catalogue.is_valid())


def sitting_scores(
    results: DataFrame, subtests: Sequence[Subtest], *extra_aggs: Column
) -> DataFrame:
    """Aggregate by sitting: ``n_rows``, the mean valid score per subtest, and ``extra_aggs``."""
    scores = [
        F.avg(F.when(s.is_valid(), F.col("raw_score"))).alias(s.column)
        for s in subtests
    ]
    sittings = results.where(F.col("sitting_id").isNotNull()).groupBy("sitting_id")
    return sittings.agg(F.count("*").alias("n_rows"), *scores, *extra_aggs)


def aggregate_attempts(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the mean ``score`` and earliest ``taken_at`` per participant, subtest and sitting."""
    return (
        valid_results(results, catalogue)
        .dropna(subset=["user_id", "sitting_id", "taken_at"])
        .groupBy("user_id", "subtest_id", "sitting_id")
        .agg(F.avg("raw_score").alias("score"), F.min("taken_at").alias("taken_at"))
    )


def _is_in_subtests(subtests: Sequence[Subtest]) -> Column:
    return F.col("subtest_id").isin([subtest.subtest_id for subtest in subtests])
