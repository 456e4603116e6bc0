"""Raking weights that match the sample to the population by gender, country and age."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortmill.functions.logic import all_of
from cohortmill.functions.numbers import age_decade
from cohortmill.operators.bounded import collect_bounded, create_local_table
from cohortmill.operators.columns import select_columns
from cohortmill.operators.joins import lookup_join

log = logging.getLogger(__name__)

RAKING_COLUMNS = ("gender", "country", "age_decade")
NUM_ITERATIONS = 50
MAX_CATEGORIES = 10_000
MAX_CELLS = 1_000_000

_CELLS_SCHEMA = (
    "gender string, country string, age_decade int, n_rows bigint, weight double"
)


@dataclass(frozen=True)
class RakedWeights:
    """The weight of each raking cell, and the largest deviation from a target margin, in rows."""

    cells: DataFrame
    largest_gap: float

    def apply(self, results: DataFrame) -> DataFrame:
        """Add ``weight`` to every result; it is null for categories without a target."""
        weighted_df = lookup_join(
            _with_decade(results), self.cells.drop("n_rows"), RAKING_COLUMNS, "left"
        )
        return select_columns(weighted_df, [*results.columns, "weight"])


def rake(
    results: DataFrame, targets: DataFrame, n_iterations: int = NUM_ITERATIONS
) -> RakedWeights:
    """Fit weights with mean 1 by iterative proportional fitting (Deming and Stephan, 1940).

    All rows in a cell share a weight, so the results are aggregated once and the iterations run
    on the resulting contingency table, whose size is bounded by ``targets``.
    """
    target_rows = collect_bounded(
        targets.where(F.col("population") > 0), MAX_CATEGORIES, "targets"
    )
    population = {
        column: {
            row.category: row.population for row in target_rows if row.trait == column
        }
        for column in RAKING_COLUMNS
    }
    has_target = (
        F.col(column).cast("string").isin(list(population[column]))
        for column in RAKING_COLUMNS
    )
    eligible_df = _with_decade(results).where(all_of(has_target))
    counts_df = eligible_df.groupBy(*RAKING_COLUMNS).agg(F.count("*").alias("n_rows"))
    cells = sorted(collect_bounded(counts_df, MAX_CELLS, "combinations of traits"))

    weights, largest_gap = _fit(cells, population, n_iterations) if cells else ([], 0.0)
    log.info(
        "Raked %d cells; the largest gap to a target is %g rows",
        len(cells),
        largest_gap,
    )
    rows = [(*cell, weight) for cell, weight in zip(cells, weights)]
    return RakedWeights(
        create_local_table(results.sparkSession, rows, _CELLS_SCHEMA), largest_gap
    )


def _fit(
    cells: list[Row], population: dict[str, dict[str, int]], n_iterations: int
) -> tuple[list[float], float]:
    cell_counts = np.array([cell.n_rows for cell in cells], dtype=float)
    margins = []
    for column in RAKING_COLUMNS:
        labels = [str(cell[column]) for cell in cells]
        categories, category_indices = np.unique(labels, return_inverse=True)
        population_counts = np.array(
            [population[column][category] for category in categories], dtype=float
        )
        margins.append(
            (
                category_indices,
                cell_counts.sum() * population_counts / population_counts.sum(),
            )
        )

    weights = np.ones(len(cells))
    for _ in range(n_iterations):
        for category_indices, target in margins:
            weights *= (target / np.bincount(category_indices, cell_counts * weights))[
                category_indices
            ]
    gaps = [
        np.bincount(indices, cell_counts * weights) - target
        for indices, target in margins
    ]
    return weights.tolist(), float(np.abs(np.concatenate(gaps)).max())


def _with_decade(results: DataFrame) -> DataFrame:
    return results.withColumn("age_decade", age_decade(F.col("age")))
