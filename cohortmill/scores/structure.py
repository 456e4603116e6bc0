"""Pairwise subtest correlations and general factor loadings."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions import bitsets
from cohortmill.operators import distribution
from cohortmill.operators.bounded import create_local_table
from cohortmill.operators.joins import lookup_join
from cohortmill.operators.scaling import fit_scales
from cohortmill.operators.sizing import SizedTable, materialise
from cohortmill.scores.catalogue import Catalogue, Subtest, sitting_scores
from cohortmill.sources.workspace import materialize

_CORRELATIONS_SCHEMA = (
    "subtest_a long, subtest_b long, n_sittings long, pearson double, spearman double"
)
_LOADINGS_SCHEMA = "subtest_id long, n_sittings long, loading double, explained_share double, alpha double"

# Maps each correlation method to its input measure.
_CORRELATION_MEASURES = {"pearson": "score", "spearman": "rank"}


def compute_subtest_correlations(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute Pearson and Spearman correlations per subtest pair, over sittings with both scores.

    Means and exact ranks are computed from score histograms and joined back, which keeps one row
    per sitting and avoids sorting the sittings.
    """
    subtests = catalogue.subtests
    if len(subtests) < 2:
        return create_local_table(results.sparkSession, [], _CORRELATIONS_SCHEMA)
    sittings = materialize(sitting_scores(results, subtests))
    centred_scores = materialise(_compute_centred_scores(sittings, subtests))

    def compute_correlation(measure: str) -> Column:
        denominator = F.sqrt(
            F.col(f"{measure}_squares_a") * F.col(f"{measure}_squares_b")
        )
        return F.try_divide(f"{measure}_products", denominator)

    pair_keys = ["subtest_a", "subtest_b"]
    sums = _compute_sums_of_products(sittings, centred_scores, subtests).join(
        _compute_sums_of_squares(centred_scores.df), pair_keys
    )
    return sums.select(
        *pair_keys,
        "n_sittings",
        *(
            compute_correlation(measure).alias(method)
            for method, measure in _CORRELATION_MEASURES.items()
        ),
    )


def compute_general_factor_loadings(
    results: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Compute the core subtests' first principal component loadings and standardised alpha.

    Uses only sittings with all core subtests. Spark aggregates them, so only the correlation
    matrix is decomposed on the driver. Returns an empty DataFrame if that matrix is undefined.
    """
    core = catalogue.core
    columns = [subtest.column for subtest in core]
    complete_sittings = materialize(
        sitting_scores(results, core).dropna(subset=columns)
    )
    scales = fit_scales(complete_sittings, columns)
    if len(core) < 2 or len(scales) < len(core):
        return create_local_table(results.sparkSession, [], _LOADINGS_SCHEMA)

    z_scores = [subtest.direction * scales[subtest.column].z() for subtest in core]
    products = (F.sum(x * y) for x, y in combinations(z_scores, 2))
    n_sittings, *sums = complete_sittings.agg(F.count("*"), *products).first()
    correlations = np.array(sums) / (n_sittings - 1)

    k = len(core)
    corr_matrix = np.eye(k)
    corr_matrix[np.triu_indices(k, 1)] = correlations
    eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix, UPLO="U")
    loadings = eigenvectors[:, -1] * np.sqrt(eigenvalues[-1])
    if loadings.sum() < 0:
        loadings = -loadings
    total_variance = 1 + (k - 1) * correlations.mean()
    alpha = k * correlations.mean() / total_variance if total_variance else None
    rows = [
        (subtest.subtest_id, n_sittings, loading, eigenvalues[-1] / k, alpha)
        for subtest, loading in zip(core, loadings)
    ]
    return create_local_table(results.sparkSession, rows, _LOADINGS_SCHEMA)


def _compute_centred_scores(
    sittings: DataFrame, subtests: Sequence[Subtest]
) -> DataFrame:
    """Return one row per subtest and ``value``, with an ``among`` map keyed by other subtest IDs.

    Each entry holds the value's count, mean-centred ``score`` and mean-centred mid-``rank``,
    computed over the sittings that include both subtests.
    """
    ids = F.lit([subtest.subtest_id for subtest in subtests]).cast("array<bigint>")
    scores = [F.col(subtest.column) for subtest in subtests]
    non_null_mask = bitsets.from_flags([score.isNotNull() for score in scores])
    group_keys = ["subtest_id", "other_id"]
    histogram = (
        sittings.withColumn("taken", non_null_mask)
        .select("taken", F.posexplode(F.array(*scores)).alias("own", "value"))
        .where(F.col("value").isNotNull())
        .groupBy("own", "value", "taken")
        .count()
        .select("*", F.posexplode(ids).alias("other", "other_id"))
        .where(
            (F.col("other") != F.col("own"))
            & bitsets.contains(F.col("taken"), F.col("other"))
        )
        .groupBy(F.get(ids, "own").alias("subtest_id"), "other_id", "value")
        .agg(F.sum("count").alias("n"))
    )
    n, total = F.col("n"), F.col("total")
    entry = F.struct(
        n,
        F.when(n < total, F.col("value") - F.col("mean")).otherwise(0.0).alias("score"),
        (F.col("below") + (n - total) / 2).alias("rank"),
    )
    # collect_list is bounded: at most one entry per subtest in the catalogue.
    pairwise_stats = F.map_from_entries(
        F.collect_list(F.struct("other_id", entry))
    ).alias("among")
    return (
        distribution.add_cumulative_counts(histogram, group_keys)
        .groupBy("subtest_id", "value")
        .agg(pairwise_stats)
    )


def _compute_sums_of_products(
    sittings: DataFrame, centred_scores: SizedTable, subtests: Sequence[Subtest]
) -> DataFrame:
    joined_df = sittings
    for subtest in subtests:
        lookup = centred_scores.where(F.col("subtest_id") == subtest.subtest_id).select(
            "value", "among"
        )
        lookup = lookup.rename(
            {"value": subtest.column, "among": f"{subtest.column}_among"}
        )
        joined_df = lookup_join(
            joined_df, lookup, [subtest.column], "left", keys_from=sittings
        )

    def sum_pair_products(a: Subtest, b: Subtest) -> Column:
        id_a, id_b = (F.lit(subtest.subtest_id).cast("long") for subtest in (a, b))
        x = F.col(f"{a.column}_among")[id_b]
        y = F.col(f"{b.column}_among")[id_a]
        products = (
            F.sum(x[measure] * y[measure]).alias(f"{measure}_products")
            for measure in _CORRELATION_MEASURES.values()
        )
        return F.struct(id_a.alias("subtest_a"), id_b.alias("subtest_b"), *products)

    pair_sums = F.array(
        *(sum_pair_products(a, b) for a, b in combinations(subtests, 2))
    )
    return joined_df.agg(pair_sums.alias("cells")).select(F.inline("cells"))


def _compute_sums_of_squares(centred_scores: DataFrame) -> DataFrame:
    subtest_id = F.col("subtest_id")
    other_id = F.col("other_id")
    entry = F.col("entry")
    sums_of_squares = [
        F.sum(F.when(condition, entry["n"] * entry[measure] * entry[measure])).alias(
            f"{measure}_squares_{side}"
        )
        for measure in _CORRELATION_MEASURES.values()
        for side, condition in {
            "a": subtest_id < other_id,
            "b": subtest_id > other_id,
        }.items()
    ]
    return (
        centred_scores.select(subtest_id, F.explode("among").alias("other_id", "entry"))
        .groupBy(
            F.least(subtest_id, other_id).alias("subtest_a"),
            F.greatest(subtest_id, other_id).alias("subtest_b"),
        )
        .agg(
            F.sum(F.when(subtest_id < other_id, entry["n"])).alias("n_sittings"),
            *sums_of_squares,
        )
    )
