"""Tests for near-duplicate vector detection, checking index recall against all-pairs comparison."""

import numpy as np
import pytest

from cohortmill.llm import queries
from cohortmill.llm.embeddings import IndexLimits, flag_near_duplicate_vectors
from cohortmill.llm.quantiser import Quantiser
from tests.comparing import assert_same_rows
from tests.llm.building import find_connected_components, read_table_rows, table

NAN, INF = float("nan"), float("inf")
SMALL_INDEX = IndexLimits(sample_rows=300, list_rows=25, tile_rows=100)


def brute_force_similarity_groups(rows, min_cosine=0.98):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors.astype(np.float32).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (cosines >= min_cosine) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = adjacency.sum(axis=1).tolist()
    return [
        (i, degree, components[i], components[i] == i)
        for i, degree in zip(ids.tolist(), degrees)
    ]


def test_query_matches_brute_force_on_sample_tables(spark, medium_tables):
    expected = brute_force_similarity_groups(
        read_table_rows(medium_tables, "embeddings")
    )
    assert_same_rows(queries.embedding_groups(spark, medium_tables), expected)


@pytest.mark.parametrize(("width", "min_cosine"), [(5, 0.98), (20, 0.96), (64, 0.98)])
def test_finds_all_similar_pairs_across_inverted_lists_and_tiles(
    spark, width, min_cosine
):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(150, width))[
        np.append(rng.integers(0, 150, 600), [0] * 300)
    ]
    vectors = centroids + rng.normal(0, (1 - min_cosine) ** 0.5, centroids.shape)
    vectors = np.vstack([vectors * rng.uniform(0.1, 9, (900, 1)), *[vectors[:10]] * 10])
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(i, vector, i % 2) for i, vector in zip(ids, vectors.tolist())]
    actual = flag_near_duplicate_vectors(
        table(spark, "embeddings", rows), min_cosine, SMALL_INDEX
    )
    assert_same_rows(actual, brute_force_similarity_groups(rows, min_cosine))


def test_invalid_vectors_have_no_matches(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INF, 1.0],
        [-INF, 1.0],
    ] * 2
    unmatched_rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0], 1),
    ]
    similar_rows = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, -0.0], 1),
        (3, [3e38, 1e36], 1),
        (4, [1e-44, 0.0], 1),
    ]
    higher_dim_rows = [(7, [0.0] * 11 + [1.0], 1), (8, [0.0] * 11 + [2.0], 1)]
    rows = [
        *unmatched_rows,
        *similar_rows,
        similar_rows[0],
        *higher_dim_rows,
        (None, [1.0, 0.0], 1),
    ]
    assert_same_rows(
        flag_near_duplicate_vectors(table(spark, "embeddings", rows)),
        [
            *((row[0], 0, row[0], True) for row in unmatched_rows),
            *((vec_id, 3, 1, vec_id == 1) for vec_id in (1, 1, 2, 3, 4)),
            *((vec_id, 1, 7, vec_id == 7) for vec_id in (7, 8)),
            (None, 0, None, False),
        ],
    )


def test_probes_and_codes_prune_most_exact_comparisons():
    points = np.random.default_rng(0).normal(size=(4000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    quantiser = Quantiser.fit(points[:2000], 64)
    list_ids, codes, errors = quantiser.encode(points)
    assert quantiser.probes(points, list_ids, 0.2).mean() < 0.25

    member_mask = list_ids == 0
    approx_distances = np.sqrt(quantiser.table_distances(points, 0, codes[member_mask]))
    exact_distances = np.linalg.norm(points[member_mask, None] - points, axis=2)
    assert (
        abs(approx_distances - exact_distances) <= errors[member_mask, None] + 1e-5
    ).all()
    assert (approx_distances <= 0.2 + errors[member_mask, None]).mean() < 0.01
