"""Tests for SimHash clustering against a brute-force pairwise reference."""

import random
from itertools import combinations

import pytest
import xxhash

from cohortmill.llm import queries
from cohortmill.llm.components import connected_components
from cohortmill.llm.simhash import link_similar_fingerprints, find_near_duplicates
from cohortmill.operators.bounded import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    tokenize_words,
    generate_text,
    find_connected_components,
    read_table_rows,
    table,
)


def fingerprint(text):
    words = tokenize_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    majority_bits = (
        "01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)
    )
    return int("0" + "".join(majority_bits), 2)


def cluster_fingerprints(simhashes, max_distance=2):
    pairs = combinations(simhashes, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (simhashes[a] ^ simhashes[b]).bit_count() <= max_distance
    ]
    return find_connected_components(simhashes, edges)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_query_matches_brute_force_on_sample_tables(spark, medium_tables):
    simhashes = {
        row[0]: fingerprint(row[1])
        for row in read_table_rows(medium_tables, "documents")
    }
    clusters = cluster_fingerprints(simhashes)
    assert len(set(clusters.values())) < len(clusters)
    expected = [
        (doc_id, f"{value:016x}", clusters[doc_id])
        for doc_id, value in simhashes.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, medium_tables), expected)


def test_handles_edge_case_texts_and_many_duplicates(spark, as_if_large):
    long_text = generate_text(random.Random(0), 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        long_text,
        long_text + " more",
        *["The same\nthree"] * 40,
    ]
    simhashes = dict(enumerate(map(fingerprint, texts)))
    clusters = cluster_fingerprints(simhashes)
    expected = [
        (doc_id, to_signed_int64(value), clusters[doc_id])
        for doc_id, value in simhashes.items()
    ]
    actual_df = find_near_duplicates(table(spark, "documents", list(enumerate(texts))))
    assert_same_rows(actual_df, expected)


def test_links_duplicate_ids_but_not_null_ids(spark):
    rows = [(1, "x"), (5, "x"), (5, "y"), (7, "y"), (8, "z"), (8, "z"), (None, "z")]
    actual_df = find_near_duplicates(table(spark, "documents", rows)).drop(
        "fingerprint"
    )
    assert_same_rows(
        actual_df, [(1, 1), (5, 1), (5, 1), (7, 1), (8, 8), (8, 8), (None, None)]
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_edges_respect_max_distance_and_components_match_brute_force(
    spark, max_distance
):
    rng, values = random.Random(max_distance), [0]
    while len(values) < 150:
        flip_mask = sum(
            1 << bit for bit in rng.sample([*range(12), 63], rng.randint(1, 5))
        )
        values.append(rng.choice([*values[-3:], rng.getrandbits(64)]) ^ flip_mask)
    simhashes = dict(enumerate(set(values)))
    rows = [(node, to_signed_int64(value)) for node, value in simhashes.items()]
    nodes_df = create_local_table(spark, rows, "node long, fingerprint long")
    edges = link_similar_fingerprints(nodes_df, max_distance).collect()
    assert all(
        (simhashes[a] ^ simhashes[b]).bit_count() <= max_distance for a, b in edges
    )
    assert find_connected_components(simhashes, edges) == cluster_fingerprints(
        simhashes, max_distance
    )


def test_connected_components_handles_shuffled_path_star_self_loop_and_null_node(spark):
    path = random.Random(0).sample(range(-20, 100), 120)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_local_table(spark, [*edges, (None, 7)], "a long, b long")
    )
    assert_same_rows(
        actual.df, [(node, root) for node, root in roots.items() if node != root]
    )
