"""Tests for spaced-seed decontamination against a brute-force sliding-window reference."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from cohortmill.llm import queries
from cohortmill.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contamination,
)
from tests.comparing import assert_same_rows
from tests.llm.building import EDGE_CASE_TEXTS, generate_text, read_table_rows, table

PASSAGE = [f"word{pos}" for pos in range(13)]


def find_overlapping_pairs(documents, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    inverted_index, pairs = defaultdict(list), set()
    for item_id, text in items:
        for item_pos, word in enumerate(tokens := tokenize(text)):
            inverted_index[word] += (
                [(item_id, min(len(tokens), 11), item_pos)] if len(tokens) >= 8 else []
            )
    for doc_id, text, *_ in documents:
        diagonals = defaultdict(list)
        for doc_pos, word in enumerate(tokenize(text)):
            for item_id, min_matches, item_pos in inverted_index[word]:
                diagonals[item_id, min_matches, doc_pos - item_pos].append(doc_pos)
        for (item_id, min_matches, _), match_positions in diagonals.items():
            if any(
                last - first < 13
                for first, last in zip(
                    match_positions, match_positions[min_matches - 1 :]
                )
            ):
                pairs.add((doc_id, item_id))
    return pairs


def substituted(places):
    return " ".join(
        "other" if pos in places else word for pos, word in enumerate(PASSAGE)
    )


def test_query_flags_exactly_the_overlapping_documents(spark, small_tables):
    documents, items = (
        read_table_rows(small_tables, name) for name in ("documents", "benchmark")
    )
    contaminated_ids = {
        doc_id for doc_id, _ in find_overlapping_pairs(documents, items)
    }
    assert 0 < len(contaminated_ids) < len(documents) / 5
    actual = queries.benchmark_contamination(spark, small_tables).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(
        actual, [(row[0], row[0] in contaminated_ids) for row in documents]
    )


def test_tolerates_at_most_two_substitutions(spark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    documents = table(
        spark, "documents", list(enumerate(map(substituted, substitutions)))
    )
    actual = find_benchmark_overlaps(
        documents, table(spark, "benchmark", [(7, substituted([]))])
    )
    match_positions = [
        set(range(13)) - set(positions)
        for positions in substitutions
        if len(positions) <= 2
    ]
    assert_same_rows(
        actual,
        [
            (i, 7, min(matches), max(matches), 13 - len(matches))
            for i, matches in enumerate(match_positions)
        ],
    )


def test_finds_passage_at_any_offset(spark):
    rows = [(start, "filler " * start + substituted([2, 9])) for start in range(600)]
    benchmark = table(spark, "benchmark", [(7, substituted([]))])
    actual = find_benchmark_overlaps(table(spark, "documents", rows), benchmark)
    assert_same_rows(actual, [(start, 7, start, start + 12, 2) for start, _ in rows])


def test_matches_brute_force_on_small_vocabulary(spark, as_if_large):
    rng = random.Random(0)
    documents, items = (
        [
            (i, " ".join(rng.choices("abc", k=rng.randrange(5, 25))))
            for i in range(count)
        ]
        for count in (300, 40)
    )
    expected = find_overlapping_pairs(documents, items)
    assert 10 < len(expected) < 1000
    tables = table(spark, "documents", documents), table(spark, "benchmark", items)
    assert_same_rows(
        find_benchmark_overlaps(*tables).select("doc_id", "item_id"), expected
    )


def test_handles_edge_cases_casing_punctuation_and_overlap_at_end_of_long_text(spark):
    contaminated_text = (
        generate_text(random.Random(0), 200_000)
        + " «"
        + ",\n".join(PASSAGE).upper()
        + "»"
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, substituted([]))]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (21, substituted([])),
        *[(20, substituted([]))] * 2,
    ]
    documents = table(
        spark,
        "documents",
        [*clean_rows, (50, contaminated_text), (50, contaminated_text)],
    )
    actual = flag_contamination(documents, table(spark, "benchmark", items))
    expected = [(doc_id, False, 0, None, None, None, None) for doc_id, _ in clean_rows]
    assert_same_rows(actual, expected + [(50, True, 2, 20, 200_000, 200_012, 0)] * 2)


def test_empty_benchmark_flags_no_documents(spark):
    documents = table(spark, "documents", [(1, substituted([]))])
    assert (
        not flag_contamination(documents, table(spark, "benchmark", []))
        .first()
        .contaminated
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        SpacedSeeds(masks=("######",))
