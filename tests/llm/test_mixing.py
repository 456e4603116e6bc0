"""Tests for source mixing: targets, blocks, permutations and sampled documents."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmill.llm import mixing, queries
from cohortmill.session import temporary_settings
from tests.comparing import assert_same_rows
from tests.llm.building import EDGE_CASE_TEXTS, tokenize_words, read_table_rows, table


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 2.0 * sizes[s] for s, w in uncapped.items() if w * scale > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(actual, rows):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(tokenize_words(text))
    targets = compute_redistributed_targets(sizes)
    expected = [
        (row[0], len(tokenize_words(row[1])), sizes[row[3]], targets[row[3]])
        for row in rows
    ]
    actual = actual.collect()
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def make_numbered_words(doc_id, count):
    return "\n".join(f"{doc_id}:{position}" for position in range(count))


def test_every_source_meets_its_target_on_sample_tables(spark, small_tables):
    actual_df = queries.source_mix(spark, small_tables)
    assert_meets_targets(actual_df, read_table_rows(small_tables, "documents"))


def test_meets_targets_with_edge_case_texts_sources_and_rows(spark, as_if_large):
    sources = [None, "", "B", "a", "\uffff", "🙂"]
    rows = [
        (i, text, None, sources[i % 6]) for i, text in enumerate(EDGE_CASE_TEXTS * 4)
    ]
    rows += [
        (100, make_numbered_words(100, 50_000), None, "a"),
        (101, None, None, "wordless"),
    ]
    mix = queries.standard_mix(
        table(spark, "documents", [*rows, *rows[:9], (None, "no id")])
    )
    assert_meets_targets(mixing.count_sampled_words(mix), rows)


def test_blocks_match_sampled_documents_and_mix_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (i, make_numbered_words(i, rng.randrange(60)), "en", "abc"[i % 3])
        for i in range(90)
    ]
    settings = {
        "weigh": mixing.round_robin_weights(5, 2, 1),
        "block_words": 16,
        "shard_blocks": 8,
    }
    documents_df = table(spark, "documents", rows + rows[:5])
    mix = mixing.mix_sources(documents_df, **settings)
    blocks = mixing.block_texts(mix, documents_df).collect()

    words = [
        [word for piece in block.pieces for word in piece.text.split()]
        for block in blocks
    ]
    assert max(map(len, words)) == 16 and sum(len(block) < 16 for block in words) <= 6
    assert sorted(8 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert all(
        len({piece.doc_id % 3 for piece in block.pieces}) == 1 for block in blocks
    )
    word_counts = Counter(word for block in words for word in block)
    assert max(word_counts.values()) == 2
    sampled_df = mixing.sampled_documents(mix, documents_df)
    assert sampled_df.columns == documents_df.columns
    assert (
        Counter(word for row in sampled_df.collect() for word in row.text.split())
        == word_counts
    )

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        repartitioned_mix = mixing.mix_sources(
            table(spark, "documents", rows[::-1], 5), **settings
        )
        assert_same_rows(repartitioned_mix.spans, mix.spans)


def test_shard_counts_have_multinomial_variance_and_exclude_unweighted_sources(spark):
    rows = [(i, "w " * 4000, None, source) for i, source in enumerate("abc")]

    def get_weight(source, _):
        return F.when(source == "a", 3).when(source == "b", 1)

    mix = mixing.mix_sources(
        table(spark, "documents", rows), get_weight, 0.8, 2, 1, shard_blocks=16
    )
    stats_df = mix.spans.groupBy("shard").agg(
        F.count_if(F.col("doc_id") == 0), F.max("doc_id")
    )
    _, counts, max_doc_ids = zip(*stats_df.collect())
    assert (len(counts), np.mean(counts), max(max_doc_ids)) == (600, 12, 1)
    assert np.var(counts) == pytest.approx(16 * 0.75 * 0.25, rel=0.2)


@pytest.mark.parametrize("size", [1, 2, 97, 256])
def test_permute_index_is_bijective_and_differs_by_key(spark, size):
    permuted_columns = (
        mixing.permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    )
    first, second = zip(*spark.range(size).select(*permuted_columns).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 10
        or abs(np.corrcoef([first, second, range(size)]) - np.eye(3)).max() < 0.3
    )
