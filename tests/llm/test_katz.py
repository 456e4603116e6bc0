"""Tests for the sharded Katz backoff model against a recursive in-memory reference."""

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortmill.llm import katz, ngram_arrays, ngram_counts, queries
from cohortmill.llm.katz import load_katz, score_texts, train_katz
from cohortmill.llm.ngram_counts import TaskLimits
from cohortmill.llm.tasks import map_batches
from cohortmill.llm.word_ids import WordIds, hash_words
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    tokenize_words,
    generate_text,
    read_table_rows,
    table,
)

SMALL_TASKS = TaskLimits(block_bytes=4000, shard_tokens=600)
START, END = " start", " end"


def extract_ngrams(text, order):
    tokens = [START, *tokenize_words(text), END]
    return [
        (tuple(tokens[max(i - order + 1, 0) : i]), tokens[i])
        for i in range(1, len(tokens))
    ]


def build_reference_scorer(texts, order, k=5):
    counts = defaultdict(Counter)
    for text in texts:
        for history, word in extract_ngrams(text, order):
            for start in range(len(history) + 1):
                counts[history[start:]][word] += 1
    count_of_counts = Counter(
        (len(history), count)
        for history in counts
        for count in counts[history].values()
    )

    def discount_count(level, r):
        if (
            r > k
            or not count_of_counts[level, 1]
            or (k + 1) * count_of_counts[level, k + 1] >= count_of_counts[level, 1]
        ):
            return r
        correction = (k + 1) * count_of_counts[level, k + 1] / count_of_counts[level, 1]
        ratio = (
            (r + 1) * count_of_counts[level, r + 1] / count_of_counts[level, r] / r
            - correction
        ) / (1 - correction)
        return r * ratio if 1e-9 < ratio < 1 - 1e-9 else r

    @cache
    def get_observed_probs(history):
        discounted = {
            word: discount_count(len(history), count)
            for word, count in counts[history].items()
        }
        total = counts[history].total() + (discounted == counts[history])
        return {word: count / total for word, count in discounted.items()}, total

    @cache
    def get_backoff_weight(history):
        probs, total = get_observed_probs(history)
        leftover_mass = 1 - sum(probs.values())
        if not history:
            return leftover_mass / math.ceil(
                2 * leftover_mass * total / discount_count(0, 1) - 1e-6
            )
        return leftover_mass / (
            1 - sum(get_probability(history[1:], word) for word in probs)
        )

    def get_probability(history, word):
        if word in counts[history]:
            return get_observed_probs(history)[0][word]
        return get_backoff_weight(history) * (
            get_probability(history[1:], word) if history else 1
        )

    unigram_counts = counts[()]
    base_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)

    def score(text):
        ngrams = extract_ngrams(text, order)
        return (
            len(ngrams),
            sum(word in unigram_counts for _, word in ngrams),
            sum(
                math.log10((unigram_counts[word] + 0.1) / base_total)
                for _, word in ngrams
            ),
            sum(math.log10(get_probability(*ngram)) for ngram in ngrams),
        )

    return score


def documents(spark, texts):
    return table(spark, "documents", list(enumerate(texts)))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    phrase_pool = [generate_text(rng, 4) for _ in range(300)]
    samples = [
        rng.choices(phrase_pool, [1 / rank for rank in range(1, 301)], k=8)
        for _ in range(60)
    ]
    return [
        " of the ".join([*phrases, generate_text(rng, 10)]) for phrases in samples
    ] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(("order", "fan_out"), [(2, 4), (3, 2), (3, 1000), (4, 1000)])
def test_scores_match_reference_implementation(spark, tmp_path, corpus, order, fan_out):
    limits = replace(SMALL_TASKS, fan_out=fan_out)
    train_katz(documents(spark, corpus), str(tmp_path / "a model"), order, sizes=limits)
    rng = random.Random(1)
    texts = [
        *corpus[30:],
        generate_text(rng, 20_000),
        "of the unheard of the " + corpus[0],
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "of")]
    model = load_katz(spark, str(tmp_path / "a model"))
    actual = score_texts(table(spark, "documents", rows), model, limits)
    score = build_reference_scorer(corpus, order)
    assert_same_rows(
        actual, [(doc_id, *score(text)) for doc_id, text in rows], tolerance=1e-6
    )


def test_probabilities_of_all_texts_sum_to_one(spark, tmp_path):
    """A bigram model is a Markov chain, so its transitions can be derived from short-text scores."""
    corpus = ["a b a c", "a b d", "b b e a", "c a b", "f", "g a", "", "a h a"]
    model = train_katz(
        documents(spark, corpus), str(tmp_path), order=2, max_discounted=2
    )
    words = [*"abcdefgh", "unknown"]
    texts = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    scores = (
        score_texts(documents(spark, texts), model, passes=1)
        .orderBy("doc_id")
        .collect()
    )
    p_empty, p_one_word, p_two_words = np.split(
        10 ** np.array([row.score for row in scores]), [1, 1 + len(words)]
    )
    multiplicity = np.array([1] * (len(words) - 1) + [model.unknown_words])
    transitions = (
        p_two_words.reshape(len(words), -1) / p_one_word[:, None] * multiplicity
    )
    suffix_weights = np.linalg.solve(
        np.eye(len(words)) - transitions, np.ones(len(words))
    )
    assert p_empty[0] + (p_one_word * multiplicity) @ suffix_weights == pytest.approx(
        1, abs=1e-5
    )


def test_frequent_phrase_does_not_skew_shards(spark, tmp_path):
    texts = [" ".join(f"w{n}-{i} of the" for i in range(100)) for n in range(30)]
    model = train_katz(documents(spark, texts), str(tmp_path), sizes=SMALL_TASKS)
    trigram_counts = spark.read.parquet(str(tmp_path / "counts")).where(
        "length = 3 AND NOT frequent"
    )
    shard_sizes = [sum(row.tally) for row in trigram_counts.collect()]
    assert len(shard_sizes) == model.shards and max(shard_sizes) < 1.5 * np.mean(
        shard_sizes
    )


@pytest.mark.parametrize(("shards", "n_legs"), [(1, 1), (16, 1), (17, 2), (4000, 3)])
def test_routing_stages_respect_fan_out_limit(shards, n_legs):
    words = np.random.default_rng(0).integers(2, 10**6, (2, 50_000))
    routing = ngram_arrays.ShardRouting(shards, np.zeros(0, np.uint64))
    assignments = [stage.place(words)[0].tolist() for stage in routing.legs(16)]
    assert (
        len(assignments) == n_legs
        and assignments[-1] == routing.place(words)[0].tolist()
    )
    for sources, targets in zip([[0] * 50_000, *assignments], assignments):
        assert (
            max(Counter(source for source, _ in set(zip(sources, targets))).values())
            <= 16
        )


def test_model_trained_on_empty_corpus_scores_zero(spark, tmp_path):
    model = train_katz(documents(spark, []), str(tmp_path))
    assert_same_rows(
        score_texts(documents(spark, ["a b"]), model), [(0, 3, 0, 0.0, 0.0)]
    )
    with pytest.raises(FileExistsError):
        train_katz(documents(spark, []), str(tmp_path))


def test_large_partition_is_processed_in_small_batches(spark, tmp_path, monkeypatch):
    def map_with_size_check(df, function, schema):
        def check_batch_size(batch):
            if batch.nbytes > 3 * 2**20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return batch

        return map_batches(
            df, lambda batches: function(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(ngram_counts, "map_batches", map_with_size_check)
    text_expr = "repeat(concat(repeat('a', 500), id, ' '), 100) AS text"
    docs = spark.range(400, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    scores = score_texts(docs, train_katz(docs, str(tmp_path), order=2), passes=1)
    assert_same_rows(scores.select("doc_id", "n_known"), [(i, 101) for i in range(400)])


def test_task_releases_shard_memory_before_loading_next_shard(
    spark, tmp_path, monkeypatch
):
    def map_with_memory_check(df, function, schema):
        def check_retained_memory(batches):
            tracemalloc.start()
            try:
                for batch in function(batches):
                    numpy_filter = tracemalloc.DomainFilter(
                        True, np.lib.tracemalloc_domain
                    )
                    traces = (
                        tracemalloc.take_snapshot().filter_traces([numpy_filter]).traces
                    )
                    if (
                        retained_bytes := sum(trace.size for trace in traces)
                    ) > batch.nbytes:
                        raise MemoryError(
                            f"{retained_bytes} bytes are held after sending {batch.nbytes}"
                        )
                    yield batch
            finally:
                tracemalloc.stop()

        return map_batches(df, check_retained_memory, schema)

    monkeypatch.setattr(katz, "map_batches", map_with_memory_check)
    text = " ".join(f"w{i}" for i in range(20_000))
    assert (
        train_katz(documents(spark, [text]), str(tmp_path), order=2).n_types == 20_001
    )


def test_stored_payloads_are_not_compressed_twice(spark, tmp_path):
    docs = documents(spark, ["a b a c", "b b"])
    train_katz(docs, str(tmp_path), order=2)
    blocks = ngram_counts.token_blocks(docs, np.zeros(0, np.int64), SMALL_TASKS)
    parquet_files = [
        *map(str, tmp_path.glob("*/shard=*/*.parquet")),
        *blocks.inputFiles(),
    ]
    row_groups = [
        group
        for file in parquet_files
        for group in pq.read_metadata(file).to_dict()["row_groups"]
    ]
    codecs = {
        column["compression"] for group in row_groups for column in group["columns"]
    }
    assert codecs == {"UNCOMPRESSED"}


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, small_tables):
    texts = {row[0]: row[1] for row in read_table_rows(small_tables, "documents")}
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    score = build_reference_scorer(train_texts, 3)
    n_train_tokens = sum(len(tokenize_words(t)) + 1 for t in train_texts)
    scores = {doc_id: score(text) for doc_id, text in texts.items()}
    actual = queries.katz_scores(spark, small_tables).collect()
    expected = [
        (i, i in held_out, *metrics[:2], n_train_tokens, *metrics[2:])
        for i, metrics in scores.items()
    ]
    assert_same_rows(actual, expected, tolerance=1e-6)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_word_to_id_mapping_is_one_to_one():
    rng = random.Random(0)
    words = [
        "a" * pos + char + "a" * suffix_len
        for pos in range(36)
        for char in "A\x00é"
        for suffix_len in (0, 7)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(words, k=200)) for _ in range(10)),
    ]
    hashes, end_offsets = hash_words(pa.array(texts))
    assert np.diff(end_offsets, prepend=0).tolist() == [
        len(tokenize_words(text)) for text in texts
    ]
    ids = WordIds(np.unique(hashes)[::-2]).of(hashes).tolist()
    tokens = [word for text in texts for word in tokenize_words(text)]
    assert len(set(zip(tokens, ids))) == len(set(tokens)) == len(set(ids))
    assert len({word_id for word_id in ids if word_id > 0}) == (len(set(ids)) + 1) // 2


@pytest.mark.parametrize("size", [0, 1, 500])
def test_pack_unpack_round_trip(size):
    rng = np.random.default_rng(0)
    matrix = np.stack(
        [rng.integers(low, high, size) for low, high in [(0, 1), (-(2**63), 2**62)]]
    )
    assert np.array_equal(ngram_arrays.unpack(ngram_arrays.pack(matrix), 2), matrix)


def test_distinct_sorts_long_ngrams_with_large_ids():
    ngrams = np.random.default_rng(0).choice([-(2**63), -5, 0, 1, 2**20], (6, 3000))
    unique_ngrams, inverse_indices = ngram_arrays.distinct(ngrams)
    assert list(zip(*unique_ngrams)) == sorted(set(zip(*ngrams)))
    assert np.array_equal(unique_ngrams[:, inverse_indices], ngrams)
