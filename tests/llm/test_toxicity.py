"""Tests for CRF inference against brute force, and for the toxicity tagger on held-out data."""

import random
from itertools import product

import numpy as np
import pytest

from cohortmill.llm import crf, queries, toxicity
from cohortmill.llm.toxicity import TrainingConfig, fit_tagger, tag_toxicity
from cohortmill.operators.bounded import create_local_table
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus where every fifth text has two words starting with the fake insult "grmpf"."""
    rng = random.Random(0)

    def make_text(is_toxic):
        separators = [
            f" Grmpf{generate_text(rng, 1)}! " if is_toxic else " " for _ in range(2)
        ]
        return "".join(
            generate_text(rng, 20) + sep for sep in separators
        ) + generate_text(rng, 20)

    return {
        "documents": [(i, make_text(i % 5 == 0)) for i in range(400)],
        "labels": [(i, int(i % 5 == 0)) for i in range(400)],
    }


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    rng = np.random.default_rng(0)
    sequences = [rng.normal(0, 3, size) for size in rng.integers(1, 9, 60)]
    is_first = np.concatenate([np.arange(len(emission)) == 0 for emission in sequences])
    actual = crf.forward_backward(np.concatenate(sequences), is_first, coupling)
    per_sequence = (np.split(values, np.flatnonzero(is_first)[1:]) for values in actual)
    for emission, marginals, pair_marginals, log_partition in zip(
        sequences, *per_sequence
    ):
        tags = np.array(list(product([0, 1], repeat=len(emission))))
        pairs = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
        weights = np.exp(tags @ emission + coupling * pairs.sum(axis=1))
        assert marginals == pytest.approx(weights @ tags / weights.sum())
        assert pair_marginals == pytest.approx(weights @ pairs / weights.sum())
        assert log_partition.sum() == pytest.approx(np.log(weights.sum()))


def test_query_is_accurate_on_held_out_documents(spark, medium_tables):
    labels = dict(read_table_rows(medium_tables, "labels"))
    actual = queries.toxic_spans(spark, medium_tables).collect()
    assert len(actual) == len(read_table_rows(medium_tables, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    eval_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted for row in eval_rows if labels[row.doc_id]]) >= 0.75
    assert (
        np.mean([row.predicted for row in eval_rows if not labels[row.doc_id]]) <= 0.03
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path_factory):
    def score_documents(labels):
        folder = write_tables(
            tmp_path_factory.mktemp("tables"), **corpus | {"labels": labels}
        )
        return sorted(queries.toxic_spans(spark, folder).collect())

    baseline = score_documents(corpus["labels"])
    flipped_labels = [
        (i, toxic ^ baseline[i].held_out) for i, toxic in corpus["labels"]
    ]
    assert score_documents(flipped_labels) == baseline


def test_span_offsets_are_correct_for_unseen_words_and_edge_case_rows(spark, corpus):
    labels = [*corpus["labels"], (0, 0), (1, None), (None, 1), (900, 1), (901, 1)]
    train_df = table(
        spark, "documents", [*corpus["documents"], (900, None), (None, "x")]
    )
    tagger = fit_tagger(train_df, table(spark, "labels", labels))
    long_text = generate_text(random.Random(1), 200_000)
    texts = [
        "🙂 İ than,GRMPFxyz. th",
        long_text + " grmpfer",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "")]
    actual = tag_toxicity(table(spark, "documents", rows), tagger).collect()
    span_texts = [
        [texts[row.doc_id][span.begin : span.end] for span in row.spans]
        for row in actual
    ]
    assert span_texts == [
        ["GRMPFxyz"],
        ["grmpfer"],
        *[[]] * (len(texts) - 2),
        ["GRMPFxyz"],
        [],
    ]
    assert [row.predicted for row in actual] == [len(spans) for spans in span_texts]
    assert actual[3].score == actual[4].score == 0


def test_learns_toxic_phrase_from_span_labels_without_flagging_individual_words(spark):
    rng, rows, labels = random.Random(0), [], []
    for i in range(600):
        prefix = generate_text(rng, 10) + " "
        phrase = ["wet sock", "wet", "sock"][i % 3]
        rows.append((i, f"{prefix}{phrase} {generate_text(rng, 10)}"))
        spans = [{"begin": len(prefix), "end": len(prefix) + 8}] if i % 3 == 0 else []
        labels.append((i, len(spans), spans))
    schema = "doc_id long, toxic int, spans array<struct<begin:int,end:int>>"
    tagger = fit_tagger(
        table(spark, "documents", rows), create_local_table(spark, labels, schema)
    )
    test_df = table(
        spark, "documents", [(0, "an wet sock er"), (1, "an wet er"), (2, "sock an")]
    )
    phrase_row, *single_word_rows = tag_toxicity(test_df, tagger).collect()
    assert [span[:2] for span in phrase_row.spans] == [(3, 11)]
    assert not any(row.spans or row.predicted for row in single_word_rows)


def test_training_sample_respects_size_limits(spark, corpus):
    tables = (table(spark, name, rows) for name, rows in corpus.items())
    sample = toxicity._sample_training_data(
        *tables, TrainingConfig(max_rows=30, max_chars=5000)
    ).to_pandas()
    assert sample.groupby("toxic").chars.sum().between(4000, 5000).tolist() == [
        True,
        True,
    ]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_yields_zero_score(spark, label):
    documents_df = table(spark, "documents", [(1, "some words")])
    tagger = fit_tagger(documents_df, table(spark, "labels", [(1, label)]))
    assert tag_toxicity(documents_df, tagger).first().score == pytest.approx(0)
