"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The tagger is trained on word-level labels. Given only document-level labels, it first derives weak
word labels: a word in a toxic document is toxic if its spelling or stem almost never occurs in
clean documents. Training uses a bounded sample, and inference runs on all texts without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm import crf
from cohortmill.llm.letters import find_sorted, hash_integers
from cohortmill.llm.tasks import Batches, rebatch_by_bytes, map_batches, passing_work
from cohortmill.llm.word_features import NO_FEATURE, Words
from cohortmill.operators.bounded import create_local_table
from cohortmill.sources.workspace import materialize

THRESHOLD = 0.5

# Marginals below this are not accumulated, so length alone cannot make a text score as toxic.
MIN_MARGINAL = 0.05

_BLOCK_BYTES = 2**20
_WINDOW_WORDS = 8
_SPANS = "array<struct<begin:int,end:int,probability:double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and hyperparameters.

    Each class (toxic and clean) is limited to ``max_rows`` rows and ``max_chars`` characters. The
    CRF is fitted on at most ``max_words`` words from that sample.

    A spelling is a toxicity cue if it is at least ``cue_ratio`` times as frequent in toxic texts as
    in clean ones, has a log-likelihood ratio of at least ``cue_evidence``, and occurs in more than
    one toxic text.
    """

    max_rows: int = 3_000
    max_chars: int = 8_000_000
    max_words: int = 160_000
    cue_ratio: float = 20.0
    cue_evidence: float = 10.0
    ridge: float = 0.05
    max_steps: int = 150


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF: sorted feature hashes, weights, bias and transition weight (``coupling``)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability that each word is toxic, given its full text."""
        type_weights = np.append(self.weights, 0.0)[
            find_sorted(self.features, words.features)
        ]
        emission = self.bias + type_weights.sum(axis=0)[words.kind]
        return crf.forward_backward(emission, words.is_first, self.coupling).single


def fit_tagger(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger on documents whose ``doc_id`` has a ``toxic`` value (1 or 0) in ``labels``.

    If ``labels`` also has ``spans``, their ``begin`` and ``end`` character offsets provide the word
    labels. Null labels are ignored. If a document has multiple labels, the most toxic one is used.
    If the training data has no toxic words, the resulting tagger tags nothing.
    """
    sample = _sample_training_data(documents, labels, config)
    batches = rebatch_by_bytes(sample.to_batches(), "text", _BLOCK_BYTES)
    words = Words.joined([Words.of(batch["text"].to_pylist()) for batch in batches])
    if "spans" in sample.column_names:
        return _fit(words, _tags_from_spans(words, sample["spans"].to_pylist()), config)
    in_toxic_doc = sample["toxic"].to_numpy()[words.text_no] == 1
    return _fit(words, in_toxic_doc & _has_cue(words, in_toxic_doc, config), config)


def tag_toxicity(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and the toxic ``spans`` for each input row.

    The score is the noisy-OR of the word marginals that reach ``MIN_MARGINAL``, or the maximum
    marginal if that is higher. A span is a run of words whose marginals reach ``THRESHOLD``, with
    zero-based ``begin`` and ``end`` character offsets and its maximum ``probability``. A text that
    is null or has no letters scores 0. Null and duplicate ids are preserved.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def tag_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
            words = Words.of(batch["text"].to_pylist())
            marginals = broadcast_tagger.value.marginals(words)
            predictions = {
                "score": _compute_scores(words, marginals),
                "spans": _extract_spans(words, marginals),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts, tag_batches, f"doc_id long, score double, spans {_SPANS}"
    ).select(
        "doc_id",
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample labelled texts from both classes by id hash, within the configured limits."""
    label = F.struct(
        F.col("toxic").cast("int").alias("toxic"), *{"spans"} & set(labels.columns)
    )
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    with passing_work(documents.sparkSession):
        labels = materialize(labels.groupBy("doc_id").agg(F.max(label).alias("label")))
        clean, toxic = (
            labels.where(F.col("label.toxic") == value)
            .orderBy(*sort_keys)
            .limit(config.max_rows)
            for value in (0, 1)
        )
        candidates = materialize(
            documents.select("doc_id", "text")
            .join(F.broadcast(clean.union(toxic)), "doc_id")
            .select(F.xxhash64("doc_id", "text").alias("lot"), "text", "label.*")
            .withColumn("chars", F.length("text"))
            .where(F.col("chars") <= config.max_chars)
        )
        sampled_hashes = []
        for value in (0, 1):
            class_rows = candidates.where(F.col("toxic") == value)
            sizes = (
                class_rows.select("lot", "chars")
                .distinct()
                .orderBy("lot")
                .take(config.max_rows)
            )
            cumulative_chars = np.cumsum([row.chars for row in sizes])
            sampled_hashes += [
                row.lot
                for row, total in zip(sizes, cumulative_chars)
                if total <= config.max_chars
            ]
        sample_keys = create_local_table(
            documents.sparkSession, zip(sampled_hashes), "lot long"
        )
        return (
            candidates.join(F.broadcast(sample_keys), "lot")
            .distinct()
            .toArrow()
            .sort_by("lot")
        )


def _tags_from_spans(words: Words, spans: list[list[dict] | None]) -> np.ndarray:
    tags = np.zeros(len(words.kind), bool)
    offsets = np.searchsorted(words.text_no, np.arange(words.n_texts + 1))
    for doc_spans, doc_slice in zip(spans, map(slice, offsets, offsets[1:])):
        for span in doc_spans or []:
            if span and None not in (span["begin"], span["end"]):
                tags[doc_slice] |= (words.begin[doc_slice] < span["end"]) & (
                    words.end[doc_slice] > span["begin"]
                )
    return tags


def _has_cue(
    words: Words, in_toxic_doc: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return a mask of words with a feature that distinguishes toxic texts from clean ones."""
    dedup_mask = _non_duplicate_word_mask(words)
    toxic_mask = dedup_mask & in_toxic_doc
    clean_mask = dedup_mask & ~in_toxic_doc
    if not toxic_mask.any() or not clean_mask.any():
        return np.zeros(len(dedup_mask), bool)
    toxic_prior = toxic_mask.sum() / dedup_mask.sum()
    type_has_cue = np.zeros(words.features.shape[1], bool)
    for hashes in words.features:
        features, type_to_feature = np.unique(hashes, return_inverse=True)
        toxic_feature_idx = type_to_feature[words.kind[toxic_mask]]
        n_toxic = np.bincount(toxic_feature_idx, minlength=len(features))
        n_clean = np.bincount(
            type_to_feature[words.kind[clean_mask]], minlength=len(features)
        )
        feature_doc_pairs = np.sort(
            toxic_feature_idx * words.n_texts + words.text_no[toxic_mask]
        )
        feature_doc_pairs = feature_doc_pairs[
            np.diff(feature_doc_pairs, prepend=-1) > 0
        ]
        log_likelihood_ratio = sum(
            n * np.log(np.maximum(n, 1) / (np.maximum(n_toxic + n_clean, 1) * prior))
            for n, prior in ((n_toxic, toxic_prior), (n_clean, 1 - toxic_prior))
        )
        is_cue = (
            (n_toxic / toxic_prior >= config.cue_ratio * n_clean / (1 - toxic_prior))
            & (log_likelihood_ratio >= config.cue_evidence)
            & (
                np.bincount(feature_doc_pairs // words.n_texts, minlength=len(features))
                > 1
            )
            & (features != NO_FEATURE)
        )
        type_has_cue |= is_cue[type_to_feature]
    return type_has_cue[words.kind]


def _non_duplicate_word_mask(words: Words) -> np.ndarray:
    """Return a mask that excludes words in repeated phrases or near-duplicate texts."""
    is_new = np.zeros(len(words.kind), bool)
    is_new[np.unique(words.phrases(3), return_index=True)[1]] = True
    net_new_words = np.bincount(words.text_no, np.where(is_new, 1, -1), words.n_texts)
    return is_new & (net_new_words[words.text_no] > 0)


def _fit(words: Words, tags: np.ndarray, config: TrainingConfig) -> Tagger:
    """Fit the CRF by maximising the L2-regularised log-likelihood of the tags."""
    if not tags.any():
        return Tagger(np.zeros(0, np.uint64), np.zeros(0), -np.inf, 0.0)
    sample_idx, is_first, sample_weights = _sample_training_windows(
        words, tags, config.max_words
    )
    tags = tags[sample_idx]
    toxic_pairs = tags & np.roll(tags, 1) & ~is_first
    word_types, type_idx = np.unique(words.kind[sample_idx], return_inverse=True)
    _, feature_type_idx = present = np.nonzero(
        words.features[:, word_types] != NO_FEATURE
    )
    features, feature_idx = np.unique(
        words.features[:, word_types][present], return_inverse=True
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias = params[0]
        coupling = params[1]
        weights = params[2:]
        emission = bias + np.bincount(feature_type_idx, weights[feature_idx])[type_idx]
        expected = crf.forward_backward(emission, is_first, coupling)
        loss = (
            sample_weights
            * (expected.log_partition - emission * tags - coupling * toxic_pairs)
        ).sum()
        residuals = sample_weights * (expected.single - tags)
        gradient = np.concatenate(
            [
                [
                    residuals.sum(),
                    (sample_weights * (expected.with_previous - toxic_pairs)).sum(),
                ],
                np.bincount(
                    feature_idx, np.bincount(type_idx, residuals)[feature_type_idx]
                ),
            ]
        )
        return (
            loss + config.ridge / 2 * (params**2).sum(),
            gradient + config.ridge * params,
        )

    best_params = crf.minimise(objective, np.zeros(len(features) + 2), config.max_steps)
    return Tagger(
        features, best_params[2:], float(best_params[0]), float(best_params[1])
    )


def _sample_training_windows(
    words: Words, tags: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw a stratified sample of short word windows, weighted by inverse sampling rate.

    Three strata get equal quotas: windows with a toxic word, windows with a clean word that shares
    a feature with a toxic word, and all other windows.
    """
    position = np.arange(len(words.kind)) - np.searchsorted(
        words.text_no, words.text_no
    )
    is_window_start = position % _WINDOW_WORDS == 0
    window_ids = np.cumsum(is_window_start) - 1
    toxic_features = np.setdiff1d(
        words.features[:, words.kind[tags]], np.uint64(NO_FEATURE)
    )
    has_toxic_feature = (
        find_sorted(toxic_features, words.features) < len(toxic_features)
    ).any(axis=0)
    strata = sum(
        np.bincount(window_ids, mask) > 0
        for mask in (tags, has_toxic_feature[words.kind])
    )
    window_weights = np.zeros(len(strata))
    for stratum in (np.flatnonzero(strata == stratum_id) for stratum_id in range(3)):
        sampled = stratum[
            np.argsort(hash_integers(stratum))[: max_words // (3 * _WINDOW_WORDS)]
        ]
        window_weights[sampled] = len(stratum) / max(len(sampled), 1)
    sample_idx = np.flatnonzero(window_weights[window_ids] > 0)
    return (
        sample_idx,
        is_window_start[sample_idx],
        window_weights[window_ids[sample_idx]],
    )


def _compute_scores(words: Words, marginals: np.ndarray) -> np.ndarray:
    max_marginal = np.zeros(words.n_texts)
    prob_clean = np.ones(words.n_texts)
    np.maximum.at(max_marginal, words.text_no, marginals)
    meets_minimum = marginals >= MIN_MARGINAL
    np.multiply.at(
        prob_clean, words.text_no[meets_minimum], 1 - marginals[meets_minimum]
    )
    return np.maximum(max_marginal, 1 - prob_clean)


def _extract_spans(words: Words, marginals: np.ndarray) -> pa.ListArray:
    toxic_idx = np.flatnonzero(marginals >= THRESHOLD)
    is_span_start = (np.diff(toxic_idx, prepend=-2) > 1) | words.is_first[toxic_idx]
    first = toxic_idx[is_span_start]
    last = toxic_idx[np.roll(is_span_start, -1)]
    max_marginal = np.maximum.reduceat(
        marginals[toxic_idx], np.flatnonzero(is_span_start)
    )
    fields = {
        "begin": words.begin[first],
        "end": words.end[last],
        "probability": max_marginal,
    }
    offsets = np.searchsorted(words.text_no[first], np.arange(words.n_texts + 1))
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
