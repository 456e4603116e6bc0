"""Bayesian language identification from text and source metadata.

A row's posterior is the product of four signals: the likelihood of its text under letter-trigram
models, its declared language, its top-level domain (TLD), and a prior from other rows on the same
host. The text likelihood dominates for long texts; the other signals disambiguate short ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.constants import constant_array
from cohortmill.llm.letters import fold_letters
from cohortmill.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    use_small_arrow_batches,
)
from cohortmill.operators.bounded import collect_bounded
from cohortmill.operators.joins import summary_join
from cohortmill.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 17

# Country-code TLDs with a single dominant language.
SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKETS = 2**BUCKET_BITS
_BLOCK_BYTES = 2**20
_UNSEEN_SHARE = 0.05
_TRIGRAMS_PER_LETTER = 3
_HOST_LEVELS = ("suffix", "domain", "host")

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*[^/?#:.])"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)"""
_META_LANG_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)"""
)
_BOILERPLATE_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[^<>]*+>)|&#?\w++;"


@dataclass(frozen=True)
class TextModel:
    """Per-language log probabilities of hashed letter trigrams."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class EvidenceConfig:
    """Weights for the metadata signals and the confidence threshold for accepting a prediction.

    The odds are likelihood ratios for the language indicated by a declaration or TLD versus any
    other language. ``smoothing`` is the weight of the parent level's prior, as a number of rows.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    smoothing: float = 10.0
    min_confidence: float = 0.6


def fit_text_model(documents: DataFrame) -> TextModel:
    """Fit a trigram model for each ``lang``, ignoring rows without a language.

    Tags are reduced to their primary subtag, so ``en-GB`` becomes ``en``. Model size depends only
    on the number of languages; exceeding ``MAX_LANGUAGES`` raises an error.
    """
    labelled_df = documents.select(_primary_tag(F.col("lang")).alias("lang"), "text")
    labelled_df = labelled_df.where(F.col("lang") != UNDETERMINED)
    language_rows = collect_bounded(
        labelled_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = tuple(sorted(row.lang for row in language_rows))
    n_cells = len(languages) * _BUCKETS

    def count_trigrams(batches: Batches) -> Batches:
        counts = np.zeros(n_cells, np.int64)
        for batch in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
            buckets, offsets = _trigrams(batch["text"].to_pylist())
            language_ids = np.array(
                [languages.index(lang) for lang in batch["lang"].to_pylist()]
            )
            np.add.at(
                counts,
                np.repeat(language_ids * _BUCKETS, np.diff(offsets)) + buckets,
                1,
            )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    partial_counts = map_batches(labelled_df, count_trigrams, "cell long, n long")
    with use_small_arrow_batches(documents.sparkSession):
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _BUCKETS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages, np.log((1 - _UNSEEN_SHARE) * probs + _UNSEEN_SHARE / _BUCKETS)
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Extract each page's ``page_id``, visible ``text``, ``declared`` language and ``host``."""
    declarations = (
        _extract_or_null(F.col("html"), pattern)
        for pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
    )
    return pages.select(
        "page_id",
        F.regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
        F.coalesce(*declarations).alias("declared"),
        _extract_or_null(F.lower(F.trim("url")), _HOST_PATTERN).alias("host"),
    )


def document_evidence(documents: DataFrame) -> DataFrame:
    """Select document evidence, using ``lang`` as ``declared`` and ``source`` as ``host``."""
    return documents.select(
        "doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host")
    )


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    key: str,
    config: EvidenceConfig = EvidenceConfig(),
) -> DataFrame:
    """Predict each row's language, given an integer ``key``, ``text``, ``declared`` and ``host``.

    Returns the key, the predicted ``language``, its posterior as ``confidence``, an ``accepted``
    flag, the text-only prediction ``text_language``, ``declared`` and ``host``.

    Missing signals are neutral. Text that fits no known language better than chance favours
    ``und``. Ties go to ``und`` first, then to languages in alphabetical order. A row is accepted
    if it has letters and a known language reaches ``min_confidence``. Duplicate rows each get a
    prediction and each contribute to the host prior.
    """
    labels = constant_array([UNDETERMINED, *model.languages], "string")
    n_labels = len(model.languages) + 1
    with use_small_arrow_batches(evidence.sparkSession):
        scored_df = materialize(
            _with_local_posterior(
                _text_likelihoods(evidence, model, key), labels, config
            )
        )
    posterior = F.zip_with("own", "prior", lambda local_prob, prior: local_prob * prior)
    is_identified = (F.col("language") != UNDETERMINED) & F.col("has_letters")
    return (
        _with_host_priors(scored_df, n_labels, config.smoothing)
        .withColumn("posterior", posterior)
        .withColumn("language", _argmax_label(labels, F.col("posterior")))
        .withColumn(
            "confidence", F.array_max("posterior") / _array_sum(F.col("posterior"))
        )
        .select(
            F.col("id").alias(key),
            "language",
            "confidence",
            (is_identified & (F.col("confidence") >= config.min_confidence)).alias(
                "accepted"
            ),
            "text_language",
            "declared",
            "host",
        )
    )


def _text_likelihoods(evidence: DataFrame, model: TextModel, key: str) -> DataFrame:
    """Replace ``text`` with ``log_likelihoods``: a uniform baseline, then one per language."""
    broadcast_log_probs = evidence.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
            buckets, offsets = _trigrams(batch["text"].to_pylist())
            lengths = np.diff(offsets)
            has_letters = lengths > 0
            starts = offsets[:-1][has_letters]
            sums = np.zeros((len(batch), len(broadcast_log_probs.value) + 1))
            sums[:, 0] = -np.log(_BUCKETS) * lengths
            for label_index, log_probs in enumerate(broadcast_log_probs.value, start=1):
                sums[has_letters, label_index] = np.add.reduceat(
                    log_probs[buckets], starts
                )
            list_offsets = np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32)
            scores = pa.ListArray.from_arrays(
                list_offsets, sums.ravel() / _TRIGRAMS_PER_LETTER
            )
            output = batch.drop_columns("text").append_column(
                "has_letters", pa.array(has_letters)
            )
            yield output.append_column("log_likelihoods", scores)

    input_df = evidence.select(
        F.col(key).cast("long").alias("id"),
        _primary_tag(F.col("declared")).alias("declared"),
        F.col("host").cast("string"),
        "text",
    )
    added_fields = "has_letters boolean, log_likelihoods array<double>"
    return map_batches(
        input_df,
        score_batches,
        f"id long, declared string, host string, {added_fields}",
    )


def _with_local_posterior(
    df: DataFrame, labels: Column, config: EvidenceConfig
) -> DataFrame:
    """Add ``own``, the posterior based only on the row's text, declared language and TLD."""
    pairs = [
        (suffix, language)
        for language, suffixes in SUFFIXES.items()
        for suffix in suffixes
    ]
    language_by_suffix = F.map_from_arrays(
        *(constant_array(values, "string") for values in zip(*pairs))
    )
    log_likelihoods = F.col("log_likelihoods")

    def apply_metadata_odds(label: Column, text_likelihood: Column) -> Column:
        declared_odds = F.when(
            label == F.col("declared"), config.declared_odds
        ).otherwise(1.0)
        suffix_odds = F.when(label == F.col("suggested"), config.suffix_odds).otherwise(
            1.0
        )
        return text_likelihood * declared_odds * suffix_odds

    text_likelihood = _transform_with_scalar(
        log_likelihoods, F.array_max(log_likelihoods), lambda x, x_max: F.exp(x - x_max)
    )
    return (
        df.withColumn("suggested", F.try_element_at(language_by_suffix, _suffix()))
        .withColumn("text_language", _argmax_label(labels, log_likelihoods))
        .withColumn("own", F.zip_with(labels, text_likelihood, apply_metadata_odds))
        .withColumn("own", _normalize(F.col("own")))
        .drop("log_likelihoods")
    )


def _with_host_priors(df: DataFrame, n_labels: int, smoothing: float) -> DataFrame:
    """Add a leave-one-out host ``prior``, smoothed towards the domain, TLD and global priors."""

    def sum_elementwise(column: str) -> Column:
        return F.array(*(F.sum(F.col(column)[i]) for i in range(n_labels)))

    hosts = materialize(
        df.groupBy("host")
        .agg(sum_elementwise("own").alias("in_host"))
        .withColumns(
            {
                "domain": _extract_or_null(F.col("host"), _DOMAIN_PATTERN),
                "suffix": _suffix(),
            }
        )
    )
    global_counts = [
        count or 0.0 for count in hosts.agg(sum_elementwise("in_host")).first()[0]
    ]
    counts = hosts
    for level in _HOST_LEVELS[:-1]:
        level_counts = hosts.groupBy(level).agg(
            sum_elementwise("in_host").alias(f"in_{level}")
        )
        counts = summary_join(counts, level_counts, [level], "left")

    df = (
        summary_join(df, counts, ["host"], "left")
        .withColumn("in_all", constant_array(global_counts, "double"))
        .withColumn("prior", F.array_repeat(F.lit(1 / n_labels), n_labels))
    )
    for level in ("all", *_HOST_LEVELS):
        other_counts = F.zip_with(
            f"in_{level}",
            "own",
            lambda n, local_prob: F.greatest(n - local_prob, F.lit(0.0)),
        )
        smoothed = F.zip_with(
            other_counts, "prior", lambda n, parent_prior: n + smoothing * parent_prior
        )
        df = df.withColumn("prior", F.coalesce(smoothed, "prior"))
        df = df.withColumn("prior", _normalize(F.col("prior")))
    return df


def _trigrams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and per-text offsets."""
    code_points, starts = fold_letters(texts)
    hashes = np.zeros(len(code_points) - 2, np.uint32)
    for shifted in (code_points[:-2], code_points[1:-1], code_points[2:]):
        hashes += shifted
        hashes *= np.uint32(0x9E3779B1)
    letter_positions = np.flatnonzero(code_points[1:-1] > 0)
    buckets = (hashes[letter_positions] >> (32 - BUCKET_BITS)).astype(np.int64)
    return buckets, np.searchsorted(letter_positions, starts - 1)


def _primary_tag(tag: Column) -> Column:
    return _extract_or_null(F.lower(tag.cast("string")), r"^\s*([^\s_-]+)")


def _suffix() -> Column:
    return _extract_or_null(F.col("host"), r"\.([^.]+)$")


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _argmax_label(labels: Column, values: Column) -> Column:
    return F.element_at(
        labels, F.array_position(values, F.array_max(values)).cast("int")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _normalize(values: Column) -> Column:
    return _transform_with_scalar(
        values, _array_sum(values), lambda value, total: value / total
    )


def _transform_with_scalar(
    values: Column, scalar: Column, combine: Callable[..., Column]
) -> Column:
    """Combine each element with a scalar that is evaluated once rather than per element."""
    return F.zip_with(values, F.array_repeat(scalar, F.size(values)), combine)
