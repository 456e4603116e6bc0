"""Train an n-gram language model with Katz backoff (Katz, 1987) and score texts with it.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending an
end-of-text token. Null texts are treated as empty. With ``c*`` as a Good-Turing discounted count::

    P(w | h) = c*(h w) / c(h)                                 if h w was seen
             = weight(h) * P(w | h without its first word)    otherwise

Each backoff weight assigns exactly its context's discounted mass to unseen words, and is stored in
single precision. A context with no discounted mass gets a pseudocount of one, so that no text has
zero probability. The discounted unigram mass is split across enough unknown words that each is at
most half as likely as a word seen once.

A model is stored as a folder. ``counts`` and ``weights_<length>`` are Parquet tables partitioned by
shard, and ``model.json``, written last, holds the metadata. No n-grams are pruned.
"""

import math
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm import files
from cohortmill.llm import ngram_arrays as ngrams
from cohortmill.llm import ngram_counts as counting
from cohortmill.llm.ngram_arrays import BOUNDARY_ID, ShardRouting
from cohortmill.llm.ngram_counts import TaskLimits
from cohortmill.llm.tasks import Batches, map_batches, map_groups, lengths_to_offsets
from cohortmill.session import get_parallelism
from cohortmill.sources import storage
from cohortmill.sources.parquet import read_parquet, write_parquet
from cohortmill.sources.workspace import materialize, create_scratch_folder

BASE_SMOOTHING = 0.1

_RESPONSE_SCHEMA = "sender long, shard long, parcel binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """Stored model metadata. ``discounts[k - 1][r]`` is subtracted from a k-gram count of ``r``."""

    folder: str
    order: int
    shards: int
    n_tokens: int
    n_types: int
    discounts: list[list[float]]
    freed_from_words: float

    def freed(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count."""
        return np.take(self.discounts[length - 1], counts, mode="clip")

    @property
    def word_total(self) -> int:
        """The denominator for unigram probabilities."""
        return self.n_tokens + (not self.freed_from_words)

    @property
    def unknown_words(self) -> int:
        """The number of out-of-vocabulary words that share the leftover unigram mass."""
        if not self.n_tokens:
            return 1
        return math.ceil(2 * (self.freed_from_words or 1) / (1 - self.discounts[0][1]))


@dataclass(frozen=True)
class _ModelTables:
    """What every task is given: the model's description, and its frequent n-grams by length.

    An n-gram's values are its count and, up to length ``weighted``, its spare occurrence and the
    bits of its log weight.
    """

    model: KatzModel
    routing: ShardRouting
    frequent: dict[int, np.ndarray]
    weighted: int

    def in_frequent(self, keys: np.ndarray) -> np.ndarray:
        return ngrams.look_up(self.frequent[len(keys)], keys)


class _Shard:
    """Task-side reader for one partition of the stored tables."""

    def __init__(self, tables: _ModelTables, number: int) -> None:
        self._tables, self._number = tables, number
        self._counts = counting.read_shard(_counts(tables.model.folder), number)

    def counts(self, length: int, frequent: bool) -> np.ndarray:
        return _unpack_matrix(self._counts, length, frequent, rows=length + 1)

    def own_values(self, keys: np.ndarray) -> np.ndarray:
        length = len(keys)
        table = self.counts(length, frequent=False)
        if length <= self._tables.weighted:
            weights = counting.read_shard(
                _weights_path(self._tables.model, length), self._number
            )
            table = np.vstack([table, _unpack_matrix(weights, length, False, rows=2)])
        return ngrams.look_up(table, keys)

    def values(self, keys: np.ndarray) -> np.ndarray:
        result = self.own_values(keys)
        missing = np.flatnonzero(result[0] == 0)
        result[:, missing] = self._tables.in_frequent(keys.take(missing, axis=1))
        return result


def train_katz(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    max_discounted: int = 5,
    sizes: TaskLimits = TaskLimits(),
) -> KatzModel:
    """Count the documents' n-grams, compute backoff weights and write the model to a new folder.

    Counts above ``max_discounted`` are not discounted. Duplicate rows are counted each time. With
    empty input, every token maps to a single unknown word and every score is 0.
    """
    if order < 2 or max_discounted < 1:
        raise ValueError("order must be at least 2, and max_discounted at least 1")
    spark = documents.sparkSession
    folder = files.require_empty_folder(spark, folder)
    with counting.parcel_work(spark):
        ranked_words = counting.rank_words(documents, sizes)
        words_df = spark.createDataFrame(
            pa.table({"rank": np.arange(len(ranked_words)), "hash": ranked_words})
        )
        write_parquet(words_df.coalesce(1), storage.join(folder, "ranked_words"))
        blocks = counting.token_blocks(documents, ranked_words, sizes)
        n_tokens = counting.total_tokens(blocks)
        routing = counting.plan_routing(blocks, order, sizes)
        stages = routing.legs(sizes.fan_out)
        counts = counting.count_ngrams(blocks, order, stages, max_discounted + 1)
        counts = counting.write_shards(counts, _counts(folder))

    counts_of_counts = np.zeros((order, max_discounted + 3), np.int64)
    sums = (F.sum(F.col("tally")[count]) for count in range(counts_of_counts.shape[1]))
    for length, *histogram in counts.groupBy("length").agg(*sums).collect():
        counts_of_counts[length - 1] = histogram
    discounts = [
        good_turing_discounts(histogram[:-1].tolist()) for histogram in counts_of_counts
    ]
    discounted_mass = float(counts_of_counts[0, :-1] @ discounts[0])
    n_types = int(counts_of_counts[0].sum())
    model = KatzModel(
        folder, order, routing.shards, n_tokens, n_types, discounts, discounted_mass
    )

    for length in range(1, order):
        with counting.parcel_work(spark):
            weights = _backoff_weights(
                spark, _open_tables(spark, model, length - 1), length, sizes
            )
            counting.write_shards(weights, _weights_path(model, length))
    storage.write_json(spark, storage.join(folder, "model.json"), asdict(model))
    return model


def load_katz(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model written by :func:`train_katz`."""
    model = KatzModel(**storage.read_json(spark, storage.join(folder, "model.json")))
    return replace(model, folder=storage.qualify_path(spark, folder))


def score_texts(
    documents: DataFrame,
    model: KatzModel,
    sizes: TaskLimits = TaskLimits(),
    passes: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per input row.

    ``score`` is the log10 probability of the whole text. ``base_score`` is the same under a
    unigram baseline with ``BASE_SMOOTHING`` added to each count. Null and duplicate ids are
    preserved.

    Each block of texts sends its distinct n-grams to the shards for lookup, so the model is never
    shuffled. Documents are processed in ``passes`` sequential subsets, which reduces the required
    scratch space by the same factor.
    """
    spark = documents.sparkSession
    tables = _open_tables(spark, model, model.order - 1)
    ranked_words = read_parquet(
        spark, storage.join(model.folder, "ranked_words")
    ).toArrow()
    ranked_words = ranked_words.sort_by("rank")["hash"].to_numpy()
    scored_dfs = []
    for pass_index in range(passes):
        subset_df = documents.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == pass_index
        )
        folder = create_scratch_folder(spark)
        with counting.parcel_work(spark):
            blocks = counting.token_blocks(subset_df, ranked_words, sizes)
            scored_dfs.append(
                write_parquet(_score_blocks(blocks, tables, sizes), folder)
            )
    return reduce(DataFrame.unionByName, scored_dfs)


def good_turing_discounts(tally: list[int]) -> list[float]:
    """Compute the discount for each count, where ``tally[r]`` n-grams were seen ``r`` times.

    The last entry is for the first count above the discount cutoff. A count is also undiscounted
    if its estimate is not strictly between 0 and the count, as in tiny or heavily duplicated
    corpora.
    """
    cutoff = len(tally) - 1
    discounts = [0.0] * len(tally)
    normalizer = 1 - cutoff * tally[cutoff] / tally[1] if tally[1] else 0
    for count in range(1, cutoff):
        if normalizer > 0 and tally[count] and tally[count + 1]:
            discount = (
                count - (count + 1) * tally[count + 1] / tally[count]
            ) / normalizer
            if 1e-9 < discount < count - 1e-9:
                discounts[count] = discount
    return discounts


def _backoff_weights(
    spark: SparkSession, tables: _ModelTables, length: int, sizes: TaskLimits
) -> DataFrame:
    """Compute pseudocounts and log weights for contexts of one length, ordered as in ``counts``.

    Each n-gram's discount and the discounted count of its lower-order suffix are summed by context.
    """
    broadcast_tables = spark.sparkContext.broadcast(tables)
    model = tables.model
    stages = tables.routing.legs(sizes.fan_out)

    def sum_by_context(shard: _Shard) -> np.ndarray:
        higher_order = np.hstack(
            [shard.counts(length + 1, frequent) for frequent in (False, True)]
        )
        suffix_counts = shard.values(higher_order[:length])[0]
        masses = np.stack(
            [
                model.freed(length + 1, higher_order[-1]),
                suffix_counts - model.freed(length, suffix_counts),
            ]
        )
        return ngrams.sum_by_ngram(higher_order[1:-1], masses)

    def emit_partial_sums(batches: Batches) -> Batches:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            shard = _Shard(broadcast_tables.value, shard_id)
            yield counting.partition_by_shard(
                sum_by_context(shard), length, stages[0], shard_id
            )

    def compute_weights(group: pa.Table) -> pa.Table:
        shard = _Shard(broadcast_tables.value, group["shard"][0].as_py())
        rows = []
        sums = counting.unpack_ngrams_of_length(group, length, length + 2)
        sums = ngrams.sum_by_ngram(sums[:length], sums[length:].view(np.float64))
        for frequent in (False, True):
            contexts = shard.counts(length, frequent)
            discounted_mass, suffix_mass = ngrams.look_up(sums, contexts[:length]).view(
                np.float64
            )
            lower_total = model.word_total
            if length > 1:
                lower_total = shard.values(contexts[: length - 1])[:2].sum(axis=0)
            pseudocount = discounted_mass == 0
            leftover_prob = (discounted_mass + pseudocount) / (
                contexts[-1] + pseudocount
            )
            weight = np.where(
                suffix_mass > 0,
                leftover_prob * lower_total / (lower_total - suffix_mass),
                1,
            )
            weight_bits = np.log10(weight).astype(np.float32).view(np.uint32)
            values = np.stack([pseudocount, weight_bits]).astype(np.int64)
            rows.append(counting.build_shard_row(group, length, frequent, values))
        return pa.Table.from_pylist(rows)

    shards = spark.range(
        model.shards, numPartitions=min(model.shards, get_parallelism(spark))
    )
    sums = counting.multistage_shuffle(
        map_batches(shards, emit_partial_sums, counting.SHUFFLE_SCHEMA),
        stages,
        2,
        np.float64,
    )
    return map_groups(sums, ["shard"], compute_weights, counting.SHARD_TABLE_SCHEMA)


def _score_blocks(
    blocks: DataFrame, tables: _ModelTables, sizes: TaskLimits
) -> DataFrame:
    broadcast_tables = blocks.sparkSession.sparkContext.broadcast(tables)
    order = tables.model.order
    stages = tables.routing.legs(sizes.fan_out)

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for block_id, tokens in zip(batch["block"].to_pylist(), batch["tokens"]):
                distinct_keys, _ = ngrams.distinct(counting.block_ngrams(tokens, order))
                yield counting.partition_by_shard(
                    distinct_keys, order, stages[0], block_id
                )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys = counting.block_ngrams(block["tokens"][0], order)
        scores = _text_scores(keys, responses, stages[0], broadcast_tables.value)
        return pa.table({"doc_id": block["doc_ids"][0].values, **scores})

    # When the input is larger than the model, split each shard's requests across several tasks.
    load_factor = counting.total_tokens(blocks) / (
        tables.model.shards * sizes.shard_tokens
    )
    requests = map_batches(
        blocks.select("block", "tokens"), build_requests, counting.SHUFFLE_SCHEMA
    )
    responses = _serve_lookups(
        requests, stages, load_factor, broadcast_tables, order
    ).groupBy("sender")
    return (
        blocks.groupBy("block")
        .cogroup(responses)
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )


def _serve_lookups(
    requests: DataFrame,
    stages: list[ShardRouting],
    load_factor: float,
    tables: Broadcast,
    order: int,
) -> DataFrame:
    """Return one response per request, holding the values of its n-grams in the same order.

    Reducers in the last shuffle stage perform the lookups. Earlier reducers deduplicate the
    n-grams and forward them to the next stage.
    """
    stage, *next_stages = stages

    def unpack_requests(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        requested_keys = [
            ngrams.unpack(payload, order) for payload in group["parcel"].to_pylist()
        ]
        return np.hstack(requested_keys), lengths_to_offsets(
            [keys.shape[1] for keys in requested_keys]
        )

    def build_responses(
        group: pa.Table, results: list[np.ndarray], offsets: np.ndarray
    ) -> pa.Table:
        payloads = [
            ngrams.pack(np.vstack([values[:, start:end] for values in results]))
            for start, end in zip(offsets, offsets[1:])
        ]
        return group.select(["sender", "shard"]).append_column(
            "parcel", pa.array(payloads)
        )

    def look_up(group: pa.Table) -> pa.Table:
        shard = _Shard(tables.value, group["shard"][0].as_py())
        requested_keys, offsets = unpack_requests(group)
        results = [
            shard.own_values(requested_keys[:length]) for length in range(1, order + 1)
        ]
        return build_responses(group, results, offsets)

    def forward_requests(group: pa.Table) -> pa.Table:
        distinct_keys, _ = ngrams.distinct(unpack_requests(group)[0])
        reducer_id = group["desk"][0].as_py()
        return pa.Table.from_batches(
            [
                counting.partition_by_shard(
                    distinct_keys, order, next_stages[0], reducer_id
                )
            ]
        )

    def relay_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        requested_keys, offsets = unpack_requests(group)
        distinct_keys, index = ngrams.distinct(requested_keys)
        values, _, inverse_order = _align_responses(
            responses, next_stages[0].place(distinct_keys)[0], order
        )
        return build_responses(
            group, [values.take(inverse_order[index], axis=1)], offsets
        )

    requests = counting.assign_reducers(requests, stage, load_factor)
    if not next_stages:
        return map_groups(requests, ["desk"], look_up, _RESPONSE_SCHEMA)
    requests = materialize(requests)
    forwarded = map_groups(
        requests, ["desk"], forward_requests, counting.SHUFFLE_SCHEMA
    )
    responses = _serve_lookups(
        forwarded, next_stages, load_factor, tables, order
    ).groupBy("sender")
    return (
        requests.groupBy("desk")
        .cogroup(responses)
        .applyInArrow(relay_responses, _RESPONSE_SCHEMA)
    )


def _align_responses(
    responses: pa.Table, shards: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the responses for n-grams sent to ``shards``.

    Returns the value matrix, the n-gram index of each column and the column index of each n-gram.
    """
    sort_order, _ = ngrams.argsort_by_shard(shards)
    inverse_order = np.empty_like(sort_order)
    inverse_order[sort_order] = np.arange(len(sort_order))
    payloads = responses.sort_by("shard")["parcel"].to_pylist()
    return ngrams.unpack_all(payloads, 3 * length - 2), sort_order, inverse_order


def _text_scores(
    keys: np.ndarray, responses: pa.Table, routing: ShardRouting, tables: _ModelTables
) -> dict[str, np.ndarray]:
    """Align shard responses with a block's tokens and sum the token scores per text."""
    model = tables.model
    ends = np.flatnonzero(keys[0] == BOUNDARY_ID) + 1
    distinct_keys, index = ngrams.distinct(keys)
    shards, depth = routing.place(distinct_keys)
    values, sort_order, inverse_order = _align_responses(responses, shards, model.order)
    index = inverse_order[index]

    def sum_by_text(per_token: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_token, np.append(0, ends[:-1]))

    depth = depth[sort_order]
    for length in range(1, model.order):
        frequent = np.flatnonzero(depth >= length)
        frequent_keys = distinct_keys[:length].take(sort_order[frequent], axis=1)
        values[3 * length - 3 : 3 * length, frequent] = tables.in_frequent(
            frequent_keys
        )

    word_count = values[0][index]
    token_positions = np.arange(len(index))
    base_total = model.n_tokens + BASE_SMOOTHING * (model.n_types + 1)
    return {
        "n_tokens": np.diff(ends, prepend=0),
        "n_known": sum_by_text((word_count > 0).astype(np.int64)),
        "base_score": sum_by_text(np.log10((word_count + BASE_SMOOTHING) / base_total)),
        "score": sum_by_text(
            _log_probability(model, values, index, token_positions, model.order)
        ),
    }


def _log_probability(
    model: KatzModel,
    values: np.ndarray,
    index: np.ndarray,
    tokens: np.ndarray,
    length: int,
) -> np.ndarray:
    """Compute log10 probabilities for the positions in ``tokens`` by recursive backoff.

    ``index`` maps each position to its column in ``values``. A token's context is the n-gram ending
    at the previous token, so the context's count and weight are already in ``values``.
    """
    count = values[3 * length - 3][index[tokens]]
    unseen = np.flatnonzero(count == 0)
    if length == 1:
        total = model.word_total
        backoff_log_prob = math.log10(
            (model.freed_from_words or 1) / total / model.unknown_words
        )
    else:
        context = index[tokens - 1]
        context_count, pseudocount, weight_bits = values[
            3 * length - 6 : 3 * length - 3
        ]
        total = (context_count + pseudocount)[context]
        log_weight = weight_bits[context[unseen]].astype(np.uint32).view(np.float32)
        backoff_log_prob = log_weight + _log_probability(
            model, values, index, tokens[unseen], length - 1
        )
    count[unseen] = 1
    log_probs = np.log10((count - model.freed(length, count)) / np.maximum(total, 1))
    log_probs[unseen] = backoff_log_prob
    return log_probs


def _open_tables(spark: SparkSession, model: KatzModel, weighted: int) -> _ModelTables:
    frequent, hashes = {}, []
    for length in range(1, model.order):
        table = counting.read_frequent(spark, _counts(model.folder), length, length + 1)
        if length <= weighted:
            weights = counting.read_frequent(
                spark, _weights_path(model, length), length, 2
            )
            table = np.vstack([table, weights])
        frequent[length] = ngrams.sum_by_ngram(table[:length], table[length:])
        hashes.append(reduce(ngrams.extended_hash, table[:length], np.uint64(0)))
    return _ModelTables(
        model,
        ShardRouting(model.shards, np.sort(np.hstack(hashes))),
        frequent,
        weighted,
    )


def _unpack_matrix(
    payloads: dict, length: int, frequent: bool, rows: int
) -> np.ndarray:
    """Unpack a stored matrix, or return an empty one if the shard received no n-grams."""
    return ngrams.unpack_all(filter(None, [payloads.get((length, frequent))]), rows)


def _counts(folder: str) -> str:
    return storage.join(folder, "counts")


def _weights_path(model: KatzModel, length: int) -> str:
    return storage.join(model.folder, f"weights_{length}")
