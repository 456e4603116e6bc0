"""Count all n-grams of a corpus into a table partitioned by shard."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm import files
from cohortmill.llm import ngram_arrays as ngrams
from cohortmill.llm.ngram_arrays import BOUNDARY_ID, PAD_ID, ShardRouting
from cohortmill.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    map_groups,
    passing_work,
    use_small_arrow_batches,
)
from cohortmill.llm.word_ids import WordIds, hash_words
from cohortmill.session import temporary_settings
from cohortmill.sources.parquet import write_parquet, write_partitioned
from cohortmill.sources.workspace import materialize, create_scratch_folder

MAX_VOCAB_SIZE = 2**20
MAX_FREQUENT_NGRAMS = 2**20

SHUFFLE_SCHEMA = "sender long, shard long, length long, parcel binary"
SHARD_TABLE_SCHEMA = "shard long, length long, frequent boolean, parcel binary"

# An n-gram is frequent if its occurrences alone would fill this fraction of a shard.
_FREQUENT_SHARE = 1 / 64

# Payloads are already compressed, and a codec would hold payload-sized buffers off the JVM heap.
_PAYLOAD_COMPRESSION = "uncompressed"
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "4"}


@dataclass(frozen=True)
class TaskLimits:
    """Per-task memory limits: bytes of text per block, and tokens per shard.

    A task needs about 200 bytes per token, and splits its output into at most ``fan_out`` payloads.
    Each additional power of ``fan_out`` in the shard count adds a shuffle. None of the three
    settings affects the results.
    """

    block_bytes: int = 5 * 2**20
    shard_tokens: int = 1_200_000
    fan_out: int = 2048


@contextmanager
def parcel_work(spark: SparkSession) -> Iterator[None]:
    """Enter :func:`passing_work` with small Parquet and Arrow batches for megabyte-sized rows.

    Spark's default batches of thousands of rows would hold all texts or payloads of a partition.
    """
    with passing_work(spark), use_small_arrow_batches(spark), temporary_settings(
        spark, _SMALL_BATCH_CONF
    ):
        yield


def rank_words(documents: DataFrame, sizes: TaskLimits) -> np.ndarray:
    """Return the hashes of the most common words, in descending order of frequency.

    A ranked word's id is its rank, and any other word's is its negative 64-bit hash. Every word is
    counted either way; small ids just compress better.
    """

    def count_words(batches: Batches) -> Batches:
        for block in rebatch_by_bytes(batches, "text", 2 * sizes.block_bytes):
            keys, n = np.unique(hash_words(block["text"])[0], return_counts=True)
            yield pa.record_batch({"key": keys, "n": n})

    counts = map_batches(documents.select("text"), count_words, "key long, n long")
    return _top_keys(counts, MAX_VOCAB_SIZE, 1)


def token_blocks(
    documents: DataFrame, ranked_words: np.ndarray, sizes: TaskLimits
) -> DataFrame:
    """Tokenise documents into blocks of complete texts and write them to scratch storage.

    The result has the columns ``block``, ``doc_ids``, ``n_tokens`` and packed ``tokens``.
    """
    word_ids = documents.sparkSession.sparkContext.broadcast(WordIds(ranked_words))

    def encode(batches: Batches) -> Batches:
        for block in rebatch_by_bytes(batches, "text", sizes.block_bytes):
            hashes, doc_ends = hash_words(block["text"])
            tokens = np.insert(word_ids.value.of(hashes), doc_ends, BOUNDARY_ID)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "n_tokens": [len(tokens)],
                    "tokens": [ngrams.pack(tokens[None])],
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    blocks = map_batches(
        texts, encode, "doc_ids array<long>, n_tokens long, tokens binary"
    )
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    stored = write_parquet(
        blocks, create_scratch_folder(documents.sparkSession), _PAYLOAD_COMPRESSION
    )
    word_ids.destroy()
    return stored


def total_tokens(blocks: DataFrame) -> int:
    """Return the total number of tokens across all blocks."""
    return blocks.agg(F.sum("n_tokens")).first()[0] or 0


def block_ngrams(tokens: pa.BinaryScalar, length: int) -> np.ndarray:
    """Return the n-gram ending at each token of a stored block."""
    return ngrams.ngrams_per_token(ngrams.unpack(tokens.as_py(), 1)[0], length)


def plan_routing(blocks: DataFrame, order: int, sizes: TaskLimits) -> ShardRouting:
    """Choose the number of shards, and find the n-grams frequent enough to cause skew."""

    def count_repeated_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for tokens in batch["tokens"]:
                hashes = np.uint64(0)
                for prev_words in block_ngrams(tokens, order - 1):
                    hashes = ngrams.extended_hash(hashes, prev_words)
                    keys, n = np.unique(
                        hashes[prev_words != PAD_ID], return_counts=True
                    )
                    common = n > 3
                    yield pa.record_batch(
                        {"key": keys[common].view(np.int64), "n": n[common]}
                    )

    counts = map_batches(
        blocks.select("tokens"), count_repeated_ngrams, "key long, n long"
    )
    frequent = _top_keys(
        counts, MAX_FREQUENT_NGRAMS, sizes.shard_tokens * _FREQUENT_SHARE
    )
    min_shards = math.ceil(total_tokens(blocks) / sizes.shard_tokens)
    n_shards = max(min_shards, blocks.sparkSession.sparkContext.defaultParallelism)
    return ShardRouting(n_shards, np.sort(frequent.view(np.uint64)))


def count_ngrams(
    blocks: DataFrame, order: int, stages: list[ShardRouting], max_count: int
) -> DataFrame:
    """Count all n-grams up to ``order``, returning ``SHARD_TABLE_SCHEMA`` rows with a ``tally``.

    ``tally[r]`` is the number of n-grams seen ``r`` times, and the last bin covers all counts above
    ``max_count``. Counts are pre-aggregated within each block. A lower-order n-gram is emitted only
    if it cannot be derived from a longer one in the same shard, that is, if it is frequent or at
    the start of a text.
    """
    routing = stages[0]

    def emit_partial_counts(batches: Batches) -> Batches:
        for batch in batches:
            for block, tokens in zip(batch["block"].to_pylist(), batch["tokens"]):
                words = block_ngrams(tokens, order)
                table = ngrams.sum_by_ngram(words, np.ones_like(words[:1]))
                emit_mask = table[-2] != PAD_ID
                yield partition_by_shard(
                    table.compress(emit_mask, axis=1), order, routing, block
                )
                for length in range(order - 1, 0, -1):
                    table = ngrams.suffix_counts(table)
                    emit_mask = routing.place(table[:-1])[1] == length
                    if length > 1:
                        emit_mask |= table[-2] == BOUNDARY_ID
                    yield partition_by_shard(
                        table.compress(emit_mask, axis=1), length, routing, block
                    )

    def merge_counts(group: pa.Table) -> pa.Table:
        rows = []
        derived = np.zeros((order + 1, 0), np.int64)
        for length in range(order, 0, -1):
            table = np.hstack(
                [derived, unpack_ngrams_of_length(group, length, length + 1)]
            )
            table = ngrams.sum_by_ngram(table[:length], table[length:])
            _, depth = routing.place(table[:length])
            for frequent in (False, True):
                subset = table.compress((depth == length) == frequent, axis=1)
                histogram = np.bincount(
                    subset[-1].clip(max=max_count + 1), minlength=max_count + 2
                )
                rows.append(
                    build_shard_row(group, length, frequent, subset)
                    | {"tally": histogram}
                )
            derived = ngrams.suffix_counts(table.compress(depth < length - 1, axis=1))
        return pa.Table.from_pylist(rows)

    shuffled = multistage_shuffle(
        map_batches(
            blocks.select("block", "tokens"), emit_partial_counts, SHUFFLE_SCHEMA
        ),
        stages,
        1,
        np.int64,
    )
    return map_groups(
        shuffled, ["shard"], merge_counts, f"{SHARD_TABLE_SCHEMA}, tally array<long>"
    )


def partition_by_shard(
    table: np.ndarray, length: int, routing: ShardRouting, sender: int
) -> pa.RecordBatch:
    """Partition n-grams and their values into one ``SHUFFLE_SCHEMA`` row per destination shard."""
    shards, _ = routing.place(table[:length])
    order, starts = ngrams.argsort_by_shard(shards)
    shards = shards[order[starts]]
    columns = np.split(order, starts)[1:]
    payloads = pa.array(
        [ngrams.pack(table.take(idx, axis=1)) for idx in columns], pa.binary()
    )
    senders = np.full_like(shards, sender)
    lengths = np.full_like(shards, length)
    return pa.record_batch(
        {"sender": senders, "shard": shards, "length": lengths, "parcel": payloads}
    )


def multistage_shuffle(
    payloads: DataFrame, stages: list[ShardRouting], n_values: int, value_type: type
) -> DataFrame:
    """Shuffle payloads partitioned for the first stage through the rest, summing by n-gram."""
    stage, *remaining_stages = stages
    if not remaining_stages:
        return payloads

    def merge_and_repartition(group: pa.Table) -> pa.Table:
        reducer_id, batches = group["desk"][0].as_py(), []
        for length in pc.unique(group["length"]).to_pylist():
            table = unpack_ngrams_of_length(group, length, length + n_values)
            table = ngrams.sum_by_ngram(table[:length], table[length:].view(value_type))
            batches.append(
                partition_by_shard(table, length, remaining_stages[0], reducer_id)
            )
        return pa.Table.from_batches(batches)

    shuffled = map_groups(
        assign_reducers(payloads, stage),
        ["desk"],
        merge_and_repartition,
        SHUFFLE_SCHEMA,
    )
    return multistage_shuffle(shuffled, remaining_stages, n_values, value_type)


def assign_reducers(
    payloads: DataFrame, stage: ShardRouting, tasks_per_shard: float = 1
) -> DataFrame:
    """Add a reducer id, ``desk``, that splits each destination's payloads into task-sized groups.

    ``tasks_per_shard`` is the number of tasks needed to hold the payloads for a single shard.
    """
    n_reducers = F.lit(max(math.ceil(stage.span * tasks_per_shard), 1))
    return payloads.withColumn(
        "desk", F.col("shard") * n_reducers + F.pmod(F.xxhash64("sender"), n_reducers)
    )


def unpack_ngrams_of_length(payloads: pa.Table, length: int, rows: int) -> np.ndarray:
    """Unpack all n-grams of the given length from a table of payloads."""
    matching = payloads["parcel"].filter(pc.equal(payloads["length"], length))
    return ngrams.unpack_all(matching.to_pylist(), rows)


def build_shard_row(
    group: pa.Table, length: int, frequent: bool, matrix: np.ndarray
) -> dict:
    """Build a ``SHARD_TABLE_SCHEMA`` row for the shard that ``group`` belongs to."""
    shard = group["shard"][0].as_py()
    return {
        "shard": shard,
        "length": length,
        "frequent": frequent,
        "parcel": ngrams.pack(matrix),
    }


def write_shards(table: DataFrame, folder: str) -> DataFrame:
    """Write ``SHARD_TABLE_SCHEMA`` rows partitioned by shard, and return the stored table."""
    return write_partitioned(table, folder, ["shard"], compression=_PAYLOAD_COMPRESSION)


def read_shard(folder: str, shard: int) -> dict[tuple[int, bool], bytes]:
    """Read one shard's payloads from within a task, keyed by ``length`` and ``frequent``."""
    file_system, path = files.resolve_filesystem(folder)
    if file_system.get_file_info(path).type == fs.FileType.NotFound:
        raise FileNotFoundError(folder)
    payloads = {}
    partition = fs.FileSelector(f"{path}/shard={shard}", allow_not_found=True)
    for file in file_system.get_file_info(partition):
        if file.extension == "parquet":
            with pq.ParquetFile(file.path, filesystem=file_system) as parquet_file:
                for row in parquet_file.read(use_threads=False).to_pylist():
                    payloads[row["length"], row["frequent"]] = row["parcel"]
    return payloads


def read_frequent(
    spark: SparkSession, folder: str, length: int, rows: int
) -> np.ndarray:
    """Collect a stored table's frequent n-grams in shard order, at most ``MAX_FREQUENT_NGRAMS``."""
    stored = spark.read.schema(SHARD_TABLE_SCHEMA).parquet(folder)
    payloads = stored.where(F.col("frequent") & (F.col("length") == length)).toArrow()
    return unpack_ngrams_of_length(payloads.sort_by("shard"), length, rows)


def _top_keys(partial_counts: DataFrame, limit: int, min_count: float) -> np.ndarray:
    """Return the top keys by descending total, up to ``limit``. Ties are kept or dropped together.

    Totals that sum to N have fewer than sqrt(2 N) distinct values, which bounds the histogram size.
    """
    totals = partial_counts.groupBy("key").agg(F.sum("n").alias("n"))
    totals = materialize(totals.where(F.col("n") >= min_count))
    histogram = totals.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    excluded_totals = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    top_totals = totals.where(
        F.col("n") > int(excluded_totals.max(initial=0))
    ).toArrow()
    return top_totals.sort_by([("n", "descending"), ("key", "ascending")])[
        "key"
    ].to_numpy()
