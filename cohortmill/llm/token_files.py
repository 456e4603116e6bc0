"""Read and write a tokenised corpus as Huffman-coded binary files.

Documents are sorted by ``doc_id`` across the ``part-*.tokens`` files in file name order. The
Parquet table ``manifest`` stores each file's starting token offset. All numbers are little-endian.
Each file is self-contained and has this layout::

    header   magic, u32 vocabulary size, u32 tokens per block, u8 code length per token id
    frames   u32 document count, u32 block count, u64 codeword bytes, u32 CRC-32 of the body
             per document: i64 doc_id, u8 doc_id null flag, i64 token count
             per block: i64 bit offset of its first codeword
             the codewords, most significant bit first
"""

import math
import os
import struct
import zlib
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm import files
from cohortmill.llm.huffman import HuffmanCode, code_lengths
from cohortmill.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    lengths_to_offsets,
    passing_work,
    use_small_arrow_batches,
)
from cohortmill.llm.tokenizing import Encoder
from cohortmill.operators.joins import lookup_join
from cohortmill.operators.ordered import running_sum, add_window_measures
from cohortmill.session import get_parallelism
from cohortmill.sources import storage
from cohortmill.sources.parquet import read_parquet, write_parquet
from cohortmill.sources.workspace import create_scratch_folder

MAGIC = b"HUFTOK01"
SUFFIX = ".tokens"

_HEADER = struct.Struct("<8sII")
_FRAME = struct.Struct("<IIQI")
_ENTRY = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<i8")])
_CHECKPOINT = np.dtype("<i8")

_TEXT_BLOCK_BYTES = 4 * 2**20
_FRAME_BYTES = 2 * 2**20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    max_code_bits: int = 20,
    block_tokens: int = 512,
    tokens_per_file: int = 2**25,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, write to a new folder and return the manifest.

    All files share one Huffman code built from corpus-wide token counts. A null or empty text
    produces only ``eos_id``. Every row is written, including duplicates. Null document ids sort
    first, and ties are broken by content hash. ``tokenizer_path`` only needs to exist on the
    driver.
    """
    spark = documents.sparkSession
    folder = files.require_empty_folder(spark, folder)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    vocab_size = max(_load_encoder(definition).n_ids, eos_id + 1)
    id_type = _id_type(vocab_size)

    with passing_work(spark), use_small_arrow_batches(spark):
        tokenised = _tokenise_documents(
            documents, definition, eos_id, id_type
        ).withColumns(
            {"content": F.xxhash64("ids"), "copy": F.monotonically_increasing_id()}
        )
        tokenised = write_parquet(tokenised, create_scratch_folder(spark), "zstd")
        counts = _count_token_ids(tokenised, vocab_size, id_type)
        writer = partial(
            _write_file, folder, code_lengths(counts, max_code_bits), block_tokens
        )

        sort_keys = ["doc_id", "content", "copy"]
        n_files = max(math.ceil(counts.sum() / tokens_per_file), get_parallelism(spark))
        sorted_docs = tokenised.repartitionByRange(
            n_files, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        file_stats = map_batches(
            sorted_docs, writer, "file string, n_docs long, n_tokens long"
        )
        manifest = add_window_measures(
            file_stats.withColumn("corpus", F.lit(0)),
            ["corpus"],
            ["file"],
            end=running_sum(F.col("n_tokens")),
        ).select(
            "file",
            "n_docs",
            "n_tokens",
            (F.col("end") - F.col("n_tokens")).alias("start"),
        )
        return write_parquet(manifest, storage.join(folder, "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, buffered_bytes: int = files.BUFFERED_FILE_BYTES
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values. A corrupt frame raises an error.
    """

    def read_partition(batches: Batches) -> Batches:
        for name, stream in files.open_files(batches):
            yield from _decode_frames(name, stream)

    token_files = files.scan_files(spark, folder, f"*{SUFFIX}", buffered_bytes)
    schema = "file string, doc_id long, in_file long, n_tokens long, ids binary"
    manifest = read_parquet(spark, storage.join(folder, "manifest")).select(
        "file", "start"
    )
    joined = lookup_join(
        map_batches(token_files, read_partition, schema),
        manifest,
        ["file"],
        keys_from=manifest,
    )
    start = F.col("start") + F.col("in_file")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _tokenise_documents(
    documents: DataFrame, definition: str, eos_id: int, id_type: np.dtype
) -> DataFrame:
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)

    def tokenise(batches: Batches) -> Batches:
        # Each task gets one core, but by default the tokenizer starts a thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in rebatch_by_bytes(batches, "text", _TEXT_BLOCK_BYTES):
            ids, offsets = _load_encoder(broadcast_definition.value).encode(
                batch["text"]
            )
            pa.default_memory_pool().release_unused()
            ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], eos_id)
            yield batch.select(["doc_id"]).append_column(
                "ids", _pack_ids(ids_with_eos, np.diff(offsets) + 1)
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(texts, tokenise, "doc_id long, ids binary")


def _count_token_ids(
    tokenised: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    """Count each token id in the corpus, collecting at most ``vocab_size`` rows to the driver."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in rebatch_by_bytes(batches, "ids", _FRAME_BYTES):
            counts += np.bincount(
                _unpack_ids(batch["ids"], id_type)[0], minlength=vocab_size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    partial_counts = map_batches(
        tokenised.select("ids"), count_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _write_file(
    folder: str, lengths: np.ndarray, block_tokens: int, batches: Batches
) -> Batches:
    """Write a partition to one file and yield its name and counts. Skip empty partitions."""
    frames = rebatch_by_bytes(batches, "ids", _FRAME_BYTES)
    if (first := next(frames, None)) is None:
        return
    codec = HuffmanCode(lengths)
    n_docs = 0
    n_tokens = 0
    with files.task_file(folder, SUFFIX) as (name, stream):
        stream.write(
            _HEADER.pack(MAGIC, len(lengths), block_tokens) + lengths.tobytes()
        )
        for frame in chain([first], frames):
            ids, doc_lengths = _unpack_ids(frame["ids"], _id_type(len(lengths)))
            stream.write(
                _encode_frame(
                    frame["doc_id"], doc_lengths, *codec.encode(ids, block_tokens)
                )
            )
            n_docs, n_tokens = n_docs + len(frame), n_tokens + len(ids)
    yield pa.record_batch({"file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]})


def _encode_frame(
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    bitstream: bytes,
    checkpoints: np.ndarray,
) -> bytes:
    entries = np.empty(len(doc_lengths), _ENTRY)
    entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
    entries["no_id"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    entries["n_tokens"] = doc_lengths
    body = entries.tobytes() + checkpoints.astype(_CHECKPOINT).tobytes() + bitstream
    return (
        _FRAME.pack(len(entries), len(checkpoints), len(bitstream), zlib.crc32(body))
        + body
    )


def _decode_frames(name: str, stream: pa.NativeFile) -> Batches:
    magic, vocab_size, block_tokens = _HEADER.unpack(stream.read(_HEADER.size))
    if magic != MAGIC:
        raise ValueError(f"{name} is not a token file")
    codec = HuffmanCode(np.frombuffer(stream.read(vocab_size), np.uint8))
    token_offset = 0
    while frame_header := stream.read(_FRAME.size):
        n_docs, n_blocks, n_bytes, checksum = _FRAME.unpack(frame_header)
        body = stream.read(
            n_docs * _ENTRY.itemsize + n_blocks * _CHECKPOINT.itemsize + n_bytes
        )
        if zlib.crc32(body) != checksum:
            raise ValueError(f"{name} is damaged after {token_offset} ids")
        entries = np.frombuffer(body, _ENTRY, n_docs)
        checkpoints = np.frombuffer(body, _CHECKPOINT, n_blocks, entries.nbytes)
        doc_lengths = entries["n_tokens"].copy()
        ids = codec.decode(body[-n_bytes:], checkpoints, block_tokens).ravel()[
            : doc_lengths.sum()
        ]
        yield pa.record_batch(
            {
                "file": [name] * n_docs,
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["no_id"].copy()
                ),
                "in_file": token_offset + lengths_to_offsets(doc_lengths)[:-1],
                "n_tokens": doc_lengths,
                "ids": _pack_ids(ids.astype("<u4", copy=False), doc_lengths),
            }
        )
        token_offset += len(ids)


def _id_type(vocab_size: int) -> np.dtype:
    return np.dtype("<u2" if vocab_size <= 2**16 else "<u4")


def _pack_ids(ids: np.ndarray, doc_lengths: np.ndarray) -> pa.Array:
    """Pack a flat array of token ids into one binary value per document."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(doc_lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(doc_lengths), buffers).cast(
        pa.binary()
    )


def _unpack_ids(packed: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    values = packed.to_pylist()
    doc_lengths = np.fromiter(map(len, values), np.int64) // id_type.itemsize
    return np.frombuffer(b"".join(values), id_type), doc_lengths
