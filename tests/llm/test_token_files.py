"""Tests for token files: Huffman code optimality, block decoding and tokenizer round trips."""

import heapq
import os
import random
import zlib
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cohortmill.llm import queries
from cohortmill.llm.huffman import HuffmanCode, code_lengths
from cohortmill.llm.token_files import read_token_files, write_token_files
from cohortmill.llm.tokenizing import Encoder
from tests.comparing import assert_same_rows
from tests.llm.building import EDGE_CASE_TEXTS, generate_text, read_table_rows, table


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def build_reference_token_stream(rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    offset = 0
    stream = []
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stream.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return stream


def test_query_matches_reference_tokenizer_ids(spark, small_tables):
    stream = build_reference_token_stream(read_table_rows(small_tables, "documents"))
    expected = [(*row[:3], zlib.crc32(row[3])) for row in stream]
    assert_same_rows(queries.huffman_tokens(spark, small_tables), expected)


def test_edge_case_rows_round_trip_with_buffered_and_streamed_reads(spark, tmp_path):
    rng = random.Random(0)
    rows = [(2**62 - i * 2**60, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id"),
        (3, generate_text(rng, 100_000, "de")),
        *[(5, "sent again")] * 30,
    ]
    folder = str(tmp_path / "100% tokens")
    write_token_files(
        table(spark, "documents", rows), folder, get_tokenizer_path(), 2, block_tokens=7
    )
    for buffered_bytes in (0, 2**20):
        assert_same_rows(
            read_token_files(spark, folder, buffered_bytes),
            build_reference_token_stream(rows),
        )


def test_single_token_corpus_round_trips_and_corruption_is_detected(spark, tmp_path):
    write_token_files(
        table(spark, "documents", [(1, "")]), str(tmp_path), get_tokenizer_path(), 2
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), build_reference_token_stream([(1, "")])
    )
    (file,) = tmp_path.glob("*.tokens")
    # Deliberately corrupt the last byte of the file.
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    whitespace = [chr(cp) for cp in range(0x3001) if chr(cp).isspace()] + [
        "\u180e",
        "\ufeff",
    ]
    fragments = [
        *whitespace,
        *" \nxx" * 12,
        *"aZé中🙂.'1\x00",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(8000)
    ] + EDGE_CASE_TEXTS
    ids, offsets = Encoder(Path(get_tokenizer_path(name)).read_text("utf-8")).encode(
        pa.array(texts)
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_code_cost_matches_huffman_when_length_limit_is_not_binding():
    counts = np.random.default_rng(0).integers(0, 1000, 300)
    heap = sorted(counts[counts > 0].tolist())
    cost = 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert counts @ code_lengths(counts, 25) == cost


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_length_limited_code_is_optimal(max_bits):
    counts = np.array([89, 34, 13, 8, 3, 2, 1, 1])
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    min_cost = min(counts @ c for c in candidates if sum(0.5**bits for bits in c) <= 1)
    lengths = code_lengths(counts, max_bits)
    assert (lengths.max(), (0.5**lengths).sum(), counts @ lengths) == (
        max_bits,
        1,
        min_cost,
    )
    with pytest.raises(ValueError):
        code_lengths(counts, 2)


def test_codewords_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([1, 4, 0, 3]), 2
    )
    assert (bits, checkpoints.tolist()) == (bytes([0b0_10_110_11, 0b1_0000000]), [0, 3])


def test_blocks_decode_independently():
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 40, 640)
    code = HuffmanCode(code_lengths(2 ** np.arange(40), 25))
    bits, checkpoints = code.encode(ids, 64)
    assert np.array_equal(
        code.decode(bits, checkpoints[[9, 3]], 64), ids.reshape(-1, 64)[[9, 3]]
    )
