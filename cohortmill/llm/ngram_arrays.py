"""Vectorised n-gram operations, and serialisation of n-grams between tasks.

A set of n-grams is an integer matrix with one column per n-gram. Its first rows are word ids,
**last word first**, so that the first ``k`` rows are the suffixes of length ``k``. The remaining
rows hold values. Spark shuffles and stores these matrices as compressed binary payloads, which
take a few bytes per n-gram instead of the dozens that one Spark row per n-gram would need.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cache
from typing import Self

import numpy as np
import zstandard

from cohortmill.llm.letters import find_sorted, hash_integers

PAD_ID = 0
BOUNDARY_ID = 1
FIRST_WORD_ID = 2


@dataclass(frozen=True)
class ShardRouting:
    """Assigns each n-gram to a shard by the hash of its shortest infrequent suffix.

    The few frequent n-grams are replicated to every task. All suffixes of an n-gram can therefore
    be looked up without another shuffle, and the extensions of a common word or phrase are spread
    over all shards. Each group of ``span`` consecutive shards is treated as one destination.
    """

    shards: int
    frequent_hashes: np.ndarray
    span: int = 1

    def legs(self, fan_out: int) -> list[Self]:
        """Return one routing per shuffle stage, each branching up to ``fan_out`` ways.

        The stages get progressively finer, and the last one routes to individual shards. If every
        block wrote to every shard, the number of payloads would grow quadratically with the corpus.
        Regrouping after each stage keeps the payload size independent of the shard count.
        """
        n_stages = max(math.ceil(math.log(self.shards, fan_out)), 1)
        n_branches = math.ceil(self.shards ** (1 / n_stages))
        return [
            replace(self, span=n_branches**remaining)
            for remaining in reversed(range(n_stages))
        ]

    def place(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's shard and the length up to which all its suffixes are frequent."""
        key = extended_hash(np.uint64(0), words[0])
        depth = np.zeros(words.shape[1], np.int8)
        frequent_idx = self._frequent_among(key)
        for prev_words in words[1:]:
            depth[frequent_idx] += 1
            key[frequent_idx] = extended = extended_hash(
                key[frequent_idx], prev_words[frequent_idx]
            )
            frequent_idx = frequent_idx[self._frequent_among(extended)]
        depth[frequent_idx] += 1
        return ((key >> 32) * self.shards >> 32).view(np.int64) // self.span, depth

    def _frequent_among(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the frequent hashes. Consecutive duplicates are looked up once."""
        starts = _run_starts(hashes)
        is_frequent = find_sorted(self.frequent_hashes, hashes[starts]) < len(
            self.frequent_hashes
        )
        return np.flatnonzero(
            np.repeat(is_frequent, np.diff(starts, append=len(hashes)))
        )


def argsort_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort n-grams by shard, and each shard's start offset."""
    order, sorted_shards = _sort_with_indices(shards)
    return order, _run_starts(sorted_shards)


def extended_hash(hashes: np.ndarray, older: np.ndarray) -> np.ndarray:
    """Extend n-gram hashes with the preceding word ids, ``older``. The empty n-gram has hash 0."""
    return hash_integers(hashes + older.view(np.uint64))


def ngrams_per_token(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the n-gram ending at each token in a sequence of complete texts.

    ``BOUNDARY_ID`` marks both the start and the end of a text. Earlier positions are ``PAD_ID``.
    """
    words = np.stack([np.roll(tokens, lag) for lag in range(length)])
    for lag in range(2, length):
        words[lag, (words[lag - 1] == BOUNDARY_ID) | (words[lag - 1] == PAD_ID)] = (
            PAD_ID
        )
    return words


def distinct(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices that reconstruct the input."""
    order, starts = _sorted_runs(words)
    return words.take(order[starts], axis=1), _scatter_run_values(
        np.arange(len(starts)), order, starts
    )


def sum_by_ngram(words: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct n-grams, followed by rows of summed values bit-cast to int64."""
    order, starts = _sorted_runs(words)
    sums = np.add.reduceat(values.take(order, axis=1), starts, axis=1)
    return np.vstack([words.take(order[starts], axis=1), sums.view(np.int64)])


def suffix_counts(table: np.ndarray) -> np.ndarray:
    """Aggregate a sorted table of n-gram counts into counts of their (n-1)-word suffixes."""
    starts = _run_starts(table[:-2])
    return np.vstack(
        [table[:-2].take(starts, axis=1), np.add.reduceat(table[-1], starts)]
    )


def look_up(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Look up each n-gram's values in a sorted table, returning zeros for missing n-grams."""
    length = len(words)
    size = table.shape[1]
    query_starts = _run_starts(words)
    keys = _sort_keys(
        np.concatenate([stored, query[query_starts]])
        for stored, query in zip(table, words)
    )
    # Searching in ascending order keeps the table in the CPU cache.
    order, sorted_keys = _sort_with_indices(keys[size:])
    starts = _run_starts(sorted_keys)
    match_idx = _scatter_run_values(
        find_sorted(keys[:size], sorted_keys[starts]), order, starts
    )
    match_idx = np.repeat(match_idx, np.diff(query_starts, append=words.shape[1]))
    return np.pad(table[length:], ((0, 0), (0, 1))).take(match_idx, axis=1)


def pack(matrix: np.ndarray) -> bytes:
    """Serialise a matrix as compressed byte planes, omitting the planes that are all zero."""
    n_rows, n_cols = matrix.shape
    byte_view = (
        np.ascontiguousarray(matrix, "<i8").view(np.uint8).reshape(n_rows, n_cols, 8)
    )
    mask = (
        np.bitwise_or.reduce(matrix, axis=1)
        .astype("<i8")
        .view(np.uint8)
        .reshape(n_rows, 8)
        > 0
    )
    mask[0, 0] = True
    return _compressor().compress(
        mask.tobytes() + byte_view.transpose(0, 2, 1)[mask].tobytes()
    )


def unpack(payload: bytes, n_rows: int) -> np.ndarray:
    """Deserialise a payload into a matrix."""
    return unpack_all([payload], n_rows)


def unpack_all(payloads: Iterable[bytes], n_rows: int) -> np.ndarray:
    """Deserialise any number of payloads and concatenate their matrices horizontally."""
    decompressed = []
    for payload in payloads:
        content = np.frombuffer(_decompressor().decompress(payload), np.uint8)
        mask = content[: 8 * n_rows].reshape(n_rows, 8) > 0
        decompressed.append(
            (mask, content[8 * n_rows :].reshape(np.count_nonzero(mask), -1))
        )
    buffer = np.zeros(
        (n_rows, sum(planes.shape[1] for _, planes in decompressed), 8), np.uint8
    )
    start = 0
    for mask, planes in decompressed:
        buffer[:, start : start + planes.shape[1]].transpose(0, 2, 1)[mask] = planes
        start += planes.shape[1]
    return buffer.view("<i8")[:, :, 0]


def _sorted_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order, sorted_keys = _sort_with_indices(_sort_keys(words))
    return order, _run_starts(sorted_keys)


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys, returning the sort indices and the sorted keys.

    Keys that are small enough are bit-packed with their indices so that both are sorted together.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1), packed >> index_bits


def _scatter_run_values(
    run_values: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Scatter the value of each run of equal n-grams back to their original positions."""
    result = np.empty(len(order), np.int32)
    result[order] = np.repeat(
        run_values.astype(np.int32), np.diff(starts, append=len(order))
    )
    return result


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the indices where an element, or a column, differs from the previous one."""
    differs = np.zeros(values.shape[-1], bool)
    differs[:1] = True
    for row in np.atleast_2d(values):
        differs[1:] |= row[1:] != row[:-1]
    return np.flatnonzero(differs)


def _sort_keys(words: Iterable[np.ndarray]) -> np.ndarray:
    """Encode each n-gram as one integer that preserves the lexicographic order of its word ids."""
    keys, bound = 0, 1
    for ids in words:
        hashed_idx = np.flatnonzero(ids < 0)
        hashes, ranks = np.unique(ids[hashed_idx], return_inverse=True)
        digits = ids + len(hashes)
        digits[hashed_idx] = ranks
        base = int(digits.max(initial=0)) + 1
        if bound * base >= 2**63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            bound = len(unique_keys)
        keys *= base
        keys += digits
        bound *= base
    return keys


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


@cache
def _decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()
