"""Canonical, length-limited Huffman codes over token ids."""

from functools import cached_property

import numpy as np

from cohortmill.llm.tasks import lengths_to_offsets

# A codeword must fit in a four-byte window at any bit offset.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``, with 0 for unused ids.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). When equally frequent ids
    get different lengths, the smaller id gets the longer codeword.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids in words of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from per-id lengths, with codewords ordered by length and id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")].astype(
            np.uint32
        )
        self._slots = 1 << (self._width - lengths[self._ids].astype(np.int64))

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning the bitstream and each block's starting bit offset."""
        offsets = lengths_to_offsets(self.lengths.take(ids))
        starts = offsets[:-1]
        n_bytes = (offsets[-1] + 7) // 8
        shifted_codes = self._words.take(ids) >> (starts & 31).view(np.uint64)
        chunk_starts = np.searchsorted(starts, np.arange(0, starts[-1] + 1, 32))
        chunk_pairs = np.bitwise_or.reduceat(shifted_codes, chunk_starts)
        chunks = np.append(chunk_pairs >> 32, np.uint64(0))
        chunks[1:] |= chunk_pairs & 0xFFFFFFFF
        return chunks.astype(">u4").tobytes()[:n_bytes], starts[::block_tokens]

    def decode(
        self, bits: bytes, checkpoints: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode one row of ``block_tokens`` ids per checkpoint. Ids past the end are undefined.

        Blocks are independent, so decoding is vectorized across them with one table lookup per id.
        """
        windows = np.ndarray(len(bits), ">u4", bits + bytes(3), strides=1).astype(
            np.uint32
        )
        ids, lengths = self._table
        bit_offsets = checkpoints.astype(np.int64)
        blocks = np.empty((block_tokens, len(bit_offsets)), np.uint32)
        for decoded in blocks:
            window = windows.take(bit_offsets >> 3, mode="clip")
            slot = (window >> (32 - self._width - (bit_offsets & 7))) & (len(ids) - 1)
            decoded[:] = ids.take(slot)
            bit_offsets += lengths.take(slot)
        return blocks.T

    @cached_property
    def _words(self) -> np.ndarray:
        """The codeword for each id, left-aligned in 64 bits."""
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._ids] = lengths_to_offsets(self._slots)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        return codewords

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding table from each ``_width``-bit pattern to its first codeword's id and length."""
        ids = np.resize(np.repeat(self._ids, self._slots), 2**self._width)
        return ids, self.lengths[ids]
