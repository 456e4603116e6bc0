"""Encode words as 64-bit hashes and map frequent words to compact vocabulary IDs."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from cohortmill.llm.letters import hash_integers
from cohortmill.llm.ngram_arrays import FIRST_WORD_ID
from cohortmill.llm.tasks import lengths_to_offsets

# Hashing is vectorised in 8-byte blocks up to this length; longer words are hashed individually.
_SHORT_BYTES = 32
_SEED_BY_LENGTH = hash_integers(np.arange(_SHORT_BYTES + 1))
_PREFIX_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a negative hash per word and the cumulative word count at the end of each text.

    Texts are split on ASCII whitespace and A-Z is lowercased. Null texts produce no words.
    """
    texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    content = b" ".join([b"", *texts, b" " * 8]).lower()
    octets = np.frombuffer(content, np.uint8)
    in_word = (octets != 0x20) & ((octets < 0x09) | (octets > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=1)

    def mix_block(
        hashes: np.ndarray, offsets: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return hash_integers(
            hashes ^ (uint64_view[offsets] & _PREFIX_MASKS.take(remaining, mode="clip"))
        )

    hashes = mix_block(_SEED_BY_LENGTH.take(lengths, mode="clip"), starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for block_offset in range(8, _SHORT_BYTES, 8):
        remaining = lengths[pending] - block_offset
        hashes[pending] = mix_block(
            hashes[pending], starts[pending] + block_offset, remaining
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxh3_64_intdigest(content[starts[i] : starts[i] + lengths[i]])
    hashes |= np.uint64(2**63)
    text_ends = lengths_to_offsets([len(text) + 1 for text in texts])[1:]
    return hashes.view(np.int64), np.searchsorted(starts, text_ends)


class WordIds:
    """Maps word hashes to vocabulary IDs assigned in rank order."""

    def __init__(self, ranked_hashes: np.ndarray) -> None:
        order = np.argsort(ranked_hashes)
        self._hashes = np.append(ranked_hashes[order], 0)
        self._ids = np.append(FIRST_WORD_ID + order, 0).astype(np.int32)
        self._shift = 62 - len(order).bit_length()
        bucket_lower_bounds = np.arange(-(2 ** (63 - self._shift)), 0) << self._shift
        self._bucket_starts = np.searchsorted(self._hashes, bucket_lower_bounds).astype(
            np.int32
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the ID of each word. Out-of-vocabulary words keep their hash."""
        positions = self._bucket_starts[hashes >> self._shift]
        candidates = self._hashes[positions]
        pending = np.flatnonzero(candidates < hashes)
        while len(pending):
            positions[pending] += 1
            candidates[pending] = self._hashes[positions[pending]]
            pending = pending[candidates[pending] < hashes[pending]]
        return np.where(candidates == hashes, self._ids[positions], hashes)
