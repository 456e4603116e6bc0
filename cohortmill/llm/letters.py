"""NumPy helpers for converting texts to code point arrays and hashing the derived features."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from cohortmill.llm.tasks import lengths_to_offsets

# Unicode has no letters beyond its first four planes.
_CODE_POINTS = 0x40000

# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def fold_letters(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as concatenated lowercase code points, with start and final end offsets.

    Non-letters become 0, and each text is delimited by a 0 on both sides. Character positions are
    preserved, so array indices map back to offsets in the texts.
    """
    texts = [text or "" for text in texts]
    code_points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    return (
        _case_folding_table().take(code_points, mode="clip"),
        lengths_to_offsets([len(text) + 1 for text in texts]) + 1,
    )


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed, collision-free unsigned 64-bit hash of each integer."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in an ascending array, or the array's length if absent."""
    if not len(sorted_values):
        return np.zeros(keys.shape, np.int64)
    index = np.searchsorted(sorted_values, keys)
    return np.where(
        sorted_values.take(index, mode="clip") == keys, index, len(sorted_values)
    )


@cache
def _case_folding_table() -> np.ndarray:
    characters = map(chr, range(_CODE_POINTS))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(folded, np.uint32)
