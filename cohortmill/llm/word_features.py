"""Word tokenisation with character offsets and hashed word and prefix features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from cohortmill.llm.letters import fold_letters, hash_integers
from cohortmill.llm.tasks import lengths_to_offsets

PREFIX_LENGTHS = range(3, 9)
NO_FEATURE = 0


@dataclass(frozen=True)
class Words:
    """The word tokens of a batch of texts, in order. A word is a lowercased run of letters.

    ``begin`` and ``end`` are character offsets within the text at index ``text_no``. ``kind`` is
    the word's vocabulary index. It selects a column of ``features``, which holds the hashes of the
    whole word and its proper prefixes, so that unseen forms of a known stem are recognised.
    """

    text_no: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    features: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: Sequence[str | None]) -> Self:
        """Tokenise texts into words. Null texts produce no words."""
        codes, text_starts = fold_letters(texts)
        is_letter = codes > 0
        boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
        begin, end = boundaries[::2], boundaries[1::2]
        lengths = end - begin
        offsets = lengths_to_offsets(lengths)
        char_pos = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        hash_sums = np.append(
            np.uint64(0), np.cumsum(hash_integers(char_pos << 32 | codes[is_letter]))
        )

        vocab_hashes, vocab_idx = np.unique(
            np.diff(hash_sums[offsets]), return_inverse=True
        )
        occurrence_idx = np.empty(len(vocab_hashes), np.int64)
        occurrence_idx[vocab_idx] = np.arange(len(vocab_idx))
        start = offsets[occurrence_idx]
        length = lengths[occurrence_idx]
        prefix_hashes = [
            np.where(
                length > size,
                hash_sums.take(start + size, mode="clip") - hash_sums[start],
                NO_FEATURE,
            )
            for size in PREFIX_LENGTHS
        ]
        text_no = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(begin, text_starts))
        )
        columns = (
            text_no,
            begin - text_starts[text_no],
            end - text_starts[text_no],
            vocab_idx,
        )
        features = np.stack([hash_integers(vocab_hashes), *prefix_hashes])
        return cls(
            *(column.astype(np.int32) for column in columns), features, len(texts)
        )

    @classmethod
    def joined(cls, batches: Sequence[Self]) -> Self:
        """Concatenate batches and merge their vocabularies."""
        batches = [cls.of([]), *batches]
        features = np.hstack([batch.features for batch in batches])
        _, unique_idx, inverse_idx = np.unique(
            features[0], return_index=True, return_inverse=True
        )
        index_maps = np.split(
            inverse_idx.astype(np.int32),
            np.cumsum([b.features.shape[1] for b in batches]),
        )
        text_offsets = lengths_to_offsets([batch.n_texts for batch in batches]).tolist()
        return cls(
            np.hstack(
                [batch.text_no + offset for batch, offset in zip(batches, text_offsets)]
            ),
            np.hstack([batch.begin for batch in batches]),
            np.hstack([batch.end for batch in batches]),
            np.hstack(
                [index_map[batch.kind] for batch, index_map in zip(batches, index_maps)]
            ),
            features[:, unique_idx],
            text_offsets[-1],
        )

    @property
    def is_first(self) -> np.ndarray:
        """Boolean mask marking the first word of each text."""
        return np.diff(self.text_no, prepend=-1) > 0

    def phrases(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word."""
        hashes = np.zeros(len(self.kind), np.uint64)
        for lag in range(ngram_size):
            hashes = hash_integers(hashes + self.features[0][np.roll(self.kind, lag)])
        return hashes
