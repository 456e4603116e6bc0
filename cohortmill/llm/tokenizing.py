"""Encode text with the ``tokenizers`` library, caching the token ids of repeated words."""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortmill.llm.tasks import lengths_to_offsets

_PIECES_PER_CALL = 256
_MAX_CACHE_BYTES = 24 * 2**20

# Second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """Encodes texts exactly as ``tokenizers`` does with ``add_special_tokens=False``.

    Byte-level BPE never merges a word with the following space, so texts are split there and only
    the distinct pieces are encoded. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_pieces = _preserves_word_boundaries(self._tokenizer)
        self._remembered = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._by_pieces:
            return self._encode_whole(texts)
        data, offsets = _strings_to_buffers(texts)
        is_split = _find_safe_split_points(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        encoded = self._look_up(_buffers_to_strings(data, splits))
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )

    def _look_up(self, pieces: pa.Array) -> pa.LargeListArray:
        """Return each piece's ids, caching the earliest pieces, which include the common ones."""
        cached_pieces, cached_ids = self._remembered
        combined = pa.concat_arrays([cached_pieces, pieces]).dictionary_encode()
        ids = pa.concat_arrays(
            [cached_ids, self._encode_pieces(combined.dictionary[len(cached_pieces) :])]
        )
        if combined.dictionary.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._remembered = combined.dictionary, ids
        return ids.take(combined.indices[len(cached_pieces) :])

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """Return each piece's ids, concatenating pieces where safe to reduce tokenizer calls."""
        data, offsets = _strings_to_buffers(pieces)
        must_split = ~_find_safe_split_points(data)[offsets]
        must_split[::_PIECES_PER_CALL] = True
        ids, _ = self._encode_whole(_buffers_to_strings(data, offsets[must_split]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts.slice(start, _PIECES_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(enc.ids for enc in encodings), np.uint32
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(lengths)


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether tokens preserve the input bytes and never span a word and the next space."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and all(
            "!" <= character <= "~"
            for token in added_tokens
            for character in token.content
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where a space or newline follows definite non-whitespace."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[spaces - 1]
    is_unsafe = (prev_byte <= ord(" ")) | (
        (prev_byte >= 0x80) & np.isin(data[spaces - 2], _MULTIBYTE_SPACE_BYTES)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces] = ~is_unsafe
    return is_split


def _strings_to_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )
