"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playcast.llm.arrays import from_string_buffers, sizes_to_offsets, to_string_buffers

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_ALPHABETIC = bytes(byte for byte in range(128) if not chr(byte).isalpha())


class Words(NamedTuple):
    """A batch's words as a flat, ordered array, with each text's offsets in ``bounds``."""

    spellings: pa.Array
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        encoded = self.spellings.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split each text into non-empty words on the ASCII ``separators``."""
    data, offsets = to_string_buffers(texts)
    is_word_byte = bytes(byte not in separators for byte in range(256))
    word_mask = np.frombuffer(b"\0" + data.translate(is_word_byte) + b"\0", bool)
    prev_in_word = word_mask[:-1]
    next_in_word = word_mask[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    tokens = from_string_buffers(
        data.translate(None, separators), sizes_to_offsets(ends - starts)
    )
    return Words(tokens, np.searchsorted(starts, offsets))
