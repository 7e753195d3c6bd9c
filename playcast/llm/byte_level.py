"""Byte-level BPE encoding of whole texts, with token ids cached per distinct word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playcast.llm.arrays import (
    to_list_array,
    from_string_buffers,
    sizes_to_offsets,
    list_offsets,
    to_string_buffers,
)
from playcast.llm.tokenizing import WordTokenCache

# Latin letters with an optional leading space, which the pre-tokenizer would not split further.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` only where a byte-level tokenizer would; return words and per-text offsets."""
    data, offsets = to_string_buffers(texts)
    padded = np.frombuffer(b"  " + data + b" ", np.uint8)
    prev_prev_byte = padded[:-2]
    prev_byte = padded[1:-1]
    next_byte = padded[2:]
    is_letter = (padded | 0x20) - np.uint8(ord("a")) < 26

    is_boundary = ((next_byte == ord(" ")) | (next_byte == ord("\n"))) & (
        prev_byte > ord(" ")
    )
    # In UTF-8, non-ASCII whitespace has one of these values as its second-to-last byte.
    for byte in (0x80, 0x81, 0x9A, 0xC2):
        is_boundary &= (prev_prev_byte != byte) | (prev_byte < 0x80)
    is_boundary |= is_letter[1:-1] & ((next_byte == ord(".")) | (next_byte == ord(",")))
    is_boundary[1:] |= is_boundary[:-1] & (prev_byte[1:] == ord("\n")) & is_letter[3:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_string_buffers(data, boundaries), np.searchsorted(boundaries, offsets)


def _is_standard_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether standard byte-level pre-tokenization is the only step before the model."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    contents = pa.array([token.content for token in added_tokens], pa.large_string())
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not pc.any(
            pc.match_substring_regex(contents, rf"{_PLAIN_WORD}|[\s.,]")
        ).as_py()
    )


class TextEncoder(WordTokenCache):
    """Encoder that produces the same ids as ``tokenizer.encode``.

    Texts are split into words for standard byte-level tokenizers and encoded whole otherwise.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._by_word = _is_standard_byte_level(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all ``texts`` and the per-text offsets into them."""
        if self._by_word:
            words, offsets = pretokenize(texts)
        else:
            words = texts.cast(pa.large_string())
            offsets = np.arange(len(texts) + 1)
        ids = self.ids_of(words)
        return ids.flatten().to_numpy(), list_offsets(ids)[offsets]

    def _encode(self, words: pa.Array) -> pa.Array:
        """Encode ``words``, passing plain ones directly to the model, which is about 3x faster."""
        is_plain = (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD)) & self._by_word
        )
        if not is_plain.any():
            return super()._encode(words)
        joined_words = "!".join(words.filter(is_plain).to_numpy(zero_copy_only=False))
        byte_encoder = ByteLevel(add_prefix_space=False, use_regex=False)
        ((byte_encoded, _),) = byte_encoder.pre_tokenize_str(joined_words)
        word_tokens = list(map(self.tokenizer.model.tokenize, byte_encoded.split("!")))
        ids = np.array(
            [token.id for tokens in word_tokens for token in tokens], self.id_type
        )
        plain_ids = to_list_array(
            ids, sizes_to_offsets([len(tokens) for tokens in word_tokens])
        )
        all_ids = pa.concat_arrays(
            [super()._encode(words.filter(~is_plain)), plain_ids]
        )
        return all_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))
