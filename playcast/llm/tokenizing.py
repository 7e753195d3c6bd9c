"""Apply pretrained ``tokenizers`` models, with a cache to encode each distinct word once."""

from __future__ import annotations

import os
from enum import Enum
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from playcast.llm.arrays import to_list_array, sizes_to_offsets

# Size limit for the cache of encoded words in each Python worker.
MAX_TABLE_BYTES = 96 << 20

_WORDS_PER_BATCH = 4096

# Covers every kind of character that can appear next to whitespace.
_PROBE_TEXT = (
    "  It's 12 o'clock,  ΟΔΟΣ é ́x  y.\n\nNew\tline!\n 'll 漢 字 😀 (a) \r\n b  "
)


class SplitRule(Enum):
    """Where text can safely be split for a tokenizer. Each value is a regex matching one word."""

    AROUND_SPACE = r"[^ \t-\r]+"
    BEFORE_SPACE = r"\p{IsWhite_Space}*+\P{IsWhite_Space}+|\p{IsWhite_Space}+"
    NOWHERE = r"(?s).+"


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load ``name`` from ``folder`` (default ``$TOKENIZER_DIR``) without truncation or padding."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    tokenizer = Tokenizer.from_file(str(Path(folder, name)))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_split_rule(tokenizer: Tokenizer, split_rule: SplitRule) -> bool:
    """Check that splitting preserves the token ids of a probe text containing all added tokens."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    text = (
        "".join(f"a{token}b {token}  {token}\n" for token in added_tokens) + _PROBE_TEXT
    )
    text_encoding, *word_encodings = tokenizer.encode_batch_fast(
        [text, *regex.findall(split_rule.value, text)], add_special_tokens=False
    )
    return text_encoding.ids == [
        token_id for word in word_encodings for token_id in word.ids
    ]


class WordTokenCache:
    """A size-limited cache of token ids per distinct word, populated on demand."""

    def __init__(self, tokenizer: Tokenizer):
        self._definition = tokenizer.to_str()
        self._special_as_text = tokenizer.encode_special_tokens
        self.id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._words = pa.array([], pa.large_string())
        self._ids = to_list_array(np.zeros(0, self.id_type), [0])

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, loaded lazily in the process that uses it."""
        # Disable parallelism by default, since Spark allocates one core to the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the list of token ids for each word, encoding only cache misses."""
        if self._words.nbytes + self._ids.nbytes > MAX_TABLE_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            n_retained = len(self._words) // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        dict_array = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = dict_array.dictionary.take(misses)
        batches = (
            new_words[i : i + _WORDS_PER_BATCH]
            for i in range(0, len(new_words), _WORDS_PER_BATCH)
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, *map(self._encode, batches)]),
        )
        return self._ids.take(cache_indices).take(dict_array.indices)

    def _encode(self, words: pa.Array) -> pa.Array:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        sizes = np.fromiter(map(len, ids), np.int64)
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), self.id_type), sizes_to_offsets(sizes)
        )
