"""Word-level FM-index over one shard of texts (Ferragina and Manzini, 2000).

Stores the shard's Burrows-Wheeler transform in a wavelet matrix, along with a suffix array sampled
at every sixteenth position. Searching for a phrase takes one rank query per word, regardless of
shard size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playcast.llm.arrays import (
    sizes_to_offsets,
    pack,
    pack_strings,
    run_start_mask,
    sort_with_indices,
    unpack,
    unpack_strings,
)
from playcast.llm.wavelet import BitVector, WaveletMatrix
from playcast.llm.words import Words

STORED_FIELDS = (
    "vocabulary binary, frequencies binary, planes array<binary>, "
    "marks binary, samples binary, sizes binary"
)

_SAMPLE_INTERVAL = 16

# The end-of-shard sentinel sorts first. The end-of-text separator never matches a word, so a
# phrase cannot span two texts.
_END_OF_SHARD, _END_OF_TEXT, _FIRST_WORD = 0, 1, 2


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique sentinel.

    Uses prefix doubling: each pass doubles the prefix length and sorts only the tied suffixes.
    """
    size = len(symbols)
    order = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    slots = suffixes = np.arange(size, dtype=np.int32)
    keys = symbols * (int(symbols.max()) + 1) + np.roll(symbols, -1)
    prefix_length = 2
    while len(slots):
        keys, sort_idx = sort_with_indices(keys)
        order[slots] = suffixes = suffixes[sort_idx]
        is_run_start = run_start_mask(keys)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            group_ranks[tied].astype(np.int64) * size + ranks[suffixes + prefix_length]
        )
        prefix_length *= 2
    return order


class FmIndex(NamedTuple):
    """An FM-index. A *row* is a suffix array index; ``first_rows`` is each symbol's first row."""

    vocabulary: pa.Array
    first_rows: np.ndarray
    transform: WaveletMatrix
    marks: BitVector
    samples: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: Words) -> FmIndex:
        """Build an index from tokenized texts."""
        codes, vocabulary = words.coded()
        symbols = np.insert(codes + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT)
        symbols = np.append(symbols, _END_OF_SHARD)
        suffix_starts = suffix_array(symbols)
        is_sampled = suffix_starts % _SAMPLE_INTERVAL == 0
        return cls(
            vocabulary,
            sizes_to_offsets(np.bincount(symbols)),
            WaveletMatrix.of(symbols.astype(np.uint32)[suffix_starts - 1]),
            BitVector.of(is_sampled),
            suffix_starts[is_sampled] // _SAMPLE_INTERVAL,
            words.sizes,
        )

    def stored(self) -> dict[str, object]:
        """Serialize the index to a dict matching the ``STORED_FIELDS`` schema."""
        return {
            "vocabulary": pack_strings(self.vocabulary),
            "frequencies": pack(np.diff(self.first_rows)),
            "planes": self.transform.planes,
            "marks": self.marks.data,
            "samples": pack(self.samples),
            "sizes": pack(self.sizes),
        }

    @classmethod
    def restored(cls, serialized: dict) -> FmIndex:
        """Deserialize an index from the output of ``stored``."""
        first_rows = sizes_to_offsets(unpack(serialized["frequencies"]))
        return cls(
            unpack_strings(serialized["vocabulary"]),
            first_rows,
            WaveletMatrix(serialized["planes"], int(first_rows[-1])),
            BitVector(serialized["marks"], int(first_rows[-1])),
            unpack(serialized["samples"]).astype(np.int64),
            unpack(serialized["sizes"]).astype(np.int64),
        )

    @property
    def text_starts(self) -> np.ndarray:
        """The start offset of each text, followed by the end offset of the shard."""
        return sizes_to_offsets(self.sizes + 1)

    def symbols_of(self, words: pa.Array) -> np.ndarray:
        """Map distinct ``words`` to their symbols, or -1 if not in the shard's vocabulary."""
        word_idx = pc.index_in(self.vocabulary, words).fill_null(-1).to_numpy()
        symbols = np.full(len(words), -1)
        symbols[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0) + _FIRST_WORD
        return symbols

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and occurrence count of each ``symbols[end - length:end]``."""
        ranges = np.zeros((2, len(ends)), np.int64)
        ranges[1] = self.transform.size
        active = np.arange(len(ends))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (ranges[0, active] < ranges[1, active])
            ]
            symbol = symbols[ends[active] - n_matched - 1]
            ranges[:, active[symbol < 0]] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            ranges[:, active] = self._step_back(symbol, ranges[:, active])
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_INTERVAL):
            is_sampled = self.marks.access(rows)
            samples = self.samples[self.marks.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = samples * _SAMPLE_INTERVAL + steps
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            if not len(rows):
                break
            rows = self._step_back(self.transform.access(rows), rows)
        return positions

    def _step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.first_rows[symbols] + self.transform.rank(symbols, rows)
