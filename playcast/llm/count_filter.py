"""Log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts without storing keys.

A count ``c`` is quantised to level ``1 + floor(log2 c)``, and a ``(key, level)`` entry is inserted
into one Bloom filter for every level from 1 up to that one. A lookup probes successive levels until
one is absent. The level is never underestimated, and the probability of overestimating it by ``n``
is at most the ``n``-th power of the false-positive rate.

The filter is partitioned into sections, each built by one task and sized for its own entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from playcast.llm.arrays import extend_keys

_MAX_LEVEL = 63


def _slots(
    keys: np.ndarray, level: int, n_bits: np.ndarray | int, n_hashes: int
) -> Iterator[np.ndarray]:
    """Yield the bit positions of each ``(key, level)`` entry in a section, using double hashing."""
    hashes = extend_keys(keys, np.uint64(level))
    step = hashes << 32 | hashes >> 32
    for _ in range(n_hashes):
        yield ((hashes >> 32) * n_bits >> 32).view(np.int64)
        hashes = hashes + step


def build_section(keys: np.ndarray, counts: np.ndarray, n_hashes: int) -> bytes:
    """Build a filter section for distinct ``keys``.

    About half of its bits are set, giving a false-positive rate of ``2 ** -n_hashes``.
    """
    levels = np.frexp(counts)[1]
    bits = np.zeros(64 * (1 + int(levels.sum() * n_hashes / math.log(2)) // 64), bool)
    for level in range(1, levels.max(initial=0) + 1):
        active = np.flatnonzero(levels >= level)
        keys, levels = keys[active], levels[active]
        for slots in _slots(keys, level, len(bits), n_hashes):
            bits[slots] = True
    return np.packbits(bits, bitorder="little").tobytes()


def estimate_counts(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    keys: np.ndarray,
    n_hashes: int,
) -> np.ndarray:
    """Estimate each key's count as the midpoint of its level's range.

    ``starts`` and ``ends`` are the byte offsets of each key's section in ``data``.
    """
    counts = np.zeros(len(keys))
    active = np.arange(len(keys))
    n_bits = (8 * (ends - starts)).astype(np.uint64)
    for level in range(1, _MAX_LEVEL + 1):
        is_present = np.ones(len(active), np.uint8)
        for slots in _slots(keys, level, n_bits, n_hashes):
            is_present &= data[starts + (slots >> 3)] >> (slots.astype(np.uint8) & 7)
        hits = np.flatnonzero(is_present.view(bool))
        if not len(hits):
            break
        active = active[hits]
        keys = keys[hits]
        starts = starts[hits]
        n_bits = n_bits[hits]
        counts[active] = (2 ** (level - 1) + 2**level - 1) / 2
    return counts
