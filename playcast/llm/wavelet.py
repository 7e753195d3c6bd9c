"""Wavelet matrix: a symbol sequence stored as bit planes that support rank and select queries.

This is the levelwise form of the wavelet tree (Claude, Navarro and Ordóñez, 2015). Each plane
stores one bit of every symbol, in the order produced by stably partitioning on the higher planes.
All queries are vectorized over arrays.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from playcast.llm.arrays import sizes_to_offsets


class BitVector:
    """A vector of ``size`` bits packed into 64-bit words, with a cumulative popcount per word."""

    def __init__(self, data: bytes, size: int):
        self.data = data
        self.size = size
        self._words = np.frombuffer(data, "<u8")

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        """Pack a boolean array, padding it so that ``rank`` is valid at position ``size``."""
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust(8 * (len(bits) // 64 + 1), b"\0"), len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._words))

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        packed = np.frombuffer(self.data, np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = self._ones_before
        if not bit:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        word_idx = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self._words[word_idx] if bit else ~self._words[word_idx]
        rank_in_word = ranks - prefix_counts[word_idx]
        offset = np.zeros(len(ranks), np.uint64)
        for step in (32, 16, 8, 4, 2, 1):
            popcount = np.bitwise_count(words & ((np.uint64(1) << (offset + step)) - 1))
            offset[popcount <= rank_in_word] += step
        return 64 * word_idx + offset.astype(np.int64)


class WaveletMatrix:
    """A sequence of symbols below ``2 ** len(planes)``, stored most significant plane first."""

    def __init__(self, planes: list[bytes], size: int):
        self.planes = planes
        self.size = size
        shifts = reversed(range(len(planes)))
        self._levels = [
            (n, BitVector(data, size)) for n, data in zip(shifts, planes, strict=True)
        ]

    @classmethod
    def of(cls, symbols: np.ndarray) -> WaveletMatrix:
        """Build a matrix from non-negative ``symbols``, with one plane per bit of the largest."""
        max_symbol = int(symbols.max(initial=0))
        symbols = symbols.astype(np.min_scalar_type(max_symbol), copy=False)
        planes = []
        for shift in reversed(range(max_symbol.bit_length())):
            bits = (symbols & (1 << shift)) != 0
            planes.append(BitVector.of(bits).data)
            if shift:
                symbols = np.concatenate(
                    [symbols.compress(~bits), symbols.compress(bits)]
                )
        return cls(planes, len(symbols))

    def symbols(self) -> np.ndarray:
        """Decode the full sequence by inverting the partitions, starting from the last plane."""
        symbols = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in reversed(self._levels):
            bits = plane.bits()
            partitioned = symbols
            symbols = np.empty_like(symbols)
            symbols[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            symbols[np.flatnonzero(bits)] = partitioned[plane.zeros :] | (1 << shift)
        return symbols

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbol at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, plane in self._levels:
            bits = plane.access(positions)
            ones = plane.rank(positions)
            symbols = 2 * symbols + bits
            positions = np.where(bits, plane.zeros + ones, positions - ones)
        return symbols

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, per row if ``positions`` is 2-D."""
        return self._descend(symbols, positions) - self._descend(
            symbols, np.zeros_like(symbols)
        )

    def select(self, symbol: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``symbol`` for each zero-based k in ``ranks``."""
        positions = self._descend(np.array([symbol]), np.zeros(1, np.int64)) + ranks
        for shift, plane in reversed(self._levels):
            bit = bool(symbol >> shift & 1)
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, plane in self._levels:
            ones = plane.rank(positions)
            positions = np.where(
                symbols >> shift & 1, plane.zeros + ones, positions - ones
            )
        return positions
