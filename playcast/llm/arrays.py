"""NumPy and Arrow helpers for the work inside tasks.

Many lists are held as one flat array and its *bounds*: list ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive lists of these ``sizes``."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def reduce_lists(
    values: np.ndarray,
    bounds: np.ndarray,
    how: np.ufunc = np.add,
    dtype: type = np.int64,
) -> np.ndarray:
    """The sum, or another reduction, of each list; zero for an empty one."""
    results = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    results[filled] = how.reduceat(values, bounds[filled], dtype=dtype)
    return results


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative ``keys`` in stable order, and where each came from.

    If the positions fit beside the keys, both are sorted as one number, which is much faster.
    """
    shift = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + shift > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    both = keys.astype(np.int64, copy=False) << shift
    both |= np.arange(len(keys))
    both.sort()
    return both >> shift, both & ((1 << shift) - 1)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in ascending order, each with the sum of its ``counts``."""
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(run_start_mask(keys))
    return keys[firsts], np.add.reduceat(counts[order], firsts, dtype=np.int64)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit ``keys`` one to one, with the finaliser of SplitMix64."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


def extend_keys(keys: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The 64-bit keys of sequences, each one ``following`` item longer."""
    return mix64(keys * 0x9E3779B97F4A7C15 + following)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def to_string_buffers(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 of non-null ``strings`` as one piece, and their bounds in it."""
    if not len(strings):
        return b"", np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def from_string_buffers(data: bytes, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``string_bytes``."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Flat ``values`` and their bounds as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """The bounds of non-null ``lists`` in ``lists.flatten()``."""
    return sizes_to_offsets(lists.value_lengths().to_numpy())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of one length as the fields of a struct."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def pack(numbers: np.ndarray) -> bytes:
    """Compress non-negative ``numbers``, with bytes of equal weight side by side."""
    width = np.min_scalar_type(int(numbers.max(initial=0))).itemsize
    by_weight = numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(by_weight.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """The reverse of ``pack``, in the narrowest unsigned type."""
    width = packed[0]
    by_weight = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    return np.stack(list(by_weight), axis=1).ravel().view(f"<u{width}")


def pack_strings(strings: pa.Array) -> bytes:
    """Compress non-null ``strings``, each ended by a byte that UTF-8 never uses."""
    data, bounds = to_string_buffers(strings)
    return zstandard.compress(
        np.insert(np.frombuffer(data, np.uint8), bounds[1:], 0xFF), 3
    )


def unpack_strings(packed: bytes) -> pa.Array:
    """The reverse of ``pack_strings``."""
    data = zstandard.decompress(packed)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 0xFF)
    return from_string_buffers(
        data.translate(None, b"\xff"), np.append(0, ends - np.arange(len(ends)))
    )


def block_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut rows of these ``sizes`` into even blocks, each at most one row beyond ``limit``."""
    if not len(sizes):
        return []
    bounds = sizes_to_offsets(np.asarray(sizes, np.int64) + 1)
    count = -(-bounds[-1] // limit)
    firsts = np.flatnonzero(run_start_mask(bounds[:-1] * count // bounds[-1]))
    return [
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(sizes)])
    ]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], lists: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Batches that each end where their rows and the elements of ``lists`` reach ``size``."""
    held, room = [], size
    for batch in batches:
        while (bounds := list_offsets(batch[lists]) + np.arange(len(batch) + 1))[
            -1
        ] >= room:
            cut = int(np.searchsorted(bounds, room))
            full = pa.concat_batches([*held, batch[:cut]])
            held = []
            yield full
            room, batch = size, batch[cut:]
        held.append(batch)
        room -= bounds[-1]
    if room < size:
        yield pa.concat_batches(held)


def rebatch_by_run(
    batches: Iterable[pa.RecordBatch],
    run_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` anew, only at rows where ``run_starts`` says that a run begins."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = run_starts(batch)
        if len(starts) and (held or starts[-1]):
            yield pa.concat_batches([*held, batch[: starts[-1]]])
            held, batch = [], batch[starts[-1] :]
        held.append(batch)
    if held:
        yield pa.concat_batches(held)
