"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

``offsets`` has one more entry than there are sequences: sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Each process caches the powers for hashing arrays up to this length. Longer arrays compute them on demand.
_NUM_CACHED_POWERS = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that selects the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges of sequences with at most ``max_size`` values. A longer sequence gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= np.uint64(_HASH_MULTIPLIER)
    values ^= values >> np.uint64(29)
    return values


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each row of the given integer columns."""
    result = mix64(columns[0])
    for column in columns[1:]:
        result = mix64(result + column.astype(np.uint64, copy=False))
    return result


class RollingHash:
    """Constant-time polynomial hashing of array slices. Equal slices have equal hashes, even across arrays."""

    def __init__(self, values: np.ndarray):
        powers = (
            _get_cached_powers()
            if len(values) <= _NUM_CACHED_POWERS
            else _compute_powers(len(values))
        )
        self._sums = np.empty(len(values) + 1, np.uint64)
        self._sums[0] = 0
        np.multiply(powers[: len(values)], values, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._to_origin = powers[::-1]

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each ``values[start:end]``. The high bits are better distributed than the low bits."""
        return (self._sums[ends] - self._sums[starts]) * self._to_origin[starts]


def _compute_powers(length: int) -> np.ndarray:
    """Return more than ``length`` consecutive powers of the hash multiplier.

    The product ``powers[i] * powers[-1 - i]`` is the same constant for every ``i`` and every ``length``.
    """
    half = (length + 1) // 2
    factors = np.full(2 * half + 1, _HASH_MULTIPLIER, np.uint64)
    factors[0] = pow(_HASH_MULTIPLIER, 1 - half, 2**64)
    return np.cumprod(factors, out=factors)


@cache
def _get_cached_powers() -> np.ndarray:
    return _compute_powers(_NUM_CACHED_POWERS)


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of an Arrow string or binary array, along with the offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``get_binary_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given columns."""
    return pa.record_batch(fields).to_struct_array()
