"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WHITESPACE_PATTERN = re.compile(rb"\s")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row where any column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs marked by ``is_run_start``."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a platform-independent unsigned 64-bit hash of each row of integers."""
    state = np.ones(len(columns[0]), np.uint64)
    for column in (*columns, np.uint64(0)):
        state = (state ^ column.astype(np.uint64, copy=False)) * HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state


def sliding_int_view(data: bytes, width: int) -> np.ndarray:
    """Return a view of the ``width``-byte little-endian integer at each byte offset."""
    return np.ndarray((len(data) - width + 1,), f"<u{width}", data, strides=(1,))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    starts, counts = find_runs(
        mark_run_starts(lengths_to_offsets(weights)[:-1] // limit)
    )
    return (
        slice(start, start + count)
        for start, count in zip(starts.tolist(), counts.tolist())
    )


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = 1 << 20
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) batches of about ``batch_bytes``. Texts must be non-null."""
    for row_slice in slice_by_weight(
        pc.binary_length(texts).to_numpy() + 1, batch_bytes
    ):
        yield row_slice, texts[row_slice].cast(pa.large_binary()).to_pylist()


def iter_word_batches(text: bytes, batch_bytes: int = 1 << 16) -> Iterator[list[bytes]]:
    """Yield ``text.split()`` in batches of about ``batch_bytes`` to limit word objects in memory."""
    start = 0
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + batch_bytes)
        end = separator.end() if separator else len(text)
        yield text[start:end].split()
        start = end


def build_list_array(
    counts: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an array of struct lists; list ``i`` holds the next ``counts[i]`` rows of ``fields``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(counts), pa.int32()), structs
    )
