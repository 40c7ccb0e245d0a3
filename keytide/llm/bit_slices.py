"""Bit-sliced Hamming distance search that compares a 64-bit fingerprint with 64 others at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from keytide.llm.arrays import expand_ranges, slice_by_weight

_LANES = 64
_PLANES_BETWEEN_CHECKS = 8
_COMPARISON_BATCH_SIZE = 1 << 15
_ALL_LANES_MASK = ~np.uint64(0)


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < ends[i]`` within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    queries = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_block = (queries + 1) // _LANES
    block_counts = (ends[queries] - 1) // _LANES - first_block + 1
    for batch in slice_by_weight(block_counts, _COMPARISON_BATCH_SIZE):
        query = np.repeat(queries[batch], block_counts[batch])
        block = expand_ranges(first_block[batch], block_counts[batch])
        query, block, match_masks = _compare_blocks(
            planes, fingerprints, query, block, radius
        )
        match_idx, lane = np.nonzero(_unpack_bits(match_masks))
        left = query[match_idx]
        right = block[match_idx] * _LANES + lane
        in_range = (left < right) & (right < ends[left])
        yield left[in_range], right[in_range]


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that word ``[p, b]`` holds bit ``p`` of the 64 fingerprints in block ``b``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    planes = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view("<u8")


def _compare_blocks(
    planes: np.ndarray,
    fingerprints: np.ndarray,
    query: np.ndarray,
    block: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (query, block) pairs with lanes within ``radius``, and bitmasks of those lanes.

    Distances are also bit-sliced, as vertical counters: ``counters[k]`` holds bit ``k`` of 64
    distances. They are initialised to overflow exactly when the distance exceeds the radius.
    """
    width = max(radius.bit_length(), 1)
    initial_count = (1 << width) - 1 - radius
    counters = np.zeros((width, len(query)), np.uint64)
    counters[[bool(initial_count >> bit & 1) for bit in range(width)]] = _ALL_LANES_MASK
    overflow = np.zeros(len(query), np.uint64)
    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        query_fingerprints = fingerprints[query]
        differences = [
            planes[plane][block] ^ ((query_fingerprints >> plane & 1) * _ALL_LANES_MASK)
            for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS)
        ]
        for diff_a, diff_b in zip(differences[::2], differences[1::2]):
            # Carry-save adder: add two planes to the lowest bit so only one carry propagates.
            partial_sum = diff_a ^ diff_b
            carry = (diff_a & diff_b) | (counters[0] & partial_sum)
            counters[0] ^= partial_sum
            for bit in counters[1:]:
                bit ^= carry
                carry &= ~bit
            overflow |= carry
        active = overflow != _ALL_LANES_MASK
        query, block, counters, overflow = (
            query[active],
            block[active],
            counters[:, active],
            overflow[active],
        )
    return query, block, ~overflow
