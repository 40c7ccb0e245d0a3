"""A counting Bloom filter that flags potentially duplicate hashes in a table.

Each hash sets four bits in one 64-bit word. Per-bit counts saturate at two and are stored in two
bitmaps, which can be merged in any order. A hash is guaranteed to be unique if any of its bits was
set only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# This load factor keeps the false positive rate below 1%.
_HASHES_PER_WORD = 4
_SEGMENT_WORDS = 1 << 10
_SEGMENT_SCHEMA = "segment bigint, bitmaps binary"

MAX_FILTER_BYTES = 64 << 20


def build_duplicate_filter(
    df: DataFrame, hash_col: Column, *, most_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Scan ``df`` once and return a predicate that is true for every duplicate 64-bit ``hash_col``.

    The filter is broadcast and capped at ``most_bytes``, rounded up to 8 KB. If that is too small,
    it covers part of the hash space at full precision and flags the rest as potential duplicates.
    """
    required_segments = df.count() // (_HASHES_PER_WORD * _SEGMENT_WORDS) + 1
    num_segments = min(required_segments, -(-most_bytes // (8 * _SEGMENT_WORDS)))
    num_words = required_segments * _SEGMENT_WORDS
    covered_words = num_segments * _SEGMENT_WORDS

    def build_partition_bitmaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitmaps = np.zeros((2, covered_words), np.uint64)
        for batch in batches:
            word_idx, bits = _get_bit_positions(batch[0], num_words)
            _set_bits(
                bitmaps,
                word_idx[word_idx < covered_words],
                bits[:, word_idx < covered_words],
            )
        for segment, segment_bitmaps in enumerate(
            np.split(bitmaps, num_segments, axis=1)
        ):
            if segment_bitmaps.any():
                yield pa.record_batch(
                    {"segment": [segment], "bitmaps": [segment_bitmaps.tobytes()]}
                )

    bitmaps_df = df.select(hash_col.alias("hash")).mapInArrow(
        build_partition_bitmaps, _SEGMENT_SCHEMA
    )
    seen_twice = np.zeros((num_segments, _SEGMENT_WORDS), np.uint64)
    for segment, bitmap in (
        bitmaps_df.repartition("segment")
        .mapInArrow(_merge_bitmaps, _SEGMENT_SCHEMA)
        .collect()
    ):
        seen_twice[segment] = np.frombuffer(bitmap, np.uint64)
    # Append an all-ones sentinel word so hashes outside the covered range always match.
    broadcast_filter = df.sparkSession.sparkContext.broadcast(
        np.append(seen_twice, ~np.uint64(0))
    )

    @arrow_udf("boolean")
    def might_be_duplicate(hashes: pa.Array) -> pa.Array:
        word_idx, bits = _get_bit_positions(hashes, num_words)
        return pa.array(
            (broadcast_filter.value[np.minimum(word_idx, covered_words)] & bits).all(
                axis=0
            )
        )

    return might_be_duplicate(hash_col)


def _get_bit_positions(
    hashes: pa.Array, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and a single-bit mask for each 16-bit quarter of that word."""
    values = hashes.to_numpy().view(np.uint64)
    quarter = np.arange(4, dtype=np.uint64)[:, None]
    bits = np.uint64(1) << (16 * quarter + (values >> 4 * quarter) % 16)
    return ((values >> 16) % num_words).astype(np.int64), bits


def _set_bits(bitmaps: np.ndarray, word_idx: np.ndarray, bits: np.ndarray) -> None:
    seen_once, seen_twice = bitmaps
    for bit in bits:
        order = np.lexsort((bit, word_idx))
        sorted_idx, bit = word_idx[order], bit[order]
        is_repeat = seen_once[sorted_idx] & bit != 0
        is_repeat[1:] |= (sorted_idx[1:] == sorted_idx[:-1]) & (bit[1:] == bit[:-1])
        np.bitwise_or.at(seen_twice, sorted_idx[is_repeat], bit[is_repeat])
        np.bitwise_or.at(seen_once, sorted_idx, bit)


def _merge_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge per-partition bitmaps by segment and yield the bits that were set at least twice."""
    merged: dict[int, tuple] = {}
    for batch in batches:
        for segment, bitmaps in zip(batch["segment"].to_pylist(), batch["bitmaps"]):
            seen_once, seen_twice = np.frombuffer(bitmaps.as_py(), np.uint64).reshape(
                2, -1
            )
            acc_once, acc_twice = merged.get(segment, (0, 0))
            merged[segment] = acc_once | seen_once, acc_twice | seen_twice | (
                acc_once & seen_once
            )
    for segment, (_, seen_twice) in merged.items():
        yield pa.record_batch({"segment": [segment], "bitmaps": [seen_twice.tobytes()]})
