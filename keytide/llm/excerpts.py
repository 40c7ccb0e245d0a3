"""Co-locate the parts of a corpus that may share a fixed-length substring, or *window*.

A whole corpus is too large to index in one task, so windows are partitioned first. Each has an
*anchor*, a content-defined substring of over half its length that adjacent windows usually share
(Groot Koerkamp and Pibiri, "The Mod-Minimizer", WABI 2024). An anchor found in multiple documents
is assigned a *group* (the ``home`` field) based on its first occurrence. Identical windows thus
belong to the same group, and the windows of a duplicated passage are shuffled as one *excerpt*.

An anchor found in very many documents is split across several groups, which are flagged as
*partial*: an earlier occurrence of a window in one of them may be in another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, substring, transform

from keytide.llm.arrays import (
    HASH_MULTIPLIER,
    mark_run_starts,
    expand_ranges,
    build_list_array,
    hash_rows,
    lengths_to_offsets,
    find_runs,
    slice_by_weight,
    iter_text_batches,
    sliding_int_view,
)
from keytide.llm.documents import evaluate_once
from keytide.llm.parcels import SHUFFLE_BLOCK_SCHEMA, RecordShuffle

# A run of consecutive windows in a document that share an anchor. The lowest bit of a key or group
# id is the partial flag. Keys can be short because a collision only shuffles some extra windows.
_WINDOW_RUN_FIELDS = [("doc_id", "<i8"), ("start", "<u4"), ("windows", "<u2")]
_ANCHORED_RUN_DTYPE = np.dtype([("key", "<u4"), *_WINDOW_RUN_FIELDS])
_GROUPED_RUN_DTYPE = np.dtype([("home", "<i8"), *_WINDOW_RUN_FIELDS])

_GROUP_BYTES = 512
_MAX_EXCERPT_WINDOWS = 640
_MAX_CHUNK_WINDOWS = 1 << 15
_CACHE_BLOCK_BYTES = 1 << 16
_SHUFFLE_BATCH_BYTES = 8 << 20

_SAMPLES_PER_SALT = 16
_MAX_HOT_ANCHORS = 1_000_000


@dataclass(frozen=True)
class RoutingConfig:
    """Partitioning and skew settings. These do not affect which windows are found."""

    bucket_bytes: int = 8 << 20
    """Bytes of text whose anchors a task sorts at a time."""
    home_documents: int = 512
    """Anchors found in more documents than this are split across several groups."""
    hot_occurrences: int = 250_000
    """Anchors with more occurrences than this are salted before the first shuffle."""


def is_partial_group(group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the groups that may not contain every occurrence of their windows."""
    return group_ids & 1 == 1


def locate_excerpts(
    texts: DataFrame, window: int, num_buckets: int, routing: RoutingConfig
) -> DataFrame:
    """Return ``doc_id`` and ``excerpts`` (``start``, ``length``, ``home``) for documents with any."""
    anchor_shuffle = RecordShuffle(_ANCHORED_RUN_DTYPE, num_buckets)
    doc_shuffle = RecordShuffle(_GROUPED_RUN_DTYPE, num_buckets)
    hot_anchors = texts.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(texts, window, routing)
    )

    def partition_by_anchor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for anchor, doc_id, start, num_windows in _iter_anchor_batches(batches, window):
            key = _build_salted_keys(anchor, doc_id, *hot_anchors.value)
            yield anchor_shuffle.pack(
                key, key=key, doc_id=doc_id, start=start, windows=num_windows
            )

    assign_groups = partial(_assign_groups, doc_shuffle, routing.home_documents)
    grouped_runs = anchor_shuffle.deliver(
        texts.mapInArrow(partition_by_anchor, SHUFFLE_BLOCK_SCHEMA),
        assign_groups,
        SHUFFLE_BLOCK_SCHEMA,
    )
    schema = (
        "doc_id bigint, excerpts array<struct<start:bigint,length:bigint,home:bigint>>"
    )
    return doc_shuffle.deliver(
        grouped_runs, partial(_merge_window_runs, window), schema
    )


def extract_excerpts(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per excerpt: ``doc_id``, ``home``, ``start`` and its bytes as ``content``."""

    def slice_excerpt(text: Column, excerpt: Column) -> Column:
        content = substring(text, excerpt["start"] + 1, excerpt["length"])
        return excerpt.dropFields("length").withField("content", content)

    excerpts = evaluate_once(
        col("text"), lambda text: transform("excerpts", partial(slice_excerpt, text))
    )
    return texts.join(locations, "doc_id").select("doc_id", inline(excerpts))


def _iter_anchor_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[list[np.ndarray]]:
    """Yield window runs as arrays of anchor hash, ``doc_id``, start offset and window count."""
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"], _SHUFFLE_BATCH_BYTES):
            chunks = [
                (doc_id, start, text[start : start + _MAX_CHUNK_WINDOWS + window - 1])
                for doc_id, text in zip(batch["doc_id"][rows].to_pylist(), texts)
                for start in range(0, len(text) - window + 1, _MAX_CHUNK_WINDOWS)
            ]
            if chunks:
                blocks = slice_by_weight(
                    [len(content) for _, _, content in chunks], _CACHE_BLOCK_BYTES
                )
                results = [
                    _compute_chunk_anchors(chunks[block], window) for block in blocks
                ]
                yield [np.concatenate(column) for column in zip(*results)]


def _compute_chunk_anchors(
    chunks: list[tuple[int, int, bytes]], window: int
) -> tuple[np.ndarray, ...]:
    doc_ids, starts, contents = zip(*chunks)
    offsets = lengths_to_offsets([len(content) for content in contents])
    words = sliding_int_view(b"".join([*contents, bytes(window + 8)]), 8)
    anchors, length = _find_anchor_positions(words, offsets[-1], window)

    # Windows that cross a chunk boundary form separate runs, which are dropped.
    valid_ends = offsets[1:] - window + 1
    is_run_start = mark_run_starts(anchors)
    is_run_start[offsets[:-1]] = is_run_start[valid_ends] = True
    run_starts, num_windows = find_runs(is_run_start)
    chunk_idx = np.searchsorted(offsets, run_starts, "right") - 1
    is_valid = run_starts < valid_ends[chunk_idx]
    run_starts, num_windows, chunk_idx = (
        run_starts[is_valid],
        num_windows[is_valid],
        chunk_idx[is_valid],
    )

    hashes = hash_rows(
        *(
            words[anchors[run_starts] + i]
            for i in [*range(0, length - 8, 8), length - 8]
        )
    )
    # Merge consecutive runs with the same anchor hash, which occur in text with a short period.
    merged = np.flatnonzero(mark_run_starts(hashes, chunk_idx))
    run_starts, chunk_idx = run_starts[merged], chunk_idx[merged]
    start = np.array(starts)[chunk_idx] + run_starts - offsets[chunk_idx]
    return (
        hashes[merged],
        np.array(doc_ids)[chunk_idx],
        start,
        np.add.reduceat(num_windows, merged),
    )


def _find_anchor_positions(
    words: np.ndarray, count: int, window: int
) -> tuple[np.ndarray, int]:
    """Return the anchor offsets of the first ``count`` windows, and the anchor length.

    A window's seed is its leftmost 7- or 8-byte substring with the smallest hash. The anchor
    starts with the seed if the seed is in the first half, and otherwise ends with it.
    """
    seed_len = 7 + window % 2
    num_seeds = window - seed_len + 1
    minimizers = (words << np.uint64(64 - 8 * seed_len)) * HASH_MULTIPLIER
    minimizers &= np.uint64(0xFFFF_FFFF_0000_0000)
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    covered = 1
    while covered < num_seeds:
        step = min(covered, num_seeds - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    positions = minimizers[:count].astype(np.int32)
    in_second_half = positions - np.arange(count, dtype=np.int32) >= num_seeds // 2
    return (
        positions - in_second_half * np.int32(num_seeds // 2),
        seed_len + num_seeds // 2,
    )


def _find_hot_anchors(
    texts: DataFrame, window: int, routing: RoutingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Detect hot anchors by sampling, and return their sorted hashes and salt counts.

    An undetected hot anchor is still routed correctly; it just results in a larger task.
    """

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, *_ in _iter_anchor_batches(batches, window):
            hashes, counts = np.unique(anchor.view(np.int64), return_counts=True)
            yield pa.record_batch({"anchor": hashes, "seen": counts})

    sample = texts.sample(min(1.0, _SAMPLES_PER_SALT / routing.hot_occurrences), seed=0)
    anchor_counts = sample.mapInArrow(count_anchors, "anchor bigint, seen bigint")
    salt_counts = anchor_counts.groupBy("anchor").agg(
        expr(f"sum(seen) DIV {_SAMPLES_PER_SALT} AS salts")
    )
    hot_anchors = sorted(
        salt_counts.filter("salts > 1").limit(_MAX_HOT_ANCHORS).collect()
    )
    # Append an unsalted sentinel so that binary searches stay in bounds.
    return tuple(
        np.array([*hot_anchors, (np.iinfo(np.int64).max, 1)], np.int64).T.copy()
    )


def _build_salted_keys(
    anchors: np.ndarray,
    doc_ids: np.ndarray,
    hot_anchors: np.ndarray,
    salt_counts: np.ndarray,
) -> np.ndarray:
    keys = anchors & ~np.uint64(1)
    positions = np.searchsorted(hot_anchors, anchors.view(np.int64))
    hot_idx = np.flatnonzero(hot_anchors[positions] == anchors.view(np.int64))
    keys[hot_idx] = (
        hash_rows(
            anchors[hot_idx],
            hash_rows(doc_ids[hot_idx])
            % salt_counts[positions[hot_idx]].astype(np.uint64),
        )
        | 1
    )
    return keys


def _assign_groups(
    housed: RecordShuffle, home_documents: int, anchored: np.ndarray
) -> pa.RecordBatch:
    """Assign groups to runs whose anchor may occur in another document, and bucket by ``doc_id``."""
    # Most anchors are unique, and sorting on the key alone is enough to filter those out.
    packed = np.sort(anchored["key"].astype(np.int64) << 31 | np.arange(len(anchored)))
    keys = packed >> 31
    _, sizes = find_runs(mark_run_starts(keys))
    rows = anchored.take(
        packed[np.repeat(sizes > 1, sizes) | is_partial_group(keys)] % (1 << 31)
    )
    rows = rows.take(np.lexsort((rows["start"], rows["doc_id"], rows["key"])))

    starts, sizes = find_runs(mark_run_starts(rows["key"]))
    cumulative_docs = lengths_to_offsets(mark_run_starts(rows["key"], rows["doc_id"]))
    doc_counts = np.repeat(
        cumulative_docs[starts + sizes] - cumulative_docs[starts], sizes
    )
    is_shared = (doc_counts > 1) | is_partial_group(rows["key"])
    first_rows = rows.take(np.repeat(starts, sizes)[is_shared])
    rows, doc_counts = rows[is_shared], doc_counts[is_shared]

    # Round up to a power of two so that a passage's anchors agree despite slightly different counts.
    num_groups = (
        2 ** np.ceil(np.log2(np.maximum(doc_counts / home_documents, 1)))
    ).astype(np.uint64)
    doc_hashes = hash_rows(rows["doc_id"])
    group_id = hash_rows(
        first_rows["doc_id"],
        first_rows["start"] // _GROUP_BYTES,
        hash_rows(doc_hashes) % num_groups,
    )
    group_id = group_id.view(np.int64) << 1 | (
        is_partial_group(rows["key"]) | (num_groups > 1)
    )
    return housed.pack(
        doc_hashes,
        home=group_id,
        **{name: rows[name] for name, _ in _WINDOW_RUN_FIELDS},
    )


def _merge_window_runs(window: int, housed: np.ndarray) -> pa.RecordBatch:
    """Merge adjacent runs in the same group, then split them into excerpts of bounded length."""
    order = np.lexsort((housed["start"], housed["doc_id"]))
    group_id, doc_id, start, num_windows = (
        housed[name][order].astype(np.int64) for name in _GROUPED_RUN_DTYPE.names
    )
    window_offsets = lengths_to_offsets(num_windows)
    first_run, num_runs = find_runs(
        mark_run_starts(doc_id, group_id, start - window_offsets[:-1])
    )
    num_windows = window_offsets[first_run + num_runs] - window_offsets[first_run]

    num_excerpts = -(-num_windows // _MAX_EXCERPT_WINDOWS)
    excerpt_offsets = (
        expand_ranges(np.zeros_like(num_excerpts), num_excerpts) * _MAX_EXCERPT_WINDOWS
    )
    first_run = np.repeat(first_run, num_excerpts)
    num_windows = np.repeat(num_windows, num_excerpts) - excerpt_offsets
    length = np.minimum(num_windows, _MAX_EXCERPT_WINDOWS) + window - 1
    doc_starts, counts = find_runs(mark_run_starts(doc_id[first_run]))
    excerpts = build_list_array(
        counts,
        start=start[first_run] + excerpt_offsets,
        length=length,
        home=group_id[first_run],
    )
    return pa.record_batch(
        {"doc_id": doc_id[first_run[doc_starts]], "excerpts": excerpts}
    )
