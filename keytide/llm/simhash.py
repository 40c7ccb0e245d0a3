"""Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Two fingerprints within radius ``r`` match on at least one of ``r + 1`` disjoint bit blocks, so
fingerprints are bucketed by block and compared only within a bucket (Manku et al., "Detecting
Near-Duplicates for Web Crawling", WWW 2007). The same holds for a bucket's remaining bits, so
oversized buckets can be split recursively without missing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
)
from xxhash import xxh64_intdigest

from keytide.llm.arrays import (
    mark_run_starts,
    find_runs,
    iter_word_batches,
    iter_text_batches,
)
from keytide.llm.bit_slices import find_pairs_within_radius
from keytide.llm.documents import select_texts_with_id, exclude_doc_ids
from keytide.llm.groups import with_group_aggregates, salted_lookup_join
from keytide.operators.aggregates import count_records
from keytide.operators.components import connected_components
from keytide.scratch import ScratchSpace

_SEED = 42


def compute_fingerprints(docs: DataFrame, *, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` of each document.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Words
    are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                packed = b"".join(
                    _compute_simhash(text, shingle_words) for text in texts
                )
                values = np.frombuffer(packed, "<i8")
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "fingerprint": values}
                )

    return select_texts_with_id(docs).mapInArrow(
        fingerprint_texts, "doc_id bigint, fingerprint bigint"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    scratch: ScratchSpace,
    *,
    radius: int = 2,
    bucket_size: int = 1024,
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each document's connected component.

    Fingerprints within Hamming distance ``radius`` are connected. Identical fingerprints are
    deduplicated into one node, so they add no comparisons. ``bucket_size`` bounds the work per
    task and does not affect the result. Duplicate rows all get the same label.
    """
    if not 0 <= radius < 64 or bucket_size < 1 << radius:
        raise ValueError("radius must be 0 to 63, and bucket_size at least 2 ** radius")
    fingerprints = scratch.keep(fingerprints.select("doc_id", "fingerprint"))
    nodes = scratch.keep(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(buckets, radius)
            for buckets in _iter_complete_buckets(batches)
        )

    buckets = _build_candidate_buckets(nodes, scratch, radius, bucket_size).repartition(
        "mask", "bits"
    )
    edges = buckets.sortWithinPartitions("mask", "bits", "node").mapInArrow(
        find_bucket_edges, "node bigint, other bigint"
    )
    roots = connected_components(edges, scratch)
    labels = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    labelled = salted_lookup_join(
        fingerprints, labels, "fingerprint", spread_by="doc_id"
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep only the rows with the minimum ``doc_id`` in each near-duplicate cluster."""
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprints = compute_fingerprints(docs, shingle_words=shingle_words)
        clusters = cluster_fingerprints(fingerprints, scratch, radius=radius)
        return exclude_doc_ids(docs, clusters.filter("doc_id <> component_id"))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for word_batch in iter_word_batches(text.lower()):
        words += word_batch
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        n_shingles, words = n_shingles + len(hashes), words[len(hashes) :]
    if words and not n_shingles:
        return xxh64_intdigest(b" ".join(words), _SEED).to_bytes(8, "little")
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def _build_candidate_buckets(
    nodes: DataFrame, scratch: ScratchSpace, radius: int, max_size: int
) -> DataFrame:
    """Assign nodes to candidate buckets of 2 to ``max_size`` members.

    Every pair within ``radius`` shares at least one bucket. The members of a bucket have the same
    ``bits`` under its ``mask``.
    """
    final_buckets = []
    oversized, masks = nodes.withColumn("mask", lit(0).cast("bigint")), [0]
    while masks:
        extended_masks = map_from_arrays(
            lit(masks).cast("array<bigint>"),
            array(
                *(
                    lit(_extend_mask(mask, radius + 1)).cast("array<bigint>")
                    for mask in masks
                )
            ),
        )
        exploded = oversized.select(
            "fingerprint", "node", explode(extended_masks[col("mask")]).alias("mask")
        )
        exploded = exploded.withColumn("bits", expr("fingerprint & mask"))
        buckets = with_group_aggregates(
            exploded, ["mask", "bits"], "fingerprint", {"size": count_records()}
        )
        buckets = scratch.keep(buckets.filter("size > 1"))
        final_buckets.append(buckets.filter(col("size") <= max_size))
        oversized = buckets.filter(col("size") > max_size)
        # Iteration k collects at most (radius + 1) ** k masks, regardless of the fingerprint count.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    return reduce(DataFrame.union, final_buckets).drop("size")


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    """Extend ``mask`` with each of ``n_blocks`` disjoint blocks of unset bits, as signed int64."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    return [mask | sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _find_bucket_runs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return find_runs(mark_run_starts(rows["mask"].to_numpy(), rows["bits"].to_numpy()))


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no bucket crosses a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        last_start = _find_bucket_runs(rows)[0][-1]
        if last_start:
            yield rows[:last_start]
        pending = rows[last_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_spanning_edges(buckets: pa.Table, radius: int) -> pa.RecordBatch:
    """Run union-find on the pairs within ``radius`` and return at most one edge per row."""
    starts, sizes = _find_bucket_runs(buckets)
    fingerprints = buckets["fingerprint"].to_numpy().view(np.uint64)
    root = np.arange(len(fingerprints))
    for left, right in find_pairs_within_radius(
        fingerprints, np.repeat(starts + sizes, sizes), radius
    ):
        while (root[left] != root[right]).any():
            low, high = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    nodes = buckets["node"].to_numpy()
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[root][is_non_root]}
    )
