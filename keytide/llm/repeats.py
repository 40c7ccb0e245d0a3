"""Exact substring deduplication: remove byte spans that also occur in an earlier document.

``excerpts`` routes potential duplicates to the same group (the ``home`` column). Within each group,
earlier excerpts are added to a run-length index and later ones are streamed against it. Windows
left unmatched in a partial group are resolved individually in one additional shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from keytide.llm.arrays import (
    mark_run_starts,
    expand_ranges,
    build_list_array,
    hash_rows,
    lengths_to_offsets,
    find_runs,
    slice_by_weight,
    iter_text_batches,
    find_true_runs,
    sliding_int_view,
)
from keytide.llm.documents import select_texts_with_id
from keytide.llm.excerpts import (
    RoutingConfig,
    extract_excerpts,
    is_partial_group,
    locate_excerpts,
)
from keytide.llm.groups import get_shuffle_partitions
from keytide.llm.parcels import SHUFFLE_BLOCK_SCHEMA, RecordShuffle
from keytide.llm.run_length_index import RunLengthIndex
from keytide.scratch import ScratchSpace
from keytide.session import session_settings

MIN_WINDOW_BYTES = 10

_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<u4"), ("end", "<u4")])
_SPANS_SCHEMA = "spans array<struct<start:bigint,end:bigint>>"
_CHUNK_BYTES = 2 << 20
_WINDOW_BATCH_SIZE = 1 << 17

# Each step's shuffle files are about the size of the corpus; delete them once its table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_duplicate_spans(
    docs: DataFrame,
    scratch: ScratchSpace,
    *,
    window: int = 50,
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Columns: ``doc_id``, ``n_bytes``, ``spans`` (maximal removed ranges, end exclusive) and ``kept``
    (the remaining bytes, which may split a multibyte character). Matching uses the original UTF-8
    bytes, before any removal. Repeats within a single document and texts shorter than the window
    are preserved. Rows with the same id are deduplicated to the lexicographically greatest text.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"the window must have at least {MIN_WINDOW_BYTES} bytes")
    texts = select_texts_with_id(docs).withColumn("text", col("text").cast("binary"))
    num_rows, num_docs, total_bytes = texts.selectExpr(
        "count(*)", "count(DISTINCT doc_id)", "coalesce(sum(length(text)), 0)"
    ).first()
    if num_docs < num_rows:
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    num_partitions = get_shuffle_partitions(texts)
    num_buckets = num_partitions * (
        total_bytes // (routing.bucket_bytes * num_partitions) + 1
    )

    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        locations = scratch.keep(locate_excerpts(texts, window, num_buckets, routing))
        spans = scratch.keep(
            _find_duplicate_spans(
                extract_excerpts(texts, locations), window, num_buckets, scratch
            )
        )
    joined = texts.join(spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    return joined.mapInArrow(
        _remove_spans_from_batches,
        f"doc_id bigint, n_bytes bigint, {_SPANS_SCHEMA}, kept binary",
    )


def _find_duplicate_spans(
    excerpts: DataFrame, window: int, num_buckets: int, scratch: ScratchSpace
) -> DataFrame:
    window_dtype = np.dtype(
        [("content", f"S{window}"), ("doc_id", "<i8"), ("start", "<u4")]
    )
    span_shuffle = RecordShuffle(_SPAN_DTYPE, num_buckets)
    window_shuffle = RecordShuffle(window_dtype, num_buckets)

    def match_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for distinct, occurrences in _iter_complete_groups(batches):
            matches = _GroupMatches(distinct, occurrences, window)
            yield _with_settled_flag(matches.repeated_spans(span_shuffle), True)
            yield from (
                _with_settled_flag(blocks, False)
                for blocks in matches.open_windows(window_shuffle)
            )

    partitioned = excerpts.repartition("home").sortWithinPartitions("home", "doc_id")
    results = scratch.keep(
        partitioned.mapInArrow(match_groups, f"{SHUFFLE_BLOCK_SCHEMA}, settled boolean")
    )
    resolved = window_shuffle.deliver(
        results.filter("NOT settled"),
        partial(_resolve_duplicate_windows, span_shuffle),
        SHUFFLE_BLOCK_SCHEMA,
    )
    duplicates = results.filter("settled").drop("settled").union(resolved)
    return span_shuffle.deliver(
        duplicates, _merge_spans, f"doc_id bigint, {_SPANS_SCHEMA}"
    )


def _with_settled_flag(blocks: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return blocks.append_column("settled", pa.repeat(settled, len(blocks)))


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list]]:
    """Yield batches of complete groups as ``(distinct, occurrences)``.

    ``distinct`` maps each ``(group_id, content)`` to an excerpt id, and ``occurrences`` lists
    ``(excerpt_id, doc_id, start)``. Input must be sorted by group and document; excerpt ids are
    assigned in that order.
    """
    rows = (
        row
        for batch in batches
        for row_slice, contents in iter_text_batches(batch["content"])
        for row in zip(
            *(
                batch[name][row_slice].to_numpy().tolist()
                for name in ("home", "doc_id", "start")
            ),
            contents,
        )
    )
    distinct, occurrences, buffered_bytes = {}, [], 0
    for _, group_rows in groupby(rows, itemgetter(0)):
        for group_id, doc_id, start, content in group_rows:
            occurrences.append(
                (distinct.setdefault((group_id, content), len(distinct)), doc_id, start)
            )
            buffered_bytes += len(content)
        if buffered_bytes >= _CHUNK_BYTES:
            yield distinct, occurrences
            distinct, occurrences, buffered_bytes = {}, [], 0
    if occurrences:
        yield distinct, occurrences


class _GroupMatches:
    """Tracks which excerpt windows also occur in an earlier document of the same group."""

    def __init__(self, distinct: dict, occurrences: list, window: int):
        group_ids, contents = zip(*distinct)
        self._window = window
        self._homes = np.array(group_ids)
        self._text = b"".join(contents)
        self._lengths = np.array([len(content) for content in contents])
        self._bounds = lengths_to_offsets(self._lengths)
        self._excerpt, self._doc_id, self._start = np.array(occurrences, np.int64).T
        first_doc_ids = self._doc_id[np.unique(self._excerpt, return_index=True)[1]]
        self._is_copy = self._doc_id > first_doc_ids[self._excerpt]

        is_window_start = np.zeros(len(self._text), bool)
        is_window_start[
            expand_ranges(self._bounds[:-1], self._lengths - window + 1)
        ] = True
        self._unmatched = is_window_start.copy()
        for subgroup_ids, is_later in _iter_comparison_rounds(
            self._homes, first_doc_ids
        ):
            self._match(subgroup_ids, is_later)
        self._matched = is_window_start & ~self._unmatched

    def repeated_spans(self, spans: RecordShuffle) -> pa.RecordBatch:
        """Pack the matched spans of each excerpt's first occurrence, plus its later copies in full."""
        doc_id, start, _, window_counts = self._place(self._matched, ~self._is_copy)
        copy_idx = np.flatnonzero(self._is_copy)
        length = np.append(
            window_counts + self._window - 1, self._lengths[self._excerpt[copy_idx]]
        )
        doc_id = np.append(doc_id, self._doc_id[copy_idx])
        start = np.append(start, self._start[copy_idx])
        return spans.pack(
            hash_rows(doc_id), doc_id=doc_id, start=start, end=start + length
        )

    def open_windows(self, windows: RecordShuffle) -> Iterator[pa.RecordBatch]:
        """Yield the unmatched windows of partial groups, bucketed by content hash."""
        occurrence_mask = ~self._is_copy & is_partial_group(self._homes)[self._excerpt]
        doc_id, start, buffer_offsets, window_counts = self._place(
            self._unmatched, occurrence_mask
        )
        words = sliding_int_view(self._text, 8)
        shape = (len(self._text) - self._window + 1,)
        contents = np.ndarray(shape, f"S{self._window}", self._text, strides=(1,))
        word_offsets = [*range(0, self._window - 8, 8), self._window - 8]
        for batch_slice in slice_by_weight(window_counts, _WINDOW_BATCH_SIZE):
            positions = expand_ranges(
                buffer_offsets[batch_slice], window_counts[batch_slice]
            )
            yield windows.pack(
                hash_rows(*(words[positions + offset] for offset in word_offsets)),
                content=contents[positions],
                doc_id=np.repeat(doc_id[batch_slice], window_counts[batch_slice]),
                start=expand_ranges(start[batch_slice], window_counts[batch_slice]),
            )

    def _match(self, subgroup_ids: np.ndarray, is_later: np.ndarray) -> None:
        """Match later excerpts against an index of the earlier ones within each subgroup.

        Already matched windows are skipped because an earlier occurrence covers them.
        """
        run_starts, window_counts = find_true_runs(self._unmatched)
        lengths = window_counts + self._window - 1
        excerpt_ids = np.searchsorted(self._bounds, run_starts, "right") - 1
        is_probe = is_later[excerpt_ids]
        starts, sizes = find_runs(
            mark_run_starts(self._homes[excerpt_ids], subgroup_ids[excerpt_ids])
        )
        has_both_sides = ~is_probe[starts] & is_probe[starts + sizes - 1]
        if not has_both_sides.any():
            return
        # Disjoint alphabets let all subgroups share one index without matching each other.
        alphabet_offsets = np.repeat(256 * np.cumsum(has_both_sides), sizes)
        is_active = np.repeat(has_both_sides, sizes)
        text = np.frombuffer(self._text, np.uint8)

        def encode_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            positions = expand_ranges(run_starts[mask], lengths[mask])
            return (
                positions,
                text[positions] + np.repeat(alphabet_offsets[mask], lengths[mask]),
                lengths[mask],
            )

        _, *references = encode_runs(is_active & ~is_probe)
        positions, *patterns = encode_runs(is_active & is_probe)
        match_lengths = RunLengthIndex(*references).matching_statistics(
            *patterns, cap=self._window
        )
        self._unmatched[positions[match_lengths == self._window]] = False

    def _place(
        self, window_mask: np.ndarray, occurrence_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Locate the runs of ``window_mask`` in the occurrences selected by ``occurrence_mask``.

        Returns arrays of document ids, document offsets, offsets in the concatenated excerpts, and
        run lengths.
        """
        run_starts, window_counts = find_true_runs(window_mask)
        first_run = np.searchsorted(run_starts, self._bounds)
        occurrence_idx = np.flatnonzero(occurrence_mask)
        excerpt_ids = self._excerpt[occurrence_mask]
        run_counts = first_run[excerpt_ids + 1] - first_run[excerpt_ids]
        run_idx = expand_ranges(first_run[excerpt_ids], run_counts)
        occurrence_idx = np.repeat(occurrence_idx, run_counts)
        start = (
            self._start[occurrence_idx]
            + run_starts[run_idx]
            - self._bounds[self._excerpt[occurrence_idx]]
        )
        return (
            self._doc_id[occurrence_idx],
            start,
            run_starts[run_idx],
            window_counts[run_idx],
        )


def _iter_comparison_rounds(
    group_ids: np.ndarray, doc_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each round, yield every excerpt's subgroup id and whether it is on the later (probe) side.

    Each pair of documents in a group is compared once. The first round compares the first document
    with all others, which finds most matches. The rest are then compared in subgroups that double
    in size each round.
    """
    doc_number = np.cumsum(mark_run_starts(group_ids, doc_ids))
    rank = (
        doc_number - np.maximum.accumulate(doc_number * mark_run_starts(group_ids)) - 1
    )
    yield np.zeros_like(rank), rank >= 0
    for bit in range(int(max(rank.max(), 0)).bit_length()):
        yield rank >> bit + 1, rank >> bit & 1 == 1


def _resolve_duplicate_windows(
    spans: RecordShuffle, windows: np.ndarray
) -> pa.RecordBatch:
    windows = windows.take(np.lexsort((windows["doc_id"], windows["content"])))
    starts, sizes = find_runs(mark_run_starts(windows["content"]))
    duplicates = windows[
        windows["doc_id"] > np.repeat(windows["doc_id"][starts], sizes)
    ]
    end = duplicates["start"] + windows.dtype["content"].itemsize
    return spans.pack(
        hash_rows(duplicates["doc_id"]),
        doc_id=duplicates["doc_id"],
        start=duplicates["start"],
        end=end,
    )


def _merge_spans(spans: np.ndarray) -> pa.RecordBatch:
    spans = spans.take(np.lexsort((spans["start"], spans["doc_id"])))
    # Shift each document into a disjoint range so that one running maximum works across all of them.
    base = np.cumsum(mark_run_starts(spans["doc_id"])) << 32
    max_end = np.maximum.accumulate(base + spans["end"])
    run_starts, run_lengths = find_runs(
        base + spans["start"] > np.append(0, max_end[:-1])
    )
    doc_id = spans["doc_id"][run_starts]
    start = spans["start"][run_starts].astype(np.int64)
    doc_starts, span_counts = find_runs(mark_run_starts(doc_id))
    merged = build_list_array(
        span_counts,
        start=start,
        end=max_end[run_starts + run_lengths - 1] - base[run_starts],
    )
    return pa.record_batch({"doc_id": doc_id[doc_starts], "spans": merged})


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_batches(batch["text"]):
            spans = batch["spans"][row_slice]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_bytes": [len(text) for text in texts],
                    "spans": spans,
                    "kept": list(map(_remove_spans, texts, spans.to_pylist())),
                }
            )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span.values()), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
