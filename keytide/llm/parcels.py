"""Shuffle small fixed-width records in packed binary blocks.

Spark's per-row overhead dominates for records of about a dozen bytes, so each task serializes its
records for a bucket into one binary value. Buckets may outnumber tasks: the bucket count bounds
task memory usage, while the session's shuffle partition count determines parallelism.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keytide.llm.arrays import mark_run_starts, lengths_to_offsets, find_runs
from keytide.llm.groups import get_shuffle_partitions

SHUFFLE_BLOCK_SCHEMA = "bucket int, records binary"


@dataclass(frozen=True)
class RecordShuffle:
    """A shuffle that hash-partitions NumPy records of one ``dtype`` into ``buckets``."""

    dtype: np.dtype
    buckets: int

    def pack(self, hashes: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Serialize records into one row per bucket, bucketing by the upper 32 bits of ``hashes``."""
        bucket_ids = ((hashes >> 32) % self.buckets).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        records = np.empty(len(order), self.dtype)
        for name in self.dtype.names:
            records[name] = fields[name][order]
        starts, counts = find_runs(mark_run_starts(bucket_ids[order]))
        offsets = (lengths_to_offsets(counts) * self.dtype.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
        return pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]].astype(np.int32),
                "records": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            }
        )

    def deliver(
        self,
        blocks: DataFrame,
        handler: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed blocks and call ``handler`` once per non-empty bucket with all its records."""

        def process_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, buffers in groupby(_iter_bucket_buffers(batches), itemgetter(0)):
                yield handler(
                    np.frombuffer(b"".join(data for _, data in buffers), self.dtype)
                )

        num_partitions = get_shuffle_partitions(blocks)
        shuffled = blocks.select("bucket", "records").repartitionById(
            num_partitions, col("bucket") % num_partitions
        )
        return shuffled.sortWithinPartitions("bucket").mapInArrow(
            process_buckets, schema
        )


def _iter_bucket_buffers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Buffer]]:
    for batch in batches:
        bucket_ids = batch["bucket"].to_numpy()
        records = batch["records"].cast(pa.large_binary())
        _, offsets, data = records.buffers()
        offsets = np.frombuffer(offsets, np.int64)[records.offset :]
        for start, count in zip(*find_runs(mark_run_starts(bucket_ids))):
            yield bucket_ids[start], data[offsets[start] : offsets[start + count]]
