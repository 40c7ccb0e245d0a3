"""A table that deduplicates topic records, no matter how late a duplicate arrives."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    floor,
    lit,
    log2,
    try_element_at,
    when,
)

from keytide.scratch import cached
from keytide.sources.stored_table import BatchId, StoredTable


class DeduplicatedRecordStore:
    """A store of records deduplicated by ``partition_cols`` and ``record_offset``.

    Duplicates are detected against the table itself, so there is no growing streaming state. Each
    commit records the high-water mark (highest offset so far) of each partition. A batch above
    those marks needs no lookup; otherwise only the commits that may contain its offsets are read.
    """

    def __init__(self, spark: SparkSession, path: str, partition_cols: Sequence[str]):
        self.table = StoredTable(spark, path)
        self._partition = concat_ws("/", *partition_cols)
        self._identity = [*partition_cols, "record_offset"]

    @contextmanager
    def admit(
        self, df: DataFrame, batch: BatchId, stored_cols: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield the rows of ``df``, deduplicated within the batch and against earlier batches.

        Their ``stored_cols`` are appended to the table. A retried batch yields the same rows.
        """
        head = self.table.head()
        prev_commit = head.number - self.table.holds(batch) if head else 0
        metadata = (
            self.table.commit(prev_commit).notes
            if prev_commit
            else {"ends": {}, "backfills": []}
        )
        ranges = self._spans(df, metadata["ends"])
        overlapping = [r for r in ranges if r.age is not None]
        if overlapping:
            seen_df = self.table.read(
                self._commits_with(overlapping, prev_commit, metadata["backfills"])
            )
            df = df.join(seen_df, self._identity, "left_anti")

        with cached(df.dropDuplicates(self._identity)) as new_df:
            ranges = self._spans(new_df, metadata["ends"]) if overlapping else ranges
            metadata = _build_commit_metadata(metadata, ranges, prev_commit + 1)
            self.table.append(new_df.select(*stored_cols), batch, notes=metadata)
            yield new_df

    def add(self, df: DataFrame, batch: BatchId) -> None:
        """Append the rows of ``df`` that are not already in the table, keeping all columns."""
        with self.admit(df, batch, df.columns):
            pass

    def last_offsets(self, commit: int) -> dict[str, int]:
        """Return the highest offsets as of a commit, keyed by partition values joined with ``/``."""
        return self.table.commit(commit).notes["ends"]

    def _spans(self, df: DataFrame, max_offsets: dict[str, int]) -> list[Row]:
        """Bucket offsets into at most 65 ranges per partition, by lag behind its high-water mark."""
        offset_map = create_map(*map(lit, chain(*max_offsets.items()))).cast(
            "map<string,bigint>"
        )
        lag = try_element_at(offset_map, self._partition).cast("decimal(20)") - col(
            "record_offset"
        )
        lag_bucket = when(lag >= 0, floor(log2(lag + 1)))
        grouped = df.groupBy(
            self._partition.alias("partition"), lag_bucket.alias("age")
        )
        low = F.min("record_offset").alias("low")
        high = F.max("record_offset").alias("high")
        return grouped.agg(low, high).collect()

    def _commits_with(
        self, ranges: list[Row], last_commit: int, backfills: list[int]
    ) -> list[int]:
        """Return commits that advanced a high-water mark through ``ranges`` or backfilled them."""

        def find_first_commit(partition: str, offset: int) -> int:
            def reaches_offset(commit: int) -> bool:
                return self.last_offsets(commit).get(partition, offset - 1) >= offset

            return bisect_left(range(last_commit + 1), True, lo=1, key=reaches_offset)

        commits = set()
        for partition, _, low, high in ranges:
            start = find_first_commit(partition, low)
            end = find_first_commit(partition, high)
            commits.update(range(start, end + 1))
            for commit_number in backfills:
                backfilled = self.table.commit(commit_number).notes["filled"]
                if any(
                    name == partition and a <= high and low <= b
                    for name, a, b in backfilled
                ):
                    commits.add(commit_number)
        return sorted(commits)


def _build_commit_metadata(
    previous: dict, ranges: list[Row], commit_number: int
) -> dict:
    backfilled = [(r.partition, r.low, r.high) for r in ranges if r.age is not None]
    return {
        "ends": previous["ends"]
        | {r.partition: r.high for r in ranges if r.age is None},
        "filled": backfilled,
        "backfills": (
            [*previous["backfills"], commit_number]
            if backfilled
            else previous["backfills"]
        ),
    }
