"""A stored table with one row per key, maintained by streaming upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by, struct, xxhash64

from keytide.scratch import estimate_input_bytes
from keytide.sources.stored_table import BatchId, StoredTable

# Keys are broadcast as 8-byte hashes, so this caps the broadcast size regardless of key length.
MAX_BROADCAST_KEYS = 4_000_000

# Below this size, shuffling the table is faster than counting the lookup keys.
SMALL_TABLE_BYTES = 32 * 2**20

_COMMIT = "_commit"
_DELETED = "_deleted"


class KeyedTable:
    """A merge-on-read table: micro-batches append changed keys, reads take the latest row per key.

    After ``compact_every`` commits the table is compacted to remove superseded rows and deleted
    keys, which limits how much a read has to scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 20,
    ):
        self.keys = tuple(keys)
        self._stored = StoredTable(spark, path)
        self._compact_every = compact_every

    def holds(self, batch: BatchId) -> bool:
        """Return whether this micro-batch has already been merged."""
        return self._stored.holds(batch)

    def merge(
        self, changes: DataFrame, batch: BatchId, deleted: Column | None = None
    ) -> None:
        """Upsert ``changes`` (one row per key) and delete the keys for which ``deleted`` is true.

        Merging the same batch again is a no-op. An application's first batch overwrites the
        table.
        """
        if self.holds(batch):
            return
        head = self._stored.head()
        df = changes.withColumns(
            {
                _COMMIT: lit(head.number + 1 if head else 1).cast("bigint"),
                _DELETED: lit(False) if deleted is None else deleted.eqNullSafe(True),
            }
        )
        if head is None or batch.application not in head.batches:
            self._stored.start_over(df.filter(f"NOT {_DELETED}"), batch)
        elif head.number - head.first + 1 < self._compact_every:
            self._stored.append(df, batch)
        else:
            self._stored.start_over(
                self._newest(df.unionByName(self._stored.read())), batch
            )
            self._stored.discard_own_commits(before=head.first)

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        return self._current(self._stored.read())

    def lookup(self, keys_df: DataFrame) -> DataFrame | None:
        """Return the current rows matching ``keys_df``, which has a subset of the key columns.

        Returns None before the first merge. For up to ``MAX_BROADCAST_KEYS`` keys, a broadcast
        semi-join filters the scan so that only matching rows are shuffled; larger lookups use a
        regular join.
        """
        if self._stored.head() is None:
            return None
        df = self._stored.read()
        join_keys = keys_df.columns
        keys_df = keys_df.distinct()
        if (
            estimate_input_bytes(df) > SMALL_TABLE_BYTES
            and keys_df.count() <= MAX_BROADCAST_KEYS
        ):
            key_hashes = broadcast(
                keys_df.select(xxhash64(*join_keys).alias("_wanted"))
            )
            df = df.join(
                key_hashes, xxhash64(*join_keys) == col("_wanted"), "left_semi"
            )
        return self._current(df).join(keys_df, join_keys, "left_semi")

    def _current(self, df: DataFrame) -> DataFrame:
        head = self._stored.head()
        current_df = df if head.first == head.number else self._newest(df)
        return current_df.drop(_COMMIT, _DELETED)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_struct = struct(*(name for name in df.columns if name not in self.keys))
        latest_df = df.groupBy(*self.keys).agg(
            max_by(value_struct, _COMMIT).alias("_row")
        )
        return latest_df.select(*self.keys, "_row.*").filter(f"NOT {_DELETED}")
