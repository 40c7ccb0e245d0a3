"""A Parquet-backed topic: keyed records in numbered partitions with contiguous offsets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    expr,
    isnull,
    lit,
    max_by,
    pmod,
    xxhash64,
)

from keytide.operators.keyed import with_row_number
from keytide.operators.stretches import HotKeySplits, find_hot_key_splits
from keytide.schemas import TOPIC_COLUMNS, TOPIC_SCHEMA
from keytide.sources.codec import Codec, resolve_codec, decode, encode
from keytide.sources.stored_table import BatchId, StoredTable
from keytide.sources.tables import stream_folder

DEFAULT_PARTITIONS = 12


class TopicFolder:
    """A topic stored at ``<output>/<name>``, with its record type or codec given by ``kind``.

    Input logs must have the key columns, ``payload``, ``record_ts`` and the ordering columns.
    Records are hash-partitioned by key, so topics with equal partition counts are co-partitioned.
    The partition count does not limit parallelism: large partitions are split to assign offsets.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str,
        kind: str | Codec,
        partitions: int = DEFAULT_PARTITIONS,
    ):
        self._stored = StoredTable(spark, f"{output}/{name}", TOPIC_SCHEMA)
        self._name = name
        self.codec = resolve_codec(kind)
        self._partitions = partitions

    def replace(
        self, log_df: DataFrame, order_by: Sequence[str], like: DataFrame | None = None
    ) -> None:
        """Overwrite the topic with ``log_df``, restarting offsets at 0.

        If the log is expensive to compute, pass a DataFrame with similar keys and ordering as
        ``like`` to be sampled for skew instead.
        """
        self._stored.replace(
            self._records(log_df, order_by, [0] * self._partitions, like)
        )

    def append(
        self, log_df: DataFrame, order_by: Sequence[str], batch_id: BatchId
    ) -> None:
        """Append ``log_df`` to the topic unless ``batch_id`` has already been committed."""
        if not self._stored.holds(batch_id):
            offsets = self._end_offsets()
            self._stored.append(
                self._records(log_df, order_by, offsets),
                batch_id,
                notes={"starts": offsets},
            )

    def read(self) -> DataFrame:
        """Read the raw records."""
        return self._stored.read()

    def stream(self) -> DataFrame:
        """Stream the raw records."""
        return stream_folder(self._stored.spark, self._stored.path, TOPIC_SCHEMA)

    def read_numbered(self, row_number_col: str) -> DataFrame:
        """Read the decoded records, with a 1-based row number per key in ``row_number_col``."""
        raw_df = self.read()
        keys = ["record_key"]
        order_by = ["record_offset", "topic_partition"]
        splits = find_hot_key_splits(raw_df, keys, order_by)
        if splits:
            splits = replace(splits, is_hot=self._may_be_hot(splits) & splits.is_hot)
        numbered_df = with_row_number(
            raw_df, keys, ["record_offset"], row_number_col, splits
        )
        return decode(numbered_df, self.codec)

    def read_latest(self) -> DataFrame:
        """Read the latest decoded record for each key, i.e. the compacted view of the topic."""
        latest_value = max_by("record_value", "record_offset").alias("record_value")
        return decode(self.read().groupBy("record_key").agg(latest_value), self.codec)

    def _may_be_hot(self, splits: HotKeySplits) -> Column:
        """Build a pushdown predicate that lets Parquet skip topic partitions without hot keys.

        All records for a key are in the partition referenced by its split boundaries. Only records
        with a null key can be in any partition.
        """
        partition_ids = array_distinct(concat(*splits.levels)["topic_partition"])
        (hot_partitions,) = (
            self._stored.spark.sql("VALUES (0)").select(partition_ids).first()
        )
        return col("topic_partition").isin(hot_partitions) | isnull("record_key")

    def _records(
        self,
        log_df: DataFrame,
        order_by: Sequence[str],
        start_offsets: list[int],
        like: DataFrame | None = None,
    ) -> DataFrame:
        partition = pmod(xxhash64(*self.codec.keys), lit(self._partitions)).cast("int")
        assigned_df = log_df.withColumn("topic_partition", partition)
        sample_df = (
            assigned_df
            if like is None
            else like.withColumn("topic_partition", partition)
        )
        splits = find_hot_key_splits(sample_df, ["topic_partition"], order_by)
        numbered_df = with_row_number(
            assigned_df, ["topic_partition"], order_by, "_place", splits
        )
        start_sql = f"array({', '.join(f'{offset}L' for offset in start_offsets)})[topic_partition]"
        records_df = numbered_df.withColumns(
            {
                "topic": lit(self._name),
                "record_offset": expr(f"{start_sql} + _place - 1"),
            }
        )
        return encode(records_df, self.codec).select(*TOPIC_COLUMNS)

    def _end_offsets(self) -> list[int]:
        """Return the next offset for each partition, reading only the latest commit."""
        head = self._stored.head()
        offsets = [0] * self._partitions
        if head is None:
            return offsets
        offsets = list(head.notes.get("starts", offsets))
        if len(offsets) != self._partitions:
            raise ValueError(
                f"{self._name} has {len(offsets)} partitions, not {self._partitions}"
            )
        by_partition = self._stored.read([head.number]).groupBy("topic_partition")
        for partition, max_offset in by_partition.agg(F.max("record_offset")).collect():
            offsets[partition] = max_offset + 1
        return offsets
