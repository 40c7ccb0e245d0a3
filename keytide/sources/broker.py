"""Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from keytide.sources.codec import encode

# Flags records whose timestamp comes from the producer's clock, which may not be monotonic.
PRODUCER_TIMED = "producer_timed"

# The connector's timestampType for LogAppendTime, where the broker sets the timestamp on append.
_LOG_APPEND_TIME = 1

# Overridable defaults: start from the earliest offsets and limit how much a micro-batch caches.
_SOURCE_DEFAULTS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "20000000"}


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster.

    ``options`` are passed to Spark's Kafka connector, for example ``maxOffsetsPerTrigger`` or
    ``kafka.security.protocol``.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read a topic as a stream of raw records, adding the ``PRODUCER_TIMED`` column.

        A new application starts from the earliest offsets; a restart resumes from the checkpoint.
        """
        options = {**_SOURCE_DEFAULTS, **self._connection(), "subscribe": topic}
        return self.load(spark, options).selectExpr(
            "offset AS record_offset",
            "topic",
            "partition AS topic_partition",
            "timestamp AS record_ts",
            "key AS record_key",
            "value AS record_value",
            f"timestampType <> {_LOG_APPEND_TIME} AS {PRODUCER_TIMED}",
        )

    def publish(
        self, log: DataFrame, order_cols: Sequence[str], topic: str, kind: str
    ) -> None:
        """Publish a log's ``product_key`` and ``payload`` as JSON with at-least-once delivery.

        Kafka preserves record order only within a single producer, so all of a key's records in a
        batch are written by one task.
        """
        sorted_df = log.repartition("product_key").sortWithinPartitions(*order_cols)
        messages = encode(sorted_df, kind).selectExpr(
            "record_key AS key", "record_value AS value"
        )
        producer_defaults = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        self.save(messages, {**producer_defaults, **self._connection(), "topic": topic})

    def load(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        """Create a streaming DataFrame from the Kafka source."""
        return spark.readStream.format("kafka").options(**options).load()

    def save(self, messages: DataFrame, options: Mapping[str, str]) -> None:
        """Write ``messages`` to the Kafka sink."""
        messages.write.format("kafka").options(**options).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}
