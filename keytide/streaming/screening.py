"""Run services on topics that are decoded once, then validated and deduplicated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros, when

from keytide.operators.aggregates import Aggregate, Aggregates, greatest
from keytide.operators.keyed import changelog, compute_snapshot
from keytide.schemas import KEY, SIDES
from keytide.scratch import cached
from keytide.sources.broker import PRODUCER_TIMED
from keytide.sources.quarantine import Quarantine
from keytide.sources.seen_records import DeduplicatedRecordStore
from keytide.sources.stored_table import BatchId, StoredTable
from keytide.sources.topics import (
    PARTITION_ID,
    RECORD_ID,
    TOPIC_ORDER,
    filter_valid_keyed_records,
    get_rejected_records,
    prune_raw_bytes,
)
from keytide.streaming.application import Application, BatchHandler
from keytide.streaming.per_record import KeyedState
from keytide.streaming.relay import Relay
from keytide.streaming.waiting_room import WaitingRoom

# Subdirectories of an application's home directory.
SEEN, TABLE = "seen", "table"


@dataclass(frozen=True)
class TopicService:
    """An application that consumes a stream of ``decoded`` topic records.

    Each micro-batch is validated first, so a strict ``quarantine`` fails the job before anything
    from the offending batch is published. Each invalid record is quarantined only once.
    """

    app: Application
    decoded: DataFrame
    quarantine: Quarantine
    keys: Sequence[str] = KEY
    sides: Sequence[str] = SIDES

    def keep_table(
        self,
        aggregates: Aggregates,
        handler: BatchHandler,
        *,
        sums: bool,
        where: str = "true",
    ) -> None:
        """Aggregate records matching ``where`` and pass each batch's updated rows to ``handler``.

        Duplicates do not affect latest values, so valid records are deduplicated only for ``sums``.
        """
        merge_aggs = {
            name: Aggregate(col(name), agg.combine) for name, agg in aggregates.items()
        }

        def merge_partials(partials: DataFrame) -> DataFrame:
            return compute_snapshot(partials, self.keys, merge_aggs)

        def send_partials(records: DataFrame, batch: BatchId) -> None:
            relay.send(
                compute_snapshot(records.filter(where), self.keys, aggregates), batch
            )
            relay.catch_up()

        with Relay(
            self.decoded.sparkSession, self.app, TABLE, merge_partials, handler
        ) as relay:
            self.app.run(
                prune_raw_bytes(self.decoded),
                self._screen(send_partials, count_once=sums),
            )

    def answer_each_record(self, aggregates: Aggregates, emit: BatchHandler) -> None:
        """Pass the changelog of the aggregates to ``emit``, in arrival order across the topics."""
        spark = self.decoded.sparkSession
        with KeyedState(
            spark, self.app, self.keys, strict=self.quarantine.strict
        ) as state:
            handler = state.changelog(TOPIC_ORDER, aggregates, emit)
            position = unix_micros("record_ts")
            buffer = WaitingRoom(
                spark, self.app, self.sides, position, handler, ["topic_partition"]
            )
            buffer.run(prune_raw_bytes(self.decoded), self._screen)

    def _screen(self, handler: BatchHandler, count_once: bool = True) -> BatchHandler:
        spark = self.decoded.sparkSession
        dedup_store = DeduplicatedRecordStore(
            spark, f"{self.app.home(spark)}/{SEEN}", PARTITION_ID
        )
        if PRODUCER_TIMED in self.decoded.columns:
            handler = self._with_rising_times(handler)

        def deduplicate_and_validate(records: DataFrame, batch: BatchId) -> None:
            dedup_input = (
                records if count_once else records.filter("reason IS NOT NULL")
            )
            with dedup_store.admit(dedup_input, batch, RECORD_ID) as new_records:
                self.quarantine.append(get_rejected_records(new_records), batch)
                handler(
                    filter_valid_keyed_records(
                        new_records if count_once else records, self.keys
                    ),
                    batch,
                )

        return deduplicate_and_validate

    def _with_rising_times(self, handler: BatchHandler) -> BatchHandler:
        """Wrap ``handler`` to replace producer timestamps with the partition's running maximum."""
        spark = self.decoded.sparkSession
        max_ts_table = StoredTable(spark, f"{self.app.home(spark)}/clocks")
        max_ts_agg = {"clock": greatest("record_ts")}
        monotonic_ts = when(col(PRODUCER_TIMED), col("clock")).otherwise(
            col("record_ts")
        )

        def adjust_timestamps(records: DataFrame, batch: BatchId) -> None:
            if max_ts_table.holds(batch):
                return
            prior_state = max_ts_table.read() if max_ts_table.head() else None
            with_max_ts = changelog(
                records, PARTITION_ID, ["record_offset"], max_ts_agg, prior_state
            )
            with cached(
                with_max_ts.withColumn("record_ts", monotonic_ts).drop("clock")
            ) as adjusted:
                handler(adjusted, batch)
            max_ts_table.start_over(
                compute_snapshot(records, PARTITION_ID, max_ts_agg, prior_state), batch
            )
            max_ts_table.discard_own_commits()

        return adjust_timestamps
