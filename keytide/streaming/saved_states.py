"""Per-key access to Spark's state store, for code that runs on whole micro-batches.

A batch looks up the keys it contains, then upserts their new state. Lookups and updates are both
sent to a stateful query, so the cost of a batch does not depend on the total number of keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keytide.functions.exact_json import from_exact_json, to_exact_json
from keytide.sources.stored_table import BatchId, StoredTable
from keytide.streaming.application import Application
from keytide.streaming.relay import Relay


class SavedStates(Relay):
    """Per-key state for one step of an application.

    By default the state is kept in a streaming aggregation, which cannot evict keys. If an eviction
    condition is given in ``forget``, ``applyInPandasWithState`` is used instead, at the cost of one
    Python call per key in each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        app: Application,
        name: str,
        keys: Sequence[str],
        forget: Column | None = None,
    ):
        super().__init__(
            spark,
            app,
            name,
            _aggregate_state if forget is None else _update_state_with_eviction,
            self._answer,
        )
        self.keys, self.forget = tuple(keys), forget
        self._app = app
        self._answers = StoredTable(spark, f"{app.home(spark)}/{name}-answers")
        self._asking: BatchId | None = None

    def holds(self, batch: BatchId) -> bool:
        """Return whether the state update for ``batch`` has been committed."""
        return self.sent.holds(batch)

    def lookup(
        self, records: DataFrame, batch: BatchId, *, reduced: bool = False
    ) -> DataFrame | None:
        """Return the state that earlier batches saved for the keys in ``records``, if any.

        Duplicate requests for a key return a single row, so records that are already
        ``reduced`` to about one per key are sent without a deduplication shuffle.
        """
        if self.sent.head() is None:
            return None
        self._asking = batch
        request_batch = lit(batch.number).cast("bigint").alias("asked")
        requests = records.select(struct(*self.keys).alias("key"), request_batch)
        requests = requests if reduced else requests.distinct()
        aligned_requests = (
            self.sent.read().limit(0).unionByName(requests, allowMissingColumns=True)
        )
        self.send(
            aligned_requests, BatchId(f"{batch.application}:lookup", batch.number)
        )
        self.catch_up()
        if not self._app.is_running(self.sent.spark):
            # This is the last batch; the next run applies its update along with its first lookup.
            # A query left running would start the update, be interrupted and have to redo it.
            self.stop()
        return self._answers.read() if self._answers.holds(batch) else None

    def update(self, states: DataFrame, batch: BatchId) -> None:
        """Upsert the state of each key in ``states``, evicting keys that match ``forget``."""
        state = struct(*(name for name in states.columns if name not in self.keys))
        if self.forget is not None:
            state = when(~self.forget.eqNullSafe(True), state)
        updates = states.select(
            struct(*self.keys).alias("key"),
            state.alias("state"),
            lit(batch.number).cast("bigint").alias("changed"),
            lit(None).cast("bigint").alias("asked"),
        )
        self.send(updates, batch)

    def _answer(self, responses: DataFrame, _: BatchId) -> None:
        batch = self._asking
        matched = responses.where((col("asked") == batch.number) & isnotnull("state"))
        if not self._answers.holds(batch) and not matched.isEmpty():
            self._answers.start_over(matched.select("key.*", "state.*"), batch)
            self._answers.discard_own_commits()


def _aggregate_state(messages: DataFrame) -> DataFrame:
    latest_states = messages.groupBy("key").agg(
        max_by("state", "changed").alias("state"),
        F.max("changed").alias("changed"),
        F.max("asked").alias("asked"),
    )
    return latest_states.where("asked > changed")


def _update_state_with_eviction(messages: DataFrame) -> DataFrame:
    # Serialize to JSON so that keys and states of any type round-trip through pandas unchanged.
    serialized = messages.withColumns(
        {name: to_exact_json(col(name)) for name in ("key", "state")}
    )
    responses = serialized.groupBy("key").applyInPandasWithState(
        _process_key_messages,
        "key string, state string, asked bigint",
        "state string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    types = {name: messages.schema[name].dataType for name in ("key", "state")}
    return responses.withColumns(
        {name: from_exact_json(col(name), types[name]) for name in types}
    )


def _process_key_messages(
    key: tuple[str], frames: Iterator[pd.DataFrame], held: GroupState
) -> Iterator[pd.DataFrame]:
    messages = [message for frame in frames for message in frame.to_numpy().tolist()]
    updates = {
        update_batch: state
        for _, state, update_batch, _ in messages
        if pd.notna(update_batch)
    }
    request_batches = [
        int(request_batch) for *_, request_batch in messages if pd.notna(request_batch)
    ]
    if updates and updates[max(updates)] is None:
        held.remove()
    elif updates:
        held.update((updates[max(updates)],))
    if request_batches and held.exists:
        yield pd.DataFrame(
            {"key": key, "state": held.get, "asked": max(request_batches)}
        )
