"""Stateful streaming that emits a result for every record.

A stateful operator on the raw records would send all of a key's records in a micro-batch to one
task, so a single hot key would bottleneck the job. Each micro-batch goes through the batch
operators instead, which split hot keys. Spark's state store sees one row per key: it provides the
batch's initial state and stores its final state.

The state is updated last, after the output, and both writes skip batches they have already
committed. A retried batch therefore reads the same state and writes no duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, struct

from keytide.operators.aggregates import Aggregate, Aggregates, greatest, latest
from keytide.operators.fold import STATE_COL, Fold, fold_changelog
from keytide.operators.keyed import changelog, running_aggregates, compute_snapshot
from keytide.operators.latest_join import LatestJoin
from keytide.operators.sides import SIDE_COL, SIDE_RANK_COL
from keytide.operators.stretches import SPLIT_ID_COL, HotKeySplits, find_hot_key_splits
from keytide.scratch import cached
from keytide.session import session_settings
from keytide.sources.quarantine import Quarantine
from keytide.sources.stored_table import BatchId
from keytide.streaming.application import Application, BatchHandler
from keytide.streaming.saved_states import SavedStates
from keytide.streaming.waiting_room import IS_LATE, WaitingRoom

_APPLIED = "_applied"

# By default a cached table keeps every shuffle partition, however few rows it has.
_COALESCE_PARTITIONS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class KeyedState(SavedStates):
    """Per-key state of an application, and the micro-batch handlers that update it.

    Use it as a context manager around the run. To chain stateful steps, give each its own ``name``
    and call one's handler from another's ``emit``.

    A record is late if a later one was already applied for its key. Earlier output is not revised:
    the record is applied on arrival and logged to ``<output>/late``, or fails a ``strict`` job.
    """

    def __init__(
        self,
        spark: SparkSession,
        app: Application,
        keys: Sequence[str],
        name: str = "state",
        *,
        forget: Column | None = None,
        strict: bool = False,
    ):
        super().__init__(spark, app, name, keys, forget)
        self._late = Quarantine(spark, app.output, strict, name="late")

    def changelog(
        self,
        order_by: Sequence[str],
        aggregates: Aggregates,
        emit: BatchHandler,
        *,
        before: bool = False,
    ) -> BatchHandler:
        """Return a handler that passes each batch's changelog to ``emit``.

        Each batch is pre-aggregated once, to one row per key or hot-key split. The lookup keys,
        each split's initial state and the updated states all derive from these partial aggregates.
        """
        state_aggs = {**aggregates, _APPLIED: greatest(struct(*order_by))}
        merge_aggs = {
            name: Aggregate(col(name), agg.combine) for name, agg in state_aggs.items()
        }

        def process_batch(records: DataFrame, batch: BatchId) -> None:
            df, group_keys = records.drop(IS_LATE), self.keys
            splits = find_hot_key_splits(df, self.keys, order_by)
            if splits:
                df = splits.label(df)
                group_keys = (*self.keys, SPLIT_ID_COL)
            with _cached_coalesced(
                compute_snapshot(df, group_keys, state_aggs)
            ) as partials:
                prior_state = self.lookup(partials, batch, reduced=True)
                self._report_late(records, prior_state, order_by, batch)
                initial = (
                    self._starts(splits, aggregates, partials, prior_state)
                    if splits
                    else prior_state
                )
                states = changelog(
                    df,
                    group_keys,
                    order_by,
                    aggregates,
                    initial,
                    before=before,
                    stretches=HotKeySplits(),
                )
                emit(states.drop(SPLIT_ID_COL), batch)
                self.update(
                    compute_snapshot(partials, self.keys, merge_aggs, prior_state),
                    batch,
                )

        return self._handler(process_batch)

    def join(self, join: LatestJoin, emit: BatchHandler) -> BatchHandler:
        """Return a handler for ``join.merge(left, right)`` batches that emits the join results."""

        def emit_results(states: DataFrame, batch: BatchId) -> None:
            emit(join.results(states), batch)

        def process_batch(records: DataFrame, batch: BatchId) -> None:
            self.changelog(join.arrival, join.state(records), emit_results)(
                records, batch
            )

        return process_batch

    def fold(
        self, order_by: Sequence[str], value_col: str, fold: Fold, emit: BatchHandler
    ) -> BatchHandler:
        """Return a handler that emits each record with the fold's ``state`` after applying it."""
        state_aggs = {
            "last": latest(STATE_COL, order_by, sortable=False),
            _APPLIED: greatest(struct(*order_by)),
        }

        def process_batch(records: DataFrame, batch: BatchId) -> None:
            prior_state = self.lookup(records, batch)
            self._report_late(records, prior_state, order_by, batch)
            df = records.drop(IS_LATE)
            with cached(
                fold_changelog(df, self.keys, order_by, value_col, fold, prior_state)
            ) as folded:
                emit(folded, batch)
                states = compute_snapshot(folded, self.keys, state_aggs, prior_state)
                self.update(
                    states.withColumn(STATE_COL, col("last.value")).drop("last"), batch
                )

        return self._handler(process_batch)

    def _handler(self, process_batch: BatchHandler) -> BatchHandler:
        def process_if_uncommitted(records: DataFrame, batch: BatchId) -> None:
            if not self.holds(batch):
                process_batch(records, batch)

        return process_if_uncommitted

    def _starts(
        self,
        splits: HotKeySplits,
        aggregates: Aggregates,
        partials: DataFrame,
        prior_state: DataFrame | None,
    ) -> DataFrame:
        """Return each split's initial state: its key's prior state merged with earlier splits."""
        # Prior state rows have a null split ID, so they sort before their key's partial aggregates.
        combined = (
            partials
            if prior_state is None
            else partials.unionByName(prior_state, allowMissingColumns=True)
        )
        prefix_aggs = running_aggregates(
            aggregates, Window.partitionBy(*self.keys).orderBy(SPLIT_ID_COL), up_to=-1
        )
        split_states = combined.filter(splits.is_hot).select(
            *self.keys, SPLIT_ID_COL, *prefix_aggs
        )
        if prior_state is None:
            return split_states
        unsplit_states = prior_state.filter(~splits.is_hot).withColumn(
            SPLIT_ID_COL, lit(0)
        )
        return split_states.unionByName(
            unsplit_states.drop(_APPLIED), allowMissingColumns=True
        )

    def _report_late(
        self,
        records: DataFrame,
        prior_state: DataFrame | None,
        order_by: Sequence[str],
        batch: BatchId,
    ) -> None:
        if IS_LATE not in records.columns or self.sent.head() is None:
            return
        candidates = records.filter(IS_LATE)
        if candidates.isEmpty():
            return
        # With eviction enabled, a key without state may have been evicted, so assume it is late.
        is_late = lit(self.forget is not None)
        if prior_state is not None:
            candidates = candidates.join(
                prior_state.select(*self.keys, _APPLIED), list(self.keys), "left"
            )
            is_late = coalesce(struct(*order_by) < col(_APPLIED), is_late)
        late_records = (
            candidates.filter(is_late)
            .select(SIDE_COL, *self.keys, *order_by)
            .drop(SIDE_RANK_COL)
        )
        self._late.append(late_records.withColumn("reason", lit("late")), batch)


def run_latest_join(
    join: LatestJoin,
    left: DataFrame,
    right: DataFrame,
    app: Application,
    emit: BatchHandler,
    *,
    position: Column | None = None,
    strict: bool = False,
) -> None:
    """Run a latest-value join on two streams and pass each batch's results to ``emit``.

    ``position`` is an integer column that is non-decreasing in the join's order; it defaults to
    the first ordering column. A key's state is evicted once both sides are deleted.
    """
    spark = left.sparkSession
    position = col(join.order[0]).cast("bigint") if position is None else position
    with KeyedState(
        spark, app, join.keys, forget=join.is_empty(), strict=strict
    ) as state:
        buffer = WaitingRoom(spark, app, join.sides, position, state.join(join, emit))
        buffer.run(join.merge(left, right))


@contextmanager
def _cached_coalesced(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` like ``cached``, letting AQE coalesce partitions to fit the data size."""
    with ExitStack() as stack:
        with session_settings(rows.sparkSession, _COALESCE_PARTITIONS_SETTINGS):
            stack.enter_context(cached(rows))
        yield rows
