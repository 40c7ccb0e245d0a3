"""Order-dependent folds with a user-defined Python step function.

Prefer ``keytide.operators.aggregates`` for associative logic, as it stays inside the JVM. Use a
fold for non-associative logic, such as accepting an order only while stock is available.

Spark partitions and sorts the records, and the fold iterates over Arrow batches holding one state
at a time, so memory use does not grow with a key's record count. The result always matches a
single sequential pass. A hot key is processed as parallel splits wherever their initial states can
be determined:

- a fold with ``resets`` is split at the reset records and takes one pass;
- a fold with ``merge`` runs on each split from ``start`` and merges the results, in two passes;
- any other fold runs speculatively on each split, first from ``start`` and then from the previous
  split's result. As long as both runs agree, the state has converged and the results are correct.
  The key's remaining records form a single split in the third and final pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DataType

from keytide.functions.exact_json import to_exact_json
from keytide.operators.keyed import IS_RECORD_COL, mark_records
from keytide.operators.stretches import SPLIT_ID_COL, find_hot_key_splits
from keytide.scratch import cached, checkpointed

STATE_COL = "state"


@dataclass(frozen=True)
class Fold:
    """An initial state and a step function, ``step(state, value) -> state``.

    Both use plain Python values, with dicts for structs and maps. ``step`` must be deterministic
    and must return a new state rather than mutate its input. It may be called with a speculative
    state; an exception fails the job only if it is raised for the actual state.
    """

    state_type: DataType | str
    start: Any
    step: Callable[[Any, Any], Any]
    resets: Callable[[Column], Column] | None = None
    """A predicate on the value column, true where the step's result is independent of the state."""
    merge: Callable[[Any, Any], Any] | None = None
    """Merges the independently computed states of two consecutive ranges of records."""
    sees_key: bool = False
    """Whether ``step`` receives a dict of ``key`` and ``value`` instead of just the value."""

    @classmethod
    def reducing(
        cls, value_type: DataType | str, combine: Callable[[Any, Any], Any]
    ) -> Fold:
        """Create a fold that starts from the first value, then applies ``combine(acc, value)``."""
        return cls(
            value_type, None, lambda acc, x: x if acc is None else combine(acc, x)
        )

    @classmethod
    def aggregating(
        cls,
        state_type: DataType | str,
        start: Any,
        add: Callable[[Any, Any, Any], Any],
        merge: Callable[[Any, Any], Any] | None = None,
    ) -> Fold:
        """Create a fold from ``add(key, value, state)``. A composite key is passed as a dict."""

        def step(state: Any, record: dict) -> Any:
            return add(record["key"], record["value"], state)

        return cls(state_type, start, step, merge=merge, sees_key=True)


def fold_changelog(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    fold: Fold,
    saved_state: DataFrame | None = None,
) -> DataFrame:
    """Add ``state`` to each record: its key's state after applying the step to ``value_col``.

    ``saved_state`` has the key columns and ``state``; its keys resume from that state instead of
    ``fold.start``. A null in the first order column raises an error.
    """
    fold_pass = _FoldPass(keys, order_by, value_col, fold)
    steps = fold_pass.steps(_build_independent_splits(records, saved_state, fold_pass))
    return steps.filter(IS_RECORD_COL).select(*records.columns, STATE_COL)


def fold_table(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    fold: Fold,
    saved_state: DataFrame | None = None,
) -> DataFrame:
    """Return each key's final ``state`` and ``records`` count; other states stay in Python."""
    fold_pass = _FoldPass(keys, order_by, value_col, fold)
    projected = records.select(*dict.fromkeys([*keys, *order_by, value_col]))
    final_states = fold_pass.outcomes(
        _build_independent_splits(projected, saved_state, fold_pass)
    )
    if SPLIT_ID_COL not in final_states.columns:
        return final_states
    return final_states.groupBy(*keys).agg(
        max_by(STATE_COL, SPLIT_ID_COL).alias(STATE_COL),
        F.sum("records").alias("records"),
    )


def get_final_states(
    changelog: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's final ``state`` from a fold changelog, for use as ``saved_state``."""
    return changelog.groupBy(*keys).agg(
        max_by(STATE_COL, struct(*order_by)).alias(STATE_COL)
    )


@dataclass(frozen=True)
class _FoldPass:
    """One pass of a fold over each key, or over each split if the rows have split ids.

    Seed rows have null order columns, so they sort before the records and initialize the state.
    """

    keys: Sequence[str]
    order: Sequence[str]
    value: str
    fold: Fold

    def steps(self, rows: DataFrame) -> DataFrame:
        """Return each row with the state after processing it."""
        return self._run(rows, {"_wanted": lit(True)})

    def outcomes(self, rows: DataFrame) -> DataFrame:
        """Return each group's final state and ``records`` count."""
        window = Window.partitionBy(*self._groups(rows)).orderBy(*self.order)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        helper_cols = {
            "_wanted": lead(lit(False), default=True).over(window),
            "_records": count(IS_RECORD_COL).over(running_window),
        }
        last_rows = self._run(rows, helper_cols)
        return last_rows.select(
            *self._groups(rows), STATE_COL, col("_records").alias("records")
        )

    def _groups(self, rows: DataFrame) -> list[str]:
        return (
            [*self.keys, SPLIT_ID_COL]
            if SPLIT_ID_COL in rows.columns
            else list(self.keys)
        )

    def _run(self, rows: DataFrame, helper_cols: dict[str, Column]) -> DataFrame:
        group_cols, value_col = self._groups(rows), self.value
        helper_cols["_opens"] = (
            row_number().over(Window.partitionBy(*group_cols).orderBy(*self.order)) == 1
        )
        if self.fold.sees_key:
            key = col(self.keys[0]) if len(self.keys) == 1 else struct(*self.keys)
            helper_cols["_keyed"] = struct(
                key.alias("key"), col(value_col).alias("value")
            )
            value_col = "_keyed"
        sorted_rows = rows.withColumns(helper_cols).sortWithinPartitions(
            *group_cols, *self.order
        )
        start, step = self.fold.start, self.fold.step

        def fold_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            state = start
            for batch in batches:
                seed_mask = batch[IS_RECORD_COL].is_null()
                seeds = iter(_to_pylist(batch[STATE_COL].filter(seed_mask)))
                values = iter(_to_pylist(batch[value_col].filter(pc.invert(seed_mask))))
                states = []
                for is_first, is_seed in zip(
                    _to_pylist(batch["_opens"]), _to_pylist(seed_mask)
                ):
                    state = (
                        next(seeds)
                        if is_seed
                        else step(start if is_first else state, next(values))
                    )
                    states.append(state)
                if batch["_wanted"].false_count:
                    states = list(compress(states, _to_pylist(batch["_wanted"])))
                    batch = batch.filter(batch["_wanted"])
                state_index = batch.schema.get_field_index(STATE_COL)
                yield batch.set_column(
                    state_index, STATE_COL, pa.array(states, batch[STATE_COL].type)
                )

        return sorted_rows.mapInArrow(fold_partition, sorted_rows.schema)


def _to_pylist(array: pa.Array) -> list:
    """Convert an Arrow array to a list, via NumPy when lossless as that is several times faster."""
    if array.null_count == 0 and pa.types.is_struct(array.type):
        names = [field.name for field in array.type]
        return [dict(zip(names, row)) for row in zip(*map(_to_pylist, array.flatten()))]
    if array.null_count == 0 and array.type in (
        pa.bool_(),
        pa.int64(),
        pa.float64(),
        pa.string(),
    ):
        return array.to_numpy(zero_copy_only=False).tolist()
    return array.to_pylist(maps_as_pydicts="strict")


def _build_independent_splits(
    records: DataFrame, saved_state: DataFrame | None, walk: _FoldPass
) -> DataFrame:
    """Return the records and seed rows in groups that can be folded independently."""
    splits = find_hot_key_splits(records, walk.keys, walk.order)
    if splits and walk.fold.resets:
        splits = splits.moved_to(records, walk.fold.resets(col(walk.value)))
    rows = _with_empty_state(records, walk)
    if saved_state is not None:
        rows = rows.unionByName(
            saved_state.select(*walk.keys, STATE_COL), allowMissingColumns=True
        )
    if not splits:
        return rows
    rows = splits.label(rows)
    if walk.fold.resets:
        return rows
    required_cols = dict.fromkeys(
        [*walk.keys, SPLIT_ID_COL, *walk.order, walk.value, STATE_COL, IS_RECORD_COL]
    )
    hot_rows = rows.filter(splits.is_hot).select(*required_cols)
    return (_seed_by_merging if walk.fold.merge else _seed_by_speculation)(
        rows, hot_rows, walk
    )


def _with_empty_state(records: DataFrame, walk: _FoldPass) -> DataFrame:
    null_state = lit(None).cast(walk.fold.state_type)
    return mark_records(records, walk.order).withColumn(STATE_COL, null_state)


def _to_next_split_seeds(final_states: DataFrame, keys: Sequence[str]) -> DataFrame:
    next_split_id = lead(SPLIT_ID_COL).over(
        Window.partitionBy(*keys).orderBy(SPLIT_ID_COL)
    )
    return final_states.select(
        *keys, next_split_id.alias(SPLIT_ID_COL), STATE_COL
    ).filter(isnotnull(SPLIT_ID_COL))


def _seed_by_merging(rows: DataFrame, hot: DataFrame, walk: _FoldPass) -> DataFrame:
    merge_fold = Fold.reducing(walk.fold.state_type, walk.fold.merge)
    merge_pass = _FoldPass(walk.keys, ["_place"], "_part", merge_fold)
    partial_states = walk.outcomes(hot).withColumnsRenamed(
        {SPLIT_ID_COL: "_place", STATE_COL: "_part"}
    )
    merged = merge_pass.steps(
        _with_empty_state(partial_states, merge_pass)
    ).withColumnRenamed("_place", SPLIT_ID_COL)
    return rows.unionByName(
        _to_next_split_seeds(merged, walk.keys), allowMissingColumns=True
    )


def _seed_by_speculation(rows: DataFrame, hot: DataFrame, walk: _FoldPass) -> DataFrame:
    speculative_pass = replace(walk, fold=_with_error_guard(walk.fold))
    key = struct(*walk.keys)
    state_json = to_exact_json(col(STATE_COL))
    with cached(
        hot.withColumn(STATE_COL, when(isnull(IS_RECORD_COL), struct(STATE_COL)))
    ) as wrapped:
        first_run = checkpointed(speculative_pass.outcomes(wrapped))
        seeds = _to_next_split_seeds(first_run, walk.keys)
        second_run = speculative_pass.outcomes(
            wrapped.unionByName(seeds, allowMissingColumns=True)
        )
        states_match = (count(state_json) == 2) & (
            F.min(state_json) == F.max(state_json)
        )
        comparisons = (
            first_run.union(second_run)
            .groupBy(key.alias("_key"), SPLIT_ID_COL)
            .agg(states_match.alias("ok"))
        )
        # The first split where the runs differ still has a valid seed; later seeds are unreliable.
        split_limits = (
            comparisons.filter("NOT ok")
            .groupBy("_key")
            .agg(F.min(SPLIT_ID_COL).alias("_limit"))
        )
        split_limits = checkpointed(split_limits)

    unwrapped_seeds = seeds.withColumn(STATE_COL, col(STATE_COL)[STATE_COL])
    seeded = rows.unionByName(unwrapped_seeds, allowMissingColumns=True)
    # Safe to broadcast: at most one limit per split boundary, and the boundary count is bounded.
    joined = seeded.join(broadcast(split_limits), key == col("_key"), "left")
    capped_split_id = least(SPLIT_ID_COL, "_limit")
    valid_rows = joined.filter(
        col(IS_RECORD_COL) | (col(SPLIT_ID_COL) == capped_split_id)
    )
    return valid_rows.withColumn(SPLIT_ID_COL, capped_split_id).drop("_key", "_limit")


def _with_error_guard(fold: Fold) -> Fold:
    """Wrap the fold's state in a struct that becomes permanently null once a step raises."""
    step = fold.step

    def try_step(wrapped_state: dict | None, value: Any) -> dict | None:
        try:
            return wrapped_state and {STATE_COL: step(wrapped_state[STATE_COL], value)}
        except Exception:
            return None

    return replace(fold, start={STATE_COL: fold.start}, step=try_step)
