"""Aggregate a keyed log into a snapshot (one row per key) or a changelog (one row per record)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, isnull, lag, raise_error, struct, when

from keytide.operators.aggregates import Aggregates, count_records
from keytide.operators.stretches import SPLIT_ID_COL, HotKeySplits, find_hot_key_splits

# True for input records; null for seed rows, which only supply prior state to a window.
IS_RECORD_COL = "_is_record"


def compute_snapshot(
    records: DataFrame,
    keys: Sequence[str],
    aggregates: Aggregates,
    saved_state: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key with a column per aggregate, resuming from ``saved_state`` if given.

    Records are partially aggregated before the shuffle, so a hot key shuffles one row per map
    task. ``records`` may be a streaming DataFrame, in which case write the result in update mode.
    """
    return (
        _build_aggregate_inputs(records, aggregates, saved_state)
        .groupBy(*keys)
        .agg(*_build_combine_exprs(aggregates))
    )


def changelog(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Aggregates,
    saved_state: DataFrame | None = None,
    *,
    before: bool = False,
    distinct: bool = False,
    stretches: HotKeySplits | None = None,
) -> DataFrame:
    """Add a column per aggregate with the key's running value after each record is applied.

    With ``before``, ``<name>_before`` columns hold the value just before the record.
    ``saved_state`` is a snapshot to resume from. With ``distinct``, records are deduplicated on
    ``keys`` and ``order_by``. A null in the first order column raises an error.

    The records are shuffled once. A hot key is processed as independent splits, each starting
    with a seed row that aggregates all preceding splits.
    """
    if stretches is None:
        stretches = find_hot_key_splits(records, keys, order_by)
    rows = _build_aggregate_inputs(
        mark_records(records, order_by), aggregates, saved_state
    )
    group_cols = list(keys)
    if stretches:
        group_cols.append(SPLIT_ID_COL)
        rows = stretches.label(rows)
        hot_rows = rows.filter(stretches.is_hot)
        if distinct:
            hot_rows = hot_rows.dropDuplicates([*group_cols, *order_by])
        split_aggregates = hot_rows.groupBy(*group_cols).agg(
            *_build_combine_exprs(aggregates)
        )
        split_window = Window.partitionBy(*keys).orderBy(SPLIT_ID_COL)
        seeds = split_aggregates.select(
            *group_cols, *running_aggregates(aggregates, split_window, up_to=-1)
        )
        rows = rows.unionByName(seeds, allowMissingColumns=True)

    # Saved state and seed rows have null order columns, so they sort before the records.
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    if distinct:
        is_duplicate = struct(*order_by) == lag(struct(*order_by)).over(window)
        rows = rows.withColumn("_copy", col(IS_RECORD_COL) & is_duplicate).filter(
            "_copy IS NOT TRUE"
        )
    columns = [name for name in records.columns if name not in aggregates]
    columns += running_aggregates(aggregates, window)
    if before:
        columns += running_aggregates(aggregates, window, up_to=-1, suffix="_before")
    return (
        rows.select(*columns, IS_RECORD_COL).filter(IS_RECORD_COL).drop(IS_RECORD_COL)
    )


def mark_records(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``IS_RECORD_COL``, raising an error if a record's first order column is null.

    Such a record could otherwise sort before its key's seed row.
    """
    null_order_error = raise_error(
        f"a record has a null in its order column {order_by[0]}"
    )
    return records.withColumn(
        IS_RECORD_COL, when(isnull(order_by[0]), null_order_error).otherwise(True)
    )


def with_row_number(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    stretches: HotKeySplits | None = None,
) -> DataFrame:
    """Add ``output_col``, a 1-based row number per key, or across all rows if ``keys`` is empty."""
    return changelog(
        records, keys, order_by, {output_col: count_records()}, stretches=stretches
    )


def running_aggregates(
    aggregates: Aggregates, window: WindowSpec, up_to: int = 0, suffix: str = ""
) -> list[Column]:
    """Return running aggregate expressions from the start of ``window`` to row offset ``up_to``."""
    frame = window.rowsBetween(Window.unboundedPreceding, up_to)
    return [
        aggregate.combine(col(name)).over(frame).alias(name + suffix)
        for name, aggregate in aggregates.items()
    ]


def _build_aggregate_inputs(
    records: DataFrame, aggregates: Aggregates, saved_state: DataFrame | None
) -> DataFrame:
    inputs = records.withColumns(
        {name: aggregate.term for name, aggregate in aggregates.items()}
    )
    return (
        inputs
        if saved_state is None
        else inputs.unionByName(saved_state, allowMissingColumns=True)
    )


def _build_combine_exprs(aggregates: Aggregates) -> list[Column]:
    return [
        aggregate.combine(col(name)).alias(name)
        for name, aggregate in aggregates.items()
    ]
