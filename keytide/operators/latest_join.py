"""Two-sided latest-value join.

Each record upserts its key's value on its own side, or deletes it if it is a tombstone, and is then
joined with the other side's current value. Unlike Spark's stream-stream join, it never matches a
record with older values and needs no time bound.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from keytide.operators.aggregates import Aggregates, latest
from keytide.operators.keyed import changelog, compute_snapshot
from keytide.operators.sides import (
    SIDE_COL,
    SIDE_RANK_COL,
    with_non_null_result,
    union_sides,
)
from keytide.operators.stretches import HotKeySplits

Joiner = Callable[[Column, Column], Column]

_UNSORTABLE_TYPES = ("map<", "variant", "interval")

_JOIN_CONDITIONS: dict[str, Joiner] = {
    "inner": lambda left, right: isnotnull(left) & isnotnull(right),
    "left": lambda left, right: isnotnull(left),
    "right": lambda left, right: isnotnull(right),
    "outer": lambda left, right: isnotnull(left) | isnotnull(right),
}


def latest_per_side(
    sides: Sequence[str], order_cols: Sequence[str], sortable: bool = True
) -> Aggregates:
    """Build a ``held_<side>`` aggregate for each side's latest record, including tombstones."""
    return {
        f"held_{side}": latest(
            side, order_cols, where=col(SIDE_COL) == side, sortable=sortable
        )
        for side in sides
    }


@dataclass(frozen=True)
class LatestJoin:
    """A latest-value join of two logs that share their key, order and value column names.

    ``how`` is ``inner``, ``left``, ``right`` or ``outer`` and determines which sides must be present
    for a row to be emitted. It may instead be a joiner: a function of the left and right values
    (either or both may be null) that returns the ``result`` column. Null results are dropped.

    ``sides`` names the two output columns that hold the current values. The left record is applied
    first when the order columns tie. Records with a null in a key column are skipped.
    """

    keys: Sequence[str]
    order: Sequence[str]
    value: str = "payload"
    how: str | Joiner = "inner"
    sides: tuple[str, str] = ("left", "right")

    def __post_init__(self) -> None:
        if not callable(self.how) and self.how not in _JOIN_CONDITIONS:
            raise ValueError(
                f"how must be a joiner or one of {list(_JOIN_CONDITIONS)}: {self.how!r}"
            )

    def updates(
        self, left: DataFrame, right: DataFrame, splits: HotKeySplits | None = None
    ) -> DataFrame:
        """Return at most one row per record, with its columns, ``side`` and both current values."""
        records = self.merge(left, right)
        aggregates = self.state(records)
        return self.results(
            changelog(records, self.keys, self.arrival, aggregates, stretches=splits)
        )

    def table(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return at most one row per key, with the final value of each side.

        ``held_<side>.rank`` contains the order columns of that side's latest record.
        """
        records = self.merge(left, right)
        return self.results(compute_snapshot(records, self.keys, self.state(records)))

    @property
    def arrival(self) -> tuple[str, ...]:
        """The columns that define arrival order in the merged log."""
        return (*self.order, SIDE_RANK_COL)

    def merge(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Union both inputs into one log and drop records with a null join key."""
        merged = union_sides(dict(zip(self.sides, (left, right))), self.value)
        for key in self.keys:
            merged = merged.filter(isnotnull(key))
        return merged

    def state(self, records: DataFrame) -> Aggregates:
        """Build the aggregates that define the per-key join state for the merged log."""
        value_types = " ".join(
            records.schema[side].dataType.simpleString() for side in self.sides
        )
        sortable = not any(type_name in value_types for type_name in _UNSORTABLE_TYPES)
        return latest_per_side(self.sides, self.order, sortable)

    def is_empty(self) -> Column:
        """Return a condition that is true when neither side of the state has a value."""
        return ~_JOIN_CONDITIONS["outer"](*self._values())

    def results(self, states: DataFrame) -> DataFrame:
        """Apply the join type or joiner in ``how`` to rows that contain the state columns."""
        values = self._values()
        joined = states.withColumns(dict(zip(self.sides, values)))
        if callable(self.how):
            return with_non_null_result(joined, self.how(*values))
        return joined.filter(_JOIN_CONDITIONS[self.how](*values))

    def _values(self) -> list[Column]:
        return [col(f"held_{side}.value") for side in self.sides]
