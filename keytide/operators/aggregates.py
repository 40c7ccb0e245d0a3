"""Per-key aggregates shared by tables, changelogs and streams.

Each is associative and commutative: arrival order comes from an explicit rank, never from row
order. This lets Spark aggregate map-side, split hot keys, resume from saved state and handle
late-arriving data without changing the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when


class Aggregate(NamedTuple):
    """An aggregate whose partial results have the same type as its input."""

    term: Column
    """The per-record input expression; nulls are ignored."""
    combine: Callable[[Column], Column]
    """A Spark aggregate function that can also merge its own partial results."""


Aggregates = Mapping[str, Aggregate]


def latest(
    value: Column | str,
    order_by: Sequence[str],
    where: Column | None = None,
    *,
    sortable: bool = True,
) -> Aggregate:
    """Select the ``struct<rank, value>`` of the latest record by the ``order_by`` columns.

    Null values are not skipped, so a tombstone supersedes older values. Records that do not match
    ``where`` are ignored. Non-orderable types, such as maps, require ``sortable=False``, which
    stores and shuffles a second copy of the rank.
    """
    entry = struct(struct(*order_by).alias("rank"), _to_column(value).alias("value"))
    term = entry if where is None else when(where, entry)
    return Aggregate(term, F.max if sortable else _highest_ranked)


def total(value: Column | str) -> Aggregate:
    """Sum the non-null values; the result is null if there are none."""
    return Aggregate(_to_column(value), F.sum)


def count_records(where: Column | None = None) -> Aggregate:
    """Count the records, optionally filtered by ``where``."""
    increment = lit(1) if where is None else when(where, 1).otherwise(0)
    return Aggregate(increment.cast("bigint"), F.sum)


def greatest(value: Column | str) -> Aggregate:
    """Select the maximum value."""
    return Aggregate(_to_column(value), F.max)


def _highest_ranked(entries: Column) -> Column:
    return max_by(entries, entries["rank"])


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
