"""The three available-to-promise rules, shared by the batch jobs and the streaming services.

All three compute stock minus orders per key and differ in which stock and orders they use:

==========  ==========================  ==============  =================
Rule        Stock                       Orders          Tombstone
==========  ==========================  ==============  =================
cumulative  latest by check time        sum of all      skipped
merged      last to arrive              last to arrive  invalid input
symmetric   last to arrive              last to arrive  deletes its side
==========  ==========================  ==============  =================
"""

from __future__ import annotations

import enum
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from keytide.functions.payloads import project_availability
from keytide.operators.aggregates import Aggregate, Aggregates, latest, total
from keytide.operators.keyed import changelog, compute_snapshot
from keytide.operators.latest_join import latest_per_side
from keytide.operators.sides import with_non_null_result
from keytide.schemas import KEY, ORDER, SIDES, STOCK
from keytide.sources.logs import LOG_ORDER


class Tombstones(enum.Enum):
    """How a rule handles tombstones (records with a null value)."""

    SKIP = enum.auto()
    REJECT = enum.auto()
    DELETE = enum.auto()


@dataclass(frozen=True)
class Rule:
    """A rule for computing projections from a merged log of stock readings and orders."""

    name: str
    tombstones: Tombstones
    state: Callable[[Sequence[str]], Aggregates]
    """Builds the ``held_stock`` and ``held_order`` aggregates from the ordering columns."""
    sums_orders: bool
    """Whether ``held_order`` is a total rather than the last order."""

    def projection(self, suffix: str = "") -> Column:
        """Build ``struct<product, quantity>`` from the state columns; null if there is no stock."""
        order_quantity_col = f"held_order{suffix}" + (
            "" if self.sums_orders else ".value.quantity"
        )
        return project_availability(
            col(f"held_stock{suffix}.value"), col(order_quantity_col)
        )

    def projected(self, states: DataFrame) -> DataFrame:
        """Add a ``projection`` column and drop states that have no stock reading."""
        return with_non_null_result(states, self.projection(), "projection")

    def table(self, records: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
        """Return the current ``product`` and ``quantity`` of each key with stock in a merged log.

        The sides are aggregated separately so that a sum can use hash aggregation instead of a
        sort. Both results are partitioned by key, so joining them adds no shuffle.
        """
        aggs = self.state(["seq"])
        stock, orders = (
            compute_snapshot(
                records.filter(col("side") == side), keys, {agg_name: aggs[agg_name]}
            )
            for side, agg_name in ((STOCK, "held_stock"), (ORDER, "held_order"))
        )
        return self.projected(stock.join(orders, list(keys), "left")).select(
            *keys, "projection.*"
        )

    def updates(self, records: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
        """Return ``product`` and ``quantity`` after each record that leaves its key with stock."""
        states = changelog(records, keys, LOG_ORDER, self.state(["seq"]))
        return self.projected(states).select("side", "seq", *keys, "projection.*")


def latest_reading(reading_col: str, order: Sequence[str] = ("seq",)) -> Aggregate:
    """Build an aggregate for the latest reading by check time; ties go to the later arrival."""
    return latest(
        reading_col, [f"{reading_col}.checked_at", *order], where=isnotnull(reading_col)
    )


def _latest_stock_and_order_total(order: Sequence[str]) -> Aggregates:
    return {
        "held_stock": latest_reading(STOCK, order),
        "held_order": total("order.quantity"),
    }


def _last_stock_and_last_order(order: Sequence[str]) -> Aggregates:
    return latest_per_side(SIDES, order)


CUMULATIVE = Rule(
    "cumulative", Tombstones.SKIP, _latest_stock_and_order_total, sums_orders=True
)
MERGED = Rule(
    "merged", Tombstones.REJECT, _last_stock_and_last_order, sums_orders=False
)
SYMMETRIC = Rule(
    "symmetric", Tombstones.DELETE, _last_stock_and_last_order, sums_orders=False
)

RULES = {rule.name: rule for rule in (CUMULATIVE, MERGED, SYMMETRIC)}
