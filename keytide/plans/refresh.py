"""Incrementally refresh the cumulative tables with scheduled batch loads of new records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from keytide.operators.aggregates import greatest, latest
from keytide.operators.keyed import compute_snapshot
from keytide.operators.sides import union_sides
from keytide.plans.rules import CUMULATIVE
from keytide.schemas import KEY, ORDER, STOCK
from keytide.scratch import cached, new_scratch_path
from keytide.sources.logs import Logs
from keytide.sources.stored_table import StoredTable, save_table
from keytide.sources.tables import read_table, stream_table

DEFAULT_LOAD_STARTS = (
    datetime(2024, 4, 1, tzinfo=timezone.utc),
    datetime(2024, 4, 22, tzinfo=timezone.utc),
)


class SavedTables(NamedTuple):
    """Stock and order snapshots from which the cumulative rule can resume.

    In both tables, ``seq`` is the sequence number of the row's source record. It is null, which
    sorts lowest, for rows that predate the logs.
    """

    stock: DataFrame
    orders: DataFrame

    @classmethod
    def opening(
        cls, spark: SparkSession, data_dir: str, streaming: bool = False
    ) -> SavedTables:
        """Read the opening tables, saved before the first logged record."""
        read = stream_table if streaming else read_table
        tables = (
            read(spark, data_dir, name) for name in ("opening_stock", "opening_orders")
        )
        return cls(*(table.withColumn("seq", expr("bigint(NULL)")) for table in tables))

    def as_records(self) -> DataFrame:
        """Convert to an equivalent merged log with one reading and one order total per key."""
        readings = self.stock.selectExpr(
            *KEY, "seq", "(product, checked_at, quantity) AS payload"
        )
        totals = self.orders.selectExpr(*KEY, "seq", "(product, quantity) AS payload")
        return union_sides({STOCK: readings, ORDER: totals})


def refresh_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    load_no: int,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Run one incremental load, merging the records that arrived in ``[start, end)``.

    Reads the previous load's tables (load 1 reads the opening tables) and writes ``stock``,
    ``orders`` and ``availability`` under ``<output>/load-<load_no>``. A load never modifies its
    input, so reruns are idempotent and a failure leaves the earlier tables intact.
    """
    if load_no == 1:
        previous = SavedTables.opening(spark, data_dir)
    else:
        paths = (f"{output}/load-{load_no - 1}/{name}" for name in SavedTables._fields)
        previous = SavedTables(*(StoredTable(spark, path).read() for path in paths))

    new_records = Logs(spark, data_dir).merged()
    if start is not None:
        new_records = new_records.filter(col("arrived_at") >= start)
    if end is not None:
        new_records = new_records.filter(col("arrived_at") < end)

    aggregates = {
        **CUMULATIVE.state(["seq"]),
        "last_order": latest("order.product", ["seq"], where=isnotnull(ORDER)),
        "touched": greatest(isnotnull("arrived_at")),
    }
    records = new_records.unionByName(previous.as_records(), allowMissingColumns=True)
    load_dir = f"{output}/load-{load_no}"
    with cached(compute_snapshot(records, KEY, aggregates)) as snapshot:
        projected = CUMULATIVE.projected(snapshot)
        StoredTable(spark, f"{load_dir}/stock").replace(
            projected.select(*KEY, "held_stock.value.*", "held_stock.rank.seq")
        )
        StoredTable(spark, f"{load_dir}/orders").replace(
            snapshot.filter("last_order IS NOT NULL").selectExpr(
                *KEY,
                "last_order.value AS product",
                "held_order AS quantity",
                "last_order.rank.seq",
            )
        )
        availability = projected.select(
            lit(load_no).alias("load_no"), *KEY, "projection.*", "touched"
        )
        return save_table(availability, f"{load_dir}/availability")


def atp_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    load_starts: Sequence[datetime] = DEFAULT_LOAD_STARTS,
) -> DataFrame:
    """Run consecutive loads from the opening tables and return the availability after each.

    ``load_starts`` are the arrival times at which the second and later loads begin.
    """
    output = output or new_scratch_path(spark, "atp_incremental_refresh")
    intervals = pairwise([None, *sorted(load_starts), None])
    load_results = [
        refresh_load(
            spark, data_dir, output=output, load_no=load_no, start=start, end=end
        )
        for load_no, (start, end) in enumerate(intervals, start=1)
    ]
    return reduce(DataFrame.unionByName, load_results)
