"""Standalone jobs for the building blocks of the rules: merged logs, tables and changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, expr, struct

from keytide.operators.aggregates import latest, count_records, total
from keytide.operators.keyed import changelog, compute_snapshot
from keytide.operators.sides import union_sides
from keytide.plans.rules import MERGED, latest_reading
from keytide.plans.slots import (
    JOINED_PAYLOAD_COLUMNS,
    IS_TOMBSTONE,
    COALESCED_PAYLOAD_COLUMNS,
)
from keytide.schemas import KEY, ORDER, SIDES, STOCK
from keytide.scratch import new_scratch_path
from keytide.sources.logs import Logs
from keytide.sources.quarantine import Quarantine
from keytide.sources.stored_table import StoredTable, save_table
from keytide.sources.tables import read_table, table_path


def merge_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both logs into one stream with a payload column per side, keeping every record."""
    logs = Logs(spark, data_dir)
    return union_sides({side: logs.raw(side) for side in SIDES}).selectExpr(
        "side",
        "seq",
        *KEY,
        "arrived_at",
        "stock IS NOT NULL AS has_stock",
        "`order` IS NOT NULL AS has_order",
        *JOINED_PAYLOAD_COLUMNS,
    )


def latest_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's latest stock reading by ``checked_at``, even if readings arrive late."""
    readings = Logs(spark, data_dir).clean(STOCK)
    snapshot = compute_snapshot(readings, KEY, {"newest": latest_reading("payload")})
    return snapshot.select(*KEY, "newest.rank.seq", "newest.value.*")


def table_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock table row after each reading; ``accepted`` is false for stale readings."""
    readings = Logs(spark, data_dir).clean(STOCK)
    states = changelog(readings, KEY, ["seq"], {"newest": latest_reading("payload")})
    return states.selectExpr(
        "seq", *KEY, "newest.rank.seq = seq AS accepted", "newest.value.*"
    )


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's total ordered quantity, order count and latest order's product."""
    aggregates = {
        "last": latest("payload.product", ["seq"]),
        "quantity": total("payload.quantity"),
        "order_count": count_records(),
    }
    snapshot = compute_snapshot(Logs(spark, data_dir).clean(ORDER), KEY, aggregates)
    return snapshot.selectExpr(*KEY, "last.value AS product", "quantity", "order_count")


def running_total_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's running total of ordered quantity after each order."""
    orders = Logs(spark, data_dir).clean(ORDER).select("seq", *KEY, "payload.*")
    return changelog(orders, KEY, ["seq"], {"quantity": total("quantity")})


def table_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the stock table to the order table, keeping stocked keys without orders.

    Both tables are already partitioned by key after aggregation, so the join adds no shuffle.
    """
    stock = latest_by_time(spark, data_dir).selectExpr(
        *KEY, "product AS stock_product", "checked_at", "quantity AS stock_quantity"
    )
    orders = running_total(spark, data_dir).selectExpr(
        *KEY, "product AS order_product", "quantity AS order_quantity"
    )
    return stock.join(orders, list(KEY), "left")


def merge_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return each key's last reading and last order in a single row.

    Deletes are not supported: tombstones are written to ``<output>/quarantine``, or fail the job if
    ``strict`` is set.
    """
    output = output or new_scratch_path(spark, "merge_slots")
    logs = Logs(spark, data_dir)
    Quarantine(spark, output, strict).replace(logs.tombstones())
    snapshot = compute_snapshot(logs.merged(), KEY, MERGED.state(["seq"]))
    payloads = snapshot.withColumns({side: col(f"held_{side}.value") for side in SIDES})
    return payloads.selectExpr(*KEY, *JOINED_PAYLOAD_COLUMNS)


def upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's current table, applying upserts and tombstone deletes in arrival order."""
    records = Logs(spark, data_dir).merged(tombstones=True)
    snapshot = compute_snapshot(
        records, [*KEY, "side"], {"last": latest(struct(*SIDES), ["seq"])}
    )
    latest_records = snapshot.select("side", *KEY, "last.rank.seq", "last.value.*")
    active_records = latest_records.filter(f"NOT {IS_TOMBSTONE}")
    return active_records.selectExpr("side", *KEY, "seq", *COALESCED_PAYLOAD_COLUMNS)


def merge_stock_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the stock log into the saved stock table and return the merge action for each key.

    The merged table overwrites ``opening_stock`` in ``output``, where the next merge can read it as
    input. The returned actions are saved to ``<output>/merge_actions``.
    """
    output = output or new_scratch_path(spark, "merge_stock_table")
    opening_stock = read_table(spark, data_dir, "opening_stock")
    target = opening_stock.selectExpr(
        *KEY, "struct(product, checked_at, quantity) AS saved"
    )
    changes = Logs(spark, data_dir).clean(STOCK, tombstones=True)
    latest_changes = compute_snapshot(
        changes, KEY, {"logged": latest("payload", ["seq"])}
    )
    merged = (
        target.join(latest_changes, list(KEY), "full")
        .filter("saved IS NOT NULL OR logged.value IS NOT NULL")
        .selectExpr(
            *KEY,
            """CASE WHEN logged IS NULL THEN 'kept'
                    WHEN saved IS NULL THEN 'inserted'
                    WHEN logged.value IS NULL THEN 'deleted'
                    ELSE 'updated' END AS merge_action""",
            "if(logged IS NULL, saved, logged.value) AS reading",
        )
    )
    actions = save_table(
        merged.select(*KEY, "merge_action", "reading.*"), f"{output}/merge_actions"
    )
    current_stock = actions.filter("merge_action <> 'deleted'").drop("merge_action")
    StoredTable(spark, table_path(output, "opening_stock")).replace(current_stock)
    return actions


def stock_version_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of the stock table, with versions in arrival order.

    Overwrites ``<output>/stock_history``. The log is scanned in reverse, so the record "before" a
    reading is the one that ends its validity interval.
    """
    output = output or new_scratch_path(spark, "stock_version_history")
    records = Logs(spark, data_dir).clean(STOCK, tombstones=True)
    reversed_log = records.withColumn("countdown", bitwise_not("seq"))
    status = expr("if(payload IS NULL, 'deleted', 'replaced')")
    end_event = struct("seq", "arrived_at", status.alias("status"))
    states = changelog(
        reversed_log,
        KEY,
        ["countdown"],
        {"closing": latest(end_event, ["countdown"])},
        before=True,
    )
    history = states.filter("payload IS NOT NULL").selectExpr(
        "seq AS from_seq",
        *KEY,
        "payload.*",
        "arrived_at AS valid_from",
        "closing_before.value.seq AS to_seq",
        "closing_before.value.arrived_at AS valid_to",
        "coalesce(closing_before.value.status, 'current') AS status",
    )
    return save_table(history, f"{output}/stock_history")
