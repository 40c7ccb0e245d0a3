"""Data quality checks on the typed logs for records that the rules skip, miss or double-count."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, expr, lit, max_by, struct

from keytide.functions.instants import (
    MILLISECOND,
    to_micros,
    micros_between,
    units_between,
)
from keytide.functions.payloads import has_invalid_payload
from keytide.functions.spelling import normalize_text
from keytide.operators.aggregates import greatest, latest
from keytide.operators.joins import lookup_join
from keytide.operators.keyed import changelog, compute_snapshot
from keytide.operators.sides import union_sides
from keytide.plans.rules import SYMMETRIC
from keytide.schemas import KEY, ORDER, SIDES, STOCK
from keytide.scratch import checkpointed, new_scratch_path
from keytide.sources.logs import LOG_ORDER, Logs
from keytide.sources.stored_table import save_table
from keytide.sources.tables import check_schema

# Row-level checks: each problem name maps to a SQL predicate on the merged log.
_RECORD_CHECKS = {
    "null_key": "product_key IS NULL",
    "broken_payload": "is_broken",
    "product_mismatch": "product_key <> coalesce(stock.product, `order`.product)",
    "future_reading": "stock.checked_at > arrived_at",
}


def validate_keyed_logs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate the logs and write one row per record and failed check to ``<output>/findings``.

    Fails fast if a log does not match its declared schema. A ``seq_clash`` means both logs use the
    same sequence number for a key, so the tie-breaking rule decides the order of the two records.
    """
    output = output or new_scratch_path(spark, "validate_keyed_logs")
    for side in SIDES:
        check_schema(spark, data_dir, f"{side}_log")
    logs = {side: Logs(spark, data_dir).raw(side) for side in SIDES}

    records = union_sides(
        {
            side: log.withColumn("is_broken", has_invalid_payload(side))
            for side, log in logs.items()
        }
    )
    checks_sql = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in _RECORD_CHECKS.items()
    )
    record_findings = records.filter(" OR ".join(_RECORD_CHECKS.values())).selectExpr(
        "side", "seq", f"explode(array_compact(array({checks_sql}))) AS problem", *KEY
    )
    seq_collisions = (
        logs[STOCK]
        .join(logs[ORDER], ["seq", *KEY], "left_semi")
        .withColumn("side", explode(lit(list(SIDES))))
        .selectExpr("side", "seq", "'seq_clash' AS problem", *KEY)
    )
    return save_table(record_findings.unionByName(seq_collisions), f"{output}/findings")


def orders_awaiting_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders for keys that never had a stock reading and therefore have no projection."""
    logs = Logs(spark, data_dir)
    # Grouping both logs together pre-aggregates hot keys before the shuffle; an anti-join would not.
    key_stats = (
        logs.merged()
        .groupBy(*KEY)
        .agg(
            count("stock.quantity").alias("readings"),
            count("order.quantity").alias("order_count"),
            F.sum("order.quantity").alias("quantity"),
            F.min("arrived_at").alias("first_order_at"),
            F.max("arrived_at").alias("last_order_at"),
        )
    )
    return key_stats.filter("readings = 0").drop("readings")


def dangling_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale projections that consumers still hold after the stock was deleted.

    The symmetric service publishes nothing for a stock tombstone, so consumers keep the last value.
    """
    records = Logs(spark, data_dir).merged(tombstones=True)
    states = changelog(records, KEY, LOG_ORDER, SYMMETRIC.state(["seq"]), before=True)
    inserts_and_deletes = states.filter(
        "isnull(held_stock.value) <> isnull(held_stock_before.value)"
    )
    change = struct(SYMMETRIC.projection("_before").alias("lost"), "arrived_at")
    latest_changes = compute_snapshot(
        inserts_and_deletes, KEY, {"last": latest(change, ["seq"])}
    )
    return latest_changes.filter("last.value.lost IS NOT NULL").selectExpr(
        *KEY,
        "last.value.lost.*",
        "last.rank.seq AS deleted_seq",
        "last.value.arrived_at AS deleted_at",
    )


def stale_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per product, the readings that arrived after one with a later check time.

    The cumulative rule ignores these out-of-order readings; the other two rules accept them.
    """
    readings = (
        Logs(spark, data_dir).clean(STOCK).select("seq", *KEY, "payload.checked_at")
    )
    states = changelog(
        readings, KEY, ["seq"], {"newest": greatest("checked_at")}, before=True
    )
    flagged_readings = states.withColumn(
        "is_stale", expr("(newest_before > checked_at) IS TRUE")
    )
    report = flagged_readings.groupBy(*KEY).agg(
        count("*").alias("readings"),
        count_if("is_stale").alias("stale_readings"),
        F.max(units_between("checked_at", "newest_before", MILLISECOND)).alias(
            "max_behind_ms"
        ),
        max_by("is_stale", "seq").alias("ends_stale"),
    )
    return report.filter("stale_readings > 0")


def repeated_order_impact(
    spark: SparkSession, data_dir: str, *, within_seconds: float = 5.0
) -> DataFrame:
    """Measure how much suspected duplicates inflate each key's order total.

    Orders have no ID, so an order is treated as a duplicate if it arrives within ``within_seconds``
    of the previous identical order.
    """
    orders = (
        Logs(spark, data_dir)
        .clean(ORDER)
        .select("seq", *KEY, "arrived_at", "payload.*")
    )
    dedup_cols = [*KEY, "product", "quantity"]
    aggregates = {"seen": latest("arrived_at", ["seq"])}
    gap_micros = F.abs(micros_between("seen_before.value", "arrived_at"))
    flagged_orders = changelog(
        orders, dedup_cols, ["seq"], aggregates, before=True
    ).withColumn(
        "is_resend", gap_micros <= to_micros(timedelta(seconds=within_seconds))
    )
    impact = flagged_orders.groupBy(*KEY).agg(
        count_if("is_resend").alias("resends"),
        F.sum("quantity").alias("ordered"),
        expr("sum(if(is_resend, 0, quantity)) AS ordered_once"),
    )
    return impact.filter("resends > 0")


def lookalike_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that fail to join because they differ only in case, space padding or Unicode form.

    Rows are counted per key first, so each distinct key is normalized only once.
    """
    logs = Logs(spark, data_dir)
    records = union_sides({side: logs.raw(side) for side in SIDES}).filter(
        "product_key IS NOT NULL"
    )
    key_counts = records.groupBy(*KEY).agg(
        *(expr(f"count_if(side = '{side}') AS {side}_rows") for side in SIDES)
    )
    normalized_keys = checkpointed(
        key_counts.withColumn("folded_key", normalize_text("product_key"))
    )
    variant_counts = normalized_keys.groupBy("folded_key").agg(
        count("*").alias("spellings")
    )
    return (
        lookup_join(normalized_keys, variant_counts, ["folded_key"], spread_by=KEY)
        .filter("spellings > 1")
        .select(*KEY, "folded_key", "spellings", "stock_rows", "order_rows")
    )
