"""Available-to-promise tables and changelogs from the typed logs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
)

from keytide.functions.instants import to_utc_date
from keytide.functions.payloads import project_availability
from keytide.operators.aggregates import latest, total
from keytide.operators.joins import lookup_join
from keytide.operators.keyed import changelog, running_aggregates, compute_snapshot
from keytide.plans.rules import CUMULATIVE, MERGED, SYMMETRIC, latest_reading
from keytide.schemas import KEY, ORDER, SIDES, STOCK
from keytide.scratch import cached, new_scratch_path
from keytide.sources.logs import LOG_ORDER, Logs
from keytide.sources.quarantine import Quarantine
from keytide.sources.stored_table import save_table

DEFAULT_AS_OF = datetime(2024, 4, 1, 2, tzinfo=timezone.utc)


def atp_cumulative(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute each product's latest stock reading by check time minus all its orders.

    This is the main batch job. Overwrites the table ``<output>/availability``.
    """
    output = output or new_scratch_path(spark, "atp_cumulative")
    return save_table(
        CUMULATIVE.table(Logs(spark, data_dir).merged()), f"{output}/availability"
    )


def atp_cumulative_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative availability after each record of a product that has a reading."""
    return CUMULATIVE.updates(Logs(spark, data_dir).merged())


def atp_merged(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute each product's latest reading by arrival minus its latest order.

    Overwrites ``<output>/availability``. This rule does not support deletes: tombstones are written
    to ``<output>/quarantine``, or fail the job if ``strict`` is set.
    """
    output = output or new_scratch_path(spark, "atp_merged")
    logs = Logs(spark, data_dir)
    Quarantine(spark, output, strict).replace(logs.tombstones())
    return save_table(MERGED.table(logs.merged()), f"{output}/availability")


def atp_merged_changelog(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the merged availability after each record of a product that has a reading.

    Tombstones are written to ``<output>/quarantine``, or fail the job if ``strict`` is set.
    """
    output = output or new_scratch_path(spark, "atp_merged_changelog")
    logs = Logs(spark, data_dir)
    Quarantine(spark, output, strict).replace(logs.tombstones())
    return MERGED.updates(logs.merged())


def atp_symmetric(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute each product's latest reading minus its latest order, applying deletes on both sides.

    Overwrites the table ``<output>/availability``.
    """
    output = output or new_scratch_path(spark, "atp_symmetric")
    records = Logs(spark, data_dir).merged(tombstones=True)
    return save_table(SYMMETRIC.table(records), f"{output}/availability")


def atp_symmetric_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric projection for each record after which the key has a stock value."""
    return SYMMETRIC.updates(Logs(spark, data_dir).merged(tombstones=True))


def atp_as_of(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the symmetric table, for auditing past availability."""
    records = (
        Logs(spark, data_dir).merged(tombstones=True).filter(col("arrived_at") <= as_of)
    )
    return SYMMETRIC.projected(
        compute_snapshot(records, KEY, SYMMETRIC.state(["seq"]))
    ).select(
        *KEY, "projection.product", "held_stock.value.checked_at", "projection.quantity"
    )


def atp_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric table's inserts, updates and deletes, excluding no-op updates.

    Unlike the symmetric changelog, this feed notifies consumers when a projection is deleted.
    """
    records = Logs(spark, data_dir).merged(tombstones=True)
    states = changelog(records, KEY, LOG_ORDER, SYMMETRIC.state(["seq"]), before=True)
    transitions = states.withColumns(
        {"old": SYMMETRIC.projection("_before"), "new": SYMMETRIC.projection()}
    )
    return transitions.filter("old IS DISTINCT FROM new").selectExpr(
        "side",
        "seq",
        *KEY,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
        " AS change_type",
        "old.product AS old_product",
        "old.quantity AS old_quantity",
        "new.product AS new_product",
        "new.quantity AS new_quantity",
    )


def atp_variant_comparison(
    spark: SparkSession, data_dir: str, *, tolerance: float = 1e-6
) -> DataFrame:
    """Compare the results of the three rules to show the impact of switching services.

    All three share one aggregation, so the logs are scanned only once.
    """
    latest_quantities = {
        f"last_{side}": latest(f"{side}.quantity", ["seq"], where=isnotnull(side))
        for side in SIDES
    }
    aggregates = {
        "newest": latest_reading(STOCK),
        "ordered": total("order.quantity"),
        **latest_quantities,
        **SYMMETRIC.state(["seq"]),
    }
    states = compute_snapshot(
        Logs(spark, data_dir).merged(tombstones=True), KEY, aggregates
    )
    quantity_cols = {
        "cumulative_quantity": project_availability(
            col("newest.value"), col("ordered")
        )["quantity"],
        "merged_quantity": expr("last_stock.value - coalesce(last_order.value, 0)"),
        "symmetric_quantity": SYMMETRIC.projection()["quantity"],
    }
    max_diff = greatest(*quantity_cols) - least(*quantity_cols)
    all_agree = isnotnull("symmetric_quantity") & (max_diff <= tolerance)
    comparison = states.filter("newest IS NOT NULL").withColumns(quantity_cols)
    return comparison.select(*KEY, *quantity_cols, all_agree.alias("all_agree"))


def atp_since_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest reading minus only the orders that arrived after its check time.

    Earlier orders are already reflected in the reading; the cumulative rule double-counts them.
    """
    logs = Logs(spark, data_dir)
    latest_stock = compute_snapshot(
        logs.clean(STOCK), KEY, {"newest": latest_reading("payload")}
    )
    latest_stock = latest_stock.select(*KEY, "newest.value.*")
    orders = lookup_join(
        logs.clean(ORDER), latest_stock.select(*KEY, "checked_at"), KEY, ["seq"]
    )
    open_order_totals = (
        orders.filter("arrived_at > checked_at")
        .groupBy(*KEY)
        .agg(count("*").alias("orders"), F.sum("payload.quantity").alias("ordered"))
    )
    return latest_stock.join(open_order_totals, list(KEY), "left").selectExpr(
        *KEY,
        "product",
        "checked_at",
        "coalesce(orders, 0) AS open_orders",
        "quantity - coalesce(ordered, 0) AS quantity",
    )


def atp_daily_close(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute end-of-day (UTC) cumulative availability, forward-filling days without records.

    Overwrites ``<output>/daily_close``, partitioned by day. Records are pre-aggregated by key and
    day, so the running window processes only one row per day even for hot keys.
    """
    output = output or new_scratch_path(spark, "atp_daily_close")
    records = (
        Logs(spark, data_dir).merged().withColumn("day", to_utc_date("arrived_at"))
    )
    aggregates = CUMULATIVE.state(["seq"])
    with cached(compute_snapshot(records, [*KEY, "day"], aggregates)) as daily_states:
        end_date = daily_states.agg(date_add(F.max("day"), 1)).first()[0]
        window = Window.partitionBy(*KEY).orderBy("day")
        valid_until = coalesce(lead("day").over(window), lit(end_date).cast("date"))
        closing_states = daily_states.select(
            *KEY,
            "day",
            valid_until.alias("until"),
            *running_aggregates(aggregates, window),
        )
        history = CUMULATIVE.projected(closing_states).selectExpr(
            *KEY,
            "explode(sequence(day, date_sub(until, 1))) AS close_date",
            "held_stock.value.quantity AS stock_quantity",
            "coalesce(held_order, 0) AS ordered",
            "projection.quantity",
        )
        # Rebalance to avoid every task writing a small file to every date partition.
        rebalanced = history.hint("rebalance", "close_date")
        return save_table(
            rebalanced, f"{output}/daily_close", partition_by=["close_date"]
        )
