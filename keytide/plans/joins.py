"""Jobs for each variant of the latest-value join between stock readings and orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from keytide.functions.payloads import project_availability
from keytide.operators.joins import as_of_join
from keytide.operators.latest_join import Joiner, LatestJoin
from keytide.operators.stretches import find_hot_key_splits
from keytide.plans.slots import JOINED_PAYLOAD_COLUMNS
from keytide.schemas import KEY, ORDER, SIDES, STOCK
from keytide.scratch import checkpointed
from keytide.sources.logs import Logs
from keytide.sources.tables import read_table

# Tie-break order for events with the same user and event ID.
FUNNEL = ("view", "click", "purchase")


def build_stock_order_join(how: str | Joiner, keys: Sequence[str] = KEY) -> LatestJoin:
    """Build a latest-value join with the stock log on the left and the order log on the right."""
    return LatestJoin(keys=keys, order=["seq"], value="payload", how=how, sides=SIDES)


def read_join_inputs(logs: Logs) -> list[DataFrame]:
    """Read the stock and order logs, including tombstones."""
    return [logs.clean(side, tombstones=True) for side in SIDES]


def select_joined_payloads(updates: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the triggering record and both current payloads as flat columns."""
    return updates.selectExpr(
        "side", "seq", *KEY, *JOINED_PAYLOAD_COLUMNS, *extra_exprs
    )


def _compute_join_updates(logs: Logs, how: str | Joiner) -> DataFrame:
    return build_stock_order_join(how, logs.keys).updates(*read_join_inputs(logs))


def latest_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both current payloads after each record, where both sides are present."""
    return select_joined_payloads(_compute_join_updates(Logs(spark, data_dir), "inner"))


def latest_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both current payloads after each record, where the stock side is present."""
    return select_joined_payloads(_compute_join_updates(Logs(spark, data_dir), "left"))


def latest_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both current payloads after each record, where the order side is present."""
    return select_joined_payloads(_compute_join_updates(Logs(spark, data_dir), "right"))


def latest_join_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both current payloads after each record, where either side is present."""
    return select_joined_payloads(_compute_join_updates(Logs(spark, data_dir), "outer"))


def latest_join_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final join state: both current payloads for each key that has at least one."""
    snapshot = build_stock_order_join("outer").table(
        *read_join_inputs(Logs(spark, data_dir))
    )
    seq_exprs = [
        f"if(`{side}` IS NULL, NULL, held_{side}.rank.seq) AS {side}_seq"
        for side in SIDES
    ]
    return snapshot.selectExpr(*KEY, *seq_exprs, *JOINED_PAYLOAD_COLUMNS)


def uncovered_order(stock: Column, order: Column) -> Column:
    """Return a status and shortfall if stock is absent or insufficient, otherwise null."""

    def build_result(status: str, shortfall: Column) -> Column:
        return struct(lit(status).alias("status"), shortfall.alias("missing"))

    ordered = order["quantity"]
    on_hand = stock["quantity"]
    return (
        when(isnull(stock) & isnull(order), build_result("empty", lit(None)))
        .when(isnull(stock), build_result("unstocked", ordered))
        .when(ordered > on_hand, build_result("short", ordered - on_hand))
    )


def latest_join_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that current stock does not cover, using a custom joiner."""
    return _compute_join_updates(Logs(spark, data_dir), uncovered_order).select(
        "side", "seq", *KEY, "result.*"
    )


def latest_join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability after each record, joining on the composite (depot, product) key."""
    logs = Logs(spark, data_dir, per_depot=True)
    updates = _compute_join_updates(
        logs, lambda stock, order: project_availability(stock, order["quantity"])
    )
    return updates.select("side", "seq", *logs.keys, "result.*")


def latest_join_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest view, click and purchase after each event by chaining two joins.

    Values are wrapped in a struct so that an event with a null value is not treated as a tombstone.
    """
    events = (
        read_table(spark, data_dir, "events")
        .filter(isnotnull("user_id") & col("event_type").isin(*FUNNEL))
        .withColumn("step", array_position(lit(list(FUNNEL)), col("event_type")))
    )
    keys, order_by = ["user_id"], ["event_id", "step"]
    id_cols = [*keys, *order_by, "event_type"]
    views, clicks, purchases = (
        events.filter(col("event_type") == event_type)
        .groupBy(*id_cols)
        .agg(expr("struct(max(value) AS amount) AS payload"))
        for event_type in FUNNEL
    )
    hot_key_splits = find_hot_key_splits(events, keys, order_by)
    view_click_join = LatestJoin(keys, order_by, how="inner", sides=("view", "click"))
    visit_purchase_join = LatestJoin(
        keys, order_by, how="left", sides=("visit", "purchase")
    )
    visits = view_click_join.updates(views, clicks, hot_key_splits).select(
        *id_cols, struct("view", "click").alias("payload")
    )
    if hot_key_splits:
        # A split join reads its inputs twice, so checkpoint to avoid recomputing the first join.
        visits = checkpointed(visits)
    return visit_purchase_join.updates(visits, purchases, hot_key_splits).selectExpr(
        "user_id",
        "event_id",
        "event_type",
        "visit.view.amount AS view_value",
        "visit.click.amount AS click_value",
        "purchase.amount AS purchase_value",
    )


def order_stock_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the stock reading as of its arrival, including late-arriving readings."""
    logs = Logs(spark, data_dir)
    orders = logs.clean(ORDER).selectExpr(
        "seq", *KEY, "arrived_at", "payload.quantity AS order_quantity"
    )
    readings = logs.clean(STOCK).select(
        "seq", *KEY, "payload.checked_at", "payload.quantity"
    )
    matched = as_of_join(
        orders, readings, KEY, at="arrived_at", since="checked_at", tie_break="seq"
    )
    return matched.selectExpr(
        *orders.columns,
        "version.seq AS stock_seq",
        "version.checked_at",
        "version.quantity AS stock_quantity",
    )
