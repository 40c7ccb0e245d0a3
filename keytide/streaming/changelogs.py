"""Streaming jobs that append one result per input record to an output table.

Records are processed in ``seq`` order across both logs, regardless of file or batch boundaries; see
``keytide.streaming.waiting_room``. A record that arrives after a newer one for its key was applied
is still processed and is recorded in ``<output>/late``; in ``strict`` mode it fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keytide.operators.fold import Fold
from keytide.operators.latest_join import Joiner
from keytide.plans.folds import ALLOCATION, get_stock_movements
from keytide.plans.joins import (
    read_join_inputs,
    select_joined_payloads,
    build_stock_order_join,
)
from keytide.plans.rules import CUMULATIVE
from keytide.plans.shortages import add_shortage_flags
from keytide.schemas import KEY, SIDES
from keytide.sources.logs import LOG_ORDER, Logs
from keytide.sources.stored_table import BatchId, StoredTable
from keytide.streaming.application import Application, BatchHandler
from keytide.streaming.per_record import KeyedState, run_latest_join
from keytide.streaming.waiting_room import WaitingRoom


def latest_join_stream(
    spark: SparkSession,
    data_dir: str,
    app: Application | None = None,
    joiner: Joiner | None = None,
    *,
    how: str = "outer",
    strict: bool = False,
) -> DataFrame:
    """Append the latest-value join of the stock and order streams to ``<output>/joined``.

    A ``joiner`` overrides ``how`` to control what is emitted; its value is added as ``result``.
    """
    app = app or Application.one_off(spark, "latest_join_stream")
    sink = StoredTable(spark, f"{app.output}/joined")

    def write_batch(updates_df: DataFrame, batch_id: BatchId) -> None:
        result_cols = ["result"] if "result" in updates_df.columns else []
        sink.append(select_joined_payloads(updates_df, *result_cols), batch_id)

    stock_df, orders_df = read_join_inputs(Logs(spark, data_dir, streaming=True))
    run_latest_join(
        build_stock_order_join(joiner or how),
        stock_df,
        orders_df,
        app,
        write_batch,
        strict=strict,
    )
    return sink.read()


def atp_updates_stream(
    spark: SparkSession,
    data_dir: str,
    app: Application | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Append the cumulative availability after each record to ``<output>/updates``.

    The output matches that of an uninterrupted run, regardless of restarts.
    """
    app = app or Application.one_off(spark, "atp_updates_stream")
    sink = StoredTable(spark, f"{app.output}/updates")

    def write_batch(states_df: DataFrame, batch_id: BatchId) -> None:
        projected_df = CUMULATIVE.projected(states_df)
        sink.append(projected_df.select("side", "seq", *KEY, "projection.*"), batch_id)

    with KeyedState(spark, app, KEY, strict=strict) as state:
        handler = state.changelog(LOG_ORDER, CUMULATIVE.state(["seq"]), write_batch)
        _run_in_order(app, Logs(spark, data_dir, streaming=True).merged(), handler)
    return sink.read()


def shortage_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    app: Application | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Append to ``<output>/alerts`` when cumulative availability turns negative or recovers."""
    app = app or Application.one_off(spark, "shortage_alerts_stream")
    sink = StoredTable(spark, f"{app.output}/alerts")

    def write_batch(states_df: DataFrame, batch_id: BatchId) -> None:
        transitions_df = add_shortage_flags(states_df).filter("was_short <> is_short")
        alert_sql = "if(is_short, 'short', 'recovered') AS alert"
        sink.append(
            transitions_df.selectExpr(
                "side", "seq", *KEY, "arrived_at", alert_sql, "quantity"
            ),
            batch_id,
        )

    with KeyedState(spark, app, KEY, strict=strict) as state:
        handler = state.changelog(
            LOG_ORDER, CUMULATIVE.state(["seq"]), write_batch, before=True
        )
        _run_in_order(app, Logs(spark, data_dir, streaming=True).merged(), handler)
    return sink.read()


def keyed_fold_stream(
    spark: SparkSession,
    data_dir: str,
    app: Application | None = None,
    fold: Fold = ALLOCATION,
    *,
    strict: bool = False,
) -> DataFrame:
    """Accept or reject each order based on remaining stock and append to ``<output>/decisions``.

    To change the allocation policy, pass a different ``fold`` with the same state fields.
    """
    app = app or Application.one_off(spark, "keyed_fold_stream")
    sink = StoredTable(spark, f"{app.output}/decisions")

    def write_batch(steps_df: DataFrame, batch_id: BatchId) -> None:
        decisions_df = steps_df.filter("NOT movement.is_reading").selectExpr(
            "seq",
            *KEY,
            "movement.quantity AS order_quantity",
            "state.accepted",
            "state.balance",
        )
        sink.append(decisions_df, batch_id)

    with KeyedState(spark, app, KEY, strict=strict) as state:
        handler = state.fold(LOG_ORDER, "movement", fold, write_batch)
        _run_in_order(
            app, get_stock_movements(Logs(spark, data_dir, streaming=True)), handler
        )
    return sink.read()


def _run_in_order(
    app: Application, stream_df: DataFrame, handler: BatchHandler
) -> None:
    WaitingRoom(stream_df.sparkSession, app, SIDES, col("seq"), handler).run(stream_df)
