"""Streaming jobs that incrementally maintain stored tables.

Each is a streaming aggregation in update mode, so records are pre-aggregated before the shuffle and
a micro-batch outputs one row per changed key. The state orders records by their source position and
retains tombstone positions. File arrival order therefore does not matter, and a stale record cannot
restore a deleted key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from keytide.operators.aggregates import latest
from keytide.operators.keyed import compute_snapshot
from keytide.plans.refresh import SavedTables
from keytide.plans.rules import CUMULATIVE, SYMMETRIC, Rule
from keytide.schemas import KEY, STOCK
from keytide.sources.keyed_table import KeyedTable
from keytide.sources.logs import Logs
from keytide.sources.quarantine import Quarantine
from keytide.sources.stored_table import BatchId
from keytide.sources.tables import stream_table
from keytide.sources.topics import TOPIC_ORDER, decode_topics
from keytide.streaming.application import Application
from keytide.streaming.screening import TopicService


def upsert_table_stream(
    spark: SparkSession,
    data_dir: str,
    app: Application | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Sync ``<output>/stock`` with the raw stock topic by upserting readings and applying deletes.

    Undecodable records go to ``<output>/quarantine``, or fail the job if ``strict``.
    """
    app = app or Application.one_off(spark, "upsert_table_stream")
    table = KeyedTable(spark, f"{app.output}/stock", KEY)

    def merge_batch(states: DataFrame, batch: BatchId) -> None:
        table.merge(
            states.select(*KEY, "last.value.*"), batch, deleted=isnull("quantity")
        )

    decoded = decode_topics({STOCK: stream_table(spark, data_dir, "stock_topic")})
    service = TopicService(app, decoded, Quarantine(spark, app.output, strict))
    service.keep_table({"last": latest(STOCK, TOPIC_ORDER)}, merge_batch, sums=False)
    return table.read()


def atp_serving_table_stream(
    spark: SparkSession, data_dir: str, app: Application | None = None
) -> DataFrame:
    """Keep the symmetric availability per depot and product in ``<output>/availability``.

    A row goes when its stock is deleted; its order is remembered for when stock returns.
    """
    app = app or Application.one_off(spark, "atp_serving_table_stream")
    logs = Logs(spark, data_dir, per_depot=True, streaming=True)
    records = logs.merged(tombstones=True)
    return maintain_availability(SYMMETRIC, records, logs.keys, app, ["projection.*"])


def atp_symmetric_table_stream(
    spark: SparkSession, data_dir: str, app: Application | None = None
) -> DataFrame:
    """Maintain the symmetric table, tolerating late, out-of-order and duplicate log files.

    Each row of ``<output>/availability`` also has the ``seq`` of its source reading and order.
    """
    app = app or Application.one_off(spark, "atp_symmetric_table_stream")
    columns = [
        "projection.product",
        "held_stock.rank.seq AS stock_seq",
        "if(held_order.value IS NULL, NULL, held_order.rank.seq) AS order_seq",
        "projection.quantity",
    ]
    records = Logs(spark, data_dir, streaming=True).merged(tombstones=True)
    return maintain_availability(SYMMETRIC, records, KEY, app, columns)


def atp_warm_start_stream(
    spark: SparkSession, data_dir: str, app: Application | None = None
) -> DataFrame:
    """Keep the cumulative table in ``<output>/availability``, starting from the saved tables.

    The saved tables enter as one more stream, so the checkpoint sees to it that a restart does not
    add them again. They must not be rewritten while the application lives.
    """
    app = app or Application.one_off(spark, "atp_warm_start_stream")
    initial_records = SavedTables.opening(spark, data_dir, streaming=True).as_records()
    log_records = Logs(spark, data_dir, streaming=True).merged()
    records = log_records.unionByName(initial_records, allowMissingColumns=True)
    columns = [
        "projection.product",
        "held_stock.value.checked_at",
        "projection.quantity",
    ]
    return maintain_availability(CUMULATIVE, records, KEY, app, columns)


def atp_depot_rollup_stream(
    spark: SparkSession, data_dir: str, app: Application | None = None
) -> DataFrame:
    """Maintain each product's cumulative availability summed over depots in ``<output>/totals``.

    Per-depot values are stored in ``<output>/depots``. Each batch recomputes the affected products'
    totals from that table, so a new value replaces the depot's previous contribution without drift.
    """
    app = app or Application.one_off(spark, "atp_depot_rollup_stream")
    logs = Logs(spark, data_dir, per_depot=True, streaming=True)
    depots = KeyedTable(spark, f"{app.output}/depots", logs.keys)
    totals = KeyedTable(spark, f"{app.output}/totals", KEY)

    def merge_batch(states: DataFrame, batch: BatchId) -> None:
        updates = CUMULATIVE.projected(states).select(*logs.keys, "projection.quantity")
        depots.merge(updates, batch)
        per_product = depots.lookup(updates.select(*KEY)).groupBy(*KEY)
        updated_totals = per_product.agg(
            expr("count(*) AS depots"),
            expr("count_if(quantity < 0) AS short_depots"),
            expr("sum(quantity) AS quantity"),
        )
        totals.merge(updated_totals, batch)

    app.run(
        compute_snapshot(logs.merged(), logs.keys, CUMULATIVE.state(["seq"])),
        merge_batch,
        mode="update",
    )
    return totals.read()


def maintain_availability(
    rule: Rule,
    records: DataFrame,
    keys: Sequence[str],
    app: Application,
    columns: Sequence[str],
) -> DataFrame:
    """Run a rule on a stream of merged records, storing ``columns`` for each key that has stock.

    ``columns`` are SQL expressions over the rule's state and ``projection``, and must include
    ``quantity``.
    """
    table = KeyedTable(records.sparkSession, f"{app.output}/availability", keys)

    def merge_batch(states: DataFrame, batch: BatchId) -> None:
        updates = states.withColumn("projection", rule.projection()).selectExpr(
            *keys, *columns
        )
        table.merge(updates, batch, deleted=isnull("quantity"))

    app.run(
        compute_snapshot(records, keys, rule.state(["seq"])), merge_batch, mode="update"
    )
    return table.read()
