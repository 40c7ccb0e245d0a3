"""Export a stopped cumulative service's state, for backup or to bootstrap another deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keytide.schemas import KEY
from keytide.scratch import cached
from keytide.sources.seen_records import DeduplicatedRecordStore
from keytide.sources.stored_table import save_table
from keytide.sources.tables import table_path
from keytide.sources.topics import PARTITION_ID, TOPIC_NAMES
from keytide.streaming.application import Application
from keytide.streaming.relay import read_relay_state, get_relay_input_table
from keytide.streaming.screening import SEEN, TABLE
from keytide.streaming.services import atp_cumulative_stream


def export_state(spark: SparkSession, app: Application, output: str) -> DataFrame:
    """Write the stock and order tables of a stopped cumulative service from its saved state.

    Writes ``opening_stock`` and ``opening_orders`` to ``output`` as of the last committed batch,
    plus ``positions``, the last offset they include from each topic partition. The topics and the
    state are not modified. Returns the union of both tables, with the source table in ``store``.
    """
    raw_state, batch_count = read_relay_state(spark, app, TABLE)
    value_schema = get_relay_input_table(spark, app, TABLE).read().drop(*KEY).schema
    if "last_order" not in value_schema.names:
        raise ValueError(f"application {app.id} is not a cumulative service")
    # The state store names value fields after their aggregate functions, so rename by position.
    renamed = raw_state.select("key.*", col("value").cast(value_schema).alias("value"))
    with cached(renamed.select(*KEY, "value.*")) as states:
        stock = states.filter("held_stock IS NOT NULL").select(
            *KEY, "held_stock.value.*"
        )
        orders = states.filter("last_order IS NOT NULL").selectExpr(
            *KEY, "last_order.value AS product", "held_order AS quantity"
        )
        stock = save_table(stock, table_path(output, "opening_stock"))
        orders = save_table(orders, table_path(output, "opening_orders"))
    save_table(_read_positions(spark, app, batch_count), f"{output}/positions")
    return stock.selectExpr("'stock-table' AS store", "*").unionByName(
        orders.selectExpr("'order-table' AS store", "*"), allowMissingColumns=True
    )


def atp_state_export(
    spark: SparkSession, data_dir: str, app: Application | None = None
) -> DataFrame:
    """Run the cumulative service and, once it stops, export its tables to ``<output>/export``."""
    app = app or Application.one_off(spark, "atp_state_export")
    atp_cumulative_stream(spark, data_dir, app)
    return export_state(spark, app, f"{app.output}/export")


def _read_positions(
    spark: SparkSession, app: Application, batch_count: int
) -> DataFrame:
    """Return the last offset of each topic partition after ``batch_count`` batches.

    Each input batch maps to one deduplication store commit and one batch of the stateful query.
    """
    dedup_store = DeduplicatedRecordStore(
        spark, f"{app.home(spark)}/{SEEN}", PARTITION_ID
    )
    offsets = (
        (*name.split("/"), offset)
        for name, offset in dedup_store.last_offsets(batch_count).items()
    )
    rows = [
        (TOPIC_NAMES[side], int(partition), offset)
        for side, partition, offset in offsets
    ]
    schema = "topic string, topic_partition int, last_offset bigint"
    return spark.createDataFrame(rows, schema).repartition(1)
