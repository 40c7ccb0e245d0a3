"""Standalone jobs that demonstrate each row-level transformation used by the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keytide.functions.payloads import project_availability
from keytide.operators.sides import with_non_null_result, union_sides
from keytide.plans.slots import JOINED_PAYLOAD_COLUMNS, IS_TOMBSTONE
from keytide.schemas import KEY, SIDES
from keytide.sources.logs import Logs
from keytide.sources.tables import read_table


def tag_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the depot stock and order logs, tagging each record's side and preserving its key."""
    logs = Logs(spark, data_dir, per_depot=True)
    return union_sides({side: logs.raw(side) for side in SIDES}).selectExpr(
        "side",
        "seq",
        *logs.keys,
        f"{IS_TOMBSTONE} AS is_tombstone",
        *JOINED_PAYLOAD_COLUMNS,
    )


def atp_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's opening availability (null without stock) along with its inputs."""
    joined = _join_opening_stock_and_orders(spark, data_dir)
    return joined.withColumn(
        "projection", project_availability(joined.stock, joined.ordered)
    ).selectExpr(*KEY, "stock.quantity AS stock_quantity", "ordered", "projection.*")


def drop_empty_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null projections, as consumers saw them when the opening tables were saved."""
    projection = project_availability(col("stock"), col("ordered"))
    return with_non_null_result(
        _join_opening_stock_and_orders(spark, data_dir), projection
    ).select(*KEY, "result.*")


def _join_opening_stock_and_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = read_table(spark, data_dir, "opening_stock")
    orders = read_table(spark, data_dir, "opening_orders")
    return stock.selectExpr(*KEY, "struct(product, quantity) AS stock").join(
        orders.selectExpr(*KEY, "quantity AS ordered"), list(KEY), "full"
    )
