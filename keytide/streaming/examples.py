"""Two example services built with ``keytide.streaming.custom``, to run or use as templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    isnotnull,
    lit,
    split,
    struct,
    to_json,
    when,
)

from keytide.functions.json_records import NUMBER, JsonField, nested_codec
from keytide.operators.fold import Fold
from keytide.plans.joins import uncovered_order
from keytide.schemas import KEY, ORDER, STOCK, STOCK_PAYLOAD
from keytide.sources.codec import Format
from keytide.sources.logs import Logs
from keytide.streaming.application import Application
from keytide.streaming.custom import JoinService, TableService, Topic

# Stock count changes below this threshold are ignored as noise.
SIGNIFICANT_CHANGE = 5


def _parse_depot_key(text: Column) -> Column:
    depot, product = (get(split(text, r"\|", 2), index) for index in (0, 1))
    depot_id = when(depot.rlike(r"\A-?[0-9]+\z"), depot.try_cast("bigint"))
    key = struct(depot_id.alias("depot_id"), product.alias("product_key"))
    return when(isnotnull(depot_id) & isnotnull(product), key)


def _parse_coverage(text: Column) -> Column:
    coverage = from_json(text, "status string, missing double")
    return when(isnotnull(coverage["status"]), coverage)


DEPOT_COVERAGE = JoinService(
    keys=("depot_id", *KEY),
    key=Format.text(
        _parse_depot_key, lambda key: concat_ws("|", key.depot_id, key.product_key)
    ),
    left=Topic("depot-stock", Format.json(JsonField("onHand", "quantity", NUMBER))),
    right=Topic(
        "depot-orders",
        Format.json(JsonField("line", "quantity", nested_codec("units", NUMBER))),
    ),
    result=Topic(
        "depot-coverage",
        Format.text(
            _parse_coverage, lambda value: to_json(value, {"ignoreNullFields": "false"})
        ),
    ),
    joiner=uncovered_order,
)


def depot_coverage_stream(
    spark: SparkSession,
    topics_dir: str,
    app: Application | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish to ``<output>/depot-coverage`` whenever a depot's stock does not cover its order.

    Reads the ``depot-stock`` and ``depot-orders`` topics, with keys like ``7|jar`` and values
    like ``{"onHand":3.0}`` and ``{"line":{"units":5.0}}``. Returns all published records.
    """
    app = app or Application.one_off(spark, "depot_coverage_stream")
    published_df = DEPOT_COVERAGE.run(
        spark, topics_dir, app, strict=strict
    ).read_numbered("update_no")
    return published_df.selectExpr(
        *DEPOT_COVERAGE.keys, "update_no", "string(record_key) AS key_text", "payload.*"
    )


def _apply_change_threshold(kept: dict, new: dict) -> dict:
    return (
        new if abs(new["quantity"] - kept["quantity"]) >= SIGNIFICANT_CHANGE else kept
    )


def _add_order(key: str, order: dict, totals: dict) -> dict:
    total_field = "own_quantity" if order["product"] == key else "other_quantity"
    return {**totals, total_field: totals[total_field] + order["quantity"]}


DEADBAND_AVAILABILITY = TableService(
    keys=KEY,
    position="seq",
    left=Fold.reducing(STOCK_PAYLOAD, _apply_change_threshold),
    right=Fold.aggregating(
        "struct<own_quantity:double,other_quantity:double>",
        start={"own_quantity": 0.0, "other_quantity": 0.0},
        add=_add_order,
        merge=lambda left, right: {name: left[name] + right[name] for name in left},
    ),
    joiner=lambda stock, totals: stock.quantity
    - coalesce(totals.own_quantity, lit(0.0)),
)


def steady_availability_stream(
    spark: SparkSession, data_dir: str, app: Application | None = None
) -> DataFrame:
    """Upsert stock minus orders into ``<output>/joined``, ignoring small stock count changes.

    Orders whose product does not match their key are totalled separately and not subtracted.
    """
    app = app or Application.one_off(spark, "steady_availability_stream")
    logs = Logs(spark, data_dir, streaming=True)
    joined_table = DEADBAND_AVAILABILITY.run(logs.clean(STOCK), logs.clean(ORDER), app)
    return joined_table.read().select(
        *KEY,
        "left.product",
        "left.checked_at",
        col("left.quantity").alias("stock_quantity"),
        "right.*",
        col("result").alias("quantity"),
    )
