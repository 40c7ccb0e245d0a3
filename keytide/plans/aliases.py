"""Aggregate stock and orders across keys that are aliases of the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from keytide.operators.components import connected_components
from keytide.operators.joins import lookup_join
from keytide.operators.keyed import compute_snapshot
from keytide.plans.rules import CUMULATIVE
from keytide.schemas import KEY
from keytide.scratch import ScratchSpace, checkpointed
from keytide.sources.logs import Logs


def atp_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key with the total cumulative availability of its alias group.

    A record links its key to the product in its payload, e.g. when a superseded code references its
    replacement. Groups are the connected components of those links, identified by their minimum key.
    """
    records = Logs(spark, data_dir).merged()
    edges = records.selectExpr(
        "product_key", "coalesce(stock.product, `order`.product) AS product"
    )
    with ScratchSpace(spark) as scratch:
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "product_key"
        )
        states = compute_snapshot(records, KEY, CUMULATIVE.state(["seq"]))
        members = checkpointed(
            states.join(components, list(KEY), "left").selectExpr(
                *KEY,
                "coalesce(root, product_key) AS root",
                "held_stock.value.quantity AS on_hand",
                "held_order AS ordered",
            )
        )
    group_totals = members.groupBy("root").agg(
        expr("min(product_key) AS group_key"),
        expr("count(*) AS group_size"),
        expr("sum(on_hand) - coalesce(sum(ordered), 0) AS group_quantity"),
    )
    return lookup_join(
        members.select(*KEY, "root"), group_totals, ["root"], spread_by=KEY
    ).drop("root")
