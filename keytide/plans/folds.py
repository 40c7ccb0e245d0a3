"""Stock allocation and exponential smoothing, implemented as order-dependent folds per key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct

from keytide.operators.fold import Fold, fold_changelog, fold_table
from keytide.schemas import KEY, ORDER, ORDER_PAYLOAD
from keytide.sources.logs import LOG_ORDER, Logs


def _allocate(state: dict, movement: dict) -> dict:
    balance = state["balance"]
    quantity = movement["quantity"]
    if movement["is_reading"]:
        return {"balance": quantity, "accepted": None}
    if balance is not None and quantity <= balance:
        return {"balance": balance - quantity, "accepted": True}
    return {"balance": balance, "accepted": False}


# A reading sets the balance, and an order is accepted only if the balance covers it.
# ``accepted`` is the outcome for the most recently applied record, or null for a reading.
ALLOCATION = Fold(
    state_type="struct<balance:double,accepted:boolean>",
    start={"balance": None, "accepted": None},
    step=_allocate,
    resets=lambda movement: movement["is_reading"],
)


def get_stock_movements(logs: Logs) -> DataFrame:
    """Project the merged log to ``movement`` structs, the input to the allocation fold."""
    return logs.merged().selectExpr(
        "side",
        *KEY,
        *LOG_ORDER,
        "struct(side = 'stock' AS is_reading,"
        " coalesce(stock.quantity, `order`.quantity) AS quantity) AS movement",
    )


def keyed_fold(
    spark: SparkSession, data_dir: str, fold: Fold = ALLOCATION
) -> DataFrame:
    """Accept orders only when enough stock remains, and summarize the outcomes per key.

    Pass another ``fold`` with the same state fields to override the allocation policy.
    """
    movements = get_stock_movements(Logs(spark, data_dir)).drop("side")
    states = fold_changelog(movements, KEY, LOG_ORDER, "movement", fold)
    return states.groupBy(*KEY).agg(
        max_by("state.balance", struct(*LOG_ORDER)).alias("balance"),
        expr("count_if(state.accepted) AS accepted"),
        expr("count_if(NOT state.accepted) AS refused"),
        expr("sum(if(state.accepted, movement.quantity, 0)) AS accepted_quantity"),
    )


def keyed_reduce(
    spark: SparkSession,
    data_dir: str,
    combine: Callable[[dict, dict], dict] | None = None,
    *,
    old_weight: float = 0.8,
    new_weight: float = 0.2,
) -> DataFrame:
    """Compute each key's exponentially smoothed order size, initialized from its first order.

    Pass ``combine(old, new)``, a function of two payloads, to replace the default smoothing.
    """

    def smooth_quantity(old: dict, new: dict) -> dict:
        return {
            **new,
            "quantity": old_weight * old["quantity"] + new_weight * new["quantity"],
        }

    reducer = Fold.reducing(ORDER_PAYLOAD, combine or smooth_quantity)
    final_states = fold_table(
        Logs(spark, data_dir).clean(ORDER), KEY, ["seq"], "payload", reducer
    )
    return final_states.selectExpr(*KEY, "state.*", "records AS order_count")
