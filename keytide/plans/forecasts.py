"""One-week-ahead forecasts of product demand and shortage risk.

Weeks are indexed relative to the cutoff: week 0 starts at it and week -1 ends at it. Both models
train on features as of the start of each earlier week, with labels known by the cutoff, so later
data cannot leak into a prediction.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exp,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    when,
)

from keytide.functions.instants import WEEK, units_between
from keytide.operators.aggregates import count_records
from keytide.operators.keyed import running_aggregates, compute_snapshot
from keytide.plans.rules import CUMULATIVE
from keytide.schemas import KEY, ORDER, STOCK
from keytide.scratch import checkpointed
from keytide.sources.logs import Logs

DEFAULT_CUTOFF = datetime(2024, 4, 22, tzinfo=timezone.utc)

_REWEIGHTED_FITS = 2

# Each feature is a baseline forecast over weeks since the product's first order; the model combines
# them. The median and the capped last week make the forecast robust to promotional spikes.
_DEMAND_FEATURES = {
    "last_week": "element_at(history, -1)",
    "mean": "aggregate(history, 0D, (sum, week) -> sum + week) / size(history)",
    "median": "(sort_array(history)[int((size(history) - 1) / 2)]"
    " + sort_array(history)[int(size(history) / 2)]) / 2",
    "capped": "least(last_week, mean)",
}

# Log-transformed because quantities span nine orders of magnitude and their ratios are predictive.
_RISK_FEATURES = {
    f"log_{name}": f"log1p(greatest({amount}, 0))"
    for name, amount in {
        "available": "quantity",
        "on_hand": "held_stock_before.value.quantity",
        "ordered": "held_order_before",
        "recently_ordered": "recently_ordered",
        "recent_readings": "recent_readings",
    }.items()
}


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    recent_weeks: int = 6,
) -> DataFrame:
    """Return forecast and actual demand per product for the week starting at ``cutoff``.

    Demand is the sum of positive order quantities. The forecast is the product's median weekly
    demand plus a linear correction, fitted by reweighted least squares to approximate least
    absolute error. Each example's influence is capped at that of the 99th percentile of demand, so
    outliers cannot dominate the fit. Without training data, no correction is applied.

    Each product-week is a training example, with features from the preceding ``recent_weeks``.
    """
    orders = Logs(spark, data_dir).clean(ORDER)
    examples = checkpointed(build_demand_examples(orders, cutoff, recent_weeks))
    training = _with_feature_vector(
        examples.filter("week < 0 AND mean > 0"), _DEMAND_FEATURES
    )
    forecast = col("median")
    p99_demand = training.agg(percentile_approx("mean", 0.99)).first()[0]
    if p99_demand is not None:
        base_weight = least(lit(1.0), p99_demand / col("mean"))
        labelled = training.withColumn("label", F.expr("actual - median"))
        regression = LinearRegression(
            weightCol="weight", fitIntercept=False, solver="normal"
        )
        for _ in range(_REWEIGHTED_FITS):
            smoothed_error = F.abs(col("actual") - forecast) + sqrt(1 + col("median"))
            model = regression.fit(
                labelled.withColumn("weight", base_weight / smoothed_error)
            )
            forecast = col("median") + _linear_score(model, _DEMAND_FEATURES)
    return examples.filter("week = 0").select(
        *KEY, "last_week", "actual", greatest(forecast, lit(0.0)).alias("forecast")
    )


def shortage_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    recent_weeks: int = 3,
) -> DataFrame:
    """Predict the probability that each product available at ``cutoff`` is short a week later.

    ``went_short`` is the observed outcome. The model is a logistic regression; without training
    data, every risk defaults to 0.5.

    Each product-week that starts with non-negative availability is a training example, with
    features from its starting state and its activity in the preceding ``recent_weeks``.
    """
    examples = checkpointed(
        build_risk_examples(Logs(spark, data_dir).merged(), cutoff, recent_weeks)
    )
    training = _with_feature_vector(examples.filter("week < 0"), _RISK_FEATURES)
    risk = lit(0.5)
    if not training.isEmpty():
        labelled = training.withColumn("label", col("went_short").cast("double"))
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-3).fit(labelled)
        risk = 1 / (1 + exp(-_linear_score(model, _RISK_FEATURES)))
    return examples.filter("week = 0").select(
        *KEY, "quantity", "went_short", risk.alias("risk")
    )


def build_demand_examples(
    orders: DataFrame, cutoff: datetime, recent_weeks: int
) -> DataFrame:
    """Build features and actual demand per product for each week after its first order's week."""
    demand = F.expr("sum(greatest(payload.quantity, 0)) AS actual")
    weekly = _fill_missing_weeks(
        _filter_through_week_zero(orders, cutoff).groupBy(*KEY, "week").agg(demand)
    )
    lookback_window = (
        Window.partitionBy(*KEY).orderBy("week").rowsBetween(-recent_weeks, -1)
    )
    history = collect_list("actual").over(lookback_window)
    examples = weekly.fillna({"actual": 0.0}).withColumn("history", history)
    return examples.filter("size(history) > 0").selectExpr(
        *KEY, "week", "actual", *_to_aliased_exprs(_DEMAND_FEATURES)
    )


def build_risk_examples(
    records: DataFrame, cutoff: datetime, recent_weeks: int
) -> DataFrame:
    """Build features and an end-of-week shortage label for product-weeks that start available."""
    state = CUMULATIVE.state(["seq"])
    weekly_aggs = {**state, "readings": count_records(isnotnull(STOCK))}
    weekly = _fill_missing_weeks(
        compute_snapshot(
            _filter_through_week_zero(records, cutoff), [*KEY, "week"], weekly_aggs
        )
    )
    product_window = Window.partitionBy(*KEY).orderBy("week")
    lookback_window = product_window.rowsBetween(-recent_weeks, -1)
    examples = weekly.select(
        *KEY,
        "week",
        F.sum("held_order").over(lookback_window).alias("recently_ordered"),
        F.sum("readings").over(lookback_window).alias("recent_readings"),
        *running_aggregates(state, product_window, up_to=-1, suffix="_before"),
        *running_aggregates(state, product_window),
    )
    outcomes = {
        "quantity": CUMULATIVE.projection("_before")["quantity"],
        "went_short": CUMULATIVE.projection()["quantity"] < 0,
    }
    available = examples.withColumns(outcomes).filter("quantity >= 0")
    return available.selectExpr(
        *KEY, "week", *outcomes, *_to_aliased_exprs(_RISK_FEATURES)
    )


def _filter_through_week_zero(records: DataFrame, cutoff: datetime) -> DataFrame:
    week = units_between(lit(cutoff), "arrived_at", WEEK)
    return records.filter(col("arrived_at") < cutoff + WEEK).withColumn("week", week)


def _fill_missing_weeks(weekly: DataFrame) -> DataFrame:
    """Add a row of nulls for each week without records, from a product's first week to week 0."""
    next_week = lead("week", default=1).over(Window.partitionBy(*KEY).orderBy("week"))
    weeks = explode(sequence("week", col("following") - 1)).alias("filled")
    filled = weekly.withColumn("following", next_week).select("*", weeks)
    value_cols = (name for name in weekly.columns if name not in (*KEY, "week"))
    masked_cols = (
        when(F.expr("filled = week"), col(name)).alias(name) for name in value_cols
    )
    return filled.select(*KEY, *masked_cols, col("filled").alias("week"))


def _to_aliased_exprs(features: dict[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in features.items()]


def _with_feature_vector(examples: DataFrame, features: dict[str, str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )


def _linear_score(model, features: dict[str, str]) -> Column:
    """Convert a fitted linear model to a column expression, so scoring stays in Spark codegen."""
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
