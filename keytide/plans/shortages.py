"""Find periods when a product's orders exceeded its stock under the cumulative rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from keytide.operators.aggregates import count_records
from keytide.operators.keyed import changelog
from keytide.operators.stretches import find_hot_key_splits
from keytide.plans.rules import CUMULATIVE
from keytide.schemas import KEY
from keytide.scratch import checkpointed
from keytide.sources.logs import LOG_ORDER, Logs


def add_shortage_flags(states: DataFrame) -> DataFrame:
    """Derive ``quantity``, ``was_short`` and ``is_short`` from a cumulative changelog.

    The changelog must be built with ``before=True``. A key is short while its availability is
    negative, and never before its first stock reading.
    """
    before, after = (
        CUMULATIVE.projection(suffix)["quantity"] for suffix in ("_before", "")
    )
    return states.select(
        "side",
        *LOG_ORDER,
        *KEY,
        "arrived_at",
        after.alias("quantity"),
        (before < 0).eqNullSafe(True).alias("was_short"),
        (after < 0).eqNullSafe(True).alias("is_short"),
    )


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period of negative availability per product, with its lowest quantity.

    Episodes are numbered by a running count of the records that start a shortage. The record that
    ends one gets the same number, so a single aggregation finds both the start and the end.
    """
    records = Logs(spark, data_dir).merged()
    splits = find_hot_key_splits(records, KEY, LOG_ORDER)
    state_aggs = CUMULATIVE.state(["seq"])
    states = changelog(
        records, KEY, LOG_ORDER, state_aggs, before=True, stretches=splits
    )
    shortage_df = add_shortage_flags(states).filter("was_short OR is_short")
    if splits:
        # A changelog with hot-key splits reads its input twice, recomputing the first changelog.
        shortage_df = checkpointed(shortage_df)
    episode_aggs = {"episode_no": count_records(expr("NOT was_short"))}
    numbered_df = changelog(shortage_df, KEY, LOG_ORDER, episode_aggs, stretches=splits)
    return numbered_df.groupBy(*KEY, "episode_no").agg(
        expr("min(arrived_at) FILTER (WHERE NOT was_short) AS started_at"),
        expr("min(arrived_at) FILTER (WHERE NOT is_short) AS ended_at"),
        expr("count_if(is_short) AS updates"),
        expr("min(quantity) AS lowest_quantity"),
    )
