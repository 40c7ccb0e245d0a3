"""Operational reports on partitioning, hot keys, state growth and late-arriving data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from keytide.functions.instants import MILLISECOND, units_between, to_utc_date
from keytide.operators.sides import union_sides
from keytide.schemas import KEY, SIDES, STOCK
from keytide.sources.codec import decode_keys
from keytide.sources.logs import Logs
from keytide.sources.topics import RECORD_ID, read_topics

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Maximum number of frequent-items sketches merged per task; above this they are pre-merged in groups.
_MOST_SKETCHES = 4096


def topic_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's volume, redeliveries and offset to resume from after a replay."""
    deliveries = union_sides(read_topics(spark, data_dir))
    records = deliveries.groupBy(*RECORD_ID).agg(
        expr("count(*) AS copies"),
        expr("bool_or(record_value IS NULL) AS is_tombstone"),
        expr("bool_or(record_key IS NULL) AS has_null_key"),
        expr("max(record_ts) AS record_ts"),
    )
    return records.groupBy("side", "topic_partition").agg(
        expr("count(*) AS records"),
        expr("sum(copies - 1) AS redelivered"),
        expr("count_if(is_tombstone) AS tombstones"),
        expr("count_if(has_null_key) AS null_keys"),
        expr("min(record_offset) AS first_offset"),
        expr("max(record_offset) + 1 AS resume_offset"),
        expr("max(record_ts) AS last_ts"),
    )


def copartition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose records span multiple partitions, which a per-partition join would not match.

    Records are counted by raw key bytes first, so each serialized key is decoded once per partition.
    """
    deliveries = union_sides(read_topics(spark, data_dir)).filter(
        "record_key IS NOT NULL"
    )
    records = deliveries.select(*RECORD_ID, "record_key").distinct()
    key_partition_counts = decode_keys(
        records.groupBy("record_key", "side", "topic_partition").count()
    )
    key_stats = (
        key_partition_counts.filter("product_key IS NOT NULL")
        .groupBy(*KEY)
        .agg(
            *(
                _format_partition_list(side).alias(f"{side}_partitions")
                for side in SIDES
            ),
            expr("count(DISTINCT record_key) AS key_spellings"),
            expr("sum(count) AS records"),
            expr("min(topic_partition) < max(topic_partition) AS is_scattered"),
        )
    )
    return key_stats.filter("is_scattered").drop("is_scattered")


def _format_partition_list(side: str) -> Column:
    """Format a side's distinct partition IDs as a sorted, comma-separated string; null if none."""
    partition_ids = collect_set(when(col("side") == side, col("topic_partition")))
    return nullif(
        array_join(sort_array(partition_ids).cast("array<string>"), ","), lit("")
    )


def hot_keys_approx(
    spark: SparkSession, data_dir: str, *, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find keys that account for at least ``share`` of all records, using a frequent-items sketch.

    No input rows are shuffled and memory does not grow with key cardinality. A sketch of ``m`` items
    has a count error below ``3.5 / m`` of all records. Sizing it for ``error / 2`` and filtering at
    ``share - error / 2`` returns every key above ``share`` and none below ``share - error``.
    """
    if not 0 < error < share <= 1:
        raise ValueError("need 0 < error < share <= 1")
    top_k = math.ceil(1 / (share - error))
    sketch_size = max(top_k, math.ceil(3.5 / (error / 2)))
    logs = Logs(spark, data_dir)
    records = union_sides({side: logs.raw(side) for side in SIDES}).filter(
        "product_key IS NOT NULL"
    )
    num_partitions = records.rdd.getNumPartitions()
    group_cols = (
        [spark_partition_id() % _MOST_SKETCHES]
        if num_partitions > _MOST_SKETCHES
        else []
    )
    sketches = records.groupBy(*group_cols).agg(
        expr(f"approx_top_k_accumulate(product_key, {sketch_size}) AS sketch"),
        expr("count(*) AS records"),
    )
    top_keys = sketches.selectExpr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k}) AS top",
        "sum(records) AS total_records",
    )
    estimates = top_keys.selectExpr(
        "inline(top) AS (product_key, approx_records)", "total_records"
    )
    return estimates.filter(
        col("approx_records") >= col("total_records") * (share - error / 2)
    )


def key_growth_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct keys per side, to size tables whose keys never expire.

    Each day is aggregated into a HyperLogLog sketch; cumulative counts use their running union.
    """
    records = (
        Logs(spark, data_dir)
        .merged()
        .withColumn("arrival_date", to_utc_date("arrived_at"))
    )
    # Hash the keys first: the sketch ignores empty strings, but the empty string is a valid key.
    daily_sketches = records.groupBy("side", "arrival_date").agg(
        count("*").alias("records"),
        hll_sketch_agg(xxhash64(*KEY), HLL_PRECISION).alias("keys"),
    )
    window = Window.partitionBy("side").orderBy("arrival_date")
    return daily_sketches.withColumns(
        {
            "approx_keys": hll_sketch_estimate("keys"),
            "approx_keys_to_date": hll_sketch_estimate(
                hll_union_agg("keys").over(window)
            ),
        }
    ).drop("keys")


def reading_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 delay between a reading's check time and its arrival.

    Long delays mean that arrival order is a poor proxy for check time.
    """
    readings = Logs(spark, data_dir).clean(STOCK)
    delay_ms = units_between("payload.checked_at", "arrived_at", MILLISECOND)
    daily_stats = readings.groupBy(to_utc_date("arrived_at").alias("arrival_date")).agg(
        count("*").alias("readings"),
        percentile_approx(delay_ms, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "delays"
        ),
    )
    return daily_stats.selectExpr(
        "arrival_date",
        "readings",
        "delays[0] AS p50_ms",
        "delays[1] AS p90_ms",
        "delays[2] AS p99_ms",
    )
