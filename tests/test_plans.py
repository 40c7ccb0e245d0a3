"""Test the physical plans for scans, shuffles and Python execution."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from keytide.plans import (
    aliases,
    audits,
    availability,
    capacity,
    folds,
    joins,
    keyed_tables,
    shortages,
    topics,
)
from keytide.plans.rules import CUMULATIVE
from keytide.scratch import get_shared_dir
from keytide.sources.logs import Logs
from keytide.sources.topics import (
    decode_topics,
    filter_valid_keyed_records,
    read_topics,
)
from keytide.streaming import services, tables
from keytide.streaming.application import Application
from tests.comparing import collect_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (keyed_tables.merge_streams, 0),
        (topics.encode_records, 0),
        (availability.atp_cumulative_changelog, 1),
        (availability.atp_change_feed, 1),
        (availability.atp_variant_comparison, 1),
        (joins.latest_join_outer, 1),
        (joins.latest_join_snapshot, 1),
        (joins.order_stock_as_of, 1),
        (shortages.shortage_episodes, 1),
        (capacity.hot_keys_approx, 1),
        (keyed_tables.table_left_join, 2),
    ],
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(
    spark, small_dir, plan_of, job, shuffles
):
    plan = plan_of(job(spark, small_dir))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job, scans, shuffles",
    [
        (availability.atp_cumulative_changelog, 4, 3),
        (joins.latest_join_outer, 4, 3),
        (shortages.shortage_episodes, 2, 4),
        (folds.keyed_fold, 2, 2),
    ],
)
def test_hot_key_splitting_does_not_recompute_windows(
    spark, small_dir, plan_of, tiny_stretches, job, scans, shuffles
):
    # All but one of the shuffles move only partial aggregates or one row per split.
    plan = plan_of(job(spark, small_dir))
    assert "_stretch" in plan
    assert (plan.count("Scan "), plan.count("Exchange")) == (scans, shuffles)


@pytest.mark.parametrize(
    "service, parsers",
    [
        (services.atp_cumulative_stream, 4),
        (services.atp_merged_stream, 4),
        (services.atp_symmetric_stream, 4),
        (tables.upsert_table_stream, 2),
    ],
)
def test_service_parses_each_key_and_value_once(
    spark, small_dir, plan_of, monkeypatch, service, parsers
):
    def raise_with_plan(app, stream, *args, **kwargs):
        raise InterruptedError(plan_of(stream))

    monkeypatch.setattr(Application, "run", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        service(spark, small_dir)
    assert str(exc_info.value).count("from_json") == parsers


def test_topic_replay_shuffles_three_times(spark, small_dir, plan_of, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        if "bad_part" not in writer._df.columns or "product_key" in writer._df.columns:
            plans.append(plan_of(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(plan_of(topics.atp_topic_replay(spark, small_dir)))
    assert [plan.count("Exchange") for plan in plans] == [0, 2, 1]


@pytest.mark.parametrize(
    "job", [topics.decode_records, aliases.atp_alias_groups, audits.lookalike_keys]
)
def test_jobs_clean_up_scratch_tables(spark, small_dir, job):
    dirs_before = set(Path(get_shared_dir(spark)).glob("keytide/scratch-*"))
    job(spark, small_dir).count()
    assert set(Path(get_shared_dir(spark)).glob("keytide/scratch-*")) == dirs_before


def test_cumulative_table_uses_partial_aggregation_and_column_pruning(
    spark, small_dir, plan_of
):
    plan = plan_of(CUMULATIVE.table(Logs(spark, small_dir).merged()))
    assert re.search(r"HashAggregate.*partial_sum", plan) and "partial_max" in plan
    assert "arrived_at" not in plan


def test_time_filter_is_pushed_down_to_both_scans(spark, small_dir, plan_of):
    plan = plan_of(availability.atp_as_of(spark, small_dir))
    assert len(re.findall(r"PushedFilters: .*LessThanOrEqual\(arrived_at", plan)) == 2


def test_filters_do_not_repeat_json_parsing(spark, small_dir, plan_of):
    valid_df = filter_valid_keyed_records(decode_topics(read_topics(spark, small_dir)))
    assert plan_of(valid_df).count("from_json") == 4


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    stock_df, orders_df = (
        spark.range(start, 1_800_000, 2).selectExpr(
            "id AS seq",
            "string(if(id % 3 = 0, -1, id % 5000)) AS product_key",
            "id AS payload",
        )
        for start in (0, 1)
    )
    updates_df = joins.build_stock_order_join("outer").updates(stock_df, orders_df)
    sizes = [
        size
        for _, size in collect_rows(updates_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 1_800_000
    assert max(sizes) < 1_800_000 / 6
