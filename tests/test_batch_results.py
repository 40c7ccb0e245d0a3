"""Check that every batch job expressible in SQL exactly matches its DuckDB reference query."""

import pytest

from keytide.plans import (
    aliases,
    aliases_sql,
    audits,
    audits_sql,
    availability,
    availability_sql,
    capacity,
    capacity_sql,
    folds,
    folds_sql,
    formula,
    formula_sql,
    joins,
    joins_sql,
    keyed_tables,
    keyed_tables_sql,
    refresh,
    refresh_sql,
    shortages,
    shortages_sql,
    topics,
    topics_sql,
)
from tests.comparing import assert_matches_sql, run_sql

REFERENCE_SQL = {
    availability.atp_cumulative: availability_sql.CUMULATIVE_TABLE,
    availability.atp_cumulative_changelog: availability_sql.CUMULATIVE_CHANGELOG,
    availability.atp_merged: availability_sql.MERGED_TABLE,
    availability.atp_merged_changelog: availability_sql.MERGED_CHANGELOG,
    availability.atp_symmetric: availability_sql.SYMMETRIC_TABLE,
    availability.atp_symmetric_changelog: availability_sql.SYMMETRIC_CHANGELOG,
    availability.atp_as_of: availability_sql.SYMMETRIC_TABLE_AS_OF,
    availability.atp_change_feed: availability_sql.CHANGE_FEED,
    availability.atp_variant_comparison: availability_sql.VARIANT_COMPARISON,
    availability.atp_since_last_reading: availability_sql.SINCE_LAST_READING,
    availability.atp_daily_close: availability_sql.DAILY_CLOSE,
    refresh.atp_incremental_refresh: refresh_sql.AVAILABILITY_PER_LOAD,
    aliases.atp_alias_groups: aliases_sql.POOLED_AVAILABILITY,
    shortages.shortage_episodes: shortages_sql.SHORTAGE_EPISODES,
    formula.tag_sides: formula_sql.TAGGED_DEPOT_RECORDS,
    formula.atp_projection: formula_sql.OPENING_FORMULA,
    formula.drop_empty_results: formula_sql.OPENING_PROJECTIONS,
    keyed_tables.merge_streams: keyed_tables_sql.MERGED_STREAM,
    keyed_tables.latest_by_time: keyed_tables_sql.LATEST_READINGS,
    keyed_tables.table_changelog: keyed_tables_sql.STOCK_TABLE_CHANGELOG,
    keyed_tables.running_total: keyed_tables_sql.ORDER_TOTALS,
    keyed_tables.running_total_changelog: keyed_tables_sql.ORDER_TABLE_CHANGELOG,
    keyed_tables.table_left_join: keyed_tables_sql.TABLES_JOINED,
    keyed_tables.merge_slots: keyed_tables_sql.MERGED_SLOTS,
    keyed_tables.upsert_table: keyed_tables_sql.UPSERTED_TABLES,
    keyed_tables.merge_stock_table: keyed_tables_sql.STOCK_MERGE_ACTIONS,
    keyed_tables.stock_version_history: keyed_tables_sql.STOCK_VERSIONS,
    joins.latest_join_inner: joins_sql.INNER_UPDATES,
    joins.latest_join_left: joins_sql.LEFT_UPDATES,
    joins.latest_join_right: joins_sql.RIGHT_UPDATES,
    joins.latest_join_outer: joins_sql.OUTER_UPDATES,
    joins.latest_join_snapshot: joins_sql.FINAL_STATE,
    joins.latest_join_custom: joins_sql.UNCOVERED_ORDERS,
    joins.latest_join_composite_key: joins_sql.DEPOT_UPDATES,
    joins.latest_join_chained: joins_sql.LATEST_USER_EVENTS,
    joins.order_stock_as_of: joins_sql.ORDERS_WITH_AS_OF_READING,
    folds.keyed_fold: folds_sql.ALLOCATION_OUTCOMES,
    folds.keyed_reduce: folds_sql.SMOOTHED_ORDER_SIZES,
    topics.decode_records: topics_sql.DECODED_RECORDS,
    topics.quarantine_records: topics_sql.UNDECODABLE_RECORDS,
    topics.sequence_topics: topics_sql.ARRIVAL_SEQUENCE,
    topics.compact_topics: topics_sql.LAST_RECORDS,
    topics.atp_topic_replay: topics_sql.REPLAYED_PROJECTIONS,
    audits.validate_keyed_logs: audits_sql.LOG_FINDINGS,
    audits.orders_awaiting_stock: audits_sql.UNSTOCKED_DEMAND,
    audits.dangling_projections: audits_sql.DANGLING_PROJECTIONS,
    audits.stale_reading_report: audits_sql.STALE_READINGS,
    audits.repeated_order_impact: audits_sql.RESEND_IMPACT,
    audits.lookalike_keys: audits_sql.LOOKALIKE_KEYS,
    capacity.topic_partition_report: capacity_sql.PARTITION_VOLUMES,
    capacity.copartition_check: capacity_sql.SCATTERED_KEYS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, awkward_dir, tiny_stretches, job
):
    assert run_sql(awkward_dir, REFERENCE_SQL[job]).num_rows > 0
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, REFERENCE_SQL[job])


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), small_dir, REFERENCE_SQL[job])
