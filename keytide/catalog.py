"""Registry of CLI jobs, each exposed under its function name."""

from keytide.plans import (
    aliases,
    audits,
    availability,
    capacity,
    folds,
    forecasts,
    formula,
    joins,
    keyed_tables,
    reconciliation,
    refresh,
    shortages,
    topics,
)
from keytide.streaming import archive, changelogs, examples, export, services, tables

# Batch jobs that write their own output.
WRITING_JOBS = (
    availability.atp_cumulative,
    availability.atp_merged,
    availability.atp_symmetric,
    availability.atp_daily_close,
    refresh.refresh_load,
    refresh.atp_incremental_refresh,
    keyed_tables.merge_stock_table,
    keyed_tables.stock_version_history,
    topics.decode_records,
    topics.quarantine_records,
    topics.keyed_sink_roundtrip,
    topics.sequence_topics,
    topics.compact_topics,
    topics.atp_topic_replay,
    audits.validate_keyed_logs,
    reconciliation.atp_projection_reconciliation,
)

# Batch jobs that only return a DataFrame; the CLI writes it to ``<output>/<job>``.
RETURNING_JOBS = (
    availability.atp_cumulative_changelog,
    availability.atp_merged_changelog,
    availability.atp_symmetric_changelog,
    availability.atp_as_of,
    availability.atp_change_feed,
    availability.atp_variant_comparison,
    availability.atp_since_last_reading,
    aliases.atp_alias_groups,
    shortages.shortage_episodes,
    formula.tag_sides,
    formula.atp_projection,
    formula.drop_empty_results,
    keyed_tables.merge_streams,
    keyed_tables.latest_by_time,
    keyed_tables.table_changelog,
    keyed_tables.running_total,
    keyed_tables.running_total_changelog,
    keyed_tables.table_left_join,
    keyed_tables.merge_slots,
    keyed_tables.upsert_table,
    joins.latest_join_inner,
    joins.latest_join_left,
    joins.latest_join_right,
    joins.latest_join_outer,
    joins.latest_join_snapshot,
    joins.latest_join_custom,
    joins.latest_join_composite_key,
    joins.latest_join_chained,
    joins.order_stock_as_of,
    folds.keyed_fold,
    folds.keyed_reduce,
    topics.encode_records,
    audits.orders_awaiting_stock,
    audits.dangling_projections,
    audits.stale_reading_report,
    audits.repeated_order_impact,
    audits.lookalike_keys,
    capacity.topic_partition_report,
    capacity.copartition_check,
    capacity.hot_keys_approx,
    capacity.key_growth_approx,
    capacity.reading_delay_quantiles,
    forecasts.demand_forecast,
    forecasts.shortage_risk,
)

STREAMING_JOBS = (
    services.atp_cumulative_stream,
    services.atp_merged_stream,
    services.atp_symmetric_stream,
    archive.keyed_source,
    changelogs.latest_join_stream,
    changelogs.atp_updates_stream,
    changelogs.shortage_alerts_stream,
    changelogs.keyed_fold_stream,
    tables.upsert_table_stream,
    tables.atp_serving_table_stream,
    tables.atp_symmetric_table_stream,
    tables.atp_warm_start_stream,
    tables.atp_depot_rollup_stream,
    export.atp_state_export,
    examples.depot_coverage_stream,
    examples.steady_availability_stream,
)
