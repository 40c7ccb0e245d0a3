"""Streaming jobs match the batch result regardless of input batching, restarts and failures."""

import threading
import time
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from keytide.errors import InvalidRecordError
from keytide.operators.aggregates import count_records
from keytide.operators.stretches import MIN_ROWS_CONF_KEY
from keytide.plans.joins import (
    read_join_inputs,
    latest_join_custom,
    build_stock_order_join,
    uncovered_order,
)
from keytide.plans.joins_sql import INNER_UPDATES
from keytide.plans.topics_sql import UNDECODABLE_RECORDS
from keytide.schemas import KEY
from keytide.sources.keyed_table import KeyedTable
from keytide.sources.logs import Logs
from keytide.sources.quarantine import Quarantine
from keytide.sources.stored_table import StoredTable, save_table
from keytide.sources.tables import (
    MAX_FILES_SETTING,
    check_schema,
    read_table,
    table_path,
)
from keytide.streaming import (
    archive,
    archive_sql,
    changelogs,
    changelogs_sql,
    examples,
    examples_sql,
    export,
    export_sql,
    services,
    services_sql,
    tables,
    tables_sql,
)
from keytide.streaming.application import Application
from keytide.streaming.per_record import KeyedState
from keytide.streaming.relay import Relay, read_relay_state
from keytide.streaming.saved_states import SavedStates
from keytide.streaming.waiting_room import WaitingRoom
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.tables import make_edge_case_tables, make_topic_row, utc, write_tables

# These jobs require successive runs to receive their input in arrival order.
ORDER_DEPENDENT_JOBS = {
    services.atp_symmetric_stream: services_sql.ALL_SYMMETRIC_PROJECTIONS,
    changelogs.latest_join_stream: changelogs_sql.JOIN_UPDATES,
    changelogs.atp_updates_stream: changelogs_sql.CUMULATIVE_UPDATES,
    changelogs.shortage_alerts_stream: changelogs_sql.SHORTAGE_ALERTS,
    changelogs.keyed_fold_stream: changelogs_sql.ORDER_DECISIONS,
    examples.steady_availability_stream: examples_sql.DEADBAND_AVAILABILITY_TABLE,
}

ORDER_INDEPENDENT_JOBS = {
    services.atp_cumulative_stream: services_sql.LAST_CUMULATIVE_PROJECTIONS,
    services.atp_merged_stream: services_sql.LAST_MERGED_PROJECTIONS,
    archive.keyed_source: archive_sql.ARCHIVED_RECORDS,
    tables.upsert_table_stream: tables_sql.CURRENT_STOCK,
    tables.atp_serving_table_stream: tables_sql.DEPOT_AVAILABILITY,
    tables.atp_symmetric_table_stream: tables_sql.AVAILABILITY_WITH_POSITIONS,
    tables.atp_warm_start_stream: tables_sql.AVAILABILITY_FROM_SAVED_TABLES,
    tables.atp_depot_rollup_stream: tables_sql.TOTALS_OVER_DEPOTS,
}

REFERENCE_SQL = {**ORDER_DEPENDENT_JOBS, **ORDER_INDEPENDENT_JOBS}


def name_of(job):
    return job.__name__


@contextmanager
def crashing(monkeypatch, owner, method, when=lambda self: True):
    """Patch a method to raise after it completes, and expect the block to fail with that error."""
    original_method = getattr(owner, method)

    def call_then_raise(self, *args, **kwargs):
        original_method(self, *args, **kwargs)
        if when(self):
            raise OSError("power cut")

    expected_failure = pytest.raises(
        (OSError, StreamingQueryException), match="power cut"
    )
    with monkeypatch.context() as patch, expected_failure:
        patch.setattr(owner, method, call_then_raise)
        yield


def make_input_batches():
    """Split the edge-case tables into three ordered batches; the last also redelivers topic rows."""
    batches = [{}, {}, {}]
    for name, rows in make_edge_case_tables().items():
        if name.startswith("opening"):
            batches[0][name] = rows
        elif name != "events":
            is_topic = name.endswith("topic")
            column = "record_ts" if is_topic else "seq"
            cutoffs = (utc(2024, 3, 28), utc(2024, 4, 12)) if is_topic else (30, 160)
            for index, batch in enumerate(batches):
                batch[name] = [
                    row
                    for row in rows
                    if sum(row[column] > c for c in cutoffs) == index
                ]
            if is_topic:
                batches[2][name] += batches[0][name][::2] + batches[1][name]
    return batches


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=name_of)
def test_matches_batch_result_across_restarts(
    spark, configure, awkward_dir, inbox, app, job
):
    configure(MIN_ROWS_CONF_KEY, 15)
    first, second, third = make_input_batches()
    for batch in (
        (first, second, third)
        if job in ORDER_DEPENDENT_JOBS
        else (first, third, second)
    ):
        result = job(spark, write_tables(inbox, batch), app)
    assert_matches_sql(result, awkward_dir, REFERENCE_SQL[job])


def test_reordered_and_duplicate_files_do_not_undo_deletes(
    spark, awkward_dir, inbox, app
):
    first, second, third = make_input_batches()
    for batches in ([third], [first, second, first]):
        for batch in batches:
            write_tables(inbox, batch)
        table = tables.atp_symmetric_table_stream(spark, inbox, app)
    assert_matches_sql(table, awkward_dir, tables_sql.AVAILABILITY_WITH_POSITIONS)


@pytest.mark.parametrize("job, files", list(zip(ORDER_DEPENDENT_JOBS, [2, 1] * 3)))
def test_processes_backlog_with_max_files_per_trigger(
    spark, configure, monkeypatch, awkward_dir, inbox, app, job, files
):
    configure(MAX_FILES_SETTING, files)
    write_tables(
        inbox,
        {
            name: rows
            for name, rows in make_edge_case_tables().items()
            if "stock" in name
        },
    )
    for batch in make_input_batches():
        write_tables(
            inbox, {name: rows for name, rows in batch.items() if "order" in name}
        )
        time.sleep(0.05)
    with crashing(monkeypatch, WaitingRoom, "admit"):
        job(spark, inbox, app)
    assert_matches_sql(job(spark, inbox, app), awkward_dir, ORDER_DEPENDENT_JOBS[job])
    assert len(list(Path(app.home(spark), "query/commits").glob("[0-9]*"))) == -(
        -3 // files
    )


def test_streams_single_file_table(spark, small_dir, app):
    result = services.atp_cumulative_stream(spark, small_dir, app)
    assert_matches_sql(result, small_dir, services_sql.LAST_CUMULATIVE_PROJECTIONS)
    assert_matches_sql(
        Quarantine(spark, app.output).table.read(), small_dir, UNDECODABLE_RECORDS
    )


def test_stream_skips_overwritten_stored_table_data(spark, awkward_dir, inbox, app):
    for name in ("stock_log", "order_log", "order_log"):
        save_table(read_table(spark, awkward_dir, name), table_path(inbox, name))
    updates = changelogs.atp_updates_stream(spark, inbox, app)
    assert_matches_sql(updates, awkward_dir, changelogs_sql.CUMULATIVE_UPDATES)


FAILURE_POINTS = {
    "between output and state": (
        changelogs.atp_updates_stream,
        StoredTable,
        "append",
        "updates",
    ),
    "after a release is noted": (
        changelogs.atp_updates_stream,
        StoredTable,
        "note",
        "",
    ),
    "amid a lookup": (
        changelogs.latest_join_stream,
        StoredTable,
        "start_over",
        "answers",
    ),
    "after the state is sent": (
        changelogs.atp_updates_stream,
        SavedStates,
        "update",
        "",
    ),
    "between two tables": (tables.atp_depot_rollup_stream, KeyedTable, "merge", ""),
    "after records are seen": (
        services.atp_cumulative_stream,
        StoredTable,
        "append",
        "seen",
    ),
    "between two checkpoints": (services.atp_cumulative_stream, Relay, "catch_up", ""),
}


@pytest.mark.parametrize("failure", FAILURE_POINTS)
def test_partially_failed_batch_is_applied_exactly_once(
    spark, monkeypatch, inbox, app, failure
):
    job, sink, method, table = FAILURE_POINTS[failure]
    first, second, _ = make_input_batches()
    job(spark, write_tables(inbox, first), app)
    with crashing(
        monkeypatch, sink, method, lambda obj: getattr(obj, "path", "").endswith(table)
    ):
        job(spark, write_tables(inbox, second), app)
    assert_matches_sql(job(spark, inbox, app), inbox, REFERENCE_SQL[job])


def test_batch_recomputes_same_result_after_cache_loss(spark, monkeypatch, inbox, app):
    original_append = Quarantine.append

    def append_and_clear_cache(*args):
        original_append(*args)
        spark.catalog.clearCache()

    monkeypatch.setattr(Quarantine, "append", append_and_clear_cache)
    for batch in make_input_batches()[1:]:
        result = services.atp_cumulative_stream(spark, write_tables(inbox, batch), app)
    assert_matches_sql(result, inbox, services_sql.LAST_CUMULATIVE_PROJECTIONS)


def test_restart_is_idempotent_and_new_app_id_reprocesses_input(
    spark, awkward_dir, app
):
    row_count = changelogs.atp_updates_stream(spark, awkward_dir, app).count()
    assert changelogs.atp_updates_stream(spark, awkward_dir, app).count() == row_count
    assert spark.read.parquet(f"{app.home(spark)}/waiting/commit-*").isEmpty()

    new_app = Application("successor", app.output, app.checkpoints)
    combined_df = changelogs.atp_updates_stream(spark, awkward_dir, new_app)
    assert (combined_df.count(), combined_df.distinct().count()) == (
        2 * row_count,
        row_count,
    )


def test_batches_are_not_skipped_after_checkpoint_loss(spark, tmp_path, inbox, app):
    first, second, _ = make_input_batches()
    tables.atp_serving_table_stream(spark, write_tables(inbox, first), app)
    rebuilt_app = Application(app.id, app.output, str(tmp_path / "elsewhere"))
    table = tables.atp_serving_table_stream(
        spark, write_tables(inbox, second), rebuilt_app
    )
    assert_matches_sql(table, inbox, tables_sql.DEPOT_AVAILABILITY)


def test_join_evicts_key_state_when_both_sides_are_deleted(spark, inbox, app):
    day = utc(2024, 3, 4)

    def make_records(first_seq, **quantities):
        return [
            {
                "seq": seq,
                "product_key": key,
                "arrived_at": day,
                "payload": quantity
                and {"product": key, "checked_at": day, "quantity": quantity},
            }
            for seq, (key, quantity) in enumerate(quantities.items(), start=first_seq)
        ]

    for stock, orders in [
        (
            make_records(0, gone=5.0, half=5.0, never=None),
            make_records(10, gone=1.0, half=1.0),
        ),
        (make_records(20, gone=None, half=None), make_records(30, gone=None)),
        (make_records(40, never=None), []),
    ]:
        write_tables(inbox, {"stock_log": stock, "order_log": orders})
        changelogs.latest_join_stream(spark, inbox, app)
    state_df, _ = read_relay_state(spark, app, "state")
    assert_rows(state_df.select("key.*"), [('{"product_key":"half"}',)])


JAR = b'{"product":"jar"}'
JAR_READING = make_topic_row(
    "stock", 0, JAR, b'{"product":"jar","checkedAt":1,"quantity":9.0}'
)


def make_jar_order(offset):
    return make_topic_row("order", offset, JAR, b'{"product":"jar","quantity":2.0}')


@pytest.mark.parametrize(
    "service, value, reason",
    [
        # The empty and truncated values are synthetic test data.
        (services.atp_cumulative_stream, b"", "empty"),
        (services.atp_symmetric_stream, b'{"prod', "not_object"),
        (services.atp_merged_stream, None, "tombstone"),
    ],
)
def test_strict_service_fails_before_publishing(
    spark, inbox, app, service, value, reason
):
    invalid = make_topic_row("order", 1, JAR, value)
    write_tables(
        inbox, {"stock_topic": [JAR_READING], "order_topic": [invalid, invalid]}
    )
    with pytest.raises(InvalidRecordError, match=reason):
        service(spark, inbox, app, strict=True)
    assert not Path(app.output).exists()

    assert_rows(service(spark, inbox, app).select("quantity"), [(9.0,)])
    quarantined_df = Quarantine(spark, app.output).table.read()
    assert_rows(quarantined_df, [("order", 0, 1, "value", reason, JAR, value)])


def test_follow_mode_service_runs_until_stopped(spark, inbox, app):
    follow_app = Application(
        app.id, app.output, app.checkpoints, follow=True, interval="1 second"
    )
    output_table = StoredTable(spark, f"{app.output}/projection-stream")
    results = []

    def wait_for(commits):
        deadline = time.monotonic() + 180
        while output_table.head() is None or output_table.head().number < commits:
            assert service_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)

    write_tables(
        inbox, {"stock_topic": [JAR_READING], "order_topic": [make_jar_order(1)]}
    )
    service_thread = threading.Thread(
        target=lambda: results.append(
            services.atp_cumulative_stream(spark, inbox, follow_app)
        )
    )
    service_thread.start()
    try:
        wait_for(commits=1)
        write_tables(inbox, {"order_topic": [make_jar_order(1), make_jar_order(2)]})
        wait_for(commits=2)
    finally:
        for query in spark.streams.active:
            query.stop()
        service_thread.join()
    assert_rows(results[0], [("jar", "jar", 5.0)])


def test_deduplicates_late_records_and_keeps_one_state_row_per_key(spark, inbox, app):
    late_order = {**make_jar_order(3), "record_ts": utc(2001, 1, 1)}
    # The empty value is synthetic test data.
    invalid = make_topic_row("order", 2, JAR, b"")
    write_tables(inbox, {"stock_topic": [JAR_READING]})
    extra_orders = [make_jar_order(offset) for offset in range(10, 110)]
    for orders in (
        [make_jar_order(1), invalid, *extra_orders],
        [make_jar_order(1), invalid, late_order],
    ):
        write_tables(inbox, {"order_topic": orders})
        result = services.atp_cumulative_stream(spark, inbox, app)
    assert_rows(result, [("jar", "jar", 9.0 - 2 * 102)])
    assert read_relay_state(spark, app, "table")[0].count() == 1
    assert Quarantine(spark, app.output).table.read().count() == 1


def test_late_record_emits_update_and_is_reported(spark, inbox, app):
    def make_order(offset, second, quantity, key=JAR):
        value = b'{"product":"jar","quantity":%d}' % quantity
        return make_topic_row(
            "order", offset, key, value, record_ts=utc(2024, 3, 5, 0, 0, second)
        )

    write_tables(
        inbox, {"stock_topic": [JAR_READING], "order_topic": [make_order(1, 9, 3)]}
    )
    services.atp_symmetric_stream(spark, inbox, app)
    other_key_order = make_order(3, 7, 1, key=b'{"product":"lid"}')
    orders = [
        make_order(1, 9, 3),
        make_order(2, 8, 5),
        other_key_order,
        make_order(4, 10, 7),
    ]
    write_tables(inbox, {"order_topic": orders})
    with pytest.raises(InvalidRecordError, match="late"):
        services.atp_symmetric_stream(spark, inbox, app, strict=True)
    published_df = services.atp_symmetric_stream(spark, inbox, app).select(
        "update_no", "quantity"
    )
    assert_rows(published_df, enumerate([9.0, 6.0, 6.0, 2.0], start=1))
    late_df = StoredTable(spark, f"{app.output}/late").read()
    assert_rows(
        late_df.select("side", "record_offset", "reason"), [("order", 2, "late")]
    )


def test_stopped_service_can_resume_after_state_export(spark, tmp_path, inbox, app):
    first, second, _ = make_input_batches()
    services.atp_cumulative_stream(spark, write_tables(inbox, first), app)
    consumed_dir = write_tables(tmp_path / "consumed", first)
    write_tables(inbox, second)

    backup_dir = str(tmp_path / "backup")
    assert_matches_sql(
        export.export_state(spark, app, backup_dir),
        consumed_dir,
        export_sql.EXPORTED_STATE_TABLES,
    )
    for name in ("opening_stock", "opening_orders"):
        check_schema(spark, backup_dir, name)
    positions_sql = """SELECT topic, topic_partition, max(record_offset) AS last_offset
                   FROM (FROM stock_topic UNION ALL FROM order_topic) GROUP BY ALL"""
    assert_matches_sql(
        StoredTable(spark, f"{backup_dir}/positions").read(),
        consumed_dir,
        positions_sql,
    )
    assert_matches_sql(
        export.atp_state_export(spark, inbox, app),
        inbox,
        export_sql.EXPORTED_STATE_TABLES,
    )


def test_custom_joiner_streaming_result_matches_batch(spark, awkward_dir, app):
    joined_df = changelogs.latest_join_stream(spark, awkward_dir, app, uncovered_order)
    expected = collect_rows(latest_join_custom(spark, awkward_dir))
    assert_rows(joined_df.select("side", "seq", *KEY, "result.*"), expected)


def test_stateful_steps_can_be_chained(spark, awkward_dir, inbox, app):
    join = build_stock_order_join("inner")
    output_table = StoredTable(spark, app.output)

    def write_batch(df, batch_id):
        output_table.append(df.select("side", "seq", "match_no"), batch_id)

    for batch in make_input_batches():
        logs = Logs(spark, write_tables(inbox, batch), streaming=True)
        with KeyedState(spark, app, KEY) as join_state, KeyedState(
            spark, app, KEY, "count"
        ) as count_state:
            count_step = count_state.changelog(
                join.arrival, {"match_no": count_records()}, write_batch
            )
            app.run(
                join.merge(*read_join_inputs(logs)), join_state.join(join, count_step)
            )
    match_no = "row_number() OVER (PARTITION BY product_key ORDER BY seq, side DESC) AS match_no"
    expected_sql = f"SELECT side, seq, {match_no} FROM ({INNER_UPDATES})"
    assert_matches_sql(output_table.read(), awkward_dir, expected_sql)


def test_application_without_input_produces_empty_table(spark, inbox, app):
    with pytest.raises(FileNotFoundError, match="input folder"):
        tables.atp_symmetric_table_stream(spark, inbox, app)
    Path(inbox).mkdir()
    assert tables.atp_symmetric_table_stream(spark, inbox, app).isEmpty()
    table = tables.atp_symmetric_table_stream(
        spark, write_tables(inbox, make_input_batches()[0]), app
    )
    assert_matches_sql(table, inbox, tables_sql.AVAILABILITY_WITH_POSITIONS)


def test_rejects_path_traversal_in_application_id():
    with pytest.raises(ValueError, match="folder name"):
        Application("../other", "output")
