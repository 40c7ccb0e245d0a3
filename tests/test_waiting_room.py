"""In follow mode, records are buffered until every active input has advanced past them."""

import threading
import time
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from keytide.sources.stored_table import BatchId, StoredTable
from keytide.sources.tables import MAX_FILES_SETTING
from keytide.streaming import waiting_room
from keytide.streaming.changelogs import atp_updates_stream
from keytide.streaming.changelogs_sql import CUMULATIVE_UPDATES
from keytide.streaming.waiting_room import IS_LATE, WaitingRoom
from tests.comparing import assert_matches_sql, run_sql
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture
def deliver(spark, app, monkeypatch):
    """Return a function that submits a batch to a reorder buffer at a given time in seconds.

    The function returns the released sequence numbers, negated for late records.
    """
    clock = SimpleNamespace(now=0, batches=0, monotonic=lambda: clock.now)
    monkeypatch.setattr(waiting_room, "time", clock)
    released = []

    def collect_released(df, _):
        released.extend(-row.seq if row[IS_LATE] else row.seq for row in df.collect())

    follow_app = replace(app, follow=True, patience=30)
    buffer = WaitingRoom(
        spark, follow_app, ["a", "b"], col("seq"), collect_released, ["part"]
    )

    def deliver_at(time_seconds, **inputs):
        clock.now, clock.batches = time_seconds, clock.batches + 1
        rows = [
            (input_id[0], int(input_id[1]), seq)
            for input_id in inputs
            for seq in inputs[input_id]
        ]
        batch_df = spark.createDataFrame(rows, "side string, part int, seq bigint")
        released.clear()
        buffer.admit(batch_df, BatchId("app", clock.batches))
        return sorted(released)

    return deliver_at


def test_buffers_records_until_slowest_input_advances_or_times_out(deliver):
    assert deliver(1, a0=[1, 5, 9]) == []
    assert deliver(2, b0=[2, 5], b1=[3]) == [1, 2]
    assert deliver(3, b1=[20]) == [3]
    assert deliver(20, b0=[5, 12], b1=[21]) == [5, 5, 5]
    assert deliver(40, b0=[30]) == [9, 12, 20]
    assert deliver(41, a0=[10, 25]) == [-10]
    assert deliver(99) == [21, 25, 30]


def test_follow_mode_job_aligns_uneven_files_and_drains_buffer(
    spark, configure, awkward_dir, inbox, app
):
    configure(MAX_FILES_SETTING, 1)
    follow_app = replace(app, follow=True, interval="1 second", patience=15)
    stock, orders = (
        make_edge_case_tables()[name] for name in ("stock_log", "order_log")
    )
    write_tables(inbox, {"stock_log": stock})
    for is_early in (True, False):
        write_tables(
            inbox,
            {"order_log": [row for row in orders if (row["seq"] < 90) == is_early]},
        )
        time.sleep(0.05)

    updates = StoredTable(spark, f"{app.output}/updates")
    expected_count = run_sql(awkward_dir, CUMULATIVE_UPDATES).num_rows
    job_thread = threading.Thread(
        target=atp_updates_stream, args=(spark, inbox, follow_app)
    )
    job_thread.start()
    try:
        deadline = time.monotonic() + 240
        while updates.head() is None or updates.read().count() < expected_count:
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert updates.head().number == 3
    assert_matches_sql(updates.read(), awkward_dir, CUMULATIVE_UPDATES)
