"""Test that streams with per-record output avoid redundant input scans."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, udf

from keytide.operators.aggregates import total
from keytide.operators.stretches import MIN_ROWS_CONF_KEY, SPLIT_ID_COL
from keytide.sources.stored_table import BatchId, save_table
from keytide.streaming.per_record import KeyedState
from keytide.streaming.relay import read_relay_state
from keytide.streaming.waiting_room import IS_LATE, WaitingRoom
from tests.comparing import assert_rows, collect_rows


@pytest.fixture
def counted(spark, tmp_path):
    """Provide a factory that saves rows and returns a DataFrame and a rows-read accumulator."""

    def save_with_read_counter(rows):
        rows_read = spark.sparkContext.accumulator(0)
        count_read = udf(
            lambda: rows_read.add(1) or True, "boolean"
        ).asNondeterministic()
        df = spark.createDataFrame(
            rows, "key string, seq bigint, amount bigint"
        ).coalesce(1)
        return (
            save_table(df, f"{tmp_path}/{uuid.uuid4().hex}").filter(count_read()),
            rows_read,
        )

    return save_with_read_counter


def test_batch_is_scanned_once_each_for_sampling_totals_and_changelog(
    spark, configure, app, counted
):
    configure(MIN_ROWS_CONF_KEY, 20)
    keys = ["hot", None, "hot", "hot", None]
    emitted, expected, sums = [], [], {}

    def emit(changelog_df, _):
        assert SPLIT_ID_COL in changelog_df._jdf.queryExecution().analyzed().toString()
        emitted.append(changelog_df.toArrow())

    with KeyedState(spark, app, ["key"]) as state:
        process_batch = state.changelog(
            ["seq"], {"sum": total("amount")}, emit, before=True
        )
        for batch_num, start in enumerate([0, 1000, 2000]):
            rows = [(keys[seq % 5], seq, seq % 7) for seq in range(start, start + 200)]
            rows += [("twice", start, 3)] * 2 + [
                ("", start, None),
                (f"new {batch_num}", start, 1),
            ]
            batch_df, rows_read = counted(rows)
            process_batch(batch_df, BatchId("test", batch_num))

            expected.clear()
            for key, seq, amount in rows:
                sum_before = sums.get(key)
                sums[key] = sum_before if amount is None else (sum_before or 0) + amount
                expected.append((key, seq, amount, sums[key], sum_before))
            assert_rows(emitted[batch_num], expected)
            assert rows_read.value == 3 * len(rows)

    _, state_batches = read_relay_state(spark, app, "state")
    assert state_batches == 2


def test_in_order_batches_skip_late_record_scan(spark, app):
    late_scans = []

    def process_batch(batch_df, _):
        late_df = batch_df.filter(IS_LATE).select("seq")
        late_scans.append((bool(late_df.inputFiles()), collect_rows(late_df)))

    buffer = WaitingRoom(
        spark, replace(app, follow=True, patience=0), ["a"], col("seq"), process_batch
    )
    for batch_num, seqs in enumerate([[1, 2], [3, 4], [4, 5]]):
        rows = [("a", seq) for seq in seqs]
        buffer.admit(
            spark.createDataFrame(rows, "side string, seq bigint"),
            BatchId("test", batch_num),
        )
    assert late_scans == [(False, []), (False, []), (True, [(4,)])]
