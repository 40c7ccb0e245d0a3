"""Tests for batch job outputs and for jobs whose results cannot be expressed in SQL."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keytide.errors import InvalidRecordError, SchemaMismatchError
from keytide.plans import (
    audits,
    availability,
    folds,
    keyed_tables,
    refresh,
    refresh_sql,
    topics,
)
from keytide.plans.topics_sql import REPLAYED_PROJECTIONS, UNDECODABLE_RECORDS
from keytide.schemas import SIDES, TOPIC_COLUMNS
from keytide.sources.logs import Logs
from keytide.sources.logs_sql import LOGS
from keytide.sources.quarantine import Quarantine
from keytide.sources.stored_table import StoredTable
from keytide.sources.tables import check_schema, read_table
from keytide.streaming.services_sql import LAST_CUMULATIVE_PROJECTIONS
from tests.comparing import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.tables import EPOCH, make_edge_case_tables, epoch_millis, write_tables
from tests.test_json_records import format_number


def query_log_rows(data_dir, relation):
    return run_sql(data_dir, f"WITH {LOGS} FROM {relation} ORDER BY seq").to_pylist()


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
def test_encoded_records_are_canonical_json(spark, request, data):
    def quote_json(text):
        return json.dumps(text, ensure_ascii=False)

    data_dir = request.getfixturevalue(data)
    expected = []
    for row in query_log_rows(data_dir, "logged WHERE NOT is_broken"):
        key = value = None
        if row["product_key"] is not None:
            key = f'{{"product":{quote_json(row["product_key"])}}}'
        if not row["is_tombstone"]:
            time_field = (
                f',"checkedAt":{epoch_millis(row["checked_at"])}'
                if row["checked_at"]
                else ""
            )
            quantity = format_number(row["quantity"])
            value = f'{{"product":{quote_json(row["product"])}{time_field},"quantity":{quantity}}}'
        expected.append((row["side"], row["seq"], key, value))
    assert_rows(topics.encode_records(spark, data_dir), expected)


def test_published_logs_round_trip_without_loss(spark, awkward_dir, tiny_stretches):
    actual = collect_rows(topics.keyed_sink_roundtrip(spark, awkward_dir))

    positions, expected = Counter(), {}
    for row in query_log_rows(awkward_dir, "changes"):
        key = row["side"], row["product_key"]
        positions[key] += 1
        checked_at = row["checked_at"] and EPOCH + timedelta(
            milliseconds=epoch_millis(row["checked_at"])
        )
        payload = row["is_tombstone"], row["product"], checked_at, row["quantity"]
        expected[(*key, positions[key], *payload)] = row["seq"]
    assert Counter(row[:7] for row in actual) == Counter(expected.keys())

    partitions_by_key = defaultdict(set)
    offsets = defaultdict(list)
    for side, key, *_, partition, offset in sorted(
        actual, key=lambda row: expected[row[:7]]
    ):
        partitions_by_key[key].add(partition)
        offsets[side, partition].append(offset)
    assert all(
        len(ids) == 1 and ids <= set(range(12)) for ids in partitions_by_key.values()
    )
    assert all(assigned == list(range(len(assigned))) for assigned in offsets.values())


def test_sequenced_topics_are_valid_log_job_input(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path)
    topics.sequence_topics(spark, awkward_dir, output=output_dir)
    for side in SIDES:
        check_schema(spark, output_dir, f"{side}_log")
    result_df = availability.atp_cumulative(spark, output_dir)
    assert_matches_sql(result_df, awkward_dir, LAST_CUMULATIVE_PROJECTIONS)
    assert_matches_sql(
        Quarantine(spark, output_dir).table.read(), awkward_dir, UNDECODABLE_RECORDS
    )


def test_topic_compaction_is_idempotent(spark, awkward_dir, tmp_path):
    compacted_df = topics.compact_topics(spark, awkward_dir, output=str(tmp_path))
    recompacted_df = topics.compact_topics(spark, str(tmp_path))
    assert_rows(recompacted_df, [(*row[:-1], 0) for row in collect_rows(compacted_df)])


def test_second_replay_overwrites_projection_topic(
    spark, awkward_dir, small_dir, tmp_path
):
    topics.atp_topic_replay(spark, small_dir, output=str(tmp_path))
    replayed_df = topics.atp_topic_replay(spark, awkward_dir, output=str(tmp_path))
    assert_matches_sql(replayed_df, awkward_dir, REPLAYED_PROJECTIONS)

    records_df = StoredTable(spark, f"{tmp_path}/projection-stream").read()
    assert tuple(records_df.columns) == TOPIC_COLUMNS
    record = records_df.filter("""string(record_key) = '{"product":"hot"}'""").first()
    assert record.topic == "projection-stream"
    assert list(json.loads(record.record_value)) == ["product", "quantity"]


@pytest.mark.parametrize("job", [topics.decode_records, topics.atp_topic_replay])
def test_strict_jobs_fail_on_undecodable_record(spark, awkward_dir, tmp_path, job):
    with pytest.raises(InvalidRecordError, match="record_offset="):
        job(spark, awkward_dir, output=str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_payload_with_all_null_fields_is_not_a_tombstone(spark, awkward_dir):
    expected_sql = (
        f"WITH {LOGS} SELECT side, seq, product_key FROM logged WHERE is_tombstone"
    )
    assert_matches_sql(
        Logs(spark, awkward_dir).tombstones().drop("reason"), awkward_dir, expected_sql
    )


def test_stock_table_merge_is_idempotent(spark, awkward_dir, tmp_path):
    output_dir = write_tables(
        tmp_path, {"stock_log": make_edge_case_tables()["stock_log"]}
    )
    actions_df = keyed_tables.merge_stock_table(spark, awkward_dir, output=output_dir)
    expected = [
        (key, *rest)
        for key, action, *rest in collect_rows(actions_df)
        if action != "deleted"
    ]
    check_schema(spark, output_dir, "opening_stock")
    assert_rows(read_table(spark, output_dir, "opening_stock"), expected)

    keyed_tables.merge_stock_table(spark, output_dir, output=output_dir)
    assert_rows(read_table(spark, output_dir, "opening_stock"), expected)


def test_refresh_load_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    start, end = refresh.DEFAULT_LOAD_STARTS
    refresh.refresh_load(spark, awkward_dir, output=output_dir, load_no=1, end=start)

    incremental_tables = {
        name: [
            row
            for row in make_edge_case_tables()[name]
            if start <= row["arrived_at"] < end
        ]
        for name in ("stock_log", "order_log")
    }
    load_dir = write_tables(tmp_path / "load", incremental_tables)
    for _ in range(2):
        result_df = refresh.refresh_load(spark, load_dir, output=output_dir, load_no=2)
        second_load_sql = (
            f"FROM ({refresh_sql.AVAILABILITY_PER_LOAD}) WHERE load_no = 2"
        )
        assert_matches_sql(result_df, awkward_dir, second_load_sql)


def test_daily_close_is_partitioned_by_date(spark, awkward_dir, tmp_path):
    history_df = availability.atp_daily_close(spark, awkward_dir, output=str(tmp_path))
    partitions = {
        f"close_date={day}" for (day,) in collect_rows(history_df.select("close_date"))
    }
    assert Counter(
        Path(file).parent.name for file in history_df.inputFiles()
    ) == Counter(partitions)


def test_schema_validation_reports_mismatched_columns(spark, tmp_path):
    invalid_table = pa.table(
        {"seq": ["1"], "product_key": ["jar"], "payload": [{"product": "jar"}]}
    )
    pq.write_table(invalid_table, tmp_path / "stock_log.parquet")
    message = "seq is string, expected bigint.*arrived_at is missing.*payload.quantity is missing"
    with pytest.raises(SchemaMismatchError, match=message):
        audits.validate_keyed_logs(spark, str(tmp_path))


def test_keyed_reduce_accepts_custom_reducer(spark, awkward_dir):
    def sum_quantities(acc, record):
        return {**record, "quantity": acc["quantity"] + record["quantity"]}

    columns = ["product_key", "product", "quantity"]
    totals = collect_rows(
        keyed_tables.running_total(spark, awkward_dir).select(columns)
    )
    assert_rows(
        folds.keyed_reduce(spark, awkward_dir, sum_quantities).select(columns), totals
    )
