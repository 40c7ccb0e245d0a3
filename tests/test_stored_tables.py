"""Test that stored tables stay consistent across failures, retries and reruns."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull, lit

from keytide.filesystem import FileSystem
from keytide.scratch import ScratchSpace, get_shared_dir
from keytide.sources import keyed_table
from keytide.sources.keyed_table import KeyedTable
from keytide.sources.seen_records import DeduplicatedRecordStore
from keytide.sources.stored_table import BatchId, StoredTable, save_table
from keytide.sources.topic_folder import TopicFolder
from tests.comparing import assert_rows, collect_rows


def test_failed_write_leaves_previous_table_readable(spark, tmp_path):
    previous_df = save_table(spark.range(2), str(tmp_path))
    failing_df = spark.range(9).selectExpr(
        "if(id = 7, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        save_table(failing_df, str(tmp_path))
    assert_rows(StoredTable(spark, str(tmp_path)).read(), [(0,), (1,)])
    assert_rows(spark.read.parquet(f"{tmp_path}/commit-*"), [(0,), (1,)])

    assert_rows(
        save_table(previous_df.selectExpr("id + 5 AS id"), str(tmp_path)), [(5,), (6,)]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/commit-*"), [(5,), (6,)])
    assert_rows(spark.read.parquet(f"{tmp_path}/_superseded/commit-*"), [(0,), (1,)])


def test_batch_append_is_idempotent_per_application(spark, tmp_path):
    batch_ids = [("a", 0), ("a", 0), ("a", 1), ("b", 0), ("a", 1)]
    for value, batch_id in enumerate(batch_ids):
        StoredTable(spark, str(tmp_path)).append(
            spark.range(value, value + 1), BatchId(*batch_id)
        )
    assert_rows(StoredTable(spark, str(tmp_path)).read(), [(0,), (2,), (3,)])


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    saved_df = save_table(
        spark.createDataFrame([], "day date, n int"), str(tmp_path), ["day"]
    )
    assert saved_df.dtypes == [("day", "date"), ("n", "int")]
    assert saved_df.isEmpty()


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "missing")).read()


def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    expected = {}

    def merge_and_verify(table, batch_num):
        changes = {
            key: rng.choice([None, batch_num]) for key in rng.sample(range(10), 6)
        }
        changes_df = spark.createDataFrame(list(changes.items()), "key int, value int")
        table.merge(changes_df, BatchId("app", batch_num), deleted=isnull("value"))
        table.merge(changes_df.withColumn("value", lit(-1)), BatchId("app", batch_num))
        expected.update(changes)
        assert_rows(
            table.read(), [pair for pair in expected.items() if pair[1] is not None]
        )

    merge_and_verify(KeyedTable(spark, str(tmp_path), ["key"]), 0)
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    for batch_num in range(1, 6):
        merge_and_verify(table, batch_num)

    # Commit 1 is from another run and commits 3 and 4 may still have readers; only 2 is deleted.
    assert sorted(int(path.name[-2:]) for path in tmp_path.glob("commit-*")) == [
        1,
        3,
        4,
        5,
        6,
    ]

    keys_df = spark.createDataFrame(
        [(key,) for key in (1, 1, 2, 3, 4, 5, 77)], "key int"
    )
    matches = [
        (key, expected[key]) for key in range(1, 6) if expected.get(key) is not None
    ]
    assert_rows(table.lookup(keys_df), matches)
    for limit_name in ("SMALL_TABLE_BYTES", "MAX_BROADCAST_KEYS"):
        monkeypatch.setattr(keyed_table, limit_name, 2)
        assert_rows(table.lookup(keys_df), matches)


def test_new_application_resets_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for app_id, key in (("old", 1), ("new", 2)):
        table.merge(
            spark.createDataFrame([(key, 0)], "key int, n int"), BatchId(app_id, 0)
        )
    assert_rows(table.read(), [(2, 0)])


def test_topic_offsets_stay_contiguous_when_batches_skip_partitions(spark, tmp_path):
    def make_log(start, end, num_keys):
        return spark.range(start, end).selectExpr(
            "id",
            f"string(id % {num_keys}) AS product_key",
            "timestamp_seconds(id) AS record_ts",
            "named_struct('product', 'p', 'quantity', double(id)) AS payload",
        )

    batches = [
        make_log(0, 40, 20),
        make_log(40, 45, 1),
        make_log(45, 45, 1),
        make_log(45, 90, 20),
    ]
    for batch_num, batch_df in enumerate(batches):
        topic = TopicFolder(spark, str(tmp_path), "orders", "order", partitions=3)
        topic.append(batch_df, ["id"], BatchId("app", batch_num))

    published_df = topic.read().select("topic_partition", "record_ts", "record_offset")
    records = sorted(collect_rows(published_df))
    assert len(records) == 90
    for partition in range(3):
        offsets = [
            offset for row_partition, _, offset in records if row_partition == partition
        ]
        assert offsets == list(range(len(offsets)))

    resized_topic = TopicFolder(spark, str(tmp_path), "orders", "order", partitions=4)
    with pytest.raises(ValueError, match="3 partitions"):
        resized_topic.append(make_log(0, 1, 1), ["id"], BatchId("app", 9))


def test_deduplication_reads_only_commits_that_may_hold_duplicates(
    spark, tmp_path, monkeypatch
):
    store = DeduplicatedRecordStore(spark, str(tmp_path), ["part"])
    read, read_calls = store.table.read, []
    monkeypatch.setattr(
        store.table, "read", lambda commits: read_calls.append(commits) or read(commits)
    )

    def deduplicate(batch_num, offsets):
        batch_df = spark.createDataFrame(
            [(0, offset) for offset in offsets], "part int, record_offset bigint"
        )
        with store.admit(
            batch_df, BatchId("app", batch_num), batch_df.columns
        ) as new_df:
            return sorted(offset for _, offset in collect_rows(new_df))

    for i in range(4):
        assert deduplicate(i, [10 * i, 10 * i + 5] * 2) == [10 * i, 10 * i + 5]
    assert read_calls == []
    assert (
        deduplicate(4, [10, 12, 35, 40]) == deduplicate(4, [10, 12, 35, 40]) == [12, 40]
    )
    assert deduplicate(5, [12]) == []
    assert read_calls == [[2, 4], [2, 4], [2, 5]]


def test_scratch_tables_use_shared_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_filesystem_does_not_remove_directory_it_did_not_create(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.make_folder(str(tmp_path))
    with pytest.raises(PermissionError):
        fs.remove(str(tmp_path))
    assert tmp_path.exists()


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
