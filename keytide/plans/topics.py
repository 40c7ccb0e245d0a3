"""Batch jobs on raw topics: decoding, encoding, publishing, compaction and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from keytide.functions.payloads import has_invalid_payload
from keytide.operators.aggregates import latest, count_records
from keytide.operators.keyed import changelog, with_row_number, compute_snapshot
from keytide.operators.sides import union_sides
from keytide.plans.projections import CAUSE_ORDER, to_projection_log, projection_topic
from keytide.plans.rules import CUMULATIVE
from keytide.plans.slots import IS_TOMBSTONE, COALESCED_PAYLOAD_COLUMNS
from keytide.schemas import KEY, SIDES, TOPIC_COLUMNS
from keytide.scratch import ScratchSpace, new_scratch_path
from keytide.sources.codec import encode
from keytide.sources.logs import Logs
from keytide.sources.quarantine import Quarantine
from keytide.sources.stored_table import StoredTable, save_table
from keytide.sources.tables import table_path
from keytide.sources.topic_folder import DEFAULT_PARTITIONS, TopicFolder
from keytide.sources.topics import (
    RECORD_ID,
    TOPIC_NAMES,
    TOPIC_ORDER,
    decode_topics,
    ingest_decoded,
    filter_valid_keyed_records,
    read_topics,
    get_rejected_records,
)


def decode_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Decode both raw topics into deduplicated, typed rows with tombstones flagged.

    Writes ``<output>/records``. Undecodable records go to ``<output>/quarantine``, or fail the job
    if ``strict``.
    """
    output = output or new_scratch_path(spark, "decode_records")
    with ScratchSpace(spark) as scratch:
        decoded_df = _ingest(
            spark, data_dir, output, strict, scratch, keep_copies=True
        ).selectExpr(
            *RECORD_ID,
            "record_ts",
            *KEY,
            f"{IS_TOMBSTONE} AS is_tombstone",
            *COALESCED_PAYLOAD_COLUMNS,
        )
        return save_table(
            decoded_df.dropDuplicates(list(RECORD_ID)), f"{output}/records"
        )


def quarantine_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write undecodable records to ``<output>/quarantine`` with their error reason and raw bytes.

    Redeliveries are deduplicated after validation, so only invalid records are shuffled.
    """
    quarantine = Quarantine(
        spark, output or new_scratch_path(spark, "quarantine_records")
    )
    quarantine.replace(
        get_rejected_records(decode_topics(read_topics(spark, data_dir))).distinct()
    )
    return quarantine.table.read()


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each log record's key and value as JSON; null keys and tombstones stay null."""
    logs = Logs(spark, data_dir)
    encoded_by_side = {
        side: encode(logs.raw(side).filter(~has_invalid_payload(side)), side)
        for side in SIDES
    }
    return union_sides(encoded_by_side).selectExpr(
        "side",
        "seq",
        "string(record_key) AS key_json",
        "string(record_value) AS value_json",
    )


def keyed_sink_roundtrip(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Publish both logs as co-partitioned topic folders and read them back."""
    output = output or new_scratch_path(spark, "keyed_sink_roundtrip")
    logs = Logs(spark, data_dir)
    published_by_side = {}
    for side in SIDES:
        topic = TopicFolder(spark, output, TOPIC_NAMES[side], side, partitions)
        log = logs.clean(side, tombstones=True).withColumnRenamed(
            "arrived_at", "record_ts"
        )
        topic.replace(log, ["seq"])
        published_by_side[side] = topic.read_numbered("key_position")
    return union_sides(published_by_side).selectExpr(
        "side",
        *KEY,
        "key_position",
        "record_value IS NULL AS is_tombstone",
        *COALESCED_PAYLOAD_COLUMNS,
        "topic_partition",
        "record_offset",
    )


def sequence_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert the raw topics to typed logs, numbered consecutively from 1 in global arrival order.

    Writes ``stock_log`` and ``order_log`` to ``output``, which can then be any other job's input,
    and returns ``<output>/sequence``, which maps each sequence number to its source record.
    Undecodable records go to ``<output>/quarantine``, or fail the job if ``strict``.
    """
    output = output or new_scratch_path(spark, "sequence_topics")
    with ScratchSpace(spark) as scratch:
        records = filter_valid_keyed_records(
            _ingest(spark, data_dir, output, strict, scratch)
        )
        numbered_df = scratch.keep(
            with_row_number(records, [], TOPIC_ORDER, "seq").selectExpr(
                "seq", *RECORD_ID, *KEY, "record_ts AS arrived_at", "stock", "`order`"
            )
        )
        for side in SIDES:
            log = numbered_df.filter(col("side") == side).select(
                "seq", *KEY, "arrived_at", col(side).alias("payload")
            )
            StoredTable(spark, table_path(output, f"{side}_log")).replace(log)
        sequence_df = numbered_df.withColumn("is_tombstone", expr(IS_TOMBSTONE)).drop(
            *SIDES
        )
        return save_table(sequence_df, f"{output}/sequence")


def compact_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compact both topics to the latest record per key, preserving tombstones and raw bytes.

    Writes ``stock_topic`` and ``order_topic`` to ``output``, from which a last-value service can be
    rebuilt, and returns ``<output>/survivors``. Undecodable records go to ``<output>/quarantine``,
    or fail the job if ``strict``.
    """
    output = output or new_scratch_path(spark, "compact_topics")
    with ScratchSpace(spark) as scratch:
        records = _ingest(spark, data_dir, output, strict, scratch, keep_bytes=True)
        aggs = {
            "last": latest(struct(*TOPIC_COLUMNS), TOPIC_ORDER),
            "records": count_records(),
        }
        latest_df = compute_snapshot(
            filter_valid_keyed_records(records), [*KEY, "side"], aggs
        )
        compacted_df = save_table(
            latest_df.selectExpr(
                "side", *KEY, "last.value.*", "records - 1 AS superseded"
            ),
            f"{output}/survivors",
        )
    for side in SIDES:
        topic_df = compacted_df.filter(col("side") == side).select(*TOPIC_COLUMNS)
        StoredTable(spark, table_path(output, f"{side}_topic")).replace(topic_df)
    return compacted_df.select(
        "side",
        *KEY,
        "topic_partition",
        "record_offset",
        "record_ts",
        "record_key",
        "record_value",
        "superseded",
    )


def atp_topic_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the cumulative projection topic by replaying both raw topics from the beginning.

    Overwrites the topic folder ``<output>/projection-stream`` and returns it decoded. Undecodable
    records go to ``<output>/quarantine``, or fail the job if ``strict``.
    """
    output = output or new_scratch_path(spark, "atp_topic_replay")
    topic = projection_topic(spark, output)
    with ScratchSpace(spark) as scratch:
        records = filter_valid_keyed_records(
            _ingest(spark, data_dir, output, strict, scratch, keep_copies=True)
        )
        non_tombstones = records.filter(f"NOT {IS_TOMBSTONE}")
        states = changelog(
            non_tombstones,
            KEY,
            TOPIC_ORDER,
            CUMULATIVE.state(TOPIC_ORDER),
            distinct=True,
        )
        log = to_projection_log(CUMULATIVE.projected(states))
        topic.replace(
            log, CAUSE_ORDER, like=to_projection_log(non_tombstones, result="side")
        )
    return topic.read_numbered("update_no").select(
        *KEY, "update_no", "payload.*", "record_ts"
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output: str,
    strict: bool,
    scratch: ScratchSpace,
    **options: bool,
) -> DataFrame:
    decoded_df = decode_topics(read_topics(spark, data_dir))
    return ingest_decoded(
        decoded_df, Quarantine(spark, output, strict), scratch, **options
    )
