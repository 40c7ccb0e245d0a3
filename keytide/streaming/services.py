"""The three available-to-promise services, which turn raw stock and order topics into projections.

Undecodable records go to ``<output>/quarantine``, or fail the service if it is ``strict``.
Redelivered records are counted only once, no matter how late the duplicate arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct

from keytide.operators.aggregates import Aggregates, greatest, latest
from keytide.plans.projections import CAUSE_ORDER, to_projection_log, projection_topic
from keytide.plans.rules import CUMULATIVE, MERGED, SYMMETRIC, Rule, Tombstones
from keytide.plans.slots import IS_TOMBSTONE
from keytide.schemas import KEY, ORDER, PROJECTION_TOPIC
from keytide.scratch import cached
from keytide.sources.broker import Broker
from keytide.sources.codec import PROJECTION
from keytide.sources.quarantine import Quarantine
from keytide.sources.stored_table import BatchId
from keytide.sources.topic_folder import TopicFolder
from keytide.sources.topics import (
    TOPIC_NAMES,
    TOPIC_ORDER,
    Topics,
    decode_topics,
    reject_nulls,
    stream_topics,
)
from keytide.streaming.application import Application, BatchHandler
from keytide.streaming.screening import TopicService


def atp_cumulative_stream(
    spark: SparkSession,
    data_dir: str,
    app: Application | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish each product's newest reading minus all orders to ``<output>/projection-stream``.

    A key's updates within one micro-batch are coalesced. Returns each key's last projection.
    """
    topic = _run_folder_service(CUMULATIVE, spark, data_dir, app, strict)
    return topic.read_latest().select(*KEY, "payload.*")


def atp_merged_stream(
    spark: SparkSession,
    data_dir: str,
    app: Application | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish each product's last reading minus last order to ``<output>/projection-stream``.

    Tombstones are invalid input, like undecodable records. A key's updates within one micro-batch
    are coalesced. Returns each key's last projection.
    """
    topic = _run_folder_service(MERGED, spark, data_dir, app, strict)
    return topic.read_latest().select(*KEY, "payload.*")


def atp_symmetric_stream(
    spark: SparkSession,
    data_dir: str,
    app: Application | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish last reading minus last order, with deletes, to ``<output>/projection-stream``.

    Every record that leaves its key with stock publishes one projection. Returns them all. A
    record that comes after a later one of its key is also listed in ``<output>/late``.
    """
    topic = _run_folder_service(SYMMETRIC, spark, data_dir, app, strict)
    return topic.read_numbered("update_no").select(*KEY, "update_no", "payload.*")


def serve_broker(
    spark: SparkSession,
    rule: Rule,
    broker: Broker,
    app: Application,
    *,
    strict: bool = False,
) -> None:
    """Run a service against a live broker, publishing at least once and resuming from offsets.

    The topics are interleaved by timestamp. Producer clocks can go backwards, so each timestamp
    is replaced with the running maximum for its partition.
    """

    def publish(log: DataFrame, _: BatchId) -> None:
        broker.publish(log, CAUSE_ORDER, PROJECTION_TOPIC, PROJECTION)

    topics = {side: broker.subscribe(spark, name) for side, name in TOPIC_NAMES.items()}
    run_projection_service(
        rule, topics, app, Quarantine(spark, app.output, strict), publish
    )


def run_projection_service(
    rule: Rule,
    topics: Topics,
    app: Application,
    quarantine: Quarantine,
    publish: BatchHandler,
) -> None:
    """Apply a rule to two raw streams and pass each batch's projections to ``publish``."""
    decoded = decode_topics(topics)
    if rule.tombstones is Tombstones.REJECT:
        decoded = reject_nulls(decoded, "value", "tombstone")
    service = TopicService(app, decoded, quarantine)

    def publish_per_record(states: DataFrame, batch: BatchId) -> None:
        with cached(to_projection_log(rule.projected(states))) as log:
            publish(log, batch)

    def publish_per_key(states: DataFrame, batch: BatchId) -> None:
        updates = rule.projected(states).select(*KEY, "cause.*", "projection")
        publish(to_projection_log(updates), batch)

    if rule.tombstones is Tombstones.DELETE:
        service.answer_each_record(rule.state(TOPIC_ORDER), publish_per_record)
    else:
        not_tombstone = f"NOT {IS_TOMBSTONE}"
        service.keep_table(
            _build_state_aggregates(rule),
            publish_per_key,
            sums=rule.sums_orders,
            where=not_tombstone,
        )


def _build_state_aggregates(rule: Rule) -> Aggregates:
    state_aggs = {**rule.state(TOPIC_ORDER), "cause": greatest(struct(*TOPIC_ORDER))}
    if rule.sums_orders:
        # Not used by projections, but needed to export the order table.
        state_aggs["last_order"] = latest(
            "order.product", TOPIC_ORDER, where=isnotnull(ORDER)
        )
    return state_aggs


def _run_folder_service(
    rule: Rule,
    spark: SparkSession,
    data_dir: str,
    app: Application | None,
    strict: bool,
) -> TopicFolder:
    app = app or Application.one_off(spark, f"atp_{rule.name}_stream")
    topic = projection_topic(spark, app.output)

    def publish(log: DataFrame, batch: BatchId) -> None:
        topic.append(log, CAUSE_ORDER, batch)

    run_projection_service(
        rule,
        stream_topics(spark, data_dir),
        app,
        Quarantine(spark, app.output, strict),
        publish,
    )
    return topic
