"""Streaming services built from user-defined formats, joiners, reducers and aggregators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from keytide.operators.fold import STATE_COL, Fold, fold_table
from keytide.operators.latest_join import Joiner, LatestJoin
from keytide.operators.sides import SIDE_COL, union_sides
from keytide.plans.projections import CAUSE_ORDER, to_projection_log
from keytide.scratch import cached
from keytide.sources.codec import Codec, Format, decode
from keytide.sources.keyed_table import KeyedTable
from keytide.sources.quarantine import Quarantine
from keytide.sources.stored_table import BatchId
from keytide.sources.topic_folder import TopicFolder
from keytide.sources.topics import TOPIC_ORDER
from keytide.streaming.application import Application
from keytide.streaming.saved_states import SavedStates
from keytide.streaming.screening import TopicService
from keytide.streaming.waiting_room import WaitingRoom

_SIDES = ("left", "right")


@dataclass(frozen=True)
class Topic:
    """A topic's name and value serialization format."""

    name: str
    value: Format


@dataclass(frozen=True)
class JoinService:
    """A latest-value join of two topics into a third, all with the same ``keys`` and key format.

    For every record, including tombstones, ``joiner`` receives the key's latest left and right
    values, either or both of which may be null. Non-null results are published under that key.
    """

    keys: Sequence[str]
    key: Format
    left: Topic
    right: Topic
    result: Topic
    joiner: Joiner

    def folder(self, spark: SparkSession, parent_dir: str, topic: Topic) -> TopicFolder:
        """Return the ``TopicFolder`` for ``topic`` under ``parent_dir``."""
        return TopicFolder(
            spark, parent_dir, topic.name, Codec(self.keys, self.key, topic.value)
        )

    def run(
        self,
        spark: SparkSession,
        topics_dir: str,
        app: Application,
        *,
        strict: bool = False,
    ) -> TopicFolder:
        """Stream and join the two input topics in ``topics_dir``, and return the output topic.

        Malformed records go to ``<output>/quarantine``, or fail the service in ``strict`` mode.
        """
        input_topics = (
            self.folder(spark, topics_dir, topic) for topic in (self.left, self.right)
        )
        streams = (decode(topic.stream(), topic.codec) for topic in input_topics)
        decoded_df = union_sides(dict(zip(_SIDES, streams)))
        join = LatestJoin(self.keys, TOPIC_ORDER, how=self.joiner, sides=_SIDES)
        output_topic = self.folder(spark, app.output, self.result)

        def publish_batch(states_df: DataFrame, batch_id: BatchId) -> None:
            with cached(
                to_projection_log(join.results(states_df), self.keys, "result")
            ) as log_df:
                output_topic.append(log_df, CAUSE_ORDER, batch_id)

        quarantine = Quarantine(spark, app.output, strict)
        service = TopicService(app, decoded_df, quarantine, self.keys, _SIDES)
        service.answer_each_record(join.state(decoded_df), publish_batch)
        return output_topic


@dataclass(frozen=True)
class TableService:
    """A left join of two tables, each built by folding the ``payload`` of its own stream.

    Each stream is processed in order of its integer column ``position``; late records are applied
    on arrival. Null keys and tombstones are skipped. ``joiner`` receives each key's left and right
    state, and the right state may be null.
    """

    keys: Sequence[str]
    position: str
    left: Fold
    right: Fold
    joiner: Joiner

    def run(
        self, left_df: DataFrame, right_df: DataFrame, app: Application
    ) -> KeyedTable:
        """Upsert ``left``, ``right`` and ``result`` into ``<output>/joined`` for each left key."""
        spark = left_df.sparkSession
        keys = list(self.keys)
        joined_table = KeyedTable(spark, f"{app.output}/joined", keys)

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            if state_store.holds(batch_id):
                return
            state_df = state_store.lookup(batch_df, batch_id)
            left_state_df, right_state_df = (
                self._fold_side(side, batch_df, state_df) for side in _SIDES
            )
            with cached(left_state_df.join(right_state_df, keys, "full")) as updates_df:
                results_df = updates_df.withColumn(
                    "result", self.joiner(*map(col, _SIDES))
                )
                joined_table.merge(results_df, batch_id, deleted=isnull("left"))
                state_store.update(updates_df, batch_id)

        streams = (
            df.select(*keys, self.position, "payload") for df in (left_df, right_df)
        )
        valid_streams = (
            df.dropna(subset=keys).filter("payload IS NOT NULL") for df in streams
        )
        # The two folds are independent, so neither side has to wait for the other.
        no_wait_app = replace(app, patience=0)
        with SavedStates(spark, app, "state", keys) as state_store:
            buffer = WaitingRoom(
                spark, no_wait_app, _SIDES, col(self.position), process_batch
            )
            buffer.run(union_sides(dict(zip(_SIDES, valid_streams))))
        return joined_table

    def _fold_side(
        self, side: str, batch_df: DataFrame, state_df: DataFrame | None
    ) -> DataFrame:
        if state_df is not None:
            state_df = state_df.filter(isnotnull(side)).withColumnRenamed(
                side, STATE_COL
            )
        side_df = batch_df.filter(col(SIDE_COL) == side)
        fold = getattr(self, side)
        folded_df = fold_table(
            side_df, self.keys, [self.position], side, fold, state_df
        )
        return folded_df.select(*self.keys, col(STATE_COL).alias(side))
