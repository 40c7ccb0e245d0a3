"""Helpers for the projection topic, which the replay job and the live services both publish to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keytide.schemas import KEY, PROJECTION_TOPIC
from keytide.sources.codec import PROJECTION
from keytide.sources.topic_folder import TopicFolder
from keytide.sources.topics import TOPIC_ORDER

# Projections are published in the arrival order of the records that triggered them.
CAUSE_ORDER = ("record_ts", "cause_side", "cause_partition", "cause_offset")


def projection_topic(spark: SparkSession, output: str) -> TopicFolder:
    """The topic folder ``<output>/projection-stream``."""
    return TopicFolder(spark, output, PROJECTION_TOPIC, PROJECTION)


def to_projection_log(
    projected: DataFrame, keys: Sequence[str] = KEY, result: str = "projection"
) -> DataFrame:
    """Format topic records for publishing under their original key, with ``result`` as payload."""
    return projected.select(*keys, *TOPIC_ORDER, result).toDF(
        *keys, *CAUSE_ORDER, "payload"
    )
