"""Archive the raw topics, deduplicating records and preserving their original bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keytide.operators.sides import union_sides
from keytide.schemas import TOPIC_COLUMNS
from keytide.sources.seen_records import DeduplicatedRecordStore
from keytide.sources.stored_table import BatchId
from keytide.sources.topics import RECORD_ID, TOPIC_NAMES, stream_topics
from keytide.streaming.application import Application


def keyed_source(
    spark: SparkSession, data_dir: str, app: Application | None = None
) -> DataFrame:
    """Stream both raw topics to ``<output>/archive/<topic>`` without decoding them."""
    app = app or Application.one_off(spark, "keyed_source")
    archives = {
        side: DeduplicatedRecordStore(
            spark, f"{app.output}/archive/{topic}", ["topic_partition"]
        )
        for side, topic in TOPIC_NAMES.items()
    }

    def archive_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        for side, archive in archives.items():
            archive.add(
                batch_df.filter(col("side") == side).select(*TOPIC_COLUMNS), batch_id
            )

    app.run(union_sides(stream_topics(spark, data_dir)), archive_batch)
    archived_df = union_sides(
        {side: archive.table.read() for side, archive in archives.items()}
    )
    return archived_df.select(*RECORD_ID, "record_ts", "record_key", "record_value")
