"""Configuration and query lifecycle for a streaming application."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keytide.errors import InvalidRecordError, QueryStoppedError
from keytide.filesystem import FileSystem
from keytide.scratch import cached, is_local_mode, new_scratch_path, get_shared_dir
from keytide.session import session_settings
from keytide.sources.stored_table import BatchId

BatchHandler = Callable[[DataFrame, BatchId], None]

_MAIN_QUERY_NAME = "query"
_UNLIMITED_PARTITIONS = 2**31 - 1

# State never expires, so keep it on disk in RocksDB and checkpoint only the changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Application:
    """A deployment of a streaming job.

    Offsets and state are checkpointed under ``<checkpoints>/<id>``. Rerunning with the same id
    resumes from the checkpoint; a new id starts from the beginning of the input with empty state.
    """

    id: str
    output: str
    checkpoints: str | None = None
    """Checkpoint root. Defaults to a directory under ``spark.checkpoint.dir``."""
    follow: bool = False
    """Run until stopped, instead of exiting once the available input has been processed."""
    interval: str = "5 seconds"
    """Processing-time trigger interval, used when ``follow`` is set."""
    patience: float = 30.0
    """Seconds to buffer records while waiting for an idle source; should exceed ``interval``."""

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.id):
            raise ValueError(
                f"an application id must be usable as a folder name: {self.id!r}"
            )

    @classmethod
    def one_off(cls, spark: SparkSession, name: str) -> Application:
        """Create an application with output and checkpoints in a new shared scratch directory."""
        base_dir = new_scratch_path(spark, name)
        return cls(
            base_dir.rpartition("/")[2], f"{base_dir}/output", f"{base_dir}/checkpoints"
        )

    def home(self, spark: SparkSession) -> str:
        """Return the checkpoint directory for this application's offsets and state."""
        return f"{self.checkpoints or get_shared_dir(spark) + '/keytide/applications'}/{self.id}"

    def is_running(self, spark: SparkSession) -> bool:
        """Return whether the query started by ``run`` is still active in this session."""
        return any(query.name == self.id for query in spark.streams.active)

    def run(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        tick: Callable[[], None] | None = None,
    ) -> None:
        """Pass each micro-batch of ``stream_df`` to ``handler`` and await query termination.

        The last batch is replayed after a failure, so ``handler`` must be idempotent. The query is
        named after the application id, so another thread can stop it via ``spark.streams``.
        ``tick`` is called about once a second between batches.
        """
        spark = stream_df.sparkSession
        handler_errors: list[Exception] = []
        batch_lock = threading.Lock()
        is_idle = True

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            nonlocal is_idle
            is_idle = False
            try:
                with batch_lock:
                    handler(batch_df, batch_id)
            except (InvalidRecordError, QueryStoppedError) as error:
                handler_errors.append(error)
                raise

        trigger = (
            {"processingTime": self.interval} if self.follow else {"availableNow": True}
        )
        query = self.start(stream_df, process_batch, mode, **trigger)
        try:
            while not query.awaitTermination(1):
                if tick is not None:
                    with batch_lock:
                        tick()
        except StreamingQueryException as query_error:
            if handler_errors:
                raise handler_errors[0] from query_error
            raise
        finally:
            query.stop()
        if is_idle:
            # Process an empty batch so that the outputs exist even if no input has arrived yet.
            process_batch(
                spark.createDataFrame([], stream_df.schema),
                BatchId(self.signature(spark), -1),
            )

    def start(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        mode: str,
        name: str = _MAIN_QUERY_NAME,
        **trigger: object,
    ) -> StreamingQuery:
        """Start one of the application's queries, resuming from the checkpoint named ``name``."""
        spark = stream_df.sparkSession
        signature = self.signature(spark)

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # This coalesce merges no partitions. It clears the batch's sort order, which can
            # reference a column dropped by an aggregation and make caching fail.
            with cached(batch_df.coalesce(_UNLIMITED_PARTITIONS)) as cached_df:
                # Stateful operators commit as their output is consumed, so materialize the whole
                # batch exactly once, even if the sinks have already committed it.
                if mode == "update":
                    cached_df.count()
                handler(cached_df, BatchId(signature, batch_number))

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        writer = writer.queryName(
            self.id if name == _MAIN_QUERY_NAME else f"{self.id}/{name}"
        )
        writer = writer.option("checkpointLocation", f"{self.home(spark)}/{name}")
        with session_settings(spark, _state_store_defaults(spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def signature(self, spark: SparkSession) -> str:
        """Return the identifier that sinks use to deduplicate this application's batches.

        It is stored with the checkpoint. If the checkpoint is lost, batch numbers restart under a
        new identifier, so sinks do not skip the new batches as already committed.
        """
        path = f"{self.home(spark)}/signature"
        fs = FileSystem(spark, path)
        if not fs.exists(path):
            fs.write_text(path, f"{self.id}:{uuid.uuid4().hex}")
        return fs.read_text(path)


def _state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for settings the session has not set. A query copies them at startup."""
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local_mode(spark):
        # Spark's default would open 200 state stores and commit each of them in every batch.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
