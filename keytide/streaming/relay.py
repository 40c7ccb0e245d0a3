"""A stateful streaming query that consumes the micro-batches of an upstream query.

Spark cannot chain operators after ``foreachBatch``. Steps that need a whole batch first, such as
deduplication, therefore write to a small staging table that a second query reads as a stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keytide.errors import QueryStoppedError
from keytide.filesystem import FileSystem
from keytide.session import session_settings
from keytide.sources.stored_table import BatchId, StoredTable
from keytide.streaming.application import Application, BatchHandler

# By default an idle query would list its input a hundred times a second.
_POLLING_SETTINGS = {"spark.sql.streaming.pollingDelay": "200ms"}


class Relay:
    """A named query that applies ``transform`` to all sent rows and passes updates to ``handler``.

    Use it as a context manager. The query starts lazily and runs until the block exits, so its
    state stays loaded. If the query is stopped externally, the block exits without raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        app: Application,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        handler: BatchHandler,
    ):
        self.sent = get_relay_input_table(spark, app, name)
        self._start = lambda stream: app.start(
            transform(stream), handler, "update", name
        )
        self._query: StreamingQuery | None = None

    def send(self, df: DataFrame, batch: BatchId) -> None:
        """Commit ``df`` to the staging table, unless ``batch`` was already sent."""
        self.sent.start_over(df, batch)

    def catch_up(self) -> None:
        """Block until all sent rows are processed and the state is checkpointed."""
        if self._query is None:
            with session_settings(self.sent.spark, _POLLING_SETTINGS):
                self._query = self._start(self.sent.stream_commits())
        self._query.processAllAvailable()
        if not self._query.isActive:
            raise QueryStoppedError(self._query.name)
        self.sent.discard_own_commits()

    def stop(self) -> None:
        """Stop the query if it is running. The next ``catch_up`` processes any rows sent later."""
        if self._query is not None:
            self._query.stop()
            self._query = None

    def __enter__(self) -> Relay:
        return self

    def __exit__(self, kind, error, trace) -> bool:
        self.stop()
        return isinstance(error, QueryStoppedError)


def get_relay_input_table(
    spark: SparkSession, app: Application, name: str
) -> StoredTable:
    """Return a relay's staging table, which holds the most recently sent batch."""
    return StoredTable(spark, f"{app.home(spark)}/{name}-input")


def read_relay_state(
    spark: SparkSession, app: Application, name: str
) -> tuple[DataFrame, int]:
    """Return a stopped relay's state (``key`` and ``value``) and its committed batch count."""
    checkpoint = f"{app.home(spark)}/{name}"
    committed_ids = FileSystem(spark, checkpoint).matches(
        f"{checkpoint}/commits/[0-9]*"
    )
    if not committed_ids:
        raise FileNotFoundError(
            f"application {app.id} has no saved state in {checkpoint}"
        )
    last_id = max(map(int, committed_ids))
    return (
        spark.read.format("statestore").option("batchId", last_id).load(checkpoint),
        last_id + 1,
    )
