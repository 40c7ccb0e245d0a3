"""Parquet tables with atomic, idempotent commits.

Spark's ``overwrite`` mode deletes the old table before the new one exists, and its ``append`` mode
duplicates a retried micro-batch. Here every write goes to a hidden staging directory, which is then
renamed to the next commit number::

    table/commit-0000000001/part-*.parquet
    table/commit-0000000002/part-*.parquet

Each commit's ``_commit.json`` records the first commit of the current snapshot. Failed writes are
never visible. Overwriting a table moves its earlier versions to ``table/_superseded``, so any
Parquet reader gets the current rows from ``table/commit-*``. Like Spark's own streaming
checkpoints, this requires atomic renames and a single writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import lru_cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from keytide.filesystem import FileSystem

logger = logging.getLogger(__name__)

_COMMIT_PREFIX = "commit-"
_COMMIT_METADATA_FILE = "_commit.json"
_SUPERSEDED = "_superseded"
_MAX_CACHED_COMMITS = 4096


class BatchId(NamedTuple):
    """Identifies a micro-batch so that sinks can detect retries."""

    application: str
    number: int


@dataclass(frozen=True)
class Commit:
    """Metadata for a single write to a table."""

    number: int
    first: int
    """First commit of the snapshot, which spans ``first`` to ``number`` inclusive."""
    schema: dict[str, Any]
    batches: dict[str, int]
    """The last micro-batch committed by each application."""
    notes: dict[str, Any]

    def covers(self, file_path: Column) -> Column:
        """Return a predicate for table files that are not superseded as of this commit."""
        commit_number = regexp_extract(file_path, rf".*/{_COMMIT_PREFIX}(\d+)/", 1)
        return commit_number.try_cast("bigint") >= self.first


class StoredTable:
    """A Parquet table that supports atomic overwrites and appends.

    Reads use the declared ``schema`` if given, otherwise the schema of the latest commit.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self._declared = StructType.fromDDL(schema) if schema else None
        self._files = FileSystem(spark, path)
        self._head: Commit | None = None
        self._written: set[int] = set()
        self._described = lru_cache(_MAX_CACHED_COMMITS)(self._load)

    def head(self) -> Commit | None:
        """Return the latest commit, if any. List the directory only if no cached head exists."""
        if self._head is None or not self._files.exists(
            self._folder(self._head.number)
        ):
            latest_dir = self._files.last_match(f"{self.path}/{_COMMIT_PREFIX}*")
            if latest_dir is None:
                return None
            self._head = self._load(int(latest_dir.removeprefix(_COMMIT_PREFIX)))
        while self._files.exists(self._folder(self._head.number + 1)):
            self._head = self._load(self._head.number + 1)
        return self._head

    def commit(self, commit_number: int) -> Commit:
        """Return the metadata of a commit in the current snapshot."""
        return self._described(commit_number)

    def holds(self, batch_id: BatchId | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        head = self.head()
        if batch_id is None or head is None or batch_id.application not in head.batches:
            return False
        return head.batches[batch_id.application] >= batch_id.number

    def read(self, commits: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, or only the rows added by the given commits."""
        head = self.head()
        if head is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = self._declared or StructType.fromJson(head.schema)
        commit_dirs = map(self._folder, commits or range(head.first, head.number + 1))
        return (
            self.spark.read.schema(schema).parquet(*commit_dirs).select(*schema.names)
        )

    def stream_commits(self) -> DataFrame:
        """Stream the rows of every commit, including those superseded by ``start_over``."""
        reader = self.spark.readStream.schema(StructType.fromJson(self.head().schema))
        return reader.parquet(f"{self.path}/{_COMMIT_PREFIX}*")

    def replace(self, df: DataFrame, *, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, None, replaces=True, partition_by=partition_by)
        for name in self._files.matches(f"{self.path}/{_COMMIT_PREFIX}*")[:-1]:
            if self._files.exists(f"{self.path}/{name}/{_COMMIT_METADATA_FILE}"):
                self._files.rename(
                    f"{self.path}/{name}", f"{self.path}/{_SUPERSEDED}/{name}"
                )
        self._written &= {self._head.number}

    def start_over(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        *,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite once per ``batch_id``, leaving earlier commits in place for their readers."""
        self._write(df, batch_id, replaces=True, notes=notes)

    def append(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        *,
        notes: Mapping | None = None,
    ) -> None:
        """Append ``df`` to the table unless ``batch_id`` has already been committed."""
        self._write(df, batch_id, replaces=False, notes=notes)

    def note(self, notes: Mapping) -> None:
        """Write a metadata-only commit with new ``notes``."""
        head = self.head()
        self._publish(
            self._new_pending(),
            replace(head, number=head.number + 1, notes=dict(notes)),
        )

    def discard_own_commits(self, before: int | None = None) -> None:
        """Delete superseded commits this instance wrote, optionally only those below ``before``."""
        snapshot_start = self.head().first
        cutoff = snapshot_start if before is None else min(before, snapshot_start)
        for commit_number in sorted(
            number for number in self._written if number < cutoff
        ):
            self._files.remove(self._folder(commit_number))
            self._written.remove(commit_number)

    def _write(
        self,
        df: DataFrame,
        batch_id: BatchId | None,
        *,
        replaces: bool,
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        if self.holds(batch_id):
            return
        head = self.head()
        commit_number = head.number + 1 if head else 1
        commit = Commit(
            number=commit_number,
            first=head.first if head and not replaces else commit_number,
            schema=df.schema.jsonValue(),
            batches={
                **(head.batches if head else {}),
                **dict([batch_id] if batch_id else []),
            },
            notes=dict(notes or {}),
        )
        staging_dir = self._new_pending()
        df.write.parquet(
            staging_dir, mode="append", partitionBy=list(partition_by) or None
        )
        self._publish(staging_dir, commit)

    def _new_pending(self) -> str:
        staging_dir = f"{self.path}/_pending-{uuid.uuid4().hex}"
        self._files.make_folder(staging_dir)
        return staging_dir

    def _publish(self, staging_dir: str, commit: Commit) -> None:
        self._files.write_text(
            f"{staging_dir}/{_COMMIT_METADATA_FILE}", json.dumps(asdict(commit))
        )
        self._files.rename(staging_dir, self._folder(commit.number))
        self._head = commit
        self._written.add(commit.number)
        logger.info("wrote %s", self._folder(commit.number))

    def _folder(self, commit_number: int) -> str:
        return f"{self.path}/{_COMMIT_PREFIX}{commit_number:010d}"

    def _load(self, commit_number: int) -> Commit:
        return Commit(
            **json.loads(
                self._files.read_text(
                    f"{self._folder(commit_number)}/{_COMMIT_METADATA_FILE}"
                )
            )
        )


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the stored table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df, partition_by=partition_by)
    return table.read()
