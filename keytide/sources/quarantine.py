"""Quarantine invalid records, or fail fast in strict mode."""

from __future__ import annotations

import logging
import reprlib

from pyspark.sql import DataFrame, SparkSession

from keytide.errors import InvalidRecordError
from keytide.sources.stored_table import BatchId, StoredTable

logger = logging.getLogger(__name__)


class Quarantine:
    """A table of rejected records at ``<output>/<name>``. Strict mode raises an error instead."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        strict: bool = False,
        name: str = "quarantine",
    ):
        self.table = StoredTable(spark, f"{output}/{name}")
        self.strict = strict

    def replace(self, rejected_df: DataFrame) -> None:
        """Overwrite the table with a batch job's rejected records."""
        self._stop_if_strict(rejected_df)
        self.table.replace(rejected_df)

    def append(self, rejected_df: DataFrame, batch: BatchId) -> None:
        """Append a micro-batch's rejected records."""
        if not rejected_df.isEmpty():
            self._stop_if_strict(rejected_df)
            self.table.append(rejected_df, batch)
            logger.warning(
                "batch %d had faulty records; see %s", batch.number, self.table.path
            )

    def _stop_if_strict(self, rejected_df: DataFrame) -> None:
        record = rejected_df.first() if self.strict else None
        if record is not None:
            fields = record.asDict().items()
            details = ", ".join(
                f"{name}={reprlib.repr(value)}" for name, value in fields
            )
            raise InvalidRecordError(
                f"strict mode refuses a record ({record.reason}): {details}"
            )
