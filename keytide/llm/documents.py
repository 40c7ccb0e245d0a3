"""Helpers for reading documents, normalizing text and filtering by id."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    transform,
    translate,
)

from keytide.scratch import checkpointed, estimate_input_bytes
from keytide.sources.tables import table_path

# Broadcast threshold, in 64-bit values; larger tables use a shuffle join.
MOST_BROADCAST_VALUES = 2_000_000

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 1 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a single file that may be one unsplittable row group."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    input_bytes = estimate_input_bytes(docs)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, input_bytes // _MIN_TASK_BYTES
    )
    if (
        num_partitions > 1
        and input_bytes <= _ROW_GROUP_BYTES
        and len(docs.inputFiles()) == 1
    ):
        return docs.repartition(num_partitions, "doc_id")
    return docs


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    return docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), text_or_empty()
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without recomputing or copying a large ``value`` in its loops."""
    return transform(array(value), func)[0]


def broadcast_if_small(df: DataFrame, num_values: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``num_values`` is within the broadcast threshold."""
    return broadcast(df) if num_values <= MOST_BROADCAST_VALUES else df


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in ``excluded``.

    The excluded ids are checkpointed eagerly, so their source tables can be deleted afterwards.
    Text is shuffled only if there are too many ids to broadcast.
    """
    ids = checkpointed(excluded.select("doc_id"))
    filtered = docs.join(broadcast_if_small(ids, ids.count()), "doc_id", "left_anti")
    return filtered.filter("doc_id IS NOT NULL").select(docs["*"])
