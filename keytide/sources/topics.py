"""Read the two raw input topics and decode them into a single log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnull, when

from keytide.operators.sides import SIDE_COL, SIDE_RANK_COL, union_sides
from keytide.schemas import KEY, ORDER, ORDER_TOPIC, SIDES, STOCK, STOCK_TOPIC
from keytide.scratch import ScratchSpace
from keytide.sources.codec import decode
from keytide.sources.quarantine import Quarantine
from keytide.sources.tables import read_table, stream_table

TOPIC_NAMES = {STOCK: STOCK_TOPIC, ORDER: ORDER_TOPIC}

# Key columns for a partition and a record. Rows with the same RECORD_ID are redelivered duplicates.
PARTITION_ID = (SIDE_COL, "topic_partition")
RECORD_ID = (*PARTITION_ID, "record_offset")

# Arrival order across both topics: by the broker's append time, stock first on ties.
TOPIC_ORDER = ("record_ts", SIDE_RANK_COL, "topic_partition", "record_offset")

_RAW_BYTES_COLUMNS = ("record_key", "record_value")

Topics = Mapping[str, DataFrame]


def read_topics(spark: SparkSession, data_dir: str) -> Topics:
    """Read each side's raw records, including redelivered duplicates."""
    return {side: read_table(spark, data_dir, f"{side}_topic") for side in SIDES}


def stream_topics(spark: SparkSession, data_dir: str) -> Topics:
    """Stream each side's raw records."""
    return {side: stream_table(spark, data_dir, f"{side}_topic") for side in SIDES}


def decode_topics(topics: Topics) -> DataFrame:
    """Decode and union both sides. Malformed records are retained with a ``reason``."""
    return union_sides({side: decode(raw_df, side) for side, raw_df in topics.items()})


def get_rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid records as quarantine entries, including their raw bytes."""
    return decoded_df.filter("reason IS NOT NULL").select(
        *RECORD_ID, "bad_part", "reason", *_RAW_BYTES_COLUMNS
    )


def filter_valid_keyed_records(
    decoded_df: DataFrame, keys: Sequence[str] = KEY
) -> DataFrame:
    """Return the valid records with a non-null key, as required by keyed operators."""
    return decoded_df.filter(
        " AND ".join(["reason IS NULL", *(f"`{k}` IS NOT NULL" for k in keys)])
    )


def reject_nulls(decoded_df: DataFrame, part: str, reason: str) -> DataFrame:
    """Mark otherwise valid records as rejected if ``part`` (``key`` or ``value``) is null."""
    is_null = isnull(f"record_{part}")
    return decoded_df.withColumns(
        {
            "bad_part": coalesce("bad_part", when(is_null, part)),
            "reason": coalesce("reason", when(is_null, reason)),
        }
    )


def prune_raw_bytes(decoded_df: DataFrame) -> DataFrame:
    """Null out the raw bytes that the quarantine does not need, before writing or caching."""
    return decoded_df.withColumns(
        {name: expr(f"if(reason IS NULL, NULL, {name})") for name in _RAW_BYTES_COLUMNS}
    )


def ingest_decoded(
    decoded_df: DataFrame,
    quarantine: Quarantine,
    scratch: ScratchSpace,
    *,
    keep_bytes: bool = False,
    keep_copies: bool = False,
) -> DataFrame:
    """Quarantine each malformed record once and return the valid records.

    The JSON is parsed once into a scratch table, which later steps read with column pruning. Raw
    bytes are removed from valid records before deduplication to avoid shuffling them. Callers that
    already co-locate duplicates can set ``keep_copies`` to skip the deduplication shuffle.
    """
    if not keep_bytes:
        decoded_df = prune_raw_bytes(decoded_df)
    decoded_df = scratch.keep(
        decoded_df if keep_copies else decoded_df.dropDuplicates(list(RECORD_ID))
    )
    rejected_df = get_rejected_records(decoded_df)
    quarantine.replace(rejected_df.distinct() if keep_copies else rejected_df)
    return decoded_df.filter("reason IS NULL")
