"""Mitigate data skew by splitting each hot key's history into contiguous ranges.

A window or join on the key alone sends all of a hot key's records to one task. Partitioning by the
key and a split ID distributes them across the cluster while keeping each split contiguous in
arrival order, which order-dependent operators require and random salting would break. Other keys
are not split and incur no overhead.

Split boundaries come from a sample, as in range partitioning. They only affect load balancing:
any choice of boundaries gives the same results.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    col,
    get,
    lit,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from keytide.functions.exact_json import from_exact_json, to_exact_json
from keytide.scratch import estimate_input_bytes

logger = logging.getLogger(__name__)

SPLIT_ID_COL = "_stretch"

MIN_ROWS_CONF_KEY = "spark.keytide.minStretchRows"
DEFAULT_MIN_ROWS = 25_000

# Using several splits per shuffle partition balances the load under hash partitioning. The upper
# limit bounds the sample size, the boundaries embedded in a query plan and every table with one
# row per split. It still divides a trillion rows into splits of about thirty million.
_SPLITS_PER_PARTITION = 4
_MAX_TARGET_SPLITS = 32_768
_SAMPLES_PER_SPLIT = 25

# The row count is estimated from the stored size. An exact count runs only if the sample shows the
# estimate to be off by the tolerance factor.
_STORED_BYTES_PER_ROW = 24
_ESTIMATE_TOLERANCE = 3


@dataclass(frozen=True)
class HotKeySplits:
    """Split boundaries for hot keys. Falsy if no key is large enough to need splitting."""

    is_hot: Column | None = None
    """True for rows that belong to a hot key."""
    point: Column | None = None
    """A row's sort key (key hash and order columns), comparable with the boundaries."""
    levels: Sequence[Column] = ()
    """The sorted boundaries as a binary search tree: one array per level, root first."""

    def __bool__(self) -> bool:
        return bool(self.levels)

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``SPLIT_ID_COL``, which is non-decreasing within a key and 0 for unsplit keys.

        The split ID is the number of boundaries at or before the row. One projection per tree level
        keeps the binary search in generated code, which is much cheaper than a higher-order function.
        """
        node_index = col(SPLIT_ID_COL)
        sort_key = col("_point")
        df = df.withColumns(
            {"_point": when(self.is_hot, self.point), SPLIT_ID_COL: lit(0)}
        )
        for boundaries in self.levels:
            branch_bit = when(sort_key >= get(boundaries, node_index), 1).otherwise(0)
            df = df.withColumn(
                SPLIT_ID_COL, shiftleft(node_index, 1).bitwiseOR(branch_bit)
            )
        return df.drop("_point")

    def moved_to(self, records: DataFrame, can_start_split: Column) -> HotKeySplits:
        """Realign the boundaries to each split's first record matching ``can_start_split``, if any."""
        candidates = self.label(
            records.filter(self.is_hot & can_start_split)
        ).withColumn("_cut", self.point)
        split_starts = candidates.groupBy("_cut._key_hash", SPLIT_ID_COL).agg(
            F.min("_cut").alias("cut")
        )
        (boundaries,) = split_starts.agg(
            transform(sort_array(array_agg("cut")), to_exact_json)
        ).first()
        return HotKeySplits(
            self.is_hot,
            self.point,
            _build_search_tree(boundaries, split_starts.schema["cut"].dataType),
        )


def find_hot_key_splits(
    records: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> HotKeySplits:
    """Sample ``records`` to find splits for keys that are large relative to a shuffle partition.

    The result applies to any DataFrame with the same key columns whose ordering starts with
    ``order_cols``, so chained operators can share one sample. If ``key_cols`` is empty, all rows
    are treated as a single key.
    """
    conf = records.sparkSession.conf
    min_rows = int(conf.get(MIN_ROWS_CONF_KEY, str(DEFAULT_MIN_ROWS)))
    if not key_cols:
        # Without keys, splits are the only source of parallelism, so split even small inputs.
        min_rows = min(min_rows, _SAMPLES_PER_SPLIT)
    estimated_rows = estimate_input_bytes(records) // _STORED_BYTES_PER_ROW
    if estimated_rows < 2 * min_rows:
        return HotKeySplits()

    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    target_splits = min(num_partitions * _SPLITS_PER_PARTITION, _MAX_TARGET_SPLITS)
    step = min(_SAMPLES_PER_SPLIT, min_rows)
    min_samples = target_splits * step // _ESTIMATE_TOLERANCE
    max_samples = target_splits * step * _ESTIMATE_TOLERANCE
    key_hash = xxhash64(*key_cols) if key_cols else lit(0).cast("bigint")
    sort_key = struct(key_hash.alias("_key_hash"), *order_cols)
    sort_keys = records.select(sort_key.alias("point"))

    def sample_boundaries(row_count: int) -> Row:
        sample = sort_keys.sample(
            step / max(min_rows, row_count / target_splits), seed=0
        )
        return _select_split_boundaries(sample.limit(max_samples), step, target_splits)

    summary = sample_boundaries(estimated_rows)
    is_undersampled = (
        estimated_rows > target_splits * min_rows and summary.sampled < min_samples
    )
    if is_undersampled or summary.sampled == max_samples:
        summary = sample_boundaries(records.count())
    if not summary.key_hashes:
        return HotKeySplits()

    hot_hashes = sorted(set(summary.key_hashes))
    logger.info(
        "cutting %d hot values of %s in %d places",
        len(hot_hashes),
        list(key_cols),
        len(summary.cuts),
    )
    return HotKeySplits(
        key_hash.isin(hot_hashes),
        sort_key,
        _build_search_tree(summary.cuts, sort_keys.schema[0].dataType),
    )


def _select_split_boundaries(
    sample: DataFrame, min_step: int, max_boundaries: int
) -> Row:
    """Select evenly spaced boundaries from the sorted sample where one key spans the preceding step."""
    sorted_sample = sample.selectExpr(
        "sort_array(collect_list(point)) AS points",
        f"int(greatest({min_step}, ceil(count(*) / {max_boundaries}))) AS step",
    )
    boundaries = sorted_sample.selectExpr(
        "size(points) AS sampled",
        "filter(points, (point, place) -> place % step = 0"
        " AND get(points, place - step)._key_hash = point._key_hash) AS cuts",
    )
    summary = boundaries.select(
        "sampled", "cuts._key_hash", transform("cuts", to_exact_json)
    )
    return summary.toDF("sampled", "key_hashes", "cuts").first()


def _build_search_tree(
    boundaries: Sequence[str], sort_key_type: DataType
) -> list[Column]:
    """Build an array literal per tree level, using JSON so a level of any size takes one call."""
    strides = (1 << bit for bit in reversed(range(len(boundaries).bit_length())))
    levels = (",".join(boundaries[stride - 1 :: 2 * stride]) for stride in strides)
    return [
        from_exact_json(lit(f"[{level}]"), ArrayType(sort_key_type)) for level in levels
    ]
