"""Skew-tolerant joins between a large log and a keyed table or another log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from keytide.operators.aggregates import latest
from keytide.operators.keyed import changelog
from keytide.operators.stretches import SPLIT_ID_COL, find_hot_key_splits


def lookup_join(
    records: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join ``records`` to a ``lookup`` table of any size with one row per join key.

    Records of a hot key are range-partitioned on the ``spread_by`` columns. Only the lookup rows
    of hot keys are replicated, once per range.
    """
    splits = find_hot_key_splits(records, keys, spread_by)
    if not splits:
        return records.join(lookup, list(keys), "left")
    split_records = splits.label(records)
    hot_split_ids = (
        split_records.filter(splits.is_hot).select(*keys, SPLIT_ID_COL).distinct()
    )
    replicated_lookup = lookup.join(hot_split_ids, list(keys), "left").fillna(
        {SPLIT_ID_COL: 0}
    )
    return split_records.join(replicated_lookup, [*keys, SPLIT_ID_COL], "left").drop(
        SPLIT_ID_COL
    )


def as_of_join(
    records: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    since: str,
    tie_break: str,
) -> DataFrame:
    """Add ``version`` to each record: the row of ``versions`` effective at the record's time.

    This is the row with the same key and the latest ``since`` at or before the record's ``at``, or
    null if there is none. Both inputs must have the ``tie_break`` column; ties on time resolve to
    its highest value. The inputs are unioned and scanned once in time order, which avoids
    generating candidate pairs.
    """
    probes = records.withColumns({"_time": col(at), "_is_probe": lit(True)})
    changes = versions.select(
        *keys,
        tie_break,
        col(since).alias("_time"),
        lit(False).alias("_is_probe"),
        struct(*(name for name in versions.columns if name not in keys)).alias(
            "version"
        ),
    )
    effective_version = latest("version", ["_time", tie_break], where=~col("_is_probe"))
    timeline = changelog(
        probes.unionByName(changes, allowMissingColumns=True),
        keys,
        ["_time", "_is_probe", tie_break],
        {"version": effective_version},
    )
    return timeline.filter("_is_probe").select(
        *records.columns, col("version.value").alias("version")
    )
