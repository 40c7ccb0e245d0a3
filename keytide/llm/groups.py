"""Skew-resistant group aggregates and lookup joins.

A window or join on a hot key would send the whole group to one task. These helpers salt each group
into subgroups, so only one row per subgroup is shuffled on the unsalted key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, xxhash64

from keytide.operators.aggregates import Aggregates
from keytide.operators.keyed import compute_snapshot

_SALT_COL = "_salt"
_MIN_SALTS = 16


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: str, aggregates: Aggregates
) -> DataFrame:
    """Add a column per aggregate over all rows with the same non-null ``keys``."""
    salted = _with_salt(df, spread_by)
    group_window = Window.partitionBy(*keys)
    aggregated = compute_snapshot(salted, [*keys, _SALT_COL], aggregates).withColumns(
        {
            name: agg.combine(col(name)).over(group_window)
            for name, agg in aggregates.items()
        }
    )
    return salted.join(aggregated, [*keys, _SALT_COL]).drop(_SALT_COL)


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join ``df`` to a ``lookup`` table of any size that has one row per ``key``."""
    salted = _with_salt(df, spread_by)
    salted_lookup = salted.select(key, _SALT_COL).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, _SALT_COL], "left").drop(_SALT_COL)


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    # Enough salts to split a key with half of all rows into subgroups of at most average task size.
    num_salts = max(_MIN_SALTS, get_shuffle_partitions(df) // 2)
    return df.withColumn(_SALT_COL, pmod(xxhash64(spread_by), lit(num_salts)))
