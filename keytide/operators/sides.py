"""Union multiple keyed logs so that a join can run in a single pass per key."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit

SIDE_COL = "side"
SIDE_RANK_COL = "side_rank"


def tag_side(
    log: DataFrame, side: str, rank: int, value_col: str = "payload"
) -> DataFrame:
    """Add the side and side rank columns, and rename the value column to the side's name."""
    side_cols = {SIDE_COL: lit(side), SIDE_RANK_COL: lit(rank)}
    return log.withColumnRenamed(value_col, side).withColumns(side_cols)


def union_sides(logs: Mapping[str, DataFrame], value_col: str = "payload") -> DataFrame:
    """Tag and union the logs, keeping every record; the other sides' value columns are null.

    ``side_rank`` follows the order of ``logs`` and breaks ties in arrival order. No shuffle is
    needed, and the logs may be streaming DataFrames.
    """
    tagged_logs = [
        tag_side(log, side, rank, value_col)
        for rank, (side, log) in enumerate(logs.items())
    ]
    return reduce(
        lambda merged, log: merged.unionByName(log, allowMissingColumns=True),
        tagged_logs,
    )


def with_non_null_result(
    df: DataFrame, result: Column, result_col: str = "result"
) -> DataFrame:
    """Add ``result`` as column ``result_col`` and drop the rows where it is null."""
    return df.withColumn(result_col, result).filter(isnotnull(result_col))
