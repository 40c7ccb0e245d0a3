"""Read the typed stock and order logs and filter out invalid records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from keytide.functions.payloads import has_invalid_payload, has_valid_payload
from keytide.operators.sides import SIDE_RANK_COL, union_sides
from keytide.schemas import KEY, SIDES
from keytide.sources.tables import read_table, stream_table

# Arrival order of a merged log: by sequence number, stock first on ties.
LOG_ORDER = ("seq", SIDE_RANK_COL)


def clean_log(
    log: DataFrame, side: str, keys: Sequence[str] = KEY, *, tombstones: bool = False
) -> DataFrame:
    """Drop records with a null key or invalid payload; keep tombstones only if requested."""
    has_key = expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    is_valid = ~has_invalid_payload(side) if tombstones else has_valid_payload(side)
    return log.filter(has_key & is_valid)


@dataclass(frozen=True)
class Logs:
    """Reader for the stock and order logs in ``data_dir``, keyed by product or depot and product."""

    spark: SparkSession
    data_dir: str
    per_depot: bool = False
    streaming: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        return ("depot_id", *KEY) if self.per_depot else KEY

    def raw(self, side: str) -> DataFrame:
        """Read one side's log without filtering."""
        name = f"depot_{side}_log" if self.per_depot else f"{side}_log"
        return (stream_table if self.streaming else read_table)(
            self.spark, self.data_dir, name
        )

    def clean(self, side: str, *, tombstones: bool = False) -> DataFrame:
        """Return the valid records of one side."""
        return clean_log(self.raw(side), side, self.keys, tombstones=tombstones)

    def merged(self, *, tombstones: bool = False) -> DataFrame:
        """Union the valid records of both sides, with ``stock`` and ``order`` payload columns."""
        return union_sides(
            {side: self.clean(side, tombstones=tombstones) for side in SIDES}
        )

    def tombstones(self) -> DataFrame:
        """Return both sides' tombstones as quarantine entries, for rules without delete support."""
        # Parquet null counts are per leaf field, so filtering on one skips row groups without
        # tombstones.
        is_tombstone = "payload IS NULL AND payload.quantity IS NULL"
        tombstones_df = union_sides(
            {side: self.raw(side).filter(is_tombstone) for side in SIDES}
        )
        return tombstones_df.selectExpr(
            "side", "seq", *self.keys, "'tombstone' AS reason"
        )
