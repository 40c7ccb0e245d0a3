"""Validation of typed payloads, and the available-to-promise formula."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, struct, when

from keytide.schemas import ORDER, STOCK

_REQUIRED_FIELDS = {
    STOCK: ("product", "checked_at", "quantity"),
    ORDER: ("product", "quantity"),
}


def has_valid_payload(side: str) -> Column:
    """True if ``payload`` has all required fields for ``side`` and a finite quantity; never null."""
    has_fields = " AND ".join(
        f"payload.{field} IS NOT NULL" for field in _REQUIRED_FIELDS[side]
    )
    return expr(f"{has_fields} AND abs(payload.quantity) < double('Infinity')")


def has_invalid_payload(side: str) -> Column:
    """True if ``payload`` is non-null and invalid. A null payload is a tombstone, not an error."""
    return isnotnull("payload") & ~has_valid_payload(side)


def project_availability(reading: Column, ordered_qty: Column) -> Column:
    """Return the stock reading minus the ordered quantity as ``struct<product, quantity>``.

    A null ordered quantity is treated as zero. The result is null if the reading is null.
    """
    available_qty = reading["quantity"] - coalesce(ordered_qty, lit(0.0))
    projection = struct(
        reading["product"].alias("product"), available_qty.alias("quantity")
    )
    return when(isnotnull(reading), projection)
