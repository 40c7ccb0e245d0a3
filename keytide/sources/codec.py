"""Convert between topic records (bytes) and typed keyed logs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    struct,
    try_validate_utf8,
    when,
)

from keytide.functions.json_records import (
    EPOCH_MILLIS,
    NUMBER,
    TEXT,
    JsonField,
    parse_object,
    print_object,
)
from keytide.schemas import KEY, ORDER, STOCK

PROJECTION = "projection"


@dataclass(frozen=True)
class Format:
    """The serialization format of a record key or value. Both functions take a column name."""

    read: Callable[[str], Column]
    """Deserializes bytes to ``struct<fault, value>``, where ``fault`` holds any decoding error."""
    write: Callable[[str], Column]
    """Serializes a value to text or bytes. Like ``read``, it preserves nulls."""

    @classmethod
    def json(cls, *members: JsonField) -> Format:
        """Create a format that maps a struct to a standard JSON object with required ``members``."""
        return cls(
            partial(parse_object, members=members),
            partial(print_object, members=members),
        )

    @classmethod
    def text(
        cls, parse: Callable[[Column], Column], serialize: Callable[[Column], Column]
    ) -> Format:
        """Create a custom UTF-8 text format; ``parse`` must return null for undecodable input."""

        def deserialize(name: str) -> Column:
            value = parse(try_validate_utf8(col(name).cast("string")))
            error = when(isnull(value), "undecodable")
            return when(
                isnotnull(name), struct(error.alias("fault"), value.alias("value"))
            )

        return cls(
            deserialize, lambda name: when(isnotnull(name), serialize(col(name)))
        )


@dataclass(frozen=True)
class Codec:
    """A topic's key and value formats. The key format uses a struct of the ``keys`` columns."""

    keys: Sequence[str]
    key: Format
    value: Format


# The wire format: the fields of each JSON object, in serialization order.
_PRODUCT = JsonField("product", "product", TEXT)
_CHECKED_AT = JsonField("checkedAt", "checked_at", EPOCH_MILLIS)
_QUANTITY = JsonField("quantity", "quantity", NUMBER)
_PRODUCT_KEY = Format.json(JsonField("product", "product_key", TEXT))
CODECS = {
    STOCK: Codec(KEY, _PRODUCT_KEY, Format.json(_PRODUCT, _CHECKED_AT, _QUANTITY)),
    ORDER: Codec(KEY, _PRODUCT_KEY, Format.json(_PRODUCT, _QUANTITY)),
    PROJECTION: Codec(KEY, _PRODUCT_KEY, Format.json(_PRODUCT, _QUANTITY)),
}


def resolve_codec(kind: str | Codec) -> Codec:
    """Look up the ``stock``, ``order`` or ``projection`` codec, or return a custom codec as is."""
    return CODECS[kind] if isinstance(kind, str) else kind


def decode(records: DataFrame, kind: str | Codec) -> DataFrame:
    """Decode topic records, adding the key columns, ``payload``, ``bad_part`` and ``reason``.

    ``reason`` is null unless the key or the value is undecodable. A null ``payload`` indicates a
    tombstone only when ``reason`` is also null.
    """
    codec = resolve_codec(kind)
    parsed_df = _parse_once(
        records,
        _key=codec.key.read("record_key"),
        _value=codec.value.read("record_value"),
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_key, _value)",
        "_key.value.*",
        "_value.value AS payload",
        "CASE WHEN _key.fault IS NOT NULL THEN 'key'"
        "     WHEN _value.fault IS NOT NULL THEN 'value' END AS bad_part",
        "coalesce(_key.fault, _value.fault) AS reason",
    )


def decode_keys(records: DataFrame) -> DataFrame:
    """Decode only the key, adding ``product_key`` (null if the key is null or undecodable)."""
    parsed_df = _parse_once(records, _key=_PRODUCT_KEY.read("record_key"))
    return parsed_df.selectExpr("* EXCEPT (_key)", "_key.value.*")


def encode(log: DataFrame, kind: str | Codec) -> DataFrame:
    """Add binary ``record_key`` and ``record_value``; null keys and tombstones stay null."""
    codec = resolve_codec(kind)
    has_key = expr(" AND ".join(f"`{key}` IS NOT NULL" for key in codec.keys))
    keyed_df = log.withColumn("_key", when(has_key, struct(*codec.keys)))
    encoded_cols = {
        "record_key": codec.key.write("_key").cast("binary"),
        "record_value": codec.value.write("payload").cast("binary"),
    }
    return keyed_df.withColumns(encoded_cols).drop("_key")


def _parse_once(records: DataFrame, **parsers: Column) -> DataFrame:
    """Add parsed columns through a single-row generator that acts as an optimization barrier.

    The optimizer inlines a projected expression into every filter that references it, which would
    parse each record repeatedly. It does not inline expressions through a generator.
    """
    row = struct(*(parser.alias(name) for name, parser in parsers.items()))
    return records.withColumn("_row", row).selectExpr(
        "* EXCEPT (_row)", "inline(array(_row))"
    )
