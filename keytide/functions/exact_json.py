"""Lossless JSON serialisation of structs, arrays and maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import DataType

# Spark's default formats truncate timestamps to millisecond precision.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def to_exact_json(value: Column) -> Column:
    """Serialise a column to JSON so that distinct values produce distinct strings."""
    return to_json(value, _JSON_OPTIONS)


def from_exact_json(json_text: Column, value_type: DataType) -> Column:
    """Deserialise the output of ``to_exact_json``. Maps must have string keys."""
    return from_json(json_text, value_type, _JSON_OPTIONS)
