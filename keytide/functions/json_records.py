"""Strict parsing and canonical serialisation of flat JSON records, entirely in the JVM.

Spark's built-in JSON readers are permissive. They accept single quotes, ignore trailing text and
coerce numbers to strings, so corrupt records can go undetected. This parser accepts only standard
JSON and reports why a record was rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


class FieldCodec(NamedTuple):
    """SQL templates that decode and encode one field type, with ``{0}`` as the input."""

    pattern: str
    """Regular expression for the fast path. Every match is a valid value."""
    from_usual: str
    """Extracts the value from a record suffix that starts with a match of ``pattern``."""
    from_variant: str
    """Extracts the value from a variant; null if it has the wrong type or is out of range."""
    to_text: str
    """Serialises a value to JSON text."""


_LEADING_NUMBER = "substring_index(substring_index({0}, ',', 1), '}}', 1)"

TEXT = FieldCodec(
    pattern=r'"[^"\\\x00-\x1f]*+"',
    from_usual="""substring_index(substr({0}, 2), '"', 1)""",
    from_variant="CASE WHEN schema_of_variant({0}) = 'STRING' THEN string({0}) END",
    to_text="btrim(to_json(array({0})), '[]')",
)

EPOCH_MILLIS = FieldCodec(
    pattern=r"(?:0|[1-9]\d{0,13})",
    from_usual=f"timestamp_millis(bigint({_LEADING_NUMBER}))",
    from_variant=f"""
        CASE WHEN schema_of_variant({{0}}) = 'BIGINT'
              AND try_cast({{0}} AS bigint) >= {MIN_EPOCH_MILLIS}
              AND try_cast({{0}} AS bigint) <= {MAX_EPOCH_MILLIS}
             THEN timestamp_millis(bigint({{0}})) END""",
    to_text="string(unix_millis({0}))",
)

# Java before 19 prints extra digits for some doubles in scientific notation (2e23 becomes
# 1.9999999999999998E23), so format those with Jackson's shortest-representation writer.
NUMBER = FieldCodec(
    pattern=r"-?(?:0|[1-9]\d{0,17})(?:\.\d{1,20})?",
    from_usual=f"double({_LEADING_NUMBER})",
    from_variant="""
        CASE WHEN schema_of_variant({0}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'
              AND abs(try_cast({0} AS double)) < double('Infinity')
             THEN try_cast({0} AS double) END""",
    to_text="""
        if(contains(string({0}), 'E'),
           java_method('com.fasterxml.jackson.core.io.NumberOutput', 'toString', {0}, true),
           string({0}))""",
)


def nested_codec(name: str, codec: FieldCodec) -> FieldCodec:
    """Wrap ``codec`` to handle a value stored under key ``name`` in a nested object."""
    prefix = f'{{"{name}":'
    return FieldCodec(
        pattern=rf"\{prefix}{codec.pattern}\}}",
        from_usual=codec.from_usual.replace("{0}", f"substr({{0}}, {len(prefix) + 1})"),
        from_variant=codec.from_variant.replace(
            "{0}", f"try_variant_get({{0}}, '$.{name}')"
        ),
        to_text=f"concat('{{{prefix}', {codec.to_text}, '}}}}')",
    )


class JsonField(NamedTuple):
    """Mapping from a required JSON object member to a struct field."""

    name: str
    field: str
    kind: FieldCodec


def parse_object(column: str, members: Sequence[JsonField]) -> Column:
    """Parse a binary column into ``struct<fault, value>``; null input returns null.

    ``fault`` is null for a valid record. Otherwise ``value`` is null and ``fault`` is the first
    applicable error code: ``empty``, ``not_object``, ``missing_member`` or ``wrong_type``.

    Producers almost always write members in order and without whitespace. A regex fast path handles
    that format at a fraction of the cost of JSON parsing; other records fall back to the parser.
    """
    text = f"string({column})"
    fast_path_pattern = ",".join(
        f'"{member.name}":{member.kind.pattern}' for member in members
    )
    fast_path_values = [
        member.kind.from_usual.format(
            f"""substring_index({text}, '"{member.name}":', -1)"""
        )
        for member in members
    ]
    # Use a single-element array so the document is parsed once, however often it is referenced.
    return expr(
        rf"""
        CASE WHEN {column} IS NULL THEN NULL
             WHEN length({column}) = 0 THEN {_error_result_sql("empty")}
             WHEN NOT is_valid_utf8({text}) THEN {_error_result_sql("not_object")}
             WHEN {text} RLIKE r'\A\{{{fast_path_pattern}\}}\z' THEN {_valid_result_sql(members, fast_path_values)}
             ELSE transform(array({_parse_with_sentinel_sql(text, members)}),
                            document -> {_validate_document_sql("document", text, members)})[0] END"""
    )


def print_object(column: str, members: Sequence[JsonField]) -> Column:
    """Serialise a struct-valued SQL expression to compact JSON; a null struct returns null."""
    pairs = ", ',', ".join(
        f"""'"{member.name}":', {member.kind.to_text.format(f"{column}.{member.field}")}"""
        for member in members
    )
    return expr(f"CASE WHEN {column} IS NOT NULL THEN concat('{{', {pairs}, '}}') END")


def _parse_with_sentinel_sql(text: str, members: Sequence[JsonField]) -> str:
    """Build SQL that parses ``{"sealed":[<text>,{"seal":<hash of text>}]}``.

    The ``seal`` sentinel is the second of two elements only if the text is exactly one JSON value.
    The corrupt record column ``damage`` exposes errors the parser skipped. Members are read as
    variants to preserve their JSON types.
    """
    fields = ", ".join(f"`{member.name}`: variant" for member in members)
    return f"""
        from_json(concat('{{"sealed":[', {text}, ',{{"seal":', string(xxhash64({text})), '}}]}}'),
                  'sealed array<struct<{fields}, seal: variant>>, damage string',
                  map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'damage'))"""


def _validate_document_sql(
    document: str, text: str, members: Sequence[JsonField]
) -> str:
    record, sentinel = (f"get({document}.sealed, {index})" for index in (0, 1))
    is_object = f"""
        {document}.damage IS NULL AND size({document}.sealed) = 2 AND {record} IS NOT NULL
        AND try_cast({sentinel}.seal AS bigint) = xxhash64({text})"""
    raw_values = [f"{record}.`{member.name}`" for member in members]
    values = [
        member.kind.from_variant.format(raw) for member, raw in zip(members, raw_values)
    ]
    has_missing_member = " OR ".join(
        f"{raw} IS NULL OR is_variant_null({raw})" for raw in raw_values
    )
    has_wrong_type = " OR ".join(f"({value}) IS NULL" for value in values)
    return f"""
        CASE WHEN ({is_object}) IS NOT TRUE THEN {_error_result_sql("not_object")}
             WHEN {has_missing_member} THEN {_error_result_sql("missing_member")}
             WHEN {has_wrong_type} THEN {_error_result_sql("wrong_type")}
             ELSE {_valid_result_sql(members, values)} END"""


def _error_result_sql(error_code: str) -> str:
    return f"named_struct('fault', '{error_code}', 'value', NULL)"


def _valid_result_sql(members: Sequence[JsonField], values: Sequence[str]) -> str:
    fields = ", ".join(
        f"'{member.field}', {value}" for member, value in zip(members, values)
    )
    return f"named_struct('fault', NULL, 'value', named_struct({fields}))"
