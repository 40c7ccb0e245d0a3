r"""Format and parse conversations using the ChatML template.

A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. To
prevent special token injection, every ``<|``, ``<\|``, ``<\\|`` and so on is escaped with an extra
backslash. Escaping is reversible and changes nothing else. Roles are percent-encoded, which leaves
plain names unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from keytide.llm.documents import evaluate_once, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"


def format_conversations(
    turns: DataFrame, *, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Return ``formatted`` text and a ``loss_mask`` per path from ``reply_trees.select_top_paths``.

    The mask lists the text spans of ``trained_roles``, as ``start`` and ``end`` in code points and
    ``start_byte`` and ``end_byte`` in UTF-8 bytes. End offsets are exclusive. A null role or text
    is treated as empty. Each path is aggregated into one value, so it must fit in a task's memory.
    """
    path_keys = ["conv_id", "branch"]
    role = coalesce("role", lit(""))
    blocks_df = turns.select(
        *path_keys,
        "score",
        "turn",
        role.isin(list(trained_roles)).alias("trained"),
        concat(lit(TURN_START), url_encode(role), lit("\n")).alias("head"),
        _escape(text_or_empty()).alias("body"),
    ).withColumn("block", concat("head", "body", lit(TURN_END)))

    running_window = (
        Window.partitionBy(*path_keys)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_cols = []
    for length_fn, suffix in ((length, ""), (octet_length, "_byte")):
        end = F.sum(length_fn("block")).over(running_window) - len(TURN_END)
        offset_cols += [
            (end - length_fn("body")).alias(f"start{suffix}"),
            end.alias(f"end{suffix}"),
        ]
    spans_df = blocks_df.withColumn("span", struct(*offset_cols))

    blocks = sort_array(collect_list(struct("turn", "block")))
    spans = sort_array(collect_list(when(col("trained"), col("span"))))
    return spans_df.groupBy(*path_keys).agg(
        F.max("score").alias("score"),
        array_join(blocks["block"], "").alias("formatted"),
        spans.alias("loss_mask"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a ``formatted`` conversation back into an array of ``role`` and ``text`` structs."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )

    def decode_turn(role: Column, text: Column) -> Column:
        return struct(url_decode(role).alias("role"), _unescape(text).alias("text"))

    return zip_with(roles, texts, decode_turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return an array with the unescaped text of each span in the loss mask."""

    def extract_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start, end = span["start_byte"], span["end_byte"]
            return _unescape(substring(encoded, start + 1, end - start).cast("string"))

        return transform(loss_mask, extract_span)

    return evaluate_once(formatted.cast("binary"), extract_spans)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Parse each formatted conversation and compute counts and checksums for round-trip validation.

    They match those of the original turns if and only if nothing was lost, added or wrongly masked.
    """
    parsed_df = conversations.select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        array_join(extract_masked_texts(col("formatted"), col("loss_mask")), "").alias(
            "loss"
        ),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    turn_texts = transform(
        "turns", lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(turn_texts, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", r"<$1")
