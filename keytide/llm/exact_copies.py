"""Deduplicate documents by exact text, shuffling only the candidates flagged by a Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, sha2, struct, unhex, xxhash64

from keytide.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from keytide.llm.documents import (
    ascii_lower,
    select_texts_with_id,
    text_or_empty,
    exclude_doc_ids,
)
from keytide.llm.groups import with_group_aggregates
from keytide.operators.aggregates import greatest, count_records
from keytide.scratch import ScratchSpace, checkpointed


def mark_exact_duplicates(
    docs: DataFrame, scratch: ScratchSpace, *, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared after ASCII lowercasing; null and empty texts form one group. Exactly one
    row per group is kept: the one with the largest id, or a single copy if that row is duplicated.
    The texts are scanned once, and the Bloom filter size affects only how many digests are
    shuffled.
    """
    digests = scratch.keep(select_texts_with_id(docs).select("doc_id", _text_digest()))
    is_candidate = build_duplicate_filter(
        digests, xxhash64("digest"), most_bytes=max_filter_bytes
    )

    unique = digests.filter(~is_candidate).withColumns(
        {
            "keep_id": col("doc_id"),
            "group_size": lit(1).cast("bigint"),
            "kept": lit(True),
        }
    )
    aggregates = {"keep_id": greatest("doc_id"), "group_size": count_records()}
    candidates = with_group_aggregates(
        scratch.keep(digests.filter(is_candidate)), ["digest"], "doc_id", aggregates
    )
    row_num = row_number().over(
        Window.partitionBy("digest", "doc_id").orderBy("doc_id")
    )
    marked = candidates.withColumn(
        "kept", (col("doc_id") == col("keep_id")) & (row_num == 1)
    )
    return unique.unionByName(marked).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        ascii_lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_exact_duplicates`` marks as ``kept``."""
    with ScratchSpace(docs.sparkSession) as scratch:
        marked = scratch.keep(
            mark_exact_duplicates(docs, scratch).select("doc_id", "kept", "text_sha256")
        )
        dropped_ids = marked.filter("NOT kept").select("doc_id")
        deduplicated = exclude_doc_ids(docs, dropped_ids)
        # A non-unique id may belong to both a kept and a dropped row; restore the kept one.
        to_restore = checkpointed(
            marked.filter("kept").join(dropped_ids, "doc_id", "left_semi")
        )
    if to_restore.isEmpty():
        return deduplicated
    join_keys = ["doc_id", "digest"]
    rows = docs.select("doc_id", _text_digest(), struct("*").alias("row"))
    rows = rows.join(
        to_restore.withColumn("digest", unhex("text_sha256")), join_keys, "left_semi"
    )
    return deduplicated.union(rows.dropDuplicates(join_keys).select("row.*"))


def _text_digest() -> Column:
    return unhex(sha2(ascii_lower(text_or_empty()), 256)).alias("digest")
