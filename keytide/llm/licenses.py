"""Detect licence notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains enough of the template's distinct words. The join uses
prefix filtering: with words sorted by ascending corpus frequency, a matching pair must share a word
in their prefixes, so only prefix words are used as join keys (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", WWW 2008). Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_size,
    arrays_overlap,
    broadcast,
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from keytide.llm.documents import ascii_lower, select_texts_with_id

# Enumerate the characters: Java's regex engine uses a lookup table for single characters but checks
# ranges sequentially, which is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# A run of digits, ASCII letters and non-ASCII characters.
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Templates are embedded in the query plan and broadcast, so their total length is capped.
MAX_TEMPLATE_WORDS = 20_000


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies the licence ``label``. Set ``phrase`` to also locate exact matches."""

    label: str
    text: str
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())


# Names of common licences, and the opening words of their standard notices.
TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License", phrase=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", phrase=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", phrase=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    LicenseTemplate(
        "apache-2", "you may not use this file except in compliance with the License"
    ),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate(
        "bsd", "Redistribution and use in source and binary forms, with or without"
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)


def match_templates(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    threshold: float = 0.8,
    stride: int = 48,
) -> DataFrame:
    """Return all block-template pairs whose word containment is at least ``threshold``.

    Blocks start every ``stride`` words and overlap enough that every notice fits within one.
    Columns: ``doc_id``, ``block_start``, ``template`` (index in ``templates``), ``label``,
    ``containment`` (fraction of the template's distinct words in the block) and ``places`` (word
    offsets of exact phrase matches, each reported by only one block). Duplicate rows produce
    duplicate matches; empty texts produce none.
    """
    lengths = [len(template.words) for template in templates]
    if not lengths or min(lengths) == 0 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need a word each and {MAX_TEMPLATE_WORDS} in all at most"
        )
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")

    words = select_texts_with_id(docs).select(
        "doc_id", _extract_words(_fast_ascii_lower("text")).alias("words")
    )
    sorted_vocab = _sort_words_by_frequency(
        words, {word for template in templates for word in template.words}
    )
    min_overlap = min(_min_overlap(template, threshold) for template in templates)

    prefix_words = _get_prefix_words(templates, sorted_vocab, threshold)
    blocks = _build_blocks(
        words, sorted_vocab, prefix_words, stride, stride + max(lengths) - 1
    )
    eligible_blocks = blocks.filter(size("tokens") >= min_overlap)
    prefix = F.slice("tokens", 1, size("tokens") - min_overlap + 1)
    probes = eligible_blocks.select("*", posexplode(prefix).alias("position", "token"))

    index = _build_prefix_index(docs.sparkSession, templates, sorted_vocab, threshold)
    length_filter = size("tokens") >= col("needed")
    positional_filter = size("tokens") - col("position") >= col("needed")
    candidates = probes.join(broadcast(index), "token").filter(
        length_filter & positional_filter
    )

    # A pair can join on several tokens. Keep only the rarest to deduplicate without a shuffle.
    shared_tokens = array_intersect("tokens", "template_tokens")
    matches = candidates.filter(
        (size(shared_tokens) >= col("needed"))
        & (array_min(shared_tokens) == col("token"))
    )
    return matches.select(
        "doc_id",
        "block_start",
        "template",
        "label",
        (size(shared_tokens) / size("template_tokens")).alias("containment"),
        _phrase_positions(stride).alias("places"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    threshold: float = 0.8,
) -> DataFrame:
    """Aggregate the results of ``match_templates`` into one row per row of ``docs``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe exact phrase matches,
    ``labels`` covers all matches, and ``score`` is the maximum containment. Unmatched rows have
    zero counts and score, null positions and empty labels. Rows with the same id share their match
    results, with duplicate rows counted once.
    """
    matches = match_templates(docs, templates, threshold=threshold).distinct()
    match_summary = matches.groupBy("doc_id").agg(
        F.sum(size("places")).alias("n_base"),
        F.min(array_min("places")).alias("first_word"),
        F.max(array_max("places")).alias("last_word"),
        _concat_distinct(when(size("places") > 0, col("label"))).alias("base_labels"),
        _concat_distinct(col("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    n_words = size(_extract_words(col("text"))).cast("bigint").alias("n_words")
    scanned = (
        select_texts_with_id(docs)
        .select("doc_id", n_words)
        .join(match_summary, "doc_id", "left")
    )
    return scanned.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _fast_ascii_lower(col_name: str) -> Column:
    """Lowercase ASCII letters, using the much faster built-in ``lower`` for ASCII-only text."""
    is_ascii = length(col_name) == octet_length(col_name)
    return when(is_ascii, lower(col_name)).otherwise(ascii_lower(col_name))


def _extract_words(text: Column) -> Column:
    return array_remove(split(text, f"[{_SEPARATORS}]+"), "")


def _min_overlap(template: LicenseTemplate, threshold: float) -> int:
    return math.ceil(Fraction(str(threshold)) * len(set(template.words)))


def _sort_words_by_frequency(words: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort template words by descending corpus frequency. Other words cannot affect the overlap."""
    exploded = words.select(explode_outer("words").alias("word"))
    counts = dict(
        exploded.filter(col("word").isin(vocabulary)).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (-counts.get(word, 0), word))


def _get_prefix_words(
    templates: Sequence[LicenseTemplate], sorted_vocab: list[str], threshold: float
) -> list[str]:
    """Return the words indexed by ``_build_prefix_index``. Every match contains at least one."""
    word_ranks = {word: rank for rank, word in enumerate(sorted_vocab)}
    prefix_words = set()
    for template in templates:
        sorted_words = sorted(set(template.words), key=word_ranks.get)
        prefix_words.update(sorted_words[_min_overlap(template, threshold) - 1 :])
    return sorted(prefix_words)


def _build_blocks(
    words: DataFrame,
    sorted_vocab: list[str],
    prefix_words: list[str],
    stride: int,
    block_size: int,
) -> DataFrame:
    """Split texts into overlapping blocks of words.

    ``tokens`` holds the negated frequency ranks of the block's template words, in ascending order.
    Texts that contain none of the ``prefix_words`` cannot match and are skipped.
    """

    def build_block(start: Column) -> Column:
        block_words = F.slice("words", start + 1, block_size)
        vocab_words = array_distinct(
            F.filter(block_words, lambda word: word.isin(sorted_vocab))
        )
        tokens = transform(
            vocab_words, lambda word: -array_position(lit(sorted_vocab), word)
        )
        return struct(
            start.cast("bigint").alias("block_start"),
            block_words.alias("block_words"),
            sort_array(tokens).alias("tokens"),
        )

    starts = sequence(lit(0), greatest(size("words") - 1, lit(0)), lit(stride))
    blocks = when(
        arrays_overlap("words", lit(prefix_words)), transform(starts, build_block)
    )
    return words.select("doc_id", inline(blocks))


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    sorted_vocab: list[str],
    threshold: float,
) -> DataFrame:
    """Index each template by its prefix (rarest) tokens. A matching block must contain at least one."""
    word_to_token = {word: -rank for rank, word in enumerate(sorted_vocab, start=1)}
    rows = [
        struct(
            lit(template_id).alias("template"),
            lit(template.label).alias("label"),
            lit(sorted({word_to_token[word] for word in template.words}))
            .cast("array<bigint>")
            .alias("template_tokens"),
            lit(_min_overlap(template, threshold)).alias("needed"),
            when(lit(template.phrase), lit(template.words)).alias("phrase"),
        )
        for template_id, template in enumerate(templates)
    ]
    prefix = F.slice("template_tokens", 1, size("template_tokens") - col("needed") + 1)
    templates_df = spark.range(1, numPartitions=1).select(inline(array(*rows)))
    return templates_df.select("*", explode(prefix).alias("token"))


def _phrase_positions(stride: int) -> Column:
    def phrase_matches_at(offset: Column) -> Column:
        return F.slice("block_words", offset + 1, array_size("phrase")) == col("phrase")

    offsets = F.filter(sequence(lit(0), lit(stride - 1)), phrase_matches_at)
    return transform(offsets, lambda offset: col("block_start") + offset)


def _concat_distinct(label: Column) -> Column:
    return array_join(sort_array(collect_set(label)), ",")
