"""Detect and mask personal data (PII). Rows are processed independently, so no shuffle is needed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from keytide.llm.recognizers import RECOGNIZERS, Recognizer

_CONTEXT_CHARACTERS = 40
_CONTEXT_WEIGHT = 0.25

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    threshold: float = 0.5,
) -> Column:
    """Return an array of PII spans, each with ``kind``, ``start``, ``end`` and ``score``.

    Spans are ordered by recognizer, then by start. Offsets are in code points, end exclusive. Spans
    of different kinds may overlap. Spans with a context-adjusted score below ``threshold`` are
    dropped; the defaults always retain email addresses, IPv4 addresses, card numbers, international
    phone numbers and IBANs. Null or empty text returns an empty array.
    """

    @arrow_udf("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for recognizer in recognizers:
            pattern = regex.compile(recognizer.pattern)
            candidate_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, recognizer.trigger)
            )
            for row_idx in candidate_rows.to_pylist():
                spans = _iter_scored_spans(recognizer, pattern, texts[row_idx].as_py())
                spans_by_row[row_idx].extend(
                    span for span in spans if span["score"] >= threshold
                )
        return pa.array(spans_by_row, pa.list_(_SPAN_TYPE))

    return find_spans(make_valid_utf8(coalesce(text, lit(""))))


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` from ``detect_pii_spans`` for every row, even if its id is null."""
    spans = detect_pii_spans(col("text"), recognizers, threshold=threshold)
    return docs.select("doc_id", spans.alias("spans"))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder, named after the first span. Null text stays null.
    """

    @arrow_udf("string")
    def mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    spans = detect_pii_spans(col("text"), recognizers, threshold=threshold)
    return docs.withColumn("text", mask_spans(make_valid_utf8("text"), spans))


def _iter_scored_spans(
    recognizer: Recognizer, pattern: regex.Pattern, text: str
) -> Iterator[dict]:
    positive_words = recognizer.supporting.split()
    negative_words = recognizer.opposing.split()
    for match in pattern.finditer(text):
        if not recognizer.confirm(match[0]):
            continue
        start, end = match.span()
        left_context = text[max(0, start - _CONTEXT_CHARACTERS) : start]
        right_context = text[end : end + _CONTEXT_CHARACTERS]
        context_words = set(
            regex.findall(r"\p{L}+", f"{left_context} {right_context}".lower())
        )
        context_score = context_words.isdisjoint(
            negative_words
        ) - context_words.isdisjoint(positive_words)
        score = min(1.0, max(0.0, recognizer.score + context_score * _CONTEXT_WEIGHT))
        yield {"kind": recognizer.kind, "start": start, "end": end, "score": score}


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
