"""Tests on multi-megabyte documents, where runtime should scale linearly with length."""

import random

import pytest

from keytide.llm.contamination import find_contamination
from keytide.llm.licenses import scan_licenses
from keytide.llm.repeats import remove_duplicate_spans
from tests.comparing import assert_rows
from tests.llm.corpus import documents, random_text


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(0)
    return [random_text(rng, 12, vocabulary=10**6) for _ in range(30_000)]


def test_detects_license_at_end_of_long_document(spark, lines):
    result = scan_licenses(documents(spark, [(1, "\n".join([*lines, "CC BY-NC"]))]))
    assert_rows(result.select("first_word", "labels"), [(12 * len(lines), "cc-by-nc")])


def test_detects_all_benchmark_items_in_one_document(spark, scratch, lines):
    items = spark.createDataFrame(enumerate(lines), "item_id bigint, text string")
    matches = find_contamination(
        documents(spark, [(1, "\n".join(lines))]), items, scratch
    )
    assert matches.filter("containment = 1").count() == len(lines)


def test_removes_many_duplicate_spans_from_one_document(spark, scratch, lines):
    docs = documents(spark, [(1, "\n".join(lines)), (2, "|".join(reversed(lines)))])
    result = remove_duplicate_spans(docs, scratch).filter("doc_id = 2").select("kept")
    assert_rows(result, [(b"|" * (len(lines) - 1),)])
