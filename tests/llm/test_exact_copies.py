import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr, when, xxhash64

from keytide.llm.bloom import build_duplicate_filter
from keytide.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from keytide.llm.jobs import exact_copies
from keytide.llm.jobs_sql import DUPLICATE_GROUPS
from tests.comparing import assert_rows, collect_rows, run_sql
from tests.llm.corpus import documents, normalize_rows, make_edge_case_rows


def reference_duplicate_flags(rows):
    groups = defaultdict(list)
    for doc_id, text in normalize_rows(rows):
        groups[sha256(text.encode().lower()).hexdigest()].append(doc_id)
    return [
        (doc_id, ids[-1], len(ids), row_number == len(ids), digest)
        for digest, ids in groups.items()
        for row_number, doc_id in enumerate(ids, start=1)
    ]


def test_sample_corpus_matches_sql(spark, medium_dir):
    expected = collect_rows(run_sql(medium_dir, DUPLICATE_GROUPS))
    assert_rows(exact_copies(spark, medium_dir), expected)


def test_marks_duplicates_with_edge_cases_and_skew(spark, scratch):
    rng = random.Random(3)
    texts = ["Hot", "hOT", "hot", "É", "é", *(f"text {i}" for i in range(6))]
    rows = make_edge_case_rows() + [(100 + i, rng.choice(texts)) for i in range(300)]
    rows += [
        (999, "hot"),
        (999, "hot"),
        (999, "alone"),
        (7000, "twice"),
        (7000, "twice"),
    ]
    assert_rows(
        mark_exact_duplicates(documents(spark, rows), scratch),
        reference_duplicate_flags(rows),
    )


@pytest.mark.parametrize(
    "most_bytes, most_suspects", [(1 << 20, 0.02), (64 << 10, 0.5)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, most_bytes, most_suspects
):
    distant_duplicates = col("id") % 50_000
    adjacent_duplicates = col("id") - col("id") % 2
    value = when(col("id").between(20_000, 20_999), adjacent_duplicates).otherwise(
        distant_duplicates
    )
    df = spark.range(0, 52_000, numPartitions=3).select(value.alias("value"))
    is_candidate = build_duplicate_filter(df, xxhash64("value"), most_bytes=most_bytes)
    is_duplicate = expr("value < 2000 OR value BETWEEN 20000 AND 20999")
    flags_df = df.select(
        is_duplicate.alias("repeats"), is_candidate.cast("int").alias("suspect")
    )
    positive_rates = dict(flags_df.groupBy("repeats").avg("suspect").collect())
    assert positive_rates[True] == 1 and positive_rates[False] < most_suspects


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    expected = [(2, "A"), (3, "b"), (4, "c"), (5, "d"), (7, "")]
    docs = documents(
        spark, [*expected, (1, "a"), (3, "b"), (4, "d"), (6, None), (None, "e")]
    )
    assert drop_exact_duplicates(docs).columns == docs.columns
    assert_rows(drop_exact_duplicates(docs), collect_rows(documents(spark, expected)))


def test_empty_input_returns_no_rows(spark, scratch):
    assert_rows(mark_exact_duplicates(documents(spark, []), scratch), [])
