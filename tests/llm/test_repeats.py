import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keytide.llm.excerpts import RoutingConfig, extract_excerpts, locate_excerpts
from keytide.llm.jobs import repeated_passages
from keytide.llm.repeats import remove_duplicate_spans
from keytide.llm.run_length_index import RunLengthIndex, build_suffix_array
from tests.comparing import assert_rows
from tests.llm.corpus import documents, normalize_rows, make_edge_case_rows, random_text

STRINGS = st.lists(st.text("ab\0", min_size=1, max_size=30), min_size=1, max_size=5)
SMALL_BUCKET_ROUTING = RoutingConfig(
    bucket_bytes=4096, home_documents=2, hot_occurrences=16
)


def reference_remove_repeats(rows, window):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    seen = set()
    for doc_id, text in normalize_rows(rows):
        data = text.encode()
        windows = [
            data[offset : offset + window] for offset in range(len(data) - window + 1)
        ]
        removal_mask = bytearray(len(data))
        for offset in (
            offset for offset, content in enumerate(windows) if content in seen
        ):
            removal_mask[offset : offset + window] = b"\1" * window
        seen.update(windows)
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_reference(result, rows, window):
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept)
        for r in result.collect()
    ]
    assert sorted(actual) == list(reference_remove_repeats(rows, window))


def make_repetitive_rows(seed):
    """Generate documents with exact and near duplicates, periodic strings and low-entropy text.

    About a third of the documents share one common passage.
    """
    rng = random.Random(seed)
    common_passage = random_text(rng, 40) + " é茶"
    texts = [random_text(rng, 30_000)]
    for _ in range(150):
        source = rng.choice(texts)
        start = rng.randrange(len(source) + 1)
        substring = source[start : start + rng.choice([48, 49, 50, 51, 300, 3000])]
        parts = [
            random_text(rng, rng.randrange(12)),
            rng.choice(
                [common_passage, substring, substring[:90] + "!" + substring[91:]]
            ),
            rng.choice(["", "ab" * rng.randrange(60), "\0" * rng.randrange(70)]),
            "".join(rng.choices("xy", [12, 1], k=rng.randrange(90))),
        ]
        texts.append("".join(rng.sample(parts, len(parts))))
    texts += rng.sample(texts, 20) + [texts[0][20_000:100_000]]
    return list(zip(rng.sample(range(100, 10**6), len(texts)), texts))


def test_sample_corpus_matches_reference(spark, small_dir, sample_texts):
    assert_rows(
        repeated_passages(spark, small_dir),
        [
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
            )
            for doc_id, size, spans, remaining in reference_remove_repeats(
                sample_texts, 50
            )
        ],
    )


@pytest.mark.parametrize(
    "window, routing",
    [
        (50, RoutingConfig()),
        (50, SMALL_BUCKET_ROUTING),
        (10, SMALL_BUCKET_ROUTING),
        (23, RoutingConfig()),
    ],
)
def test_repetitive_and_edge_case_texts_match_reference_across_routing_configs(
    spark, scratch, window, routing
):
    rows = make_repetitive_rows(window) + make_edge_case_rows()
    result = remove_duplicate_spans(
        documents(spark, rows), scratch, window=window, routing=routing
    )
    assert_matches_reference(result, rows, window)


def test_keeps_repeats_within_document_or_spanning_document_boundary(spark, scratch):
    passage = random_text(random.Random(0), 30)[:80]
    rows = [
        (1, passage[:40]),
        (2, passage[40:]),
        (3, passage * 2),
        (3, passage * 2),
        (3, "less"),
    ]
    result = remove_duplicate_spans(documents(spark, rows), scratch)
    assert_rows(
        result.select("doc_id", "kept"),
        [(doc_id, text.encode()) for doc_id, text in rows[:3]],
    )


def test_hot_passage_is_routed_without_skew(spark):
    passage = random_text(random.Random(0), 30)
    docs = documents(spark, [(doc_id, f"{doc_id} {passage}") for doc_id in range(2000)])
    docs = docs.selectExpr("doc_id", "binary(text) AS text")
    locations = locate_excerpts(docs, 50, 8, RoutingConfig(home_documents=50))
    assert (
        extract_excerpts(docs, locations)
        .groupBy("home")
        .count()
        .filter("count > 200")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark, scratch):
    assert_rows(remove_duplicate_spans(documents(spark, []), scratch), [])


def to_bytes_and_lengths(strings):
    return np.frombuffer("".join(strings).encode(), np.uint8), np.array(
        list(map(len, strings))
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 3), max_size=200))
def test_suffix_array_sorts_suffixes(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(STRINGS, STRINGS, st.integers(1, 12))
def test_matching_statistics_returns_longest_match_lengths(
    indexed_texts, patterns, max_length
):
    def longest_match_length(suffix):
        sizes = range(min(max_length, len(suffix)) + 1)
        return max(
            size
            for size in sizes
            if any(suffix[:size] in text for text in indexed_texts)
        )

    actual = RunLengthIndex(*to_bytes_and_lengths(indexed_texts)).matching_statistics(
        *to_bytes_and_lengths(patterns), max_length
    )
    assert actual.tolist() == [
        longest_match_length(text[i:]) for text in patterns for i in range(len(text))
    ]


def test_duplicate_texts_add_few_index_runs():
    text = random_text(random.Random(0), 200)
    baseline_runs, duplicated_runs = (
        RunLengthIndex(*to_bytes_and_lengths([text] * copies)).run_count
        for copies in (1, 50)
    )
    assert duplicated_runs <= baseline_runs + 4
