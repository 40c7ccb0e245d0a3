import random
import re

import pytest

from keytide.llm import documents as document_tables
from keytide.llm.contamination import drop_contaminated, find_contamination
from keytide.llm.jobs import contamination_report
from keytide.llm.jobs_sql import CONTAINED_ITEMS
from keytide.scratch import ScratchSpace
from tests.comparing import assert_rows, collect_rows, run_sql
from tests.llm.corpus import (
    assert_no_python_or_cross_join,
    documents,
    normalize_rows,
    make_edge_case_rows,
    random_text,
)


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def reference_containment(rows, items, threshold):
    shingled_items = [
        (item_id, shingles(text)) for item_id, text in items if shingles(text)
    ]
    return {
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, shingles(text)) for doc_id, text in normalize_rows(rows)
        )
        for item_id, item_shingles in shingled_items
        if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    }


def make_contaminated_corpus():
    """Return documents containing full, truncated or edited benchmark items, and the items.

    The items vary in length, and some share a prefix.
    """
    rng = random.Random(8)
    texts = [
        random_text(rng, length)
        for length in (5, 6, 9, 12, 13, 20, 21, 36, 37, 90, 400)
    ]
    texts += [
        f"which of the following is true of {random_text(rng, size)}"
        for size in range(12)
    ]
    items = list(enumerate([*texts, texts[4], "too few words", "", None]))
    rows = []
    for doc_id in range(100, 400):
        words = rng.choice([texts[5], rng.choice(texts), rng.choice(texts)]).split()
        words = words[: round(len(words) * rng.choice([1, 1, 0.9, 0.85, 0.8, 0.6]))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "changed"
        passage = rng.choice([" ", ",\n"]).join(words).upper()
        rows.append(
            (
                doc_id,
                f"{random_text(rng, rng.choice([0, 40, 900]))} {passage}. too few words",
            )
        )
    return [*rows, *rows[:20], *make_edge_case_rows()], [*items, items[3]]


def test_contamination_report_matches_sql_without_python_udfs(
    spark, medium_dir, monkeypatch
):
    original_keep = ScratchSpace.keep

    def check_plan_and_keep(scratch, df):
        assert_no_python_or_cross_join(df)
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchSpace, "keep", check_plan_and_keep)
    expected = collect_rows(run_sql(medium_dir, CONTAINED_ITEMS))
    assert any(contaminated for _, contaminated, *_ in expected)
    assert_rows(contamination_report(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "threshold, most_broadcast", [(0.8, 10**6), (0.55, 0), (1.0, 10**6)]
)
def test_find_contamination_has_perfect_recall_and_precision(
    spark, scratch, monkeypatch, threshold, most_broadcast
):
    monkeypatch.setattr(document_tables, "MOST_BROADCAST_VALUES", most_broadcast)
    rows, items = make_contaminated_corpus()
    docs = documents(spark, rows)
    matches = find_contamination(
        docs, make_benchmark_df(spark, items), scratch, threshold=threshold
    )
    assert_rows(matches, reference_containment(rows, items, threshold))


def test_drop_contaminated_preserves_clean_rows(spark):
    item = "one two three four five six"
    clean_rows = [(1, "one two three four five"), (2, None), (2, None)]
    docs = documents(spark, [*clean_rows, (3, f"So: {item}!"), (None, "no id")])
    result = drop_contaminated(docs, make_benchmark_df(spark, [(None, item)]))
    assert_rows(result, collect_rows(documents(spark, clean_rows)))


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d e")]), ([(1, "a b c d e")], [])]
)
def test_empty_input_returns_no_rows(spark, scratch, rows, items):
    assert_rows(
        find_contamination(
            documents(spark, rows), make_benchmark_df(spark, items), scratch
        ),
        [],
    )
