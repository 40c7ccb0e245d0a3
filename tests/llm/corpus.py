"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "words",
        "tokens",
        "size",
        "digest",
        "row",
        "kept",
        "score",
        "spans",
        "start",
        "length",
    ),
    *("ids", "fingerprint", "hash", "found", "label", "offset", "_salt", "dotted.name"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "two words",
    "12 345 !?",
    "İstanbul ΟΔΟΣ Straße é ́x 茶碗 \U0001f375  \x1c\x85end",
    "nul\x00inside\x00\x00",
    "it's <|endoftext|>. THEY'RE <|ENDOFTEXT|> 'tis done...",
    "a" * 3000,
]


def random_text(rng: random.Random, num_words: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_rows() -> Rows:
    """Return empty, unusual and very long texts, with IDs including null and the bigint bounds."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(1), 40_000)], start=-3)
    )
    return [
        *rows,
        (-(2**63), "the lowest id"),
        (2**63 - 1, "the highest id"),
        (None, "no id"),
    ]


def normalize_rows(rows: Rows) -> list[tuple[int, str]]:
    return sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)


def documents(spark: SparkSession, rows: Iterable[tuple], more: str = "") -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``more``, plus columns to test name collisions."""
    docs = spark.createDataFrame(
        list(rows), f"doc_id bigint, text string{more}"
    ).coalesce(3)
    return docs.select("*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
