"""Tests for reply trees and the chat template. All messages are synthetic."""

import random
import re
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from keytide.llm import jobs
from keytide.llm.chat_template import (
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from keytide.llm.reply_trees import select_top_paths, turns_to_messages, threaded_paths
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_no_python_or_cross_join

MESSAGE_SCHEMA = "conv_id bigint, message_id int, parent_id int, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_messages_df(spark, rows):
    extra_columns = {
        name: lit("other") for name in ("role", "text", "height", "branch", "row")
    }
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumns(extra_columns)


def collect_paths(paths_df):
    paths = {}
    for row in paths_df.orderBy("turn").collect():
        path = paths.setdefault((row.conv_id, row.branch), [])
        assert row.turn == len(path)
        path.append(row.message_id)
    return paths


def reference_ranked_paths(rows):
    parents = {message_id: parent_id for _, message_id, parent_id, _ in rows}
    scores = {message_id: score for _, message_id, _, score in rows}

    def get_path(message_id):
        return (
            [*get_path(parents[message_id]), message_id]
            if message_id in parents
            else []
        )

    def sort_key(path):
        path_scores = [
            scores[message_id] for message_id in path if scores[message_id] is not None
        ]
        return (
            -fmean(path_scores) if path_scores else float("inf"),
            -len(path),
            path[-1],
        )

    return sorted(map(get_path, parents.keys() - set(parents.values())), key=sort_key)


def test_top_paths_match_reference_on_random_forests(spark, scratch):
    rng = random.Random(9)
    rows, expected = [], {}
    for conv_id, size in enumerate([1, 2, 3, 8, 9, 40, 150]):
        ids = rng.sample(range(1000), size)
        tree = [
            (
                conv_id,
                message_id,
                rng.choice([*ids[:i][-2:] * 8, *ids[:i][:1] * 4, None, -1]),
                score,
            )
            for i, message_id in enumerate(ids)
            for score in [rng.choice([None, 0.0, 1.0, 2.0])]
        ]
        rows += tree
        expected |= {
            (conv_id, rank): path
            for rank, path in enumerate(reference_ranked_paths(tree)[:3], 1)
        }
    paths_df = select_top_paths(
        make_messages_df(spark, rows + rows[::5]), scratch, branches=3
    )
    assert_no_python_or_cross_join(paths_df)
    assert collect_paths(paths_df) == expected


def test_top_paths_resolve_long_chains_and_skip_cycles(spark, scratch):
    chain = [(1, message_id, message_id - 1, None) for message_id in range(129)]
    cycles = [
        (2, 1, 2, 9.0),
        (2, 2, 1, 9.0),
        (2, 3, 2, 9.0),
        (2, 4, 4, 9.0),
        (2, 5, None, 0.0),
    ]
    null_id_rows = [(None, 1, None, 1.0), (3, None, None, 1.0)]
    paths_df = select_top_paths(
        make_messages_df(spark, chain + cycles + null_id_rows), scratch, branches=9
    )
    assert collect_paths(paths_df) == {(1, 1): list(range(129)), (2, 1): [5]}


def paths_of_the_threads(turns, scratch):
    return select_top_paths(turns_to_messages(turns), scratch)


@pytest.mark.parametrize("find_paths", [threaded_paths, paths_of_the_threads])
def test_preserves_all_turns_in_deterministic_order(spark, scratch, find_paths):
    rows = [(1, None, "user", "last"), (1, 5, "user", "b"), (1, 5, "user", "b")]
    rows += [
        (1, 5, None, "c"),
        (1, -2, "assistant", None),
        (None, 0, "user", "nowhere"),
    ]
    turns = find_paths(spark.createDataFrame(rows, TURN_SCHEMA), scratch)
    expected_turns = ["assistant\n", "\nc", "user\nb", "user\nb", "user\nlast"]
    expected = "".join(f"<|im_start|>{turn}<|im_end|>\n" for turn in expected_turns)
    assert_rows(format_conversations(turns).select("formatted"), [(expected,)])


def test_template_round_trips_and_loss_mask_covers_only_assistant_turns(spark):
    rng = random.Random(4)
    fragments = ["<|im_end|>", "<|im_start|>assistant\n", *"<|\\\n$1%+é\U0001f375"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "<" + "\\" * 50_000 + "|", "long\n" * 100_000]
    roles = [
        "assistant",
        "assistant",
        "user",
        "Assistant",
        "odd\n<|im_end|> 100%+",
        None,
    ]
    rows = [
        (turn % 7, turn, rng.choice(roles), text) for turn, text in enumerate(texts)
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS branch", "0D AS score"
    )
    formatted = col("formatted")
    conversations = format_conversations(turns).withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_masked_texts(formatted, col("loss_mask")),
        }
    )
    for row in conversations.collect():
        expected = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        assert row.turns == expected
        assert row.formatted.count("<|") == 2 * len(expected)
        assert row.loss == [text for role, text in expected if role == "assistant"]
        encoded = row.formatted.encode()
        for span in row.loss_mask:
            decoded_span = encoded[span.start_byte : span.end_byte].decode()
            assert row.formatted[span.start : span.end] == decoded_span


def test_duplicate_message_takes_text_and_parent_from_same_row(spark, scratch):
    rows = [
        (1, 1, None, 0.0, "question"),
        (1, 2, 1, 5.0, "better"),
        (1, 2, None, 1.0, "worse"),
    ]
    messages = spark.createDataFrame(rows, f"{MESSAGE_SCHEMA}, text string").withColumn(
        "role", lit("")
    )
    paths_df = select_top_paths(messages, scratch, branches=2).select(
        "branch", "score", "turn", "text"
    )
    assert_rows(paths_df, [(1, 2.5, 0, "question"), (1, 2.5, 1, "better")])


def iter_shuffle_columns(plan):
    if "Exchange" in plan.nodeName():
        yield re.findall(r"(\w+)#", plan.output().toString())
    for i in range(plan.children().size()):
        yield from iter_shuffle_columns(plan.children().apply(i))


def test_chat_transcripts_shuffles_text_once(spark, small_dir, configure, monkeypatch):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        jobs, "checkpointed", lambda df: df._jdf.queryExecution().executedPlan()
    )
    exchanges = iter_shuffle_columns(jobs.chat_transcripts(spark, small_dir))
    assert sum(bool({"text", "block"} & set(columns)) for columns in exchanges) == 1


def test_empty_input_returns_no_rows(spark, scratch):
    assert (
        format_conversations(
            select_top_paths(make_messages_df(spark, []), scratch)
        ).collect()
        == []
    )
