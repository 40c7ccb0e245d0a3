import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from keytide.llm.jobs import packing_plan
from keytide.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    pack_chunks,
)
from tests.comparing import assert_rows
from tests.llm.corpus import documents, normalize_rows, make_edge_case_rows


def reference_chunks(rows, token_ids, chunk_size=4096):
    for doc_id, text in normalize_rows(rows):
        ids = np.array([*token_ids(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = ids[start : start + chunk_size]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validate_sequences(packed_df, capacity=SequenceCapacity()):
    """Assert that sequences are contiguous and within all limits, and return their chunk lengths."""
    sequences = defaultdict(list)
    for row in sorted(packed_df.select("offset", "length", "sequence_id").collect()):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        lengths = [row.length for row in rows]
        assert [row.offset for row in rows] == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        attention_cost = sum(length**2 for length in lengths)
        assert (
            len(lengths) == 1
            or attention_cost <= capacity.attention * capacity.tokens**2
        )
    return [[row.length for row in rows] for rows in sequences.values()]


def test_packs_entire_sample_corpus_near_optimally(
    spark, small_dir, sample_texts, token_ids
):
    plan = packing_plan(spark, small_dir)
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in reference_chunks(sample_texts, token_ids)
    ]
    assert_rows(plan.drop("sequence_id", "offset"), expected)
    sequences = validate_sequences(plan)
    assert len(sequences) <= math.ceil(sum(map(sum, sequences)) / 4096) + 1


def test_packing_round_trips_edge_case_and_duplicate_rows(
    spark, scratch, vocabulary, token_ids
):
    rows = [
        *make_edge_case_rows(),
        (50, "a " * 63),
        (51, "a " * 64),
        (52, "same"),
        (52, "same"),
    ]
    docs = documents(spark, rows)
    packed_df = scratch.keep(
        pack_documents(docs, vocabulary, end_id=1, capacity=SequenceCapacity(tokens=64))
    )
    expected = list(reference_chunks(rows, token_ids, 64))
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    validate_sequences(packed_df, SequenceCapacity(tokens=64))

    unpacked = [
        (doc_id, row.ids[4 * (end - length) : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        )
    ]
    assert sorted(unpacked) == sorted((doc_id, ids) for doc_id, *_, ids in expected)


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(),
        SequenceCapacity(documents=3),
        SequenceCapacity(attention=0.2, weights=(1, 1, 1)),
    ],
)
def test_respects_capacity_limits_across_pools(spark, scratch, capacity):
    rng = random.Random(5)
    lengths = [min(4096, int(rng.lognormvariate(6.4, 1.1)) + 1) for _ in range(6000)]
    chunks = spark.createDataFrame(
        [(doc_id, 0, length, "clash") for doc_id, length in enumerate(lengths)],
        "doc_id bigint, piece int, length bigint, offset string",
    )
    sequences = validate_sequences(
        pack_chunks(chunks, 6000, capacity, pool_size=2000), capacity
    )
    assert sorted(sum(sequences, [])) == sorted(lengths)
    if capacity == SequenceCapacity():
        assert len(sequences) <= 1.003 * sum(lengths) / 4096


def test_pools_stay_balanced_with_skewed_doc_id(spark, scratch, tiny_stretches):
    rows = [(i if i % 2 else 7, 0, 1 + i % 3 * 500, "x") for i in range(1999)]
    rows.append((None, 0, 9, "no id"))
    chunks = spark.createDataFrame(
        rows, "doc_id bigint, piece int, length bigint, pool string"
    )
    packed_df = scratch.keep(pack_chunks(chunks, len(rows), pool_size=200))
    assert_rows(packed_df.drop("sequence_id", "offset"), rows)
    validate_sequences(packed_df)
    pool_sizes = Counter(row.sequence_id % 10 for row in packed_df.collect())
    assert max(pool_sizes.values()) < 250


def test_weights_determine_best_fit_sequence():
    lengths = np.array([8, 3, 3, 1])
    by_tokens = pack_best_fit(
        lengths, SequenceCapacity(tokens=10, documents=3, weights=(1, 0, 0))
    )
    by_documents = pack_best_fit(
        lengths, SequenceCapacity(tokens=10, documents=3, weights=(0, 1, 0))
    )
    assert (by_tokens[0].tolist(), by_documents[0].tolist()) == (
        [0, 1, 1, 0],
        [0, 1, 1, 1],
    )


@pytest.mark.parametrize("length", [0, 4097, np.nan])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="between 1 and 4096"):
        pack_best_fit(np.array([length]), SequenceCapacity())


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert_rows(pack_documents(documents(spark, []), vocabulary, end_id=1), [])
