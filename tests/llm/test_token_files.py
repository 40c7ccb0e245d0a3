import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from keytide.llm.jobs import token_export
from keytide.llm.token_files import read_token_files, write_token_files
from keytide.llm.tokenizing import Encoder, Vocabulary
from tests.comparing import assert_rows
from tests.llm.corpus import documents, normalize_rows, make_edge_case_rows

FRAGMENTS = st.sampled_from([*"aAbZ19'.,!| \t\n\x0bΣİ́", "'s", "'LL", "<|endoftext|>"])


def expected_token_rows(rows, token_ids, end_id=2):
    token_arrays = [
        np.array([*token_ids(text), end_id], "<u4") for _, text in normalize_rows(rows)
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(tokens), tokens.tobytes())
        for (doc_id, _), offset, tokens in zip(
            normalize_rows(rows), offsets, token_arrays
        )
    ]


def test_sample_corpus_round_trips(spark, small_dir, sample_texts, token_ids):
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in expected_token_rows(sample_texts, token_ids)
    ]
    assert_rows(token_export(spark, small_dir), expected)


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (70_000, "<u4")])
def test_writes_edge_case_and_duplicate_rows_to_flat_shards(
    spark, tmp_path, vocabulary, token_ids, end_id, id_type
):
    rows = [
        *make_edge_case_rows(),
        (5000, "twice"),
        (5000, "twice"),
        (5000, "and another"),
    ]
    output_dir = tmp_path / "with space"
    write_token_files(
        documents(spark, rows), str(output_dir), vocabulary, end_id=end_id, shards=3
    )
    expected = expected_token_rows(rows, token_ids, end_id)
    assert_rows(read_token_files(spark, str(output_dir)), expected)

    shards = sorted(output_dir.glob("*.bin"))
    all_tokens = np.concatenate([np.memmap(shard, id_type, "r") for shard in shards])
    assert all_tokens.astype("<u4").tobytes() == b"".join(ids for *_, ids in expected)
    lengths = [
        np.diff(np.memmap(shard.with_suffix(".idx"), "<u8", "r")) for shard in shards
    ]
    assert np.concatenate(lengths).tolist() == [row[2] for row in expected]


def test_ignores_orphan_files_and_detects_truncated_shard(spark, tmp_path, vocabulary):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, [(1, "one text")]), output_dir, vocabulary, end_id=2
    )
    (shard,) = Path(output_dir).glob("*.bin")
    Path(output_dir, "shard-000000-abandoned.bin").write_bytes(b"half")
    assert read_token_files(spark, output_dir).count() == 1
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(PythonException, match="sizes in the manifest"):
        read_token_files(spark, output_dir).collect()


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, tmp_path, vocabulary):
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, []), output_dir, vocabulary, end_id=2)
    assert_rows(read_token_files(spark, output_dir), [])
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir, vocabulary, end_id=2)


def test_per_word_encoding_matches_reference_tokenizer(vocabulary, token_ids):
    encoder = Encoder(vocabulary, 2)
    assert vocabulary.by_word

    @settings(max_examples=1500, deadline=None, derandomize=True)
    @given(st.lists(FRAGMENTS | st.text(max_size=2)).map("".join))
    def assert_matches_reference(text):
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == [
            *token_ids(text),
            2,
        ]

    assert_matches_reference()
    unicode_text = " ".join(
        f"{char} x{char}{char}Y{char}," for char in map(chr, range(0x600))
    )
    ids = np.frombuffer(encoder.encode(unicode_text.encode()), "<u4")
    assert ids.tolist() == [*token_ids(unicode_text), 2]


def test_whitespace_preserving_vocabulary_encodes_full_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  spaces,\nand a line."
    ids = Encoder(Vocabulary.load(spark, path), 0).encode(text.encode())
    assert np.frombuffer(ids, "<u4").tolist() == [
        *Tokenizer.from_file(path).encode(text).ids,
        0,
    ]
