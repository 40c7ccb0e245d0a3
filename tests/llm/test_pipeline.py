from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from keytide.scratch import get_shared_dir
from tests.comparing import collect_rows
from tests.llm.corpus import documents, make_edge_case_rows

FILTERS = dict(corpus_pipeline.STAGES[:-1])


def test_pipeline_drops_bad_documents_and_keeps_clean_ones(spark, small_dir, tmp_path):
    sample = pq.read_table(f"{small_dir}/documents.parquet")
    english_words = " ".join(
        row["text"] for row in sample.to_pylist() if row["lang"] == "en"
    ).split()
    clean_texts = [" ".join(english_words[start::7][:3000]) for start in range(6)]
    benchmark_item = " ".join(english_words[6::7][:30])
    bad_texts = {
        -1: clean_texts[0].encode().upper().decode(),
        10: f"  {clean_texts[1]}".replace(" ", "\n"),
        11: " ".join([*english_words[::11][:200], benchmark_item]),
        12: None,
        13: "12345",
        14: "茶碗を洗う" * 50,
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in enumerate(clean_texts)
    ]
    rows += [{"doc_id": doc_id, "text": text} for doc_id, text in bad_texts.items()]
    pq.write_table(
        pa.Table.from_pylist(rows, sample.schema), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )

    initial_scratch_dirs = set(Path(get_shared_dir(spark)).glob("keytide/scratch-*"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed_df.collect()} == set(range(6))
    assert (
        set(Path(get_shared_dir(spark)).glob("keytide/scratch-*"))
        == initial_scratch_dirs
    )


@pytest.mark.parametrize("stage", FILTERS.values(), ids=FILTERS)
def test_filter_stage_returns_unchanged_subset_of_edge_case_rows(
    spark, small_dir, stage
):
    rows = [
        (*row, lang) for row in make_edge_case_rows() for lang in ("en", "en", None)
    ]
    docs = documents(spark, rows, ", lang string")
    result = stage(spark, docs, small_dir)
    assert result.dtypes == docs.dtypes
    assert set() < set(collect_rows(result)) <= set(collect_rows(docs))


def test_all_stages_handle_empty_corpus(spark, small_dir):
    docs = documents(spark, [], ", lang string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.collect() == []
