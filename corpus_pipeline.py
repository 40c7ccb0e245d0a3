"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
Every stage except the last filters ``docs`` and preserves its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytide.llm.contamination import drop_contaminated
from keytide.llm.documents import read_documents
from keytide.llm.exact_copies import drop_exact_duplicates
from keytide.llm.jobs import train_on_training_split, read_benchmark, with_checksum
from keytide.llm.language import filter_known_languages
from keytide.llm.packing import pack_documents
from keytide.llm.simhash import drop_near_duplicates
from keytide.llm.tokenizing import Vocabulary, get_default_vocabulary_path
from keytide.scratch import ScratchSpace, new_scratch_path
from keytide.sources.stored_table import save_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or with almost no text in a labelled language."""
    return filter_known_languages(docs, train_on_training_split(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain most of a benchmark item."""
    return drop_contaminated(
        docs, read_benchmark(spark, sf_dir), shingle_words=5, threshold=0.8
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4096 tokens, one row per chunk with its ``ids``."""
    vocabulary = Vocabulary.load(spark, get_default_vocabulary_path())
    return with_checksum(pack_documents(docs, vocabulary, end_id=1))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and write the result to ``<output>/packed``.

    Intermediate results are materialised as Parquet on shared storage, so losing an executor
    recomputes at most part of one stage. The intermediate tables are deleted at the end.
    """
    output = output or new_scratch_path(spark, "corpus_pipeline")
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return save_table(final_stage(spark, docs, sf_dir), f"{output}/packed")
