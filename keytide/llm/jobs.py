"""Jobs that run each operator with default settings on a full table in a data directory.

Most return audit tables of per-document results, with digests in place of texts and token ids,
so that two runs or two versions of a corpus can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    lit,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from keytide.llm.chat_template import audit_conversations, format_conversations
from keytide.llm.contamination import find_contamination
from keytide.llm.documents import ascii_lower, select_texts_with_id, read_documents
from keytide.llm.exact_copies import mark_exact_duplicates
from keytide.llm.language import LanguageModel, identify_languages, train_language_model
from keytide.llm.licenses import scan_licenses
from keytide.llm.packing import tokenize_and_chunk, pack_chunks
from keytide.llm.personal_data import find_pii
from keytide.llm.repeats import remove_duplicate_spans
from keytide.llm.reply_trees import threaded_paths
from keytide.llm.simhash import compute_fingerprints, cluster_fingerprints
from keytide.llm.token_files import read_token_files, write_token_files
from keytide.llm.tokenizing import Vocabulary, get_default_vocabulary_path
from keytide.scratch import (
    ScratchSpace,
    checkpointed,
    estimate_input_bytes,
    new_scratch_path,
)
from keytide.session import session_settings
from keytide.sources.tables import table_path

_STORED_BYTES_PER_SHARD = 32 << 20
_REPORTED_PII_TYPES = ("email", "ip", "card", "phone")

# Lets a join on conversation and message reuse partitioning by conversation, avoiding a text shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions, to help decide whether it may be used."""
    return scan_licenses(read_documents(spark, data_dir))


def token_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    vocabulary: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as token files to the new directory ``output``, then audit the files."""
    docs = read_documents(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "tokens")
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = max(parallelism, estimate_input_bytes(docs) // _STORED_BYTES_PER_SHARD)
    vocab = Vocabulary.load(spark, vocabulary or get_default_vocabulary_path())
    write_token_files(docs, output_dir, vocab, end_id=end_id, shards=num_shards)
    return with_checksum(read_token_files(spark, output_dir)).drop("ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    with ScratchSpace(spark) as scratch:
        return checkpointed(
            mark_exact_duplicates(read_documents(spark, data_dir), scratch)
        )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 50
) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remainder."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )
    with ScratchSpace(spark) as scratch:
        report = remove_duplicate_spans(
            read_documents(spark, data_dir), scratch, window=window
        ).select(
            "doc_id",
            "n_bytes",
            removed_bytes.alias("n_removed"),
            size("spans").cast("bigint").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
        return checkpointed(report)


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Assign each document chunk to a training sequence and a position within it."""
    vocab = Vocabulary.load(spark, vocabulary or get_default_vocabulary_path())
    chunks = with_checksum(
        tokenize_and_chunk(read_documents(spark, data_dir), vocab, end_id=end_id)
    )
    with ScratchSpace(spark) as scratch:
        chunks = scratch.keep(chunks.drop("ids"))
        return checkpointed(pack_chunks(chunks, chunks.count()))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    hex_fingerprint = ascii_lower(lpad(F.hex("fingerprint"), 16, "0"))
    with ScratchSpace(spark) as scratch:
        clusters = cluster_fingerprints(
            compute_fingerprints(read_documents(spark, data_dir)), scratch
        )
        return checkpointed(clusters.withColumn("fingerprint", hex_fingerprint))


def is_held_out() -> Column:
    """Return a predicate selecting the third of the documents held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_on_training_split(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents that are not held out."""
    return train_language_model(docs.filter(~is_held_out()))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's primary language, its share of the text and all detected languages."""
    docs = read_documents(spark, data_dir)
    return identify_languages(docs, train_on_training_split(docs)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        array_join("languages.lang", ",").alias("languages"),
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that training data must not contain."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched items and maximum containment."""
    docs = read_documents(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        matches = find_contamination(docs, read_benchmark(spark, data_dir), scratch)
        summary = matches.groupBy("doc_id").agg(
            lit(True).alias("contaminated"),
            count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            concat_ws(
                ",", sort_array(collect_list("item_id")).cast("array<string>")
            ).alias("items"),
        )
        report = (
            select_texts_with_id(docs)
            .select("doc_id")
            .join(checkpointed(summary), "doc_id", "left")
        )
    return report.fillna(
        {"contaminated": False, "n_items": 0, "containment": 0.0, "items": ""}
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format ``conversations`` as training texts, with a loss mask selecting assistant turns."""
    turns = spark.read.parquet(table_path(data_dir, "conversations"))
    with ScratchSpace(spark) as scratch:
        return _materialize_conversations(
            format_conversations(threaded_paths(turns, scratch))
        )


def audit_chat_formatting(turns: DataFrame) -> DataFrame:
    """Format the conversations in ``turns`` and audit each by parsing it back."""
    with ScratchSpace(turns.sparkSession) as scratch:
        formatted = format_conversations(threaded_paths(turns, scratch))
        return _materialize_conversations(audit_conversations(formatted))


def _materialize_conversations(conversations: DataFrame) -> DataFrame:
    """Checkpoint ``conversations``, using one text shuffle for threading, joining and formatting."""
    with session_settings(conversations.sparkSession, _COPARTITIONED_JOIN_CONF):
        return checkpointed(conversations)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts for the four most common types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _REPORTED_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*_REPORTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that readers can verify ``ids``."""
    return tokens.withColumn("ids_crc32", crc32("ids"))
