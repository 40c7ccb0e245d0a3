"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and intra-document attention cost (the sum
of squared document lengths). Chunks are packed longest first. Among the sequences where a chunk
fits all three limits, it is assigned to the one that minimizes the weighted norm of the remaining
capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from keytide.llm.arrays import iter_text_batches
from keytide.llm.documents import broadcast_if_small, select_texts_with_id
from keytide.llm.tokenizing import ID_BYTES, Encoder, Vocabulary
from keytide.operators.keyed import with_row_number
from keytide.scratch import checkpointed
from keytide.session import session_settings

# Use small Arrow batches to leave task memory for the tokenizer; the default is 64 MB per batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the weights used to penalize unused capacity."""

    tokens: int = 4096
    documents: int = 256
    attention: float = 1.0
    """Attention budget, as a fraction of the cost of one document that fills the sequence."""
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    """Weights for tokens, documents and attention. Tokens dominate because they determine padding."""


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    length: int = SequenceCapacity.tokens,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of at most ``length`` tokens.

    Columns: ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (binary, 32 bits per token). An empty text produces one chunk containing
    only ``end_id``. Input rows are not deduplicated.
    """
    chunk_bytes = length * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, end_id)
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                chunks = []
                for doc_id, text in zip(batch["doc_id"][rows].to_pylist(), texts):
                    token_ids = encoder.encode(text)
                    for chunk_idx, offset in enumerate(
                        range(0, len(token_ids), chunk_bytes)
                    ):
                        chunk = token_ids[offset : offset + chunk_bytes]
                        chunks.append(
                            (
                                doc_id,
                                chunk_idx,
                                chunk_idx * length,
                                len(chunk) // ID_BYTES,
                                chunk,
                            )
                        )
                yield pa.record_batch(list(zip(*chunks)), schema=_CHUNK_SCHEMA)

    output_schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_texts_with_id(docs).mapInArrow(tokenize_batches, output_schema)


def pack_chunks(
    chunks: DataFrame,
    num_chunks: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    pool_size: int = 8192,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    The ``num_chunks`` rows are hash-partitioned into pools of about ``pool_size``, which are packed
    independently. Each pool follows the corpus's length distribution, so the overhead is about one
    sequence per pool. Chunks with duplicate ids are spread round-robin across pools to avoid skew.

    Other columns are preserved; existing ``sequence_id`` and ``offset`` columns are replaced. Ties
    in length are broken by id. A chunk that exceeds the attention budget by itself gets its own
    sequence. A length that is null, non-positive or above the token limit raises an error.
    """
    chunks = chunks.drop("sequence_id", "offset")
    num_pools = max(1, -(-num_chunks // pool_size))

    def pack_pool(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        pool = pa.Table.from_struct_array(table["row"]).sort_by(sort_keys)
        sequence_ids, offsets = pack_best_fit(pool["length"].to_numpy(), capacity)
        pool = pool.append_column(
            "sequence_id", pa.array(sequence_ids * num_pools + key[0].as_py())
        )
        return pool.append_column("offset", pa.array(offsets))

    output_schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        _assign_pools(chunks, num_pools)
        .groupBy("pool")
        .applyInArrow(pack_pool, output_schema)
    )


def _assign_pools(chunks: DataFrame, num_pools: int) -> DataFrame:
    """Return each chunk as a ``row`` struct with its assigned ``pool`` id."""
    key_cols = ["doc_id", "piece"]
    rows = chunks.select(*key_cols, "length", struct("*").alias("row"))
    rows = checkpointed(rows.withColumn("serial", monotonically_increasing_id()))
    numbered = with_row_number(rows, key_cols, ["length", "serial"], "copy")
    base_pool = pmod(xxhash64(*key_cols), lit(num_pools))
    return numbered.select(
        "row", ((base_pool + col("copy") - 1) % num_pools).alias("pool")
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Return the rows of ``tokenize_and_chunk`` with sequence assignments from ``pack_chunks``.

    Only chunk metadata is shuffled to the pools. Token ids are checkpointed and joined back later.
    """
    tokenized = tokenize_and_chunk(
        docs, vocabulary, end_id=end_id, length=capacity.tokens
    )
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        chunks = checkpointed(
            tokenized.withColumn("row", monotonically_increasing_id())
        )
    lengths = checkpointed(chunks.select("row", "doc_id", "piece", "length"))
    num_chunks = lengths.count()
    assignments = checkpointed(
        pack_chunks(lengths, num_chunks, capacity).drop("doc_id", "piece", "length")
    )
    return chunks.join(broadcast_if_small(assignments, 3 * num_chunks), "row").drop(
        "row"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: its token ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order and return their sequence ids and token offsets."""
    if not np.all((lengths > 0) & (lengths <= capacity.tokens)):
        raise ValueError(f"a piece must have between 1 and {capacity.tokens} tokens")
    attention_budget = capacity.attention * capacity.tokens**2
    limits = np.array([capacity.tokens, capacity.documents, attention_budget], float)
    weights = np.array(capacity.weights) / limits**2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2])
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for chunk_idx, demand in enumerate(demands.T):
        candidates = np.flatnonzero(remaining[0, :num_sequences] >= demand[0])
        residuals = remaining[:, candidates] - demand[:, None]
        fits = (residuals >= 0).all(axis=0)
        if fits.any():
            sequence_id = candidates[fits][np.argmin(weights @ residuals[:, fits] ** 2)]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            sequence_id,
            capacity.tokens - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand
    return sequence_ids, offsets
