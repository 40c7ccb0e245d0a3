"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

A directory holds shards in ascending ``doc_id`` order. Each shard has three little-endian files:

- ``<name>.bin``: the unsigned token ids of all its documents, 16-bit if they fit, otherwise 32-bit;
- ``<name>.idx``: unsigned 64-bit offsets into those ids, one per document plus an end offset;
- ``<name>.doc``: the signed 64-bit ``doc_id`` of each document.

The Parquet table ``manifest`` in the same directory lists the shards with ``token_base``, the
token count of all preceding shards. It is written last and references only the output of
successful tasks, so a failed or retried task can only leave orphan files. Tasks access the
directory through PyArrow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from keytide.filesystem import FileSystem
from keytide.llm.arrays import lengths_to_offsets, slice_by_weight, iter_text_batches
from keytide.llm.documents import select_texts_with_id
from keytide.llm.groups import get_shuffle_partitions
from keytide.llm.tokenizing import ID_BYTES, ID_TYPE, Encoder, Vocabulary

_SUFFIXES = ("bin", "idx", "doc")
_SHARD_SCHEMA = (
    "shard bigint, name string, id_bytes bigint, n_documents bigint, n_tokens bigint"
)
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each document, append ``end_id`` and write the ids to a new directory at ``path``.

    Writes at most ``shards`` shards, by default one per shuffle partition. An empty text is
    stored as just ``end_id``. Rows with a duplicate ``doc_id`` are all stored, ordered by text.
    """
    filesystem = FileSystem(docs.sparkSession, path)
    filesystem.make_folder(path)
    uri = filesystem.uri(path)
    id_bytes = 2 if max(vocabulary.size - 1, end_id) < 1 << 16 else 4

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            encoder = Encoder(vocabulary, end_id)
            manifest_entry = _write_shard(
                chain([first_batch], batches), uri, encoder, id_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_entry])

    partitioned = select_texts_with_id(docs).repartitionByRange(
        shards or get_shuffle_partitions(docs), "doc_id"
    )
    manifest = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shard, _SHARD_SCHEMA
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    token_base = coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    manifest.withColumn("token_base", token_base).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is binary, with 32 bits per token id
    regardless of the on-disk width.
    """
    uri = FileSystem(spark, path).uri(path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard)

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, token_base bigint").parquet(
        f"{path}/manifest"
    )
    partitioned = manifest.repartitionById(
        max(manifest.count(), 1), col("shard").cast("int")
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return partitioned.mapInArrow(read_shards, schema)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if filesystem.type_name == "local"
        else filesystem
    ), path


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: Encoder, id_bytes: int
) -> dict:
    filesystem, path = _resolve_filesystem(uri)
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        ids_file, offsets_file, documents_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path}/{name}.{suffix}")
            )
            for suffix in _SUFFIXES
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            documents_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_documents += len(batch)
            for _, texts in iter_text_batches(batch["text"]):
                encoded = [encoder.encode(text) for text in texts]
                end_offsets = (
                    n_tokens
                    + lengths_to_offsets([len(ids) // ID_BYTES for ids in encoded])[1:]
                )
                ids_file.write(
                    np.frombuffer(b"".join(encoded), ID_TYPE).astype(f"<u{id_bytes}")
                )
                offsets_file.write(end_offsets.astype("<u8"))
                n_tokens = int(end_offsets[-1])
    return {
        "shard": shard_id,
        "name": name,
        "id_bytes": id_bytes,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


def _read_shard(uri: str, shard: dict) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(uri)
    id_bytes = shard["id_bytes"]
    with ExitStack() as stack:
        ids_file, offsets_file, documents_file = (
            stack.enter_context(
                filesystem.open_input_file(f"{path}/{shard['name']}.{suffix}")
            )
            for suffix in _SUFFIXES
        )
        counts = [
            ids_file.size() / id_bytes,
            offsets_file.size() / 8 - 1,
            documents_file.size() / 8,
        ]
        if counts != [shard["n_tokens"], shard["n_documents"], shard["n_documents"]]:
            raise OSError(
                f"the files of {shard['name']} do not have the sizes in the manifest"
            )
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(documents_file.read_buffer(), "<i8")
        lengths = np.diff(offsets)
        for rows in slice_by_weight(lengths, _TOKENS_PER_READ):
            batch_offsets = lengths_to_offsets(lengths[rows])
            token_ids = np.frombuffer(
                ids_file.read_buffer(int(batch_offsets[-1]) * id_bytes), f"<u{id_bytes}"
            )
            arrays = [
                (batch_offsets * ID_BYTES).astype(np.int32),
                token_ids.astype(ID_TYPE),
            ]
            buffers = [None, *map(pa.py_buffer, arrays)]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": offsets[rows] + shard["token_base"],
                    "n_tokens": lengths[rows],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(batch_offsets) - 1, buffers
                    ),
                }
            )
