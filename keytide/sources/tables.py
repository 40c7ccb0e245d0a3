"""Batch and streaming readers for the input tables, using their declared schemas.

Table ``name`` is located at ``<data_dir>/<name>.parquet``. This can be a file, a directory or a
``StoredTable`` written by another job. If a directory contains commits, other files are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from keytide.errors import SchemaMismatchError
from keytide.filesystem import FileSystem
from keytide.schemas import TABLE_SCHEMAS
from keytide.sources.stored_table import StoredTable

MAX_FILES_SETTING = "spark.keytide.maxFilesPerTrigger"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full table. The declared schema avoids a schema inference job."""
    return read_folder(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table; each micro-batch reads the files added since the previous one."""
    return stream_folder(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the plain Parquet data or ``StoredTable`` at ``path``."""
    table = StoredTable(spark, path)
    return (
        spark.read.schema(schema).parquet(path)
        if table.head() is None
        else table.read()
    )


def stream_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the table at ``path``.

    ``MAX_FILES_SETTING`` limits the number of files per micro-batch, oldest first. The table need
    not exist yet, but its parent directory must, so that a typo is not mistaken for empty input.
    """
    parent_dir, _, name = path.rpartition("/")
    if not FileSystem(spark, parent_dir).exists(parent_dir):
        raise FileNotFoundError(f"the input folder {parent_dir} does not exist")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    # Process every unread file, regardless of its modification time.
    reader = reader.option("maxFileAge", "36500d")
    max_files = spark.conf.get(MAX_FILES_SETTING, None)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source requires a directory or glob; a single-name glob also matches a single file.
    stream_df = reader.parquet(f"{parent_dir}/{{{name}}}")
    head = StoredTable(spark, path).head()
    return (
        stream_df
        if head is None
        else stream_df.filter(head.covers(col("_metadata.file_path")))
    )


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type."""
    reader = spark.read.option("recursiveFileLookup", "true")
    actual_types = dict(_leaf_types(reader.parquet(table_path(data_dir, name)).schema))
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in _leaf_types(
            StructType.fromDDL(TABLE_SCHEMAS[name])
        )
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


def _leaf_types(schema: StructType, prefix: str = "") -> Iterator[tuple[str, str]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_types(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType.simpleString()
