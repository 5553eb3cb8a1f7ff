"""Load text files from a folder or from a DataFrame of ``path, modified_at, content`` rows."""

import os
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, posexplode, size, split, when

from textkin import storage
from textkin.functions.names import (
    TXT_EXTENSION,
    doc_id_from_path,
    is_nested,
    strip_txt_extension,
)
from textkin.functions.text import decode_leniently, normalize_line_breaks
from textkin.operators.documents import limit_by_name
from textkin.sources.tables import SCHEMAS

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 1024 * 1024

# Estimated cost of opening a file, expressed as an equivalent number of bytes read.
_OPEN_COST = 16 * 1024

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(qualified_path: str) -> str:
    """Convert a fully qualified Spark path to an Arrow file system URI."""
    scheme, _, rest = qualified_path.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def _folder_uri(spark: SparkSession, folder: str) -> str:
    return to_arrow_uri(storage.qualify_path(spark, folder))


def _iter_file_entries(uri: str) -> Iterator[tuple[str, int, int]]:
    """Yield each file's name, mtime in microseconds and size, skipping non-UTF-8 names."""
    filesystem, root = arrow_fs.FileSystem.from_uri(uri)
    if not isinstance(filesystem, arrow_fs.LocalFileSystem):
        for entry in filesystem.get_file_info(
            arrow_fs.FileSelector(root, allow_not_found=True)
        ):
            with suppress(UnicodeError):
                if entry.is_file:
                    yield entry.base_name, entry.mtime_ns // 1000, entry.size
    elif os.path.isdir(root):
        # Unlike Arrow, os.scandir never loads the full listing into memory.
        for entry in os.scandir(os.fsencode(root)):
            with suppress(UnicodeError, FileNotFoundError):
                if entry.is_file():
                    file_stat = entry.stat()
                    yield entry.name.decode(), file_stat.st_mtime_ns // 1000, file_stat.st_size


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Return ``path, modified_at, size`` for the top-level files in a folder."""
    fields = {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }

    def list_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batched(_iter_file_entries(uri), _NAMES_PER_BATCH):
            yield pa.record_batch(
                dict(zip(fields, zip(*entries))), schema=pa.schema(fields)
            )

    single_row = spark.range(1, numPartitions=1)
    return single_row.mapInArrow(
        list_entries, "path string, modified_at timestamp, size long"
    )


def _read_contents(listing: DataFrame, uri: str) -> DataFrame:
    """Read each listed file into a ``content`` column, which is null for unreadable files."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_processed, name in enumerate(batch["path"].to_pylist(), 1):
                try:
                    with filesystem.open_input_file(f"{root}/{name}") as file:
                        contents.append(file.read())
                    buffered_bytes += len(contents[-1])
                except OSError:
                    contents.append(None)
                if buffered_bytes >= _BYTES_PER_BATCH or num_processed == len(batch):
                    rows = batch.slice(num_processed - len(contents), len(contents))
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    return listing.select("path", "modified_at").mapInArrow(
        read_files, SCHEMAS["raw_files"]
    )


def read_folder(
    spark: SparkSession, folder: str, limit: int | None = None
) -> DataFrame:
    """Read a folder's top-level ``.txt`` files as ``path, modified_at, content``.

    With ``limit``, only the first files by name are opened. A missing folder yields no rows.
    Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, so the
    files are listed first and then distributed across tasks for reading. The result is
    materialized, so each file is opened once regardless of how many downstream steps use it.
    """
    return storage.stored(read_listed_files(list_folder(spark, folder, limit), folder))


def list_folder(
    spark: SparkSession, folder: str, limit: int | None = None
) -> DataFrame:
    """Return ``path, modified_at, size`` for the files ``read_folder`` would currently read."""
    return filter_text_files(
        storage.checkpoint(_list_files(spark, _folder_uri(spark, folder))), limit
    )


def read_listed_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read a subset of the files from ``list_folder`` as ``path, modified_at, content``."""
    spark = listing.sparkSession
    cost_bytes = listing.agg(F.sum(col("size") + _OPEN_COST)).first()[0] or 0
    num_tasks = max(
        spark.sparkContext.defaultParallelism, cost_bytes // storage.BYTES_PER_TASK
    )
    return _read_contents(
        listing.repartition(num_tasks, "path"), _folder_uri(spark, folder)
    )


def _is_text_file() -> Column:
    return col("path").endswith(TXT_EXTENSION) & ~is_nested(col("path"))


def filter_text_files(files: DataFrame, limit: int | None = None) -> DataFrame:
    """Keep top-level ``.txt`` files (case-sensitive), optionally the first ``limit`` by name."""
    return limit_by_name(files.filter(_is_text_file()), "path", limit)


def load_texts(files: DataFrame, limit: int | None = None) -> DataFrame:
    """Return ``filename, modified_at, text`` for each readable text file.

    Invalid UTF-8 bytes are dropped and line breaks are normalized to LF; the text is otherwise
    unchanged. Unreadable files still count toward ``limit``.
    """
    text = normalize_line_breaks(decode_leniently(col("content")))
    readable = filter_text_files(files, limit).filter(col("content").isNotNull())
    return readable.select(
        col("path").alias("filename"), "modified_at", text.alias("text")
    )


def load_lines(files: DataFrame) -> DataFrame:
    """Return ``path, doc_id, line_no, line`` per line. A trailing newline adds no extra line."""
    has_empty_tail = col("text").endswith("\n") | (col("text") == "")
    split_texts = load_texts(files).select(
        col("filename").alias("path"),
        split("text", "\n").alias("pieces"),
        has_empty_tail.cast("int").alias("spare"),
    )
    lines = F.slice("pieces", 1, size("pieces") - col("spare"))
    with_doc_id = split_texts.withColumn("doc_id", strip_txt_extension(col("path")))
    return with_doc_id.select(
        "path", "doc_id", posexplode(lines).alias("at", "line")
    ).select("path", "doc_id", (col("at").cast("long") + 1).alias("line_no"), "line")


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's load status as ``path, doc_id, status, size_bytes, dropped_bytes``."""
    path, content = col("path"), col("content")
    status = (
        when(is_nested(path), "nested")
        .when(~path.endswith(TXT_EXTENSION), "other_ending")
        .when(content.isNull(), "unreadable")
        .otherwise("loaded")
    )
    size_bytes = octet_length(content).cast("long")
    dropped_bytes = size_bytes - octet_length(decode_leniently(content))
    return files.select(
        "path",
        doc_id_from_path(path).alias("doc_id"),
        status.alias("status"),
        size_bytes.alias("size_bytes"),
        when(_is_text_file(), dropped_bytes).alias("dropped_bytes"),
    )
