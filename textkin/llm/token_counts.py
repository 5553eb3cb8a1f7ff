"""Count tokens per document in flat, unindexed token files delimited by an end-of-document id.

Files are split into blocks by byte offset, and each block is searched for separators independently.
A prefix scan over per-block summaries then gives each block the number of preceding documents and
the start of the document that continues into it. Tokens are read once and never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, posexplode

from textkin.llm.batches import lists_from_offsets
from textkin.sources.folder import to_arrow_uri
from textkin.storage import BYTES_PER_TASK, stored

BLOCK_TOKENS = 4 * 1024 * 1024

# Blocks per window partition in the prefix scan. A second level scans the totals of these groups.
GROUP_BLOCKS = 4096


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``file, doc_no, first_token, n_tokens, terminated`` for each document.

    Files under ``path`` that match ``pattern`` must contain only token ids of the NumPy ``dtype``.
    Documents and tokens are numbered from 0 in each file, and the separator is not counted. Two
    consecutive separators delimit an empty document, and a document may span any number of blocks.
    Tokens after a file's last separator form a document that is not ``terminated``; an incomplete
    trailing token is ignored. Empty files and an empty folder produce no rows.
    """
    if block_tokens < 1:
        raise ValueError("block_tokens must be positive")
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"the separator {separator} is no value of {dtype}")
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    blocks = _split_into_blocks(files, np.dtype(dtype).itemsize, block_tokens)
    blocks_with_ends = stored(
        _find_document_ends(blocks, separator, dtype, block_tokens)
    )
    previous_end = coalesce(get("ends", col("place") - 1), "end_before")
    return (
        blocks_with_ends.join(
            _compute_block_offsets(blocks_with_ends), ["file", "block"]
        )
        .select("*", posexplode("ends").alias("place", "end"))
        .select(
            "file",
            (col("documents_before") + col("place")).alias("doc_no"),
            (previous_end + 1).alias("first_token"),
            (col("end") - previous_end - 1).alias("n_tokens"),
            (col("end") < col("file_tokens")).alias("terminated"),
        )
    )


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return ``file, file_tokens, block``, repartitioned so even one file uses the whole cluster."""
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_TASK,
    )
    return (
        files.selectExpr("path AS file", f"length DIV {token_bytes} AS file_tokens")
        .filter("file_tokens > 0")
        .selectExpr(
            "*", f"explode(sequence(0, (file_tokens - 1) DIV {block_tokens})) AS block"
        )
        .repartition(num_partitions, "file", "block")
    )


def _find_document_ends(
    blocks: DataFrame, separator: int, dtype: str, block_tokens: int
) -> DataFrame:
    """Add ``ends``: the file-relative token offsets at which documents end within the block."""
    token_bytes = np.dtype(dtype).itemsize

    def find_ends_in_block(file: str, file_tokens: int, block: int) -> np.ndarray:
        start = block * block_tokens
        size = min(block_tokens, file_tokens - start)
        filesystem, file_path = FileSystem.from_uri(to_arrow_uri(file))
        with filesystem.open_input_file(file_path) as stream:
            tokens = np.frombuffer(
                stream.read_at(size * token_bytes, start * token_bytes), dtype, size
            )
        ends = start + np.flatnonzero(tokens == separator)
        is_unterminated = start + size == file_tokens and tokens[-1] != separator
        return np.append(ends, file_tokens) if is_unterminated else ends

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                ends = find_ends_in_block(**block)
                yield batch.slice(i, 1).append_column(
                    "ends", lists_from_offsets(ends, [0, len(ends)])
                )

    return blocks.mapInArrow(
        scan_blocks, "file string, file_tokens long, block long, ends array<long>"
    )


def _compute_block_offsets(blocks_with_ends: DataFrame) -> DataFrame:
    """Return the preceding document count and last end offset for blocks where a document ends."""
    summaries = blocks_with_ends.filter("size(ends) > 0").selectExpr(
        "file",
        "block",
        f"block DIV {GROUP_BLOCKS} AS group",
        "size(ends) AS documents",
        "element_at(ends, -1) AS last_end",
    )

    def prefix_scan(
        rows: DataFrame, partition_columns: list[str], order_column: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(order_column)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return rows.select(
            *partition_columns,
            order_column,
            coalesce(F.sum("documents").over(window), lit(0)).alias(
                f"{order_column}_documents"
            ),
            F.max("last_end").over(window).alias(f"{order_column}_end"),
        )

    group_totals = summaries.groupBy("file", "group").agg(
        F.sum("documents").alias("documents"), F.max("last_end").alias("last_end")
    )
    return (
        prefix_scan(summaries, ["file", "group"], "block")
        .join(prefix_scan(group_totals, ["file"], "group"), ["file", "group"])
        .selectExpr(
            "file",
            "block",
            "group_documents + block_documents AS documents_before",
            "greatest(group_end, block_end, -1) AS end_before",
        )
    )
