"""Helpers for processing text within a task as size-bounded Arrow batches and flat NumPy arrays."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

# Bytes of text a task processes at a time. A longer text gets its own chunk and is never split.
CHUNK_BYTES = 1024 * 1024

BATCH_BYTES = 6 * CHUNK_BYTES
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lookup tables marking which byte values can be part of a word.
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


def sanitize_text(column: Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def iter_chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totalling at most ``max_size``; a larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an Arrow string array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    )


def lists_from_offsets(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Words:
    """A tokenized batch of texts, with A-Z lowercased and words indexed across the whole batch.

    ``values`` holds the words and ``starts`` their offsets in ``data``, the bytes of the batch.
    ``first`` holds the index of each text's first word, ``counts`` its word count, and ``owner``
    the index of the text each word belongs to.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = ALPHANUMERIC):
        data, self.text_offsets = strings_to_buffers(texts)
        self.data = data.tobytes()
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = self.text_offsets[self.text_offsets < len(data)]
        is_word_start[text_starts] = is_word_byte[text_starts]

        self.starts = np.flatnonzero(is_word_start)
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        word_data = data[is_word_byte].tobytes().lower()
        self.values = strings_from_buffers(
            word_data,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_data)),
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Join the words in each ``[start, stop)`` range with single spaces."""
        words = self.values.take(ranges(starts, stops - starts)).cast(pa.string())
        return pc.binary_join(
            lists_from_offsets(words, sizes_to_offsets(stops - starts)), " "
        )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured.

    Each batch is held several times outside the JVM heap, which is costly for full documents.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Release unused Arrow memory to the OS so reused workers do not retain their peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str | Column] = ("doc_id",),
    text_column: str = "text",
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Apply ``func`` to chunks of texts and append its ``schema`` columns to those in ``keep``."""
    limit_arrow_batch_size(df.sparkSession)
    max_bytes = chunk_bytes or CHUNK_BYTES
    output_schema = StructType([*df.select(*keep).schema, *StructType.fromDDL(schema)])
    column_names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                pc.binary_length(batch.columns[-1]).to_numpy(), max_bytes
            ):
                *passthrough_cols, texts = batch[chunk].columns
                yield pa.record_batch([*passthrough_cols, *func(texts)], column_names)
        release_memory()

    return df.select(*keep, sanitize_text(df[text_column])).mapInArrow(
        process_batches, output_schema
    )
