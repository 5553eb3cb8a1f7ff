"""Helpers for applying operator results: filtering out rows and merging text spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_remove,
    arrays_zip,
    bit_or,
    call_function,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from textkin.operators import skew

# Maximum number of 64-bit cells in a broadcast bitmap filter, about 50 MB.
SIEVE_CELLS = 2**21


def row_key(documents: DataFrame) -> Column:
    """Build a ``key`` struct of the id and text hash, to distinguish rows with duplicate ids."""
    digest = xxhash64(documents["text"].cast("string"))
    return struct(documents["doc_id"].alias("doc_id"), digest.alias("digest")).alias(
        "key"
    )


def split_by_bitmap_filter(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is definitely not in ``keys`` and those that may match.

    ``keys`` must be a materialized, single-column DataFrame. A bounded-size bitmap of the keys
    splits the rows without a shuffle, so a selective join on wide rows shuffles only the
    candidates. If there are enough keys to saturate the bitmap, every row is a candidate.
    """
    if keys.count() > 64 * SIEVE_CELLS:
        return rows.limit(0), rows

    def locate_bit(value: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(value)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return shiftrightunsigned(key_hash, 6) % SIEVE_CELLS, bit_mask

    cell, bit_mask = locate_bit(keys[0])
    bitmap = (
        keys.groupBy(cell.alias("cell"))
        .agg(bit_or(bit_mask).alias("bits"))
        .hint("broadcast")
    )
    cell, bit_mask = locate_bit(key)
    is_set = (cell == bitmap["cell"]) & (bit_mask.bitwiseAND(bitmap["bits"]) != 0)
    return rows.join(bitmap, is_set, "left_anti"), rows.join(
        bitmap, is_set, "left_semi"
    )


def without(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join the documents with the materialized ``keys`` on ``row_key``, keeping all columns."""
    join_condition = row_key(documents) == keys["key"]
    if skew.measure(keys).is_small:
        return documents.join(keys.hint("broadcast"), join_condition, "left_anti")
    unmatched, candidates = split_by_bitmap_filter(documents, row_key(documents), keys)
    return unmatched.union(
        candidates.join(keys.hint("shuffle_hash"), join_condition, "left_anti")
    )


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge half-open spans into sorted, disjoint ``start, end`` structs.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """
    sentinel = lit(2**62)
    gaps = F.filter(
        arrays_zip(
            array_prepend(sort_array(ends.cast("array<long>")), -sentinel),
            array_append(sort_array(starts.cast("array<long>")), sentinel),
        ).cast("array<struct<after: long, before: long>>"),
        lambda gap: gap["after"] < gap["before"],
    )
    bounds = array_remove(gaps["before"], sentinel), array_remove(
        gaps["after"], -sentinel
    )
    return arrays_zip(*bounds).cast("array<struct<start: long, end: long>>")
