"""Near-duplicate grouping with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007).

Only distinct fingerprints are compared. Each is split into ``radius + 2`` segments. Any two
fingerprints within the radius agree on at least two segments, so bucketing by every pair of
segments misses no match. Large buckets are split into tiles. Each task runs a bit-sliced comparison
on its tiles and emits only a spanning forest, from which Spark computes the connected components.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from textkin.llm.batches import limit_arrow_batch_size, iter_chunk_slices, sanitize_text
from textkin.llm.bit_planes import close_pairs
from textkin.llm.selection import row_key, split_by_bitmap_filter, without
from textkin.operators import skew
from textkin.operators.components import connected_components, min_component_labels
from textkin.storage import stored

# Fingerprints per side of one tile of a large bucket.
TILE_ROWS = 1024

_CHUNK_HASHES = 256 * 1024
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _bitwise_majority(hashes: pa.Array) -> np.ndarray:
    """For each list of hashes, return an integer with the bits that are set in more than half."""
    sizes = hashes.value_lengths().to_numpy()
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(sizes) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.flatten()
        .to_numpy()
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    ]
    is_set = 2 * np.hstack(bit_counts) > sizes[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _shingle_hashes(words: Column, length: int) -> Column:
    starts = sequence(lit(0), greatest(size(words) - length, lit(0)))
    hashes = transform(
        starts,
        lambda start: xxhash64(
            concat_ws(" ", *(get(words, start + i) for i in range(length)))
        ),
    )
    return when(size(words) > 0, hashes).otherwise(array())


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``key, fingerprint`` for every row."""

    @arrow_udf("long")
    def majority_udf(hashes: pa.Array) -> pa.Array:
        fingerprints = np.empty(len(hashes), np.int64)
        for chunk in iter_chunk_slices(
            hashes.value_lengths().to_numpy() + 256, _CHUNK_HASHES
        ):
            fingerprints[chunk] = _bitwise_majority(hashes[chunk])
        return pa.array(fingerprints)

    limit_arrow_batch_size(documents.sparkSession)
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    normalized = translate(
        sanitize_text(documents["text"]),
        uppercase + "\t\n\v\f\r",
        uppercase.lower() + " " * 5,
    )
    words = skew.evaluate_once(array_remove(split(normalized, " "), "")).alias("words")
    fingerprint = majority_udf(_shingle_hashes(col("words"), shingle_words)).alias(
        "fingerprint"
    )
    return documents.select(row_key(documents), words).select("key", fingerprint)


def _assign_tiles(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``tile, side, fingerprint``, partitioned by tile and sorted by tile and side.

    Within a tile, side -1 is compared with side 1, and side 0 with itself.
    """
    bounds = [64 * i // (radius + 2) for i in range(radius + 3)]
    segments = [
        f"shiftright(fingerprint, {start}) & {2 ** (end - start) - 1}L"
        for start, end in pairwise(bounds)
    ]
    keys = (
        f"xxhash64({i}, {left}, {right})"
        for i, (left, right) in enumerate(combinations(segments, 2))
    )
    rows = fingerprints.selectExpr(
        "fingerprint", f"explode(array({', '.join(keys)})) AS bucket"
    )
    hot_keys = skew.find_hot_keys(rows, "bucket", TILE_ROWS)
    if hot_keys is None:
        tiles = rows.selectExpr("bucket AS tile", "0 AS side", "fingerprint")
    else:
        tiles = (
            rows.join(hot_keys, "bucket", "left")
            .selectExpr("*", f"{skew.assign_block_sql('blocks', 'fingerprint')} AS own")
            .selectExpr("*", f"{skew.explode_blocks_sql('blocks')} AS other")
            .selectExpr(
                "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
                "CAST(sign(own - other) AS int) AS side",
                "fingerprint",
            )
        )
    return tiles.repartition("tile").sortWithinPartitions("tile", "side")


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        carryover = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from carryover


def _spanning_forest(tiles: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Return a spanning forest of the matches within the tiles, with at most one edge per row."""
    tile, side, fingerprint = (column.to_numpy() for column in tiles.columns)
    sort_key = 3 * np.searchsorted(tile, tile) + side
    starts = np.where(
        side == 0,
        np.arange(len(tile)) + 1,
        np.searchsorted(sort_key, sort_key, "right"),
    )
    stops = np.searchsorted(tile, tile, "right")

    nodes, row_to_node = np.unique(fingerprint, return_inverse=True)
    root = np.arange(len(nodes))
    for left, right in close_pairs(fingerprint.view(np.uint64), starts, stops, radius):
        root = min_component_labels(
            len(nodes), root[row_to_node[left]], root[row_to_node[right]]
        )[root]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[has_parent], nodes[root[has_parent]]], ["node1", "node2"]
    )


def _with_representatives(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return ``fingerprint, key`` and ``leader``: the group's minimum key, null for singletons."""
    if shingle_words < 1 or not 0 <= radius <= 62:
        raise ValueError("shingle_words must be positive and radius from 0 to 62")
    rows = stored(_compute_fingerprints(documents, shingle_words))
    nulls_last = struct(col("key.doc_id").isNull().alias("is_null"), "key")
    min_key = F.min(nulls_last).alias("least")
    distinct_fingerprints = stored(
        rows.groupBy("fingerprint").agg(min_key, count("*").alias("rows"))
    )
    edges = _assign_tiles(distinct_fingerprints, radius).mapInArrow(
        lambda batches: (
            _spanning_forest(tiles, radius)
            for tiles in _align_batches_to_tiles(batches)
        ),
        "node1 long, node2 long",
    )
    grouped = stored(
        distinct_fingerprints.join(
            connected_components(edges).toDF("fingerprint", "component"),
            "fingerprint",
            "left",
        )
        .filter("rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "least", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = grouped.groupBy("component").agg(
        F.min("least")["key"].alias("leader")
    )
    is_small = skew.measure(grouped).is_small
    assignments = skew.lookup(
        grouped.drop("least"), representatives, "component", small=is_small
    ).drop("component")
    return skew.lookup(rows, assignments, "fingerprint", small=is_small)


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Group near-duplicates transitively and return ``doc_id, fingerprint, component_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint has the bits that are set
    in more than half of the XXH64 hashes of the text's shingles, and two fingerprints match if
    their Hamming distance is at most ``radius``. A text shorter than a shingle counts as one
    shingle. Null texts and texts without words have fingerprint 0 and so form one group.

    Each input row produces one output row, including duplicates. ``component_id`` is the minimum
    id in the group, and is null only if all of the group's ids are null.
    """
    return _with_representatives(documents, shingle_words, radius).selectExpr(
        "key.doc_id", "fingerprint", "coalesce(leader, key).doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep only the row with the minimum id in each of the ``simhash_groups``, with all columns.

    Ties are broken by text hash. If both id and hash are equal, one arbitrary row is kept.
    """
    grouped = _with_representatives(documents, shingle_words, radius).filter(
        "leader IS NOT NULL"
    )
    grouped = stored(
        grouped.groupBy("key", expr("key = leader").alias("leads")).count()
    )
    representatives = without(documents, grouped.filter("NOT leads").select("key"))
    duplicate_keys = grouped.filter("leads AND count > 1").select("key")
    if duplicate_keys.isEmpty():
        return representatives
    unique_rows, candidates = split_by_bitmap_filter(
        representatives, row_key(representatives), duplicate_keys
    )
    return unique_rows.union(candidates.dropDuplicates(["doc_id", "text"]))
