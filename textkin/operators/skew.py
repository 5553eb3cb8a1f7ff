"""Joins that keep tasks balanced when join keys are skewed.

Each join first counts rows per key to find hot keys. Their rows are salted into blocks and joined
on both key and block, which splits a hot key across many tasks of bounded size. The list of hot
keys only affects how work is distributed, never which rows or pairs are returned.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    pmod,
    spark_partition_id,
    xxhash64,
)

from textkin.storage import checkpoint, is_large, is_plain_scan, stored

# Rows per side of one tile in a many-to-many join.
TILE_ROWS = 500

# Rows per key that a single task processes in a many-to-one join.
LOOKUP_ROWS = 20_000

# Maximum number of hot keys to broadcast. A many-to-many join shuffles a longer list instead.
# A lookup leaves the remaining keys unsalted, as each accounts for under 1/10,000 of its work.
MAX_HOT_KEYS = 10_000

# Maximum number of keys in an IN filter, where Parquet predicate pushdown can skip most of a table.
MAX_FILTER_KEYS = 32

# Default broadcast threshold, used unless the session sets its own.
BROADCAST_BYTES = 64 * 1024 * 1024

# Maximum number of eight-word cells in a broadcast Bloom filter, and the target keys per cell.
SIEVE_CELLS = 750_000
_KEYS_PER_CELL = 32

_BYTES_PER_FIELD = 16


def repartition_if_needed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores for expensive per-row work, unless the scan already uses all."""
    if is_large(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)


def is_scan_balanced(rows: DataFrame) -> bool:
    """Check for a plain file scan in which every task reads under twice the mean rows per core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if not is_plain_scan(rows) or 2 * rows.rdd.getNumPartitions() <= num_cores:
        return False
    partition_counts = rows.groupBy(spark_partition_id()).count()
    is_balanced = F.max("count") * num_cores < 2 * F.sum("count")
    return is_large(rows) or bool(partition_counts.agg(is_balanced).first()[0])


def repartition_wide_rows(rows: DataFrame, key: str) -> DataFrame:
    """Apply ``repartition_if_needed`` unless balanced; counting beats shuffling wide rows."""
    return rows if is_scan_balanced(rows) else repartition_if_needed(rows, key)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse it instead of recomputing it."""
    return explode(array(expr))


def suffix_columns(rows: DataFrame, suffix: str, *keep: str) -> DataFrame:
    """Append ``suffix`` to every column name except those in ``keep``."""
    return rows.toDF(
        *(name if name in keep else name + suffix for name in rows.columns)
    )


def _field_bytes_sql(name: str, kind: str) -> str:
    """Return SQL that estimates the in-memory size of a value in bytes.

    Spark's own estimate assumes 20 bytes per string and one element per array, so it can severely
    underestimate the size of a table.
    """
    if kind in ("string", "binary"):
        payload_bytes = f"octet_length(`{name}`)"
    elif kind == "array<bigint>":
        payload_bytes = f"8L * array_size(`{name}`)"
    else:
        payload_bytes = (
            f"octet_length(CAST(`{name}` AS string))" if "<" in kind else "0"
        )
    return f"{_BYTES_PER_FIELD}L + coalesce({payload_bytes}, 0)"


def get_broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return BROADCAST_BYTES
    return spark._jconf.autoBroadcastJoinThreshold()


class TableSize(NamedTuple):
    """A table's row count and bytes per column, along with the broadcast threshold."""

    rows: int
    column_bytes: dict[str, int]
    limit: int

    def fits(self, *columns: str) -> bool:
        """Return whether the given columns are small enough to broadcast."""
        return sum(self.column_bytes[name] for name in columns) < self.limit

    @property
    def is_small(self) -> bool:
        """Whether the whole table is small enough to broadcast."""
        return self.fits(*self.column_bytes)


def measure(table: DataFrame) -> TableSize:
    """Estimate a stored or checkpointed table's size, from the row count alone if it is huge."""
    threshold = get_broadcast_threshold(table.sparkSession)
    if is_large(table) and (rows := table.count()) * _BYTES_PER_FIELD >= threshold:
        return TableSize(
            rows, dict.fromkeys(table.columns, rows * _BYTES_PER_FIELD), threshold
        )
    byte_sums = (
        f"coalesce(sum({_field_bytes_sql(*field)}), 0)" for field in table.dtypes
    )
    [(rows, *column_bytes)] = table.selectExpr("count(*)", *byte_sums).collect()
    return TableSize(rows, dict(zip(table.columns, column_bytes)), threshold)


def measure_full_size(table: DataFrame) -> tuple[int, int]:
    """Return the row count and total bytes of a stored or checkpointed table of any size."""
    row_bytes = " + ".join(_field_bytes_sql(*field) for field in table.dtypes)
    return tuple(table.selectExpr("count(*)", f"coalesce(sum({row_bytes}), 0)").first())


def repartition_for_join(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition one side of a high-fan-out join and add a sort-merge hint.

    Otherwise, adaptive query execution would coalesce or broadcast the small input, putting the
    tiles back into a single task.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *keys).hint("merge")


def _count_blocks(key_counts: DataFrame, key: str, rows_per_block: int) -> DataFrame:
    hot_keys = key_counts.filter(f"count > {rows_per_block}")
    return hot_keys.selectExpr(key, f"ceil(count / {rows_per_block}) AS blocks")


def _materialize_hot_keys(hot: DataFrame) -> DataFrame | None:
    """Compute the hot keys eagerly, so a join can skip salting if there are none."""
    collected_keys = hot.orderBy(*hot.columns).limit(MAX_HOT_KEYS + 1).toArrow()
    if collected_keys.num_rows > MAX_HOT_KEYS:
        return stored(hot).hint("merge")
    if not collected_keys.num_rows:
        return None
    return hot.sparkSession.createDataFrame(collected_keys, hot.schema).hint(
        "broadcast"
    )


def find_hot_keys(rows: DataFrame, key: str, rows_per_block: int) -> DataFrame | None:
    """Return ``key, blocks`` for keys with over ``rows_per_block`` rows, or ``None`` if none."""
    return find_hot_keys_from_counts(rows.groupBy(key).count(), key, rows_per_block)


def find_hot_keys_from_counts(
    key_counts: DataFrame, key: str, rows_per_block: int
) -> DataFrame | None:
    """Find hot keys like ``find_hot_keys``, using a precomputed ``count`` per key."""
    return _materialize_hot_keys(_count_blocks(key_counts, key, rows_per_block))


def assign_block_sql(num_blocks_sql: str, *hash_columns: str) -> str:
    """Return SQL that assigns a row to a block deterministically, so task retries are safe."""
    columns_sql = ", ".join(f"`{name}`" for name in hash_columns)
    return f"coalesce(pmod(xxhash64({columns_sql}), {num_blocks_sql}), 0)"


def explode_blocks_sql(num_blocks_sql: str) -> str:
    """Return SQL that generates one row per block. A key that is not hot only has block 0."""
    return f"explode(sequence(0, coalesce({num_blocks_sql}, 1) - 1))"


def _join_tiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join rows tagged with their ``own`` block, the ``other`` side's block and a ``tile`` hash.

    Spark sorts by a single number much faster than by three columns, so the hash is the only join
    key. The exact match is written with inequalities, as equalities would also become join keys.
    """
    column_pairs = {f"{key}1": f"{key}2", "own1": "other2", "own2": "other1"}
    return (
        suffix_columns(repartition_for_join(left, "tile"), "1", "tile")
        .join(suffix_columns(repartition_for_join(right, "tile"), "2", "tile"), "tile")
        .filter(
            " AND ".join(
                f"{lhs} <= {rhs} AND {lhs} >= {rhs}"
                for lhs, rhs in column_pairs.items()
            )
        )
        .drop("tile", f"{key}1", f"{key}2", "own1", "other1", "own2", "other2")
    )


def _join_unsalted(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return (
        suffix_columns(left, "1", key)
        .join(suffix_columns(right, "2", key).hint("merge"), key)
        .drop(key)
    )


def skew_self_join(
    rows: DataFrame, key: str, id_column: str, hot: DataFrame | None
) -> DataFrame:
    """Return each unordered pair of rows with the same key once, including self pairs.

    ``id_column`` identifies a row within its key, and ``hot`` comes from ``find_hot_keys``. Non-key
    columns are returned twice, suffixed with 1 and 2, with the lower id on side 1. A tile holds two
    blocks of a key, and both sides of the join read the same tiles, so the rows are shuffled once.
    """
    if hot is None:
        pairs = _join_unsalted(rows, rows, key)
    else:
        tiles = (
            rows.join(hot, key, "left")
            .selectExpr(
                *rows.columns,
                "blocks",
                f"{assign_block_sql('blocks', id_column)} AS own",
            )
            .selectExpr(
                *rows.columns, "own", f"{explode_blocks_sql('blocks')} AS other"
            )
            .selectExpr(
                "*", f"xxhash64({key}, least(own, other), greatest(own, other)) AS tile"
            )
        )
        pairs = _join_tiles(tiles, tiles, key)
    return pairs.filter(f"{id_column}1 <= {id_column}2")


def skew_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two tables that may both be skewed on the join key.

    Non-key columns are suffixed with 1 for ``left`` and 2 for ``right``.
    """
    hot = _materialize_hot_keys(
        left.selectExpr(key, "1 AS side")
        .union(right.selectExpr(key, "2"))
        .groupBy(key)
        .agg(
            *(
                F.expr(f"ceil(count_if(side = {n}) / {TILE_ROWS}) AS blocks{n}")
                for n in "12"
            )
        )
        .filter("blocks1 * blocks2 > 1")
    )
    if hot is None:
        return _join_unsalted(left, right, key)

    def assign_tiles(
        rows: DataFrame, own_blocks: str, other_blocks: str, tile_coords: str
    ) -> DataFrame:
        return (
            rows.join(hot, key, "left")
            .selectExpr(
                *rows.columns,
                other_blocks,
                f"{assign_block_sql(own_blocks, *rows.columns)} AS own",
            )
            .selectExpr(
                *rows.columns, "own", f"{explode_blocks_sql(other_blocks)} AS other"
            )
            .selectExpr("*", f"xxhash64({key}, {tile_coords}) AS tile")
        )

    return _join_tiles(
        assign_tiles(left, "blocks1", "blocks2", "own, other"),
        assign_tiles(right, "blocks2", "blocks1", "other, own"),
        key,
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    small: bool = False,
    origin: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per key.

    Rows with a hot key are salted, and the matching row of ``table`` is replicated for each salt.
    If the caller has measured the table as ``small``, it is broadcast instead. If ``rows`` only
    adds columns to a cheaper ``origin``, key counts and salts are computed from ``origin``. Pass
    ``key_counts`` to reuse a precomputed ``count`` per key.
    """
    if small:
        return rows.join(table.hint("broadcast"), key, how)
    origin = rows if origin is None else origin
    hot = _count_blocks(
        origin.groupBy(key).count() if key_counts is None else key_counts,
        key,
        LOOKUP_ROWS,
    )
    hot = hot.orderBy(desc("blocks"), key).limit(MAX_HOT_KEYS).hint("broadcast")

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.join(hot, key, "left")
            .selectExpr("*", f"{salt_sql} AS salt")
            .drop("blocks")
        )

    # Null keys never match, so they can go to any partition.
    salted = with_salt(
        rows, assign_block_sql(f"if({key} IS NULL, {2**31}, blocks)", *origin.columns)
    )
    replicated = with_salt(table, explode_blocks_sql("blocks"))
    return salted.join(replicated.hint("merge"), [key, "salt"], how).drop("salt")


def split_by_bloom_filter(
    rows: DataFrame, key: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is definitely not in ``keys`` and those that may match.

    ``keys`` is a stored single-column table, and ``key`` is a SQL expression of that column's type.
    A broadcast Bloom filter splits the rows without shuffling them. Its size is capped, so the
    false positive rate rises beyond a few tens of millions of keys.
    """
    num_cells = min(keys.count() // _KEYS_PER_CELL + 1, SIEVE_CELLS)

    def bitmask_sql(hash_sql: str, word: int) -> str:
        return (
            f"shiftleft(1L, CAST(shiftright({hash_sql}, {16 + 6 * word}) & 63 AS int))"
        )

    cell_index = pmod("draw", num_cells)
    hash_sql = f"xxhash64({key})"
    bitmap = (
        keys.select(xxhash64(*keys.columns).alias("draw"))
        .withColumn("sieve_cell", cell_index)
        .repartition("sieve_cell")
        .groupBy("sieve_cell")
        .agg(
            *(
                F.expr(f"bit_or({bitmask_sql('draw', word)}) AS sieve_word{word}")
                for word in range(8)
            )
        )
        .hint("broadcast")
    )
    all_bits_set = " AND ".join(
        f"(sieve_word{word} & {bitmask_sql(hash_sql, word)}) != 0" for word in range(8)
    )
    might_contain = F.expr(
        f"pmod({hash_sql}, {num_cells}) = sieve_cell AND {all_bits_set}"
    )
    return rows.join(bitmap, might_contain, "left_anti"), rows.join(
        bitmap, might_contain, "left_semi"
    )


def apply_bloom_filter(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Return all rows whose key is in ``keys``, plus any Bloom filter false positives."""
    return split_by_bloom_filter(rows, key, keys)[1]


def split_by_key_uniqueness(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Split a stored or checkpointed table into rows with a unique key and possible duplicates.

    Only key hashes are shuffled.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    hash_counts = rows.groupBy(F.expr(hash_sql).alias("draw")).count()
    return split_by_bloom_filter(
        rows, hash_sql, checkpoint(hash_counts.filter("count > 1").select("draw"))
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``, a one-column table that should be cheap to reread.

    If the keys are too large to broadcast, a Bloom filter prunes the rows before the shuffle.
    """
    [key], size = keys.columns, measure(keys)
    if size.rows <= MAX_FILTER_KEYS and "<" not in keys.dtypes[0][1]:
        return rows.filter(col(key).isin([value for (value,) in keys.collect()]))
    if not size.is_small and keys.dtypes[0] in rows.dtypes:
        rows = apply_bloom_filter(rows, key, keys)
    keys = keys.hint("broadcast") if size.is_small else keys.distinct().hint("merge")
    return rows.join(keys, key, "left_semi").select(*rows.columns)


def lookup_both_sides(
    pairs: DataFrame, table: DataFrame, key: str, how: str = "left", small: bool = False
) -> DataFrame:
    """Run ``lookup`` for both sides of each pair. The key and added columns end in 1 and 2."""
    joined = pairs
    for side in "12":
        joined = lookup(
            joined, suffix_columns(table, side), key + side, how, small, origin=pairs
        )
    added_columns = [name for name in joined.columns if name not in pairs.columns]
    return joined.select(*pairs.columns, *added_columns)
