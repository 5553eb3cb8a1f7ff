"""Approximate cosine nearest-neighbour search using Gaussian random projections (Sun et al. 2014).

The squared projected distance between two unit vectors is their true squared distance times a
chi-square variable. The search visits kd-tree points in order of projected distance and scores each
on its original vector. It terminates early once any point closer than the current k-th best would
already have been visited with the requested confidence.

The upper levels of the tree are fitted on a sample and partition the table into cells; each task
builds the lower levels for one cell. A query searches its home cell first, then only the cells that
the termination test cannot prune. Skewed cells and large query sets are split into blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)

from textkin.llm.batches import lists_from_offsets
from textkin.llm.kd_tree import (
    LEAF_POINTS,
    KdTree,
    required_depth,
    iter_nearest_batches,
)
from textkin.operators import skew
from textkin.storage import stored

# Allows for rounding error in squared distances so that exact ties are not pruned.
_TOLERANCE = 1e-12

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """Recall and performance settings for the nearest-neighbour search.

    ``confidence`` is the minimum probability of finding each true neighbour; the other fields tune
    cost. ``sample_rows`` limits the sample used to fit the cells. A task holds up to about twice
    ``cell_rows`` vectors and ``query_rows`` queries at a time.
    """

    confidence: float = 0.98
    projections: int = 16
    seed: int = 1
    sample_rows: int = 100_000
    cell_rows: int = 8192
    query_rows: int = 2048

    def __post_init__(self):
        if not 0 < self.confidence < 1:
            raise ValueError("confidence must lie between 0 and 1")
        if min(self.projections, self.sample_rows, self.cell_rows, self.query_rows) < 1:
            raise ValueError("projections and numbers of rows must be positive")

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Return the random projections of the L2-normalised vectors."""
        shape = vectors.shape[1], self.projections
        projection_matrix = np.random.default_rng(self.seed).standard_normal(shape)
        return (
            vectors @ projection_matrix / np.linalg.norm(vectors, axis=1, keepdims=True)
        )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse chi-square CDF at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id, embedding`` columns, and ``score`` is the exact cosine similarity.
    A query never matches its own id, and ties go to the smaller id. Rows with a null id are
    dropped, as are vectors that are null, all zero or contain a null or non-finite value. Only
    vectors of the same dimension are compared. Ids are deduplicated by keeping the smallest
    vector. A query with fewer than ``k`` candidates returns all of them.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Only the first k duplicates of a vector can match; keep one extra in case one is the query.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = (
        _filter_valid_vectors(candidates)
        .withColumn("place", duplicate_rank)
        .filter(col("place") <= k + 1)
    )
    points = stored(_project_vectors(points, settings))
    tree = _fit_partition_tree(points, settings)
    index = stored(_assign_cells(points, tree))
    part_counts = stored(
        index.groupBy("length", "cell").agg(
            ceil(count("*") / (2 * settings.cell_rows)).alias("parts")
        )
    )
    index = _join_cell_counts(index, part_counts).withColumn(
        "part", expr(skew.assign_block_sql("parts", "id"))
    )

    home_probes = stored(
        _join_cell_counts(
            _assign_cells(
                _project_vectors(_filter_valid_vectors(queries), settings), tree
            ),
            part_counts,
            "left",
        )
        .withColumn("part", expr(skew.assign_block_sql("parts", "id")))
        .drop("parts")
    )
    home_matches = stored(
        _search_cells(
            home_probes.withColumn("floor", lit(-math.inf)), index, k, settings
        )
    )
    min_scores = home_matches.groupBy(col("query_id").alias("id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries = home_probes.join(min_scores, "id", "left").fillna(
        -math.inf, "floor"
    )
    nearby_probes = stored(
        _expand_to_nearby_cells(bounded_queries, part_counts, tree, settings)
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        home_matches.union(_search_cells(nearby_probes, index, k, settings))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        df.selectExpr(
            "CAST(vec_id AS long) AS id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter(col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to prevent overflow while preserving cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _project_vectors(df: DataFrame, settings: SearchSettings) -> DataFrame:
    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        points = np.empty((len(vectors), settings.projections))
        for length in np.unique(lengths):
            length_mask = lengths == length
            points[length_mask] = settings.project(
                _rescale_vectors(_to_matrix(vectors.filter(length_mask)))
            )
        return lists_from_offsets(
            points.ravel(), np.arange(len(points) + 1) * settings.projections
        )

    length = size("vector").alias("length")
    return df.select("id", "vector", length, project("vector").alias("point"))


def _fit_partition_tree(points: DataFrame, settings: SearchSettings) -> KdTree:
    num_points = points.count()
    sample_key = pmod(xxhash64("id"), lit(max(num_points, 1)))
    sample = points.filter(sample_key < settings.sample_rows).orderBy(sample_key, "id")
    sample = sample.limit(settings.sample_rows).select("point").toArrow()["point"]
    depth = min(
        required_depth(num_points, settings.cell_rows), required_depth(len(sample), 8)
    )
    return KdTree(
        _to_matrix(sample) if depth else np.empty((0, settings.projections)), depth
    )


def _assign_cells(df: DataFrame, tree: KdTree) -> DataFrame:
    @arrow_udf("long")
    def find_cell(points: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(_to_matrix(points)))

    return df.withColumn("cell", find_cell("point"))


def _join_cell_counts(
    df: DataFrame, counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join materialised counts with one row per ``length, cell``, broadcasting them if small."""
    hint = "broadcast" if skew.measure(counts).is_small else "merge"
    return df.join(counts.hint(hint), ["length", "cell"], how)


def _squared_search_radius(quantile: float, min_score: float) -> float:
    """Return the squared projected distance to search, given the k-th best cosine ``min_score``."""
    return quantile * (2 - 2 * min_score + _TOLERANCE)


def _expand_to_nearby_cells(
    queries: DataFrame, part_counts: DataFrame, tree: KdTree, settings: SearchSettings
) -> DataFrame:
    """Replicate each query for every unsearched part of the cells within its search radius."""
    quantile = chi_square_quantile(settings.confidence, settings.projections)
    queries = queries.withColumnsRenamed({"cell": "home_cell", "part": "home_part"})

    def add_nearby_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch[start : start + 256]
                nearby_cells = [
                    np.flatnonzero(
                        tree.box_distances(point)
                        <= _squared_search_radius(quantile, min_score)
                    )
                    for point, min_score in zip(
                        _to_matrix(chunk["point"]), chunk["floor"].to_numpy()
                    )
                ]
                yield chunk.append_column(
                    "cell", pa.array(nearby_cells, pa.list_(pa.int64()))
                )

    schema = queries.withColumn("cell", lit(None).cast("array<long>")).schema
    probes = queries.mapInArrow(add_nearby_cells, schema).withColumn(
        "cell", explode("cell")
    )
    return (
        _join_cell_counts(probes, part_counts)
        .withColumn("part", expr(skew.explode_blocks_sql("parts")))
        .filter("cell != home_cell OR part != home_part")
    )


def _search_cells(
    probes: DataFrame, index: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    """Return each query's top ``k`` matches per probed part as ``query_id, vec_id, score``.

    Matches scoring below the query's ``floor`` column are excluded.
    """
    quantile = chi_square_quantile(settings.confidence, settings.projections)
    block_counts = stored(
        probes.groupBy("length", "cell", "part")
        .count()
        .groupBy("length", "cell")
        .agg(ceil(F.max("count") / settings.query_rows).alias("blocks"))
    )
    tile_keys = ["length", "cell", "part", "block"]
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group_by_tile(df: DataFrame, block_sql: str, *columns: str) -> GroupedData:
        df = _join_cell_counts(df, block_counts).withColumn("block", expr(block_sql))
        # Both sides share lineage, so alias the columns to avoid ambiguous references.
        df = df.select(*(df[name].alias(name) for name in (*tile_keys, *columns)))
        return df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        result_batches = (
            _search_tile(queries, candidates, k, quantile)
            if queries and candidates
            else []
        )
        return pa.Table.from_batches(result_batches, _RESULT_SCHEMA).combine_chunks()

    return (
        group_by_tile(
            probes,
            skew.assign_block_sql("blocks", "id", "cell"),
            "id",
            "vector",
            "point",
            "floor",
        )
        .cogroup(
            group_by_tile(
                index, skew.explode_blocks_sql("blocks"), "id", "vector", "point"
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, quantile: float
) -> Iterator[pa.RecordBatch]:
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    points = _to_matrix(candidates["point"])
    vectors = _rescale_vectors(_to_matrix(candidates["vector"]))
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    tree = KdTree(points, required_depth(len(points), LEAF_POINTS))

    for query_id, vector, point, min_score in zip(
        queries["id"].to_numpy(),
        _rescale_vectors(_to_matrix(queries["vector"])),
        _to_matrix(queries["point"]),
        queries["floor"].to_numpy(),
    ):
        norm = np.sqrt((vector * vector).sum())
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        for rows, next_distance in iter_nearest_batches(tree, points, point):
            # Unlike a matrix product, a row-wise sum gives identical vectors identical scores.
            cosines = (vectors[rows] * vector).sum(axis=1) / (norms[rows] * norm)
            is_match = (cosines >= min_score) & (ids[rows] != query_id)
            if is_match.any():
                top_ids = np.append(top_ids, ids[rows[is_match]])
                scores = np.append(scores, cosines[is_match])
                order = np.lexsort([top_ids, -scores])[:k]
                top_ids, scores = top_ids[order], scores[order]
                min_score = scores[-1] if len(top_ids) == k else min_score
            if next_distance > _squared_search_radius(quantile, min_score):
                break
        yield pa.record_batch(
            [np.full(len(top_ids), query_id), top_ids, scores], _RESULT_SCHEMA
        )
