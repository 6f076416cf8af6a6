"""Exact maximum inner product search using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot, so consecutive keys form
annuli around the pivots (Jagadish et al., "iDistance", 2005). By the triangle inequality, the
distance from a query to any vector in an annulus is at least the gap between their pivot distances.
Since q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2, that gap bounds the score of the whole annulus.

The first pass probes the shards closest to each query's own index key to get a score threshold. The
second pass scans the annuli whose upper bound reaches that threshold and prunes the rest. How much
is pruned depends on how clustered the vectors are. Only one row per pivot is ever broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.tables import bounded_sample, staged
from pricewright.llm.vectors import (
    select_top_k_matches,
    count_and_width,
    to_matrix,
    select_valid_vectors,
    limit_duplicate_vectors,
)
from pricewright.session import checkpoint

MIN_PIVOTS, MAX_PIVOTS = 8, 1024
PIVOT_ITERATIONS = 5
ANNULUS_ROWS = 64
# A shard holds consecutive annuli of one pivot. A block is a group of queries probing that pivot.
SHARD_BYTES = 1 << 20
BLOCK_ROWS = 256
ROWS_PER_CHUNK = 2048
# Approximate number of a pivot's blocks and shards in each join tile.
BLOCKS_PER_TILE, SHARDS_PER_TILE = 256, 32
# Bounds are relaxed by this fraction of the squared norms, well above any rounding error.
TOLERANCE = 1e-6

SHARD_SCHEMA = (
    "pivot long, shard long, inner double, outer double, max_norm double,"
    " ids binary, radii binary, vectors binary"
)
SHARD_PAYLOAD_COLUMNS = ("ids", "radii", "vectors")
BLOCK_SCHEMA = (
    "pivot long, n_shards long, block long, low double, high double,"
    " query_ids binary, distances binary, floors binary, queries binary"
)
MATCH_SCHEMA = "query_id long, vec_id long, score double"


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision inner product, which is exact for integers up to 2^53. A query
    never matches its own id and gets all candidates if there are fewer than ``k``. Ties are broken
    by the smaller id. Rows are excluded if the id, the vector or a component is null, or if a
    component is not finite. Ids are deduplicated by keeping the smallest vector, and short vectors
    are zero-padded. Other columns are ignored. If either input is empty, so is the result.
    """
    return build_pivot_index(candidates, k, id_col, vector_col).search(
        queries, id_col, vector_col
    )


@dataclass(frozen=True)
class Pivots:
    """Pivot points with per-pivot statistics: radius range, maximum squared norm, shard count."""

    points: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    max_norm: np.ndarray
    n_shards: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """A sharded index for top-``k`` search, with vectors sorted by pivot and pivot distance."""

    pivots: Pivots
    shards: DataFrame
    k: int

    def search(
        self, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
    ) -> DataFrame:
        """Return the top ``k`` matches for each query. See ``top_inner_products`` for details."""
        queries = staged(select_valid_vectors(queries, id_col, vector_col), "queries")
        initial_matches = self._score(self.home_visits(queries))
        thresholds = initial_matches.filter(F.col("rank") == self.k).select(
            F.col("query_id").alias("vec_id"), F.col("score").alias("floor")
        )
        return self._score(
            self.bounded_visits(queries.join(thresholds, "vec_id", "left"))
        )

    def home_visits(self, queries: DataFrame) -> DataFrame:
        """Join query blocks to the closest shards of their nearest pivot."""
        blocks = self._blocks(
            queries.withColumn("floor", F.lit(-math.inf)), at_home=True
        )
        probes = _join_in_tiles(blocks, self.shards.drop(*SHARD_PAYLOAD_COLUMNS))
        gap_rank = F.rank().over(Window.partitionBy("pivot", "block").orderBy("gap"))
        closest = probes.withColumn("closeness", gap_rank).filter("closeness = 1")
        return closest.join(
            self.shards.select("shard", *SHARD_PAYLOAD_COLUMNS), "shard"
        )

    def bounded_visits(self, queries: DataFrame) -> DataFrame:
        """Join query blocks to every shard that may contain a match scoring at least ``floor``."""
        return _join_in_tiles(self._blocks(queries, at_home=False), self.shards).filter(
            "gap = 0"
        )

    def _blocks(self, queries: DataFrame, at_home: bool) -> DataFrame:
        pivots = self.pivots
        blocks = queries.mapInArrow(
            lambda batches: _blocks(batches, pivots, at_home), BLOCK_SCHEMA
        )
        # Block membership depends on row order, so checkpoint to keep it stable across retries.
        return checkpoint(blocks)

    def _score(self, probes: DataFrame) -> DataFrame:
        k = self.k
        payloads = probes.select(
            "query_ids", "distances", "floors", "queries", *SHARD_PAYLOAD_COLUMNS
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield _search_shard(batch.slice(i, 1).to_pylist()[0], k)

        return select_top_k_matches(
            payloads.mapInArrow(search_partition, MATCH_SCHEMA), k
        )


def build_pivot_index(
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_size: int = 16_384,
    shard_bytes: int = SHARD_BYTES,
) -> PivotIndex:
    """Index all candidates, fitting the pivots on a sample of at most ``sample_size`` vectors."""
    vectors = limit_duplicate_vectors(
        select_valid_vectors(candidates, id_col, vector_col), k
    )
    vectors = staged(vectors, "vectors")
    count, width = count_and_width(vectors)
    sample = to_matrix(
        bounded_sample(vectors, sample_size, "vec_id").toArrow()["vector"], width
    )
    points = _fit_pivots(
        sample, min(MAX_PIVOTS, max(MIN_PIVOTS, math.isqrt(count) // 4))
    )

    def compute_index_keys(batch: pa.Array) -> pa.Array:
        nearest = _find_nearest_points(to_matrix(batch, width), points)
        return pa.StructArray.from_arrays(nearest, ["pivot", "radius"])

    index_key = F.arrow_udf(compute_index_keys, "pivot long, radius double")(
        "vector"
    ).alias("key")
    sort_cols = ["pivot", "radius", "vec_id"]
    keyed_vectors = vectors.select("*", index_key).select("key.*", "vec_id", "vector")
    sorted_vectors = keyed_vectors.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    shard_rows = max(1, shard_bytes // (8 * width))
    shards = checkpoint(
        sorted_vectors.mapInArrow(
            lambda batches: _build_shards(batches, width, shard_rows), SHARD_SCHEMA
        )
    )

    pivot_stats = np.tile([math.inf, -math.inf, 0.0, 0.0], (len(points), 1))
    summary = shards.groupBy("pivot").agg(
        F.min("inner"), F.max("outer"), F.max("max_norm"), F.count("*")
    )
    for pivot, *stats in summary.collect():
        pivot_stats[pivot] = stats
    return PivotIndex(Pivots(points, *pivot_stats.T), shards, k)


def _join_in_tiles(blocks: DataFrame, shards: DataFrame) -> DataFrame:
    """Join each pivot's blocks to its shards, and add the ``gap`` between their radius ranges.

    The join key is salted in two dimensions: blocks are hashed to grid rows and shards to grid
    columns, and each tile is a join key. This avoids skew even if one pivot has a third of all
    vectors or queries, and replicates a block once per column rather than once per shard. Shards of
    pivots that no query probes are not shuffled.
    """
    grid_sizes = blocks.groupBy("pivot").agg(
        F.ceil(F.count("*") / BLOCKS_PER_TILE).alias("n_rows"),
        F.ceil(F.max("n_shards") / SHARDS_PER_TILE).alias("n_columns"),
    )
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    salted_blocks = blocks.join(F.broadcast(grid_sizes), "pivot").select(
        *blocks.columns,
        F.pmod(F.xxhash64("block"), n_rows).alias("row"),
        F.explode(F.sequence(F.lit(0), n_columns - 1)).alias("column"),
    )
    salted_shards = shards.join(F.broadcast(grid_sizes), "pivot").select(
        *shards.columns,
        F.explode(F.sequence(F.lit(0), n_rows - 1)).alias("row"),
        F.pmod(F.xxhash64("shard"), n_columns).alias("column"),
    )
    gap = F.greatest(
        F.col("inner") - F.col("high"), F.col("low") - F.col("outer"), F.lit(0.0)
    )
    return salted_blocks.join(
        salted_shards.hint("merge"), ["pivot", "row", "column"]
    ).withColumn("gap", gap)


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _distances(matrix: np.ndarray, points: np.ndarray) -> np.ndarray:
    squared_distances = (
        _squared_norms(matrix)[:, None] + _squared_norms(points) - 2 * matrix @ points.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _find_nearest_points(
    matrix: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    chunks = np.array_split(matrix, len(matrix) // ROWS_PER_CHUNK + 1)
    nearest = np.concatenate(
        [_distances(chunk, points).argmin(axis=1) for chunk in chunks]
    )
    return nearest, np.linalg.norm(matrix - points[nearest], axis=1)


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations, starting from randomly sampled vectors."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:count].copy()
    for _ in range(PIVOT_ITERATIONS):
        nearest, _ = _find_nearest_points(sample, centroids)
        for pivot in np.unique(nearest):
            centroids[pivot] = sample[nearest == pivot].mean(axis=0)
    return centroids


def _build_shards(
    batches: Iterator[pa.RecordBatch], width: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted vectors into shards, using each shard's first vector id as its shard id."""
    for batch in batches:
        pivot_ids, radii, ids = (
            batch[name].to_numpy() for name in ("pivot", "radius", "vec_id")
        )
        matrix = to_matrix(batch["vector"], width)
        shard_starts = np.union1d(
            np.flatnonzero(np.diff(pivot_ids)) + 1, range(0, len(batch), rows)
        )
        for start, stop in pairwise([*shard_starts, len(batch)]):
            shard = {
                "pivot": pivot_ids[start],
                "shard": ids[start],
                "inner": radii[start],
                "outer": radii[stop - 1],
                "max_norm": _squared_norms(matrix[start:stop]).max(),
                "ids": ids[start:stop].tobytes(),
                "radii": radii[start:stop].tobytes(),
                "vectors": matrix[start:stop].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([shard])


def _blocks(
    batches: Iterator[pa.RecordBatch], pivots: Pivots, at_home: bool
) -> Iterator[pa.RecordBatch]:
    """Group the queries that probe each pivot into blocks, with the radius range to search.

    If ``at_home`` is true, each query probes only its nearest non-empty pivot.
    """
    chunks = (
        b.slice(i, ROWS_PER_CHUNK)
        for b in batches
        for i in range(0, len(b), ROWS_PER_CHUNK)
    )
    for chunk in chunks:
        ids = chunk["vec_id"].to_numpy()
        thresholds = chunk["floor"].fill_null(-math.inf).to_numpy()
        queries = to_matrix(chunk["vector"], pivots.points.shape[1])
        distances = _distances(queries, pivots.points)
        if at_home:
            search_radii = np.zeros_like(distances)
            nearest_pivot = np.where(pivots.outer >= 0, distances, math.inf).argmin(
                axis=1
            )
            probe_mask = nearest_pivot[:, None] == np.arange(len(pivots.points))
        else:
            norms = (1 + TOLERANCE) * (
                _squared_norms(queries)[:, None] + pivots.max_norm
            )
            search_radii = np.sqrt(np.maximum(norms - 2 * thresholds[:, None], 0))
            probe_mask = (distances - search_radii <= pivots.outer) & (
                distances + search_radii >= pivots.inner
            )
        for pivot in np.flatnonzero(probe_mask.any(axis=0)):
            distance = distances[:, pivot]
            query_rows = np.flatnonzero(probe_mask[:, pivot])
            query_rows = query_rows[np.argsort(distance[query_rows])]
            for rows in np.split(
                query_rows, range(BLOCK_ROWS, len(query_rows), BLOCK_ROWS)
            ):
                block = {
                    "pivot": pivot,
                    "n_shards": int(pivots.n_shards[pivot]),
                    "block": ids[rows[0]],
                    "low": (distance[rows] - search_radii[rows, pivot]).min(),
                    "high": (distance[rows] + search_radii[rows, pivot]).max(),
                    "query_ids": ids[rows].tobytes(),
                    "distances": distance[rows].tobytes(),
                    "floors": thresholds[rows].tobytes(),
                    "queries": queries[rows].tobytes(),
                }
                yield pa.RecordBatch.from_pylist([block])


def _search_shard(probe: dict, k: int) -> pa.RecordBatch:
    """Search one shard for one query block, nearest annuli first, updating the score thresholds."""
    query_ids, ids = (
        np.frombuffer(probe[name], np.int64) for name in ("query_ids", "ids")
    )
    queries = np.frombuffer(probe["queries"]).reshape(len(query_ids), -1)
    vectors = np.frombuffer(probe["vectors"]).reshape(len(ids), -1)
    distances = np.frombuffer(probe["distances"])[:, None]
    radii = np.frombuffer(probe["radii"])

    starts = np.arange(0, len(ids), ANNULUS_ROWS)
    outer_radii = np.maximum.reduceat(radii, starts)
    gaps = np.maximum(np.maximum(radii[starts] - distances, distances - outer_radii), 0)
    norms = _squared_norms(queries)[:, None] + np.maximum.reduceat(
        _squared_norms(vectors), starts
    )
    upper_bounds = (norms - gaps**2) / 2
    tolerance = TOLERANCE * norms.max(axis=1)
    top_scores = np.repeat(np.frombuffer(probe["floors"])[:, None], k, axis=1)

    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for annulus in np.argsort(gaps.mean(axis=0)):
        active = np.flatnonzero(
            upper_bounds[:, annulus] >= top_scores[:, 0] - tolerance
        )
        if not len(active):
            continue
        annulus_slice = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
        is_not_self = query_ids[active, None] != ids[annulus_slice]
        scores = np.where(
            is_not_self, queries[active] @ vectors[annulus_slice].T, -math.inf
        )
        top_scores[active] = np.sort(np.hstack([top_scores[active], scores]), axis=1)[
            :, -k:
        ]
        row, col = np.nonzero(
            is_not_self & (scores >= (top_scores[:, 0] - tolerance)[active, None])
        )
        matches.append((active[row], ids[annulus_slice][col], scores[row, col]))

    row, vec_id, score = map(np.concatenate, zip(*matches))
    order = np.lexsort((vec_id, -score, row))
    top_k = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[row[top_k]],
            "vec_id": vec_id[top_k],
            "score": score[top_k],
        }
    )
