"""Recall of approximate cosine similarity search, measured against brute-force ground truth."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.tables import bounded_sample, staged
from pricewright.llm.vectors import (
    select_top_k_matches,
    select_nonzero_vectors,
    to_normalized_matrix,
)

SAMPLED_QUERIES = 1_000
CANDIDATES_PER_BLOCK = 1_024
# Single-precision embeddings cannot distinguish cosine similarities closer than this.
TIE_TOLERANCE = 1e-7


def measure_recall(
    results: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    sample_size: int = SAMPLED_QUERIES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the recall@k of ``results`` for a sample of the queries.

    A match that ties with the last exact neighbour may substitute for it. Recall is 1 if there are
    no exact neighbours.
    """
    queries, candidates = (
        select_nonzero_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    return true_nearest(queries, candidates, k, sample_size).recall(results)


@dataclass(frozen=True)
class ExactNeighbours:
    """Ground-truth neighbours for a sample of queries, and the total number of matches.

    ``answers`` has one row per ``query_id``, with the matching ``ids``, their minimum score
    (``least``), and the ids that score above that minimum (``nearer``).
    """

    answers: DataFrame
    n_matches: int

    def recall(self, results: DataFrame) -> float:
        """Return the recall of ``results``. A tied match can only substitute for another tie."""
        match_id = F.col("vec_id")
        n_expected = F.size("ids")
        is_hit = F.array_contains("ids", match_id) | (
            F.abs(F.col("score") - F.col("least")) <= TIE_TOLERANCE
        )
        max_hits = F.count_if(F.array_contains("nearer", match_id)) + F.max(
            n_expected - F.size("nearer")
        )
        hits = (
            results.select("query_id", "rank", "vec_id", "score")
            .join(F.broadcast(self.answers), "query_id")
            .filter(F.col("rank") <= n_expected)
            .groupBy("query_id")
            .agg(F.least(F.count_if(is_hit), max_hits).alias("hits"))
        )
        return (
            (hits.agg(F.sum("hits")).first()[0] or 0) / self.n_matches
            if self.n_matches
            else 1.0
        )


def true_nearest(
    queries: DataFrame, candidates: DataFrame, k: int, sample_size: int
) -> ExactNeighbours:
    """Find exact neighbours by scoring at most ``sample_size`` queries against every candidate.

    Both inputs must come from ``select_nonzero_vectors``. The query sample is sent to each
    candidate partition, and each task emits only its top ``k`` matches per query.
    """
    sample = bounded_sample(queries, sample_size, "vec_id").toArrow()
    query_ids = sample["vec_id"].to_numpy()
    query_matrix = _normalize_vectors(sample["vector"])

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids = np.full((len(query_matrix), k), -math.inf), np.zeros(
            (len(query_matrix), k), np.int64
        )
        for batch in batches:
            for start in range(0, len(batch), CANDIDATES_PER_BLOCK):
                block = batch[start : start + CANDIDATES_PER_BLOCK]
                vec_ids = block["vec_id"].to_numpy()
                candidate_matrix = _normalize_vectors(block["vector"])
                width = min(query_matrix.shape[1], candidate_matrix.shape[1])
                cosines = query_matrix[:, :width] @ candidate_matrix[:, :width].T
                cosines[query_ids[:, None] == vec_ids] = -math.inf
                scores = np.hstack([scores, cosines])
                ids = np.hstack([ids, np.broadcast_to(vec_ids, cosines.shape)])
                top_k_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
                scores, ids = (
                    np.take_along_axis(values, top_k_idx, axis=1)
                    for values in (scores, ids)
                )
        query_idx, match_idx = np.nonzero(scores > -math.inf)
        columns = [
            query_ids[query_idx],
            ids[query_idx, match_idx],
            scores[query_idx, match_idx],
        ]
        yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    scored = candidates.mapInArrow(
        score_partition, "query_id long, vec_id long, score double"
    )
    ground_truth = select_top_k_matches(scored, k).groupBy("query_id")
    matches = F.collect_list(F.struct("vec_id", "score")).alias("matches")
    above_cutoff = F.filter(
        "matches", lambda match: match.score > F.col("least") + TIE_TOLERANCE
    )
    ground_truth = ground_truth.agg(matches, F.min("score").alias("least")).select(
        "query_id",
        F.col("matches.vec_id").alias("ids"),
        "least",
        above_cutoff.vec_id.alias("nearer"),
    )
    ground_truth = staged(ground_truth, "true-nearest")
    return ExactNeighbours(
        ground_truth, ground_truth.agg(F.sum(F.size("ids"))).first()[0] or 0
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_normalized_matrix(
        vectors, pc.max(pc.list_value_length(vectors)).as_py() or 1
    )
