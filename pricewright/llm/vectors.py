"""Shared helpers for exact and approximate vector search: input filtering and result ranking."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.llm.arrays import positions_within_runs
from pricewright.operators.ordering import top_per_group


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one ``vec_id`` and ``vector`` of doubles per id.

    Rows are dropped if the id or the vector is null, or if a component is null or not finite.
    Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    vectors = df.select(
        column(id_col).cast("long").alias("vec_id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def select_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Apply ``select_valid_vectors`` and drop zero vectors, whose cosine similarity is undefined."""
    return select_valid_vectors(df, id_col, vector_col).filter(
        F.exists("vector", lambda x: x != 0)
    )


def limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids of each distinct vector.

    Ties are broken by the smaller id and a query excludes only itself, so further duplicates can
    never reach the top k. Dropping them preserves the results and avoids quadratic work on heavily
    duplicated vectors.
    """
    return top_per_group(vectors, ["vector"], ["vec_id"], k + 1, "copy_no").drop(
        "copy_no"
    )


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension, which is at least 1."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count, width or 1


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(lengths), max(width, lengths.max())))
    matrix[
        np.repeat(np.arange(len(lengths)), lengths), positions_within_runs(lengths)
    ] = values
    return matrix[:, :width]


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors with ``to_matrix`` and L2-normalize each row. All-zero rows are unchanged."""
    matrix = to_matrix(vectors, width)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def select_top_k_matches(scored: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches, ranked from 1, breaking ties by smaller ``vec_id``."""
    ranked = top_per_group(scored, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
