"""Approximate nearest neighbours of sets by Jaccard similarity, without comparing all pairs.

The probability that two sets share a MinHash equals their Jaccard similarity. Sorting by MinHash
signature makes the sets with the longest common prefix adjacent, regardless of local density
(Bawa et al., "LSH Forest", 2005). Each of several such sort orders is split into equal-sized pages
of candidates, and a query is scored exactly against the page it sorts into. The cost is therefore
linear in the number of sets and items, and hash buckets of any size are split.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.operators.joins import lookup_join
from pricewright.operators.ordering import top_per_group, with_running_totals
from pricewright.session import checkpoint

MINHASHES_PER_ORDER = 12
QUERIES_PER_BLOCK = 512
SHARED_ITEMS_PER_STEP = 4_096
MATCHES_SCHEMA = "search bigint, neighbour bigint, similarity double"


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    key: str,
    items: Column,
    k: int,
    num_orders: int = 12,
    page_size: int = 1_024,
) -> DataFrame:
    """Find each query's ``k`` most similar corpus rows: ``key, rank_no, neighbour, similarity``.

    ``key`` is an integer column and ``items`` an array of distinct strings. Similarities are exact,
    and rows that share no item are not neighbours. Increasing ``num_orders`` or ``page_size``
    improves recall. Each query's result is independent of the other queries.
    """
    hashed_items = F.sort_array(
        F.transform(items, lambda item: F.xxhash64(item))
    ).alias("items")
    queries = checkpoint(
        queries.select(key, hashed_items).withColumn("search", F.xxhash64("items"))
    )
    # Deduplicate identical queries. Among identical corpus sets, only the first k can be returned.
    distinct_queries = queries.select(F.col("search").alias("id"), "items").distinct()
    candidates = corpus.select(F.col(key).cast("bigint").alias("id"), hashed_items)
    candidates = checkpoint(
        top_per_group(candidates, ["items"], ["id"], k).drop("rank_no")
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unpack(rows: pa.ListScalar) -> tuple[np.ndarray, ...]:
            ids, sets = rows.values.flatten()
            return (
                ids.to_numpy(),
                sets.value_lengths().to_numpy(),
                sets.flatten().to_numpy(),
            )

        def encode_multi_hot(
            sizes: np.ndarray, flat_items: np.ndarray, vocab: np.ndarray
        ) -> np.ndarray:
            row_indices = np.repeat(np.arange(len(sizes)), sizes)
            in_vocab = np.isin(flat_items, vocab)
            matrix = np.zeros((len(sizes), len(vocab)), np.float32)
            matrix[
                row_indices[in_vocab], np.searchsorted(vocab, flat_items[in_vocab])
            ] = 1
            return matrix

        for block, page in (pair for batch in batches for pair in zip(*batch.columns)):
            (query_ids, *query_sets), (candidate_ids, *candidate_sets) = unpack(
                block
            ), unpack(page)
            shared_items = np.intersect1d(query_sets[1], candidate_sets[1])
            overlap = np.zeros((len(query_ids), len(candidate_ids)))
            for chunk in np.array_split(
                shared_items, len(shared_items) // SHARED_ITEMS_PER_STEP + 1
            ):
                overlap += (
                    encode_multi_hot(*query_sets, chunk)
                    @ encode_multi_hot(*candidate_sets, chunk).T
                )
            similarity = overlap / np.maximum(
                query_sets[0][:, None] + candidate_sets[0] - overlap, 1
            )
            top_k = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
            query_idx = np.repeat(np.arange(len(top_k)), top_k.shape[1])
            candidate_idx = top_k.ravel()
            arrays = [
                query_ids[query_idx],
                candidate_ids[candidate_idx],
                similarity[query_idx, candidate_idx],
            ]
            yield pa.record_batch(arrays, ["search", "neighbour", "similarity"])

    matches = _pair_query_blocks_with_pages(
        distinct_queries, candidates, num_orders, page_size
    ).mapInArrow(score_batches, MATCHES_SCHEMA)
    match = F.struct((-F.col("similarity")).alias("loss"), "neighbour")
    # The collected set stays small: each query has at most k matches per sort order.
    results = matches.filter("similarity > 0").groupBy("search")
    results = results.agg(
        F.slice(F.sort_array(F.collect_set(match)), 1, k).alias("matches")
    )
    ranked = lookup_join(queries, results, "search").select(
        key, F.posexplode("matches")
    )
    return ranked.select(
        key,
        (F.col("pos") + 1).alias("rank_no"),
        "col.neighbour",
        (-F.col("col.loss")).alias("similarity"),
    )


def _pair_query_blocks_with_pages(
    queries: DataFrame, candidates: DataFrame, num_orders: int, page_size: int
) -> DataFrame:
    """Pair each ``block`` of queries with the ``page`` of candidates it sorts into."""

    def minhash(seed: Column) -> Column:
        return F.array_min(
            F.transform("items", lambda item: F.hash("order_no", seed, item))
        )

    is_candidate = F.col("is_holder")
    combined = candidates.withColumn("is_holder", F.lit(1)).union(
        queries.select("*", F.lit(0))
    )
    signatures = combined.withColumn(
        "order_no", F.explode(F.lit(list(range(num_orders))))
    ).withColumn(
        "signature", F.transform(F.lit(list(range(MINHASHES_PER_ORDER))), minhash)
    )
    numbered = with_running_totals(
        checkpoint(signatures),
        {"holder_no": is_candidate, "search_no": 1 - is_candidate},
        ["signature", F.xxhash64("items"), is_candidate.desc(), "id"],
        ["order_no"],
    )
    num_candidates = max(candidates.count(), 1)
    num_pages = -(-num_candidates // page_size)
    page_idx = F.floor(
        F.greatest(F.col("holder_no") - 1, F.lit(0)) * num_pages / num_candidates
    )
    groups = numbered.groupBy(
        (page_idx * num_orders + F.col("order_no")).alias("page_no"),
        F.when(
            is_candidate == 0, F.floor(F.col("search_no") / QUERIES_PER_BLOCK)
        ).alias("block_no"),
    )
    groups = checkpoint(
        groups.agg(F.sort_array(F.collect_list(F.struct("id", "items"))))
    )
    blocks = (
        groups.filter(F.col("block_no").isNotNull())
        .drop("block_no")
        .toDF("page_no", "block")
    )
    pages = (
        groups.filter(F.col("block_no").isNull())
        .drop("block_no")
        .toDF("page_no", "page")
    )
    return blocks.join(pages, "page_no").select("block", "page")
