"""Tests for exact and approximate vector search against brute-force pairwise scoring."""

import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm import pivot_search, queries
from pricewright.llm.graph_search import build_neighbour_graph, nearest_neighbours
from pricewright.llm.pivot_search import build_pivot_index, top_inner_products
from pricewright.llm.recall import measure_recall
from pricewright.session import create_local_dataframe
from pricewright.sources.tables import read_table
from tests.llm.support import embeddings, with_conflicting_columns
from tests.support import collect_sorted_rows

MATCH_SCHEMA = "query_id long, rank int, vec_id long, score double"
INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [1.0, -math.inf]),
    (None, [9.0, 9.0]),
]


def brute_force_top_k(query_rows, rows, k, by_cosine=False):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    for query_id, query in query_rows:
        scores = (matrix * query).sum(axis=1)
        if by_cosine:
            scores /= np.linalg.norm(matrix, axis=1) * np.linalg.norm(query)
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        )


def assert_high_recall(matches, query_rows, rows):
    expected = list(brute_force_top_k(query_rows, rows, 5, by_cosine=True))
    matches, vectors = sorted(map(tuple, matches.collect())), dict([*rows, *query_rows])
    assert [row[:2] for row in matches] == sorted(row[:2] for row in expected)
    assert len(
        {row[::2] for row in matches} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    for query_id, _, vec_id, score in matches:
        a = np.array(vectors[query_id])
        b = np.array(vectors[vec_id])
        assert score == pytest.approx(a @ b / math.sqrt(a @ a * (b @ b)), abs=1e-14)


def generate_clustered_vectors(seed, count, dim, cluster_std):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(0, 100, (8, dim))
    return np.rint(
        centroids[np.arange(count) % 8] + rng.normal(0, cluster_std, (count, dim))
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("width, spread", [(2, 2), (3, 40), (24, 300)])
def test_exact_search_matches_brute_force_with_ties_and_duplicates(
    spark, width, spread
):
    matrix = generate_clustered_vectors(width, 2_400, width, spread)
    matrix[::3], matrix[14] = matrix[0], 0
    rows = list(enumerate(matrix.tolist()))
    query_rows = [*rows[::7], (-1, [1e6] * width), (-2, [-1.0] * width)]
    index = build_pivot_index(embeddings(spark, rows), 5, shard_bytes=8 * width * 100)
    matches_df = index.search(embeddings(spark, query_rows))
    assert sorted(collect_sorted_rows(matches_df)) == sorted(
        brute_force_top_k(query_rows, rows, 5)
    )


def test_bounds_prune_most_shards_for_clustered_vectors(spark):
    matrix = generate_clustered_vectors(1, 800, 16, 3)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    index = build_pivot_index(vectors_df, 5, shard_bytes=8 * 16 * 20)
    query_df = (
        vectors_df.filter("vec_id = 0")
        .toDF("vec_id", "vector")
        .withColumn("floor", F.lit(0.99))
    )
    assert 0 < index.bounded_visits(query_df).count() < index.shards.count() / 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_pivot_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "BLOCKS_PER_TILE", 2)
    monkeypatch.setattr(pivot_search, "SHARDS_PER_TILE", 4)
    rows = list(enumerate(generate_clustered_vectors(5, 900, 16, 300).tolist()))
    index = build_pivot_index(
        embeddings(spark, rows), 5, sample_size=1, shard_bytes=8 * 16 * 20
    )
    queries_df = embeddings(spark, rows[::3])
    assert sorted(collect_sorted_rows(index.search(queries_df))) == sorted(
        brute_force_top_k(rows[::3], rows, 5)
    )

    unbounded_df = queries_df.toDF("vec_id", "vector").withColumn(
        "floor", F.lit(-math.inf)
    )
    visit_counts_df = (
        index.bounded_visits(unbounded_df)
        .groupBy("pivot", F.spark_partition_id())
        .count()
    )
    pivots, _, partition_sizes = zip(*visit_counts_df.collect())
    assert set(pivots) == {0}
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_exact_search_handles_edge_cases(spark):
    rows = [
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [3.0]),
        (2, [7.0, 7.0]),
        (3, []),
        *INVALID_VECTOR_ROWS,
    ]
    vectors_df = with_conflicting_columns(embeddings(spark, rows))
    assert collect_sorted_rows(top_inner_products(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 6.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 6.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]


def test_approximate_search_handles_edge_cases(spark):
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [5.0]),
        (2, [7.0, 7.0]),
        (3, [0.0, 0.0]),
    ]
    rows += [
        (5, [6.0, 8.0]),
        (4, [3.0, 4.0]),
        (6, [-3.0, -4.0]),
        (7, []),
        *INVALID_VECTOR_ROWS,
    ]
    vectors_df = with_conflicting_columns(embeddings(spark, rows))
    matches = collect_sorted_rows(nearest_neighbours(vectors_df, vectors_df, 5))
    assert matches[:4] == [
        (1, 1, 4, 1.0),
        (1, 2, 5, 1.0),
        (1, 3, 2, 0.6),
        (1, 4, 6, -1.0),
    ]
    assert [query_id for query_id, *_ in matches] == sorted([1, 2, 4, 5, 6] * 4)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_graph_search_handles_indexed_and_unseen_queries_with_many_duplicates(spark):
    matrix = np.random.default_rng(3).normal(size=(3_060, 12))
    matrix[:3_000:3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    rows, query_rows = rows[:3_000], rows[:3_000:50] + rows[3_000:]
    graph = build_neighbour_graph(embeddings(spark, rows), 5, degree=12)
    assert graph.neighbourhoods.count() == 2_001
    assert_high_recall(
        graph.search(embeddings(spark, query_rows), beam=24), query_rows, rows
    )


def test_approximate_neighbours_query_has_high_recall(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    query_rows = [row for row in rows if row[0] % 50 == 0]
    assert_high_recall(
        queries.approximate_neighbours(spark, sample_dir), query_rows, rows
    )


def test_recall_uses_cosine_similarity(spark):
    vectors_df = embeddings(
        spark, enumerate([[1.0, 0.0], [0.1, 0.0], [2.0, 0.1], [9.0, 9.0]])
    )
    matches_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 2)
    assert (
        measure_recall(matches_df, vectors_df.filter("vec_id = 0"), vectors_df, 2)
        == 0.5
    )


def test_recall_counts_tie_with_kth_neighbour_as_hit(spark):
    rows = [(0, [1.0]), (1, [9.0, 1.0]), *((i, [3.0 * i, 4.0 * i]) for i in (2, 3, 4))]
    vectors_df = embeddings(spark, [*rows, *INVALID_VECTOR_ROWS])
    matches_df = create_local_dataframe(
        spark, [(0, 1, 3, 0.6), (0, 2, 4, 0.6)], MATCH_SCHEMA
    )
    assert (
        measure_recall(matches_df, vectors_df.filter("vec_id = 0"), vectors_df, 2)
        == 0.5
    )


def test_low_recall_widens_beam_or_warns(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(1_260, 32)).tolist()))
    rows, query_rows = rows[:1_200], rows[1_200:]
    search = partial(
        nearest_neighbours, embeddings(spark, query_rows), embeddings(spark, rows), 5, 8
    )
    with pytest.warns(UserWarning, match="recall is") as caught_warnings:
        narrow_beam_matches = set(
            collect_sorted_rows(search(beam=12, max_beam=12), "query_id", "vec_id")
        )
    expected = {
        row[::2] for row in brute_force_top_k(query_rows, rows, 5, by_cosine=True)
    }
    expected_message = (
        f"recall is {len(narrow_beam_matches & expected) / len(expected):.3f}"
    )
    assert any(expected_message in str(warning.message) for warning in caught_warnings)
    assert_high_recall(search(beam=12, min_recall=0.95), query_rows, rows)


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_handles_empty_input(spark, search):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert search(empty_df, single_row_df, 5).collect() == []
    assert search(single_row_df, empty_df, 5).collect() == []
