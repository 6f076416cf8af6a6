"""Tests that corpus queries match their SQL equivalents on sample data and edge cases."""

import math
import os

import duckdb
import pytest

from pricewright.llm import queries, queries_sql
from tests.llm.support import EDGE_CASE_ROWS, documents, embeddings

SQL_BY_QUERY = {
    queries.line_dedup: queries_sql.DEDUPLICATED_LINES,
    queries.exact_top_k: queries_sql.TOP_INNER_PRODUCTS,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    rows_with_footer = [
        (doc_id, f"{text}\n The same footer under every text")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    documents(spark, EDGE_CASE_ROWS + rows_with_footer).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    vectors = [
        (0, [-0.001, 0.5]),
        (50, [0.0, 0.0]),
        (1, [1.5 / 256, -2.5 / 256]),
        (2, [3.0, 1.0]),
    ]
    vectors += [
        (100, None),
        (150, [math.nan, 1.0]),
        (3, [None, 1.0]),
        (4, [math.inf, 1.0]),
    ]
    embeddings(spark, vectors).write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            path = f"{data_dir}/{name}.parquet"
            conn.read_parquet(path + "/*.parquet" * os.path.isdir(path)).create_view(
                name
            )
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    sort_keys = [(name, "ascending") for name in expected.schema.names]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )
