"""Tests for line deduplication against hand-computed cases and a brute-force reference."""

import random
from collections import Counter, defaultdict

import pytest

from pricewright.llm import line_dedup, tables
from pricewright.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

FOOTER = "Subscribe to our newsletter today"


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            if len(normalize(line)) >= 20:
                docs_by_line[normalize(line)].add(row)
    max_id_by_line = {
        line: max((doc_id for doc_id, _ in docs if doc_id is not None), default=None)
        for line, docs in docs_by_line.items()
        if len(docs) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def test_keeps_duplicate_line_only_in_document_with_max_id(spark):
    rows = [
        (1, f"one\n  {FOOTER.upper()}\r\nHome"),
        (2, FOOTER),
        (3, f"{FOOTER}\nHome\n{FOOTER}"),
        (4, "Home\n"),
    ]
    assert collect_sorted_rows(drop_repeated_lines(documents(spark, rows))) == [
        (1, "one\nHome", 3, 1),
        (2, "", 1, 1),
        (3, rows[2][1], 3, 0),
        (4, "Home\n", 2, 0),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_brute_force_with_skew_and_edge_cases(spark):
    rng = random.Random(1)
    pool = [f"Line number {i} of the pool" for i in range(400)]
    pool += [
        "",
        "x" * 19,
        "x" * 20,
        "😀" * 19,
        "😀" * 20,
        "é" * 20,
        "É" * 20,
        "\xa0" + "é" * 20,
    ] * 3
    pool += ["Ünïcode AND ascii letters", "Ünïcode and ASCII letters\x0b"] * 2
    rows = [(i, "\n".join([*rng.choices(pool, k=3), FOOTER])) for i in range(400)]
    rows += [
        *EDGE_CASE_ROWS,
        *((doc_id, f"{text}\n{FOOTER}\n{pool[0]}") for doc_id, text in EDGE_CASE_ROWS),
    ]
    rows += [(None, f"{i}\nOnly rows without an id have this") for i in range(3)]
    rows.append((-1, "\n".join(rng.choices(pool, k=100_000))))
    result_df = drop_repeated_lines(documents(spark, rows))
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        brute_force_line_dedup(rows)
    )


def test_detects_hot_key(spark):
    keys_df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS hash")
    assert collect_sorted_rows(tables.find_hot_keys(keys_df, ["hash"])) == [(-1,)]


def test_bitmaps_omit_words_and_documents_without_dropped_lines(spark):
    lines = [FOOTER if i in (63, 130) else "" for i in range(500)]
    docs_df = documents(spark, [(1, "\n".join(lines)), (2, FOOTER), (3, FOOTER)])
    assert collect_sorted_rows(
        build_keep_bitmaps(docs_df), "document.id", "keep", "n_dropped"
    ) == [
        (1, [(0, 2**63 - 1), (2, ~0b100)], 2),
        (2, [(0, ~0b1)], 1),
    ]


@pytest.mark.parametrize("copies", [1, 500])
def test_plan_range_partitions_and_sorts_once_without_python_udfs(spark, copies):
    docs_df = documents(spark, [(i, FOOTER) for i in range(copies)])
    plan = get_executed_plan(build_keep_bitmaps(docs_df))
    assert plan.count("rangepartitioning") == plan.count("Sort [") == 1
    assert "Python" not in plan + get_executed_plan(
        line_dedup._hash_line_occurrences(docs_df, 20, "doc_id", "text")
    )


def test_preserves_extra_columns(spark):
    docs_df = documents(spark, [(i, FOOTER) for i in range(3)]).toDF("my.id", "body")
    result_df = drop_repeated_lines(
        with_conflicting_columns(docs_df), id_col="my.id", text_col="body"
    )
    assert collect_sorted_rows(result_df, "body") == [("",), ("",), (FOOTER,)]
    assert_conflicting_columns_unchanged(result_df)


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
