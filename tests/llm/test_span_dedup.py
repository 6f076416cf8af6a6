"""Tests for span deduplication against hand-computed cases and a brute-force reference."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from pricewright.llm.span_dedup import SpanRule, drop_repeated_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    generate_prose,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_span_dedup(rows, rule):
    def iter_spans(doc_id, sentences):
        for start, stop in combinations(range(len(sentences) + 1), 2):
            span = tuple(tuple(sentence.split()) for sentence in sentences[start:stop])
            n_words = sum(map(len, span))
            if n_words >= (
                rule.min_words if len(span) >= rule.sentences else rule.ample_words
            ):
                yield span, (math.inf if doc_id is None else doc_id), range(start, stop)

    doc_sentences = [
        re.findall(r"\S.*?(?:\.\s+|\n\s*|$)", text or "") for _, text in rows
    ]
    min_key_by_span = {}
    for (doc_id, _), sentences in zip(rows, doc_sentences):
        for span, doc_key, _ in iter_spans(doc_id, sentences):
            min_key_by_span[span] = min(doc_key, min_key_by_span.get(span, doc_key))
    for (doc_id, text), sentences in zip(rows, doc_sentences):
        seen, duplicate_indices = set(), set()
        for span, doc_key, indices in iter_spans(doc_id, sentences):
            if span in seen or doc_key != min_key_by_span[span]:
                duplicate_indices.update(indices)
            seen.add(span)
        deduped_text = "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
        yield doc_id, deduped_text if duplicate_indices else text


def test_keeps_only_first_occurrence_of_span(spark):
    passage = generate_prose(0, 6)
    prefix = generate_prose(1)
    suffix = generate_prose(2)
    double_spaced = passage.replace(" ", "  ")
    rows = [
        (7, f"{prefix} {double_spaced} {suffix}"),
        (3, f"{generate_prose(3)}\n{passage}"),
        (9, generate_prose(4)),
    ]
    start = len(prefix.encode()) + 1
    length = len(double_spaced.encode()) + 1
    assert collect_sorted_rows(drop_repeated_spans(documents(spark, rows))) == [
        (*rows[1], [], 0),
        (7, f"{prefix} {suffix}", [(start, start + length)], length),
        (*rows[2], [], 0),
    ]


def test_applies_word_count_thresholds_to_spans(spark):
    long_sentence = generate_sentence(random.Random(0), 60)
    rows = [(i, f"Yes. No. Maybe. {generate_prose(i)} {long_sentence}") for i in (1, 2)]
    result_df = drop_repeated_spans(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[0],
        (2, f"Yes. No. Maybe. {generate_prose(2)} "),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_brute_force_with_skew_and_edge_cases(spark):
    rng = random.Random(2)
    rule = SpanRule(sentences=3, min_words=8, ample_words=15)
    pool = [generate_sentence(rng, size) for size in (1, 1, 2, 2, 3, 3, 4, 5, 7, 9, 16)]

    def generate_text():
        return "".join(
            sentence + rng.choice(" \n")
            for sentence in rng.choices(pool, k=rng.randrange(12))
        )

    rows = [(i, generate_prose(0, 4) if i % 2 else generate_text()) for i in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, f"{generate_prose(1, 3)} {generate_text()}")
            for doc_id, _ in EDGE_CASE_ROWS[3:]
        ),
    ]
    result_df = drop_repeated_spans(documents(spark, rows), rule)
    assert Counter(collect_sorted_rows(result_df, "doc_id", "text")) == Counter(
        brute_force_span_dedup(rows, rule)
    )


def test_removes_duplicate_spans_within_long_document(spark):
    repeated_span = generate_prose(0, 3)
    unique_sentences = [f"Verse {i}. " for i in range(10_000)]
    result_df = drop_repeated_spans(
        documents(spark, [(1, f"{repeated_span} ".join(["", *unique_sentences]))])
    )
    assert result_df.first().text == f"{repeated_span} " + "".join(unique_sentences)


def test_preserves_extra_columns(spark):
    docs_df = documents(spark, [(1, generate_prose(0)), (2, generate_prose(0))]).toDF(
        "my.id", "body"
    )
    result_df = drop_repeated_spans(
        with_conflicting_columns(docs_df), id_col="my.id", text_col="body"
    )
    assert collect_sorted_rows(result_df, "body") == [("",), (generate_prose(0),)]
    assert_conflicting_columns_unchanged(result_df)


def test_handles_empty_input(spark):
    assert drop_repeated_spans(documents(spark, [])).collect() == []
