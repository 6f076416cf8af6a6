"""Tests for the quality classifier: risk estimator, class prior and accuracy on unlabeled text."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm import quality, queries
from pricewright.session import create_local_dataframe
from pricewright.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def generate_corpus(n_positive, n_negative):
    positive_rows = [(i, generate_prose(i, 5 + i % 20)) for i in range(n_positive)]
    return positive_rows + [
        (-i, generate_low_quality_text(i)) for i in range(1, n_negative + 1)
    ]


def ids(spark, doc_ids):
    return create_local_dataframe(spark, zip(doc_ids), "doc_id long")


@pytest.mark.parametrize("n_good, n_bad", [(720, 80), (400, 400)])
def test_learns_prior_and_classes_without_negative_labels(spark, n_good, n_bad):
    signals_df = quality.compute_document_signals(
        documents(spark, generate_corpus(n_good, n_bad))
    )
    model = quality.fit_quality_model(
        signals_df, ids(spark, range(250)), sample_size=500
    )
    assert model.prior == pytest.approx(n_good / 800, abs=0.05)
    scores = signals_df.select("doc_id", model.score(F.col("signals"))).collect()
    assert np.mean([(score >= 0.5) == (doc_id >= 0) for doc_id, score in scores]) > 0.99


def test_negative_class_risk_is_clamped_at_zero():
    gradient_fn = quality.non_negative_risk(prior=0.5)
    assert np.ravel(gradient_fn(np.array([0.5]), np.array([0.5]))) == pytest.approx(
        [-0.5, 0.5]
    )
    assert np.ravel(gradient_fn(np.array([0.9]), np.array([0.1]))) == pytest.approx(
        [-0.05, 0]
    )


def test_scores_edge_case_rows_by_text(spark):
    text_with_spam_suffix = generate_prose(0, 300) + " buy###" * 50_000
    rows = [
        *generate_corpus(150, 30),
        *EDGE_CASE_ROWS,
        (None, generate_prose(7, 12)),
        (999, text_with_spam_suffix),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scores = quality.score_quality(
        docs_df, ids(spark, [*range(80), 3, None, 901, 12_345])
    ).collect()
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert [scores_by_id[doc_id] for doc_id in (901, 902, 903)] == [0, 0, 0]
    assert (None, scores_by_id[7]) in scores
    assert scores_by_id[999] < 0.3


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*generate_corpus(150, 30), (1, generate_prose(1)), (2, None)])
    )
    filtered_df = quality.drop_low_quality(
        docs_df, ids(spark, range(80)), min_score=0.3
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        [1, *range(150)]
    )
    assert_conflicting_columns_unchanged(filtered_df)


def test_handles_empty_trusted_set_and_empty_corpus(spark):
    scores_df = quality.score_quality(
        documents(spark, [(1, generate_prose(1)), (2, "")]), ids(spark, [])
    )
    assert collect_sorted_rows(scores_df) == [(1, 0.5), (2, 0.0)]
    assert quality.score_quality(documents(spark, []), ids(spark, [1])).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).toPandas().set_index("doc_id")
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.index
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    assert not scores.held_out[
        queries.trusted_ids(spark, sample_dir).toPandas().doc_id
    ].any()
    labels = read_table(spark, sample_dir, "labels").toPandas().set_index("doc_id")
    holdout = scores[scores.held_out].join(labels, how="inner")
    recalls = (holdout.predicted == holdout.quality).groupby(holdout.quality).mean()
    assert recalls[0] >= 0.85
    assert recalls[1] >= 0.98
