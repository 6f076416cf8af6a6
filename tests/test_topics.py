"""Check that the large-corpus topic model matches Spark ML's LDA."""

import random

import pytest
from pyspark.sql import functions as F

from pricewright.ml import unsupervised
from pricewright.session import settings, create_local_dataframe


def test_large_corpus_topic_model_matches_spark_lda(spark, monkeypatch):
    rng = random.Random(1)
    documents = [
        (
            i,
            [
                f"{rng.choice('abcd'[i % 3 :][:2])}{rng.randrange(9)}"
                for _ in range(i % 11)
            ],
        )
        for i in range(300)
    ]
    df = create_local_dataframe(spark, documents, "id bigint, terms array<string>")

    def collect_topic_distributions():
        topics_df = unsupervised.compute_topic_distributions(
            df, "id", F.col("terms"), 3, passes=6
        )
        return topics_df.orderBy("id", "topic_no").toPandas()

    expected_pdf = collect_topic_distributions()
    monkeypatch.setattr(unsupervised, "MAX_GRAPH_TEXTS", 299)
    monkeypatch.setattr("pricewright.ml.topics.PASSES_PER_CHECKPOINT", 4)
    monkeypatch.delattr(unsupervised, "LDA")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        actual_pdf = collect_topic_distributions()
    assert actual_pdf.drop(columns="weight").equals(expected_pdf.drop(columns="weight"))
    assert actual_pdf.weight.to_numpy() == pytest.approx(expected_pdf.weight, abs=2e-3)
