"""Tests for the corpus pipeline: stage chaining and edge-case handling in every stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricewright.llm.tables import staged
from pricewright.session import create_local_dataframe
from pricewright.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    documents,
    generate_low_quality_text,
    generate_prose,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("labels")
    labels = [*((i, 1) for i in range(100)), (100, None), (None, 1), (-1, 0)]
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_its_injected_defects(spark, labels_dir):
    footer = generate_sentence(random.Random(0), 8)
    passage = generate_prose(1_000, 6)
    clean_texts = {
        i: f"{generate_prose(i)}\n{generate_prose(i + 500)}" for i in range(120)
    }
    dirty_texts = {
        **{-i: generate_low_quality_text(i) for i in range(1, 21)},
        **{i: f"{clean_texts[i]}\n{footer}" for i in (1, 2, 3)},
        **{i: f"{passage} {clean_texts[i]}" for i in (4, 5)},
        200: clean_texts[6].replace("\n", " "),
    }
    docs_df = documents(spark, (clean_texts | dirty_texts).items()).withColumn(
        "n_chars", F.length("text")
    )
    stage_texts = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = staged(stage(spark, docs_df, labels_dir), name)
        assert docs_df.where("n_chars != length(text)").isEmpty()
        stage_texts.append(dict(collect_sorted_rows(docs_df, "doc_id", "text")))

    assert stage_texts[0] == {
        doc_id: text
        for doc_id, text in (clean_texts | dirty_texts).items()
        if doc_id >= 0
    }
    assert stage_texts[1] == stage_texts[0] | {1: clean_texts[1], 2: clean_texts[2]}
    assert stage_texts[2] == {
        doc_id: text for doc_id, text in stage_texts[1].items() if doc_id != 200
    }
    assert stage_texts[3] == stage_texts[2] | {5: clean_texts[5]}
    pieces = corpus_pipeline.pack(spark, docs_df, labels_dir).collect()
    assert {piece.doc_id for piece in pieces} == clean_texts.keys()


@pytest.mark.parametrize(
    "stage, odd_rows_kept",
    [
        (corpus_pipeline.dedup_lines, 9),
        (corpus_pipeline.dedup_documents, 5),
        (corpus_pipeline.dedup_passages, 9),
        (corpus_pipeline.filter_quality, 5),
    ],
)
def test_stages_preserve_input_columns(spark, labels_dir, stage, odd_rows_kept):
    output_cols = ["n_lines", "n_dropped", "removed", "n_removed_bytes", "lang"]
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    docs_df = docs_df.withColumns(dict.fromkeys(output_cols, F.lit(None).cast("date")))
    result_df = staged(stage(spark, docs_df, labels_dir), "kept")
    assert result_df.dtypes == docs_df.dtypes
    assert (
        collect_sorted_rows(result_df, *output_cols)
        == [(None,) * len(output_cols)] * odd_rows_kept
    )
    assert_conflicting_columns_unchanged(result_df)


def test_packs_edge_case_rows(spark, labels_dir):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert corpus_pipeline.pack(spark, docs_df, labels_dir).count() == len(
        EDGE_CASE_ROWS
    )


def test_cli_handles_empty_corpus(spark, labels_dir, tmp_path):
    documents(spark, []).write.parquet(f"{labels_dir}/documents.parquet")
    corpus_pipeline.main([labels_dir, f"{tmp_path}/sequences"])
    output_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert (output_df.columns, output_df.count()) == (
        ["sequence_id", "ids", "lengths"],
        0,
    )
    assert corpus_pipeline.pack(spark, documents(spark, []), labels_dir).collect() == []


def test_retains_high_quality_documents_in_sample_corpus(spark, sample_dir):
    packed_doc_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, sample_dir).collect()
    }
    labels = read_table(spark, sample_dir, "labels").toPandas()
    retention_rates = labels.doc_id.isin(packed_doc_ids).groupby(labels.quality).mean()
    assert retention_rates[0] < 0.05
    assert retention_rates[1] > 0.8
