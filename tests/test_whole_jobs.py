"""End-to-end tests for jobs that run data profiling or a catalog merge followed by training."""

import json

import pytest
from pyspark.ml import PipelineModel

from pricewright.plans import price_job, refresh
from pricewright.sources import folders
from tests.support import (
    add_rows,
    card,
    executed_plans,
    timestamp_at_hour,
    make_quote,
    collect_sorted_rows,
    update,
)


def test_profiling_determines_model_vocabulary_sizes(spark, tmp_path):
    priced_cards = [
        card(i, eur=str(i % 3), cmc=i % 3, keywords=["Rare"][i:]) for i in range(40)
    ]
    unpriced_card = card(
        None, eur=None, type_line="creature — Elf", legalities={"voyage": "legal"}
    )
    bodies = [
        json.dumps(priced_cards, indent=2),
        json.dumps([unpriced_card] * 10),
        '[{"id": 1',
    ]
    files = [
        {
            "file_id": i,
            "file_name": f"{i}.json",
            "fetched_at": timestamp_at_hour(0),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    data_dir = add_rows(tmp_path, dump_files=files)
    result_df = price_job.study_to_model_job(spark, data_dir, f"{data_dir}/output")
    assert sorted(collect_sorted_rows(result_df, "file_id", "id", "price")) == [
        (0, n, n % 3) for n in range(40)
    ]
    # Only 'Elf' occurs 50 times. Other features: 4 numeric, 2 rarities, 11 color flags, 3 formats.
    assert set(
        collect_sorted_rows(result_df, "top_keywords", "top_types", "slots")
    ) == {(0, 1, 21)}
    assert (
        result_df.filter("held_out = (prediction IS NOT NULL) AND r2 > 0").count() == 40
    )
    unreadable_df = spark.read.parquet(f"{data_dir}/output/unreadable_files")
    assert collect_sorted_rows(unreadable_df, "file_id", "reason") == [
        (2, "broken array")
    ]


def test_directory_job_avoids_global_sort_and_dynamic_key_expansion(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    exported_cards = [card(i, prices={"eur": "1", f"shop{i}": "2"}) for i in range(300)]
    (tmp_path / "exports/cards.json").write_text(json.dumps(exported_cards))
    with executed_plans(spark) as plans:
        result = price_job.run_study_to_model(
            spark, f"{tmp_path}/exports", f"{tmp_path}/output"
        )
    assert result.predictions.count() == 300
    assert not any("shop7" in plan or "rangepartitioning" in plan for plan in plans)


def test_refresh_promotes_model_only_if_better(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    first_dir = add_rows(
        tmp_path / "first",
        cards=[
            *(card(i, eur="1") for i in range(40)),
            card(40, eur=None),
            card(41, eur=None),
        ],
        card_updates=[
            update(1, 0, hours=1, deleted=True),
            update(2, 50, hours=1, eur="4"),
        ],
        price_quotes=[make_quote(i, i, hours=2, eur="4") for i in range(41)],
    )
    first_df = refresh.model_refresh_job(spark, first_dir, output_dir)
    expected = [*((i, 4.0, i) for i in range(1, 41)), (50, 4.0, None)]
    assert sorted(collect_sorted_rows(first_df, "id", "price", "quote_id")) == expected
    outcome_cols = ["held_out", "old_prediction", "new_prediction", "promoted"]
    assert set(collect_sorted_rows(first_df, *outcome_cols)) == {
        (True, 1.0, 4.0, True),
        (False, None, None, True),
    }
    promoted_path = refresh.current_model_path(spark, output_dir)
    assert PipelineModel.load(promoted_path).stages[1].getNumTrees == 100

    second_dir = add_rows(
        tmp_path / "second",
        cards=[],
        card_updates=[update(3, 51, hours=3, eur=None)],
        price_quotes=[
            make_quote(60, 51, hours=3, eur="4"),
            make_quote(61, 1, hours=0, eur="99"),
        ],
    )
    second_df = refresh.model_refresh_job(spark, second_dir, output_dir)
    assert sorted(collect_sorted_rows(second_df, "id", "price", "quote_id")) == [
        *expected,
        (51, 4.0, 60),
    ]
    assert set(collect_sorted_rows(first_df, "id", "held_out")) < set(
        collect_sorted_rows(second_df, "id", "held_out")
    )
    assert set(collect_sorted_rows(second_df, *outcome_cols)) == {
        (True, 4.0, 4.0, False),
        (False, None, None, False),
    }
    assert refresh.current_model_path(spark, output_dir) == promoted_path
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/metrics/1"), "model", "rmse"
    ) == [
        ("new_prediction", 0.0),
        ("old_prediction", 3.0),
    ]


def test_interrupted_save_leaves_latest_version_unchanged(spark, tmp_path):
    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise InterruptedError

    base_dir = str(tmp_path)
    first_version = folders.add_version(spark, base_dir, spark.range(1).write.parquet)
    with pytest.raises(InterruptedError):
        folders.add_version(spark, base_dir, write_then_fail)
    assert folders.latest_version(spark, base_dir) == first_version
    assert (
        folders.add_version(spark, base_dir, spark.range(2).write.parquet)
        == f"{base_dir}/2"
    )
