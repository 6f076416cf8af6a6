"""Tests for physical plan properties that determine report performance on large tables."""

import re
from types import SimpleNamespace

import pytest

from pricewright import session
from pricewright.plans import (
    dumps,
    encoding,
    profiles,
    quotes,
    rules_text,
    samples,
    selection,
    studies,
    vocabulary,
)
from tests.support import executed_plans, get_executed_plan


def test_eligibility_filter_is_pushed_down_and_columns_are_pruned(spark, tiny_dir):
    with session.settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(samples.train_test_split(spark, tiny_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert all(
        name in pushed_filters for name in ("digital", "type_line", "prices.eur")
    )
    assert "prices:struct<eur:string>" in read_schema
    assert "oracle_text" not in read_schema


@pytest.mark.parametrize(
    "report, shuffles",
    [
        (selection.filter_eligible, 0),
        (selection.flatten_struct, 0),
        (samples.sample_n, 0),
        (samples.train_test_split, 0),
        (encoding.assemble_features, 0),
        (selection.eligibility_funnel, 1),
        (profiles.profile_columns, 1),
        (vocabulary.token_counts, 1),
    ],
)
def test_report_uses_single_scan_and_no_extra_shuffles(
    spark, tiny_dir, report, shuffles
):
    plan = get_executed_plan(report(spark, tiny_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


@pytest.mark.usefixtures("small_groups_are_heavy")
@pytest.mark.parametrize(
    "job, table",
    [
        (quotes.point_in_time_labels, "price_quotes"),
        (dumps.scan_json_array, "dump_files"),
        (studies.price_completeness_job, "dump_files"),
    ],
)
def test_job_scans_largest_table_once(spark, tiny_dir, job, table):
    with executed_plans(spark) as plans:
        job(spark, tiny_dir).collect()
    assert sum(plan.count(f"{table}.parquet") for plan in plans) == 1


def test_term_weights_are_not_shuffled_by_term(spark, tiny_dir):
    assert "hashpartitioning" not in get_executed_plan(
        rules_text.rules_text_weights(spark, tiny_dir)
    )


def test_shared_paths_are_unique_and_under_configured_folder(spark):
    shared_folder = spark.conf.get(
        session.SHARED_FOLDER_SETTING, None
    ) or session.get_shared_folder(spark)
    assert session.new_shared_path(spark, "job").startswith(shared_folder)
    assert session.new_shared_path(spark, "job") != session.new_shared_path(
        spark, "job"
    )


def test_cluster_without_shared_folder_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_SETTING):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
