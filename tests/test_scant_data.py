"""Tests for reports on tables with zero or one usable row."""

import pytest

from pricewright.plans import (
    alternatives,
    baseline,
    diagnostics,
    encoding,
    forest,
    insights,
    profiles,
    quotes,
    studies,
    vocabulary,
)
from tests.support import (
    add_rows,
    assert_matches_sql,
    card,
    timestamp_at_hour,
    make_quote,
    collect_sorted_rows,
    update,
)
from tests.test_reports_match_sql import SQL_BY_REPORT


@pytest.fixture(scope="module")
def nulls_dir(tmp_path_factory):
    return add_rows(
        tmp_path_factory.mktemp("nulls"),
        cards=[{"id": 1, "rarity": "common"}],
        card_sets=[],
        card_updates=[update(1, 1, hours=0, deleted=True)],
        price_quotes=[make_quote(1, 1, hours=0, eur=None)],
        dump_files=[
            {
                "file_id": 1,
                "file_name": "a.json",
                "fetched_at": timestamp_at_hour(0),
                "body": "[{}]",
            }
        ],
    )


@pytest.fixture(scope="module")
def one_card_dir(tmp_path_factory):
    return add_rows(
        tmp_path_factory.mktemp("one"), cards=[card(1, eur="3"), card(2, eur=None)]
    )


@pytest.mark.parametrize(
    "report",
    [
        baseline.regression_metrics,
        encoding.feature_layout,
        encoding.one_hot_encode,
        encoding.top_k_array_flags,
        insights.frequent_trait_sets,
        insights.price_distribution,
        profiles.column_means,
        profiles.valid_percent_by_set,
        studies.price_completeness_job,
        vocabulary.count_frequent_values,
        vocabulary.feature_drift,
    ],
)
def test_reports_match_sql_without_usable_rows(spark, nulls_dir, report):
    assert_matches_sql(report(spark, nulls_dir), nulls_dir, SQL_BY_REPORT[report])


@pytest.mark.parametrize(
    "report",
    [
        alternatives.lasso_keyword_selection,
        forest.mispriced_cards,
        insights.comparable_cards,
        quotes.approx_price_quantiles,
        quotes.market_price_index,
    ],
)
def test_estimates_are_empty_without_usable_rows(spark, nulls_dir, report):
    assert report(spark, nulls_dir).isEmpty()


def test_forest_trained_on_single_card_predicts_its_price(spark, one_card_dir):
    assert collect_sorted_rows(forest.forest_predict(spark, one_card_dir)) == [
        (1, 3.0, "train", 3.0),
        (2, None, "unpriced", 3.0),
    ]


def test_single_card_explanation_includes_label_range_clamp(spark, one_card_dir):
    pdf = diagnostics.prediction_explanations(spark, one_card_dir).toPandas()
    assert list(pdf.family) == ["label_range"] * 2
    assert list(pdf.baseline + pdf.contribution) == pytest.approx([3, 3])


def test_single_card_has_null_out_of_fold_prediction(spark, one_card_dir):
    result_df = forest.mispriced_cards(spark, one_card_dir).drop("fold_no")
    assert collect_sorted_rows(result_df) == [(1, "Card 1", 3.0, None, None, None)]


def test_rmse_is_null_when_test_set_is_empty(spark, one_card_dir):
    result_df = diagnostics.permutation_importance(spark, one_card_dir)
    assert set(collect_sorted_rows(result_df, "base_rmse", "shuffled_rmse")) == {
        (None, None)
    }


def test_single_card_forms_one_cluster(spark, one_card_dir):
    assert collect_sorted_rows(insights.card_clusters(spark, one_card_dir)) == [
        (1, 3.0, 0, 0.0)
    ]


def test_tuning_raises_with_too_few_rows_for_cross_validation(spark, one_card_dir):
    with pytest.raises(ValueError, match="too few rows"):
        forest.forest_tuning(spark, one_card_dir)
