"""Tests for price models on a catalog too large for the base partitions (shrunk for testing)."""

from threading import Barrier

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from pricewright.ml import training
from pricewright.plans import alternatives, diagnostics, forest, refresh, rules_text
from pricewright.streaming import updates
from tests import support

NUM_CARDS = 150


@pytest.fixture
def large_dir(tmp_path, monkeypatch):
    """Return a data directory of cards whose mana cost determines their price.

    Fail the test if ``RandomForestRegressor.fit`` is called, since it expands every row.
    """
    monkeypatch.setattr(training, "PARTITION_BYTES", 8_000)
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("rows were expanded")
    )
    tier_fields = [
        {
            "eur": str(1 + 8 * tier),
            "cmc": tier,
            "power": str(tier),
            "toughness": str(tier),
        }
        for tier in (0, 1)
    ]
    return support.add_rows(
        tmp_path,
        cards=[
            support.card(
                i, released_at=f"{2020 + i // 120}-01-01", **tier_fields[i % 2]
            )
            for i in range(NUM_CARDS)
        ],
        card_updates=[support.update(i, i, hours=1, **tier_fields[i]) for i in (0, 1)],
        price_quotes=[support.make_quote(1, 1, hours=2, eur="9")],
    )


def assert_separates_high_and_low_prices(
    result_df, expected_count, prediction_col="prediction"
):
    pdf = result_df.toPandas()
    scored = pdf.dropna(subset=prediction_col)
    assert len(pdf) == expected_count
    assert set(scored.price) == {1, 9}
    assert ((scored[prediction_col] > 4) == (scored.price == 9)).all()


def test_mispriced_cards(spark, large_dir):
    assert_separates_high_and_low_prices(
        forest.mispriced_cards(spark, large_dir), NUM_CARDS
    )


def test_release_year_backtest(spark, large_dir):
    assert_separates_high_and_low_prices(
        diagnostics.release_year_backtest(spark, large_dir), 30
    )


def test_rules_text_price_model(spark, large_dir):
    result_df = rules_text.rules_text_price_model(spark, large_dir)
    for column in ("base_prediction", "text_prediction"):
        assert_separates_high_and_low_prices(result_df, NUM_CARDS, column)


def test_model_refresh_job(spark, large_dir):
    result_df = refresh.model_refresh_job(spark, large_dir)
    for column in ("old_prediction", "new_prediction"):
        assert_separates_high_and_low_prices(result_df, NUM_CARDS, column)


def test_refresh_trains_concurrently_and_scores_only_holdout_cards(
    spark, large_dir, monkeypatch
):
    original_train = refresh.train_forest
    original_transform = PipelineModel.transform
    start_barrier = Barrier(2, timeout=60)
    scored_counts = []

    def train_after_barrier(examples):
        start_barrier.wait()
        return original_train(examples)

    def count_and_transform(model, df):
        scored_counts.append(df.count())
        return original_transform(model, df)

    monkeypatch.setattr(refresh, "train_forest", train_after_barrier)
    monkeypatch.setattr(PipelineModel, "transform", count_and_transform)
    pdf = refresh.model_refresh_job(spark, large_dir).toPandas()
    assert sorted(pdf.id) == list(range(NUM_CARDS))
    assert scored_counts == [pdf.held_out.sum()] * 2
    for column in ("old_prediction", "new_prediction"):
        assert (pdf[column].notna() == pdf.held_out).all()


def test_forest_tuning(spark, large_dir):
    pdf = forest.forest_tuning(spark, large_dir).toPandas()
    (best,) = pdf[pdf.is_best].itertuples()
    assert len(pdf) == 4
    assert best.cv_rmse == pdf.cv_rmse.min()
    assert best.test_rmse < best.baseline_rmse


def test_stream_price_scoring(spark, large_dir):
    assert_separates_high_and_low_prices(
        updates.stream_price_scoring(spark, large_dir), 2
    )


def test_forest_error_breakdown(spark, large_dir):
    pdf = diagnostics.forest_error_breakdown(spark, large_dir).toPandas()
    assert set(pdf.groupby("dimension").cards.sum()) == {NUM_CARDS}
    assert (pdf.rmse < 3).all()


def test_forest_fit(spark, large_dir):
    pdf = forest.forest_fit(spark, large_dir).toPandas()
    assert pdf.importance.sum() == pytest.approx(1)
    assert set(pdf.family[pdf.importance > 0]) == {"cmc", "power", "toughness"}


def test_forest_predict(spark, large_dir):
    assert_separates_high_and_low_prices(
        forest.forest_predict(spark, large_dir), NUM_CARDS
    )


def test_model_comparison(spark, large_dir):
    result_df = alternatives.model_comparison(spark, large_dir)
    for column in ("by_linear", "by_forest", "by_boosting"):
        assert_separates_high_and_low_prices(result_df, NUM_CARDS, column)


def test_prediction_explanations(spark, large_dir):
    per_card = (
        diagnostics.prediction_explanations(spark, large_dir).toPandas().groupby("id")
    )
    expected = dict(
        support.collect_sorted_rows(
            forest.forest_predict(spark, large_dir), "id", "prediction"
        )
    )
    assert dict(
        per_card.baseline.first() + per_card.contribution.sum()
    ) == pytest.approx(expected)


def test_prediction_report(spark, large_dir):
    assert_separates_high_and_low_prices(forest.prediction_report(spark, large_dir), 20)


def test_log_price_forest(spark, large_dir):
    assert_separates_high_and_low_prices(
        alternatives.log_price_forest(spark, large_dir), NUM_CARDS
    )


def test_boosted_price_model(spark, large_dir, monkeypatch):
    original_fit = GBTRegressor.fit

    def fit_with_partition_size_check(estimator, train_df):
        rows_per_partition = train_df.count() / train_df.rdd.getNumPartitions()
        assert rows_per_partition * training.BYTES_PER_ROW <= training.PARTITION_BYTES
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GBTRegressor, "fit", fit_with_partition_size_check)
    assert_separates_high_and_low_prices(
        alternatives.boosted_price_model(spark, large_dir), NUM_CARDS
    )
