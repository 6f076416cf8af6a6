"""Tests for the price models: held-out accuracy, optimal weights and save/load round trips."""

import json
import math

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler

from pricewright import cards, cards_sql
from pricewright.ml import regressors, training
from pricewright.ml.explanation import explain_forest
from pricewright.plans import (
    alternatives,
    diagnostics,
    forest,
    insights_sql,
    price_job,
    rules_text,
)
from pricewright.session import settings
from pricewright.streaming.dumps_sql import INGESTED_ROWS
from tests.support import (
    add_rows,
    assert_matches_sql,
    card,
    build_feature_matrix,
    collect_sorted_rows,
    run_sql,
)


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def assert_beats_mean_baseline(pdf, prediction_col="prediction", label_col="price"):
    train = pdf[~pdf.held_out]
    test = pdf[pdf.held_out]
    assert 0.12 < pdf.held_out.mean() < 0.28
    assert test[prediction_col].notna().all()
    assert rmse(test[label_col] - test[prediction_col]) < rmse(
        test[label_col] - train[label_col].mean()
    )


def assert_within_training_range(pdf, prediction_col="prediction"):
    train_prices = pdf.price[~pdf.held_out]
    assert (
        pdf[prediction_col]
        .dropna()
        .between(train_prices.min(), train_prices.max())
        .all()
    )


def get_most_correlated_feature(data_dir):
    correlations = run_sql(data_dir, insights_sql.FEATURE_PRICE_CORRELATION).to_pandas()
    return correlations.loc[correlations.correlation.abs().idxmax()]


def test_price_job_end_to_end(spark, sample_dir, tmp_path):
    result_df = price_job.price_model_job(spark, sample_dir, str(tmp_path))
    expected_sql = f"SELECT id, name, price FROM ({INGESTED_ROWS})"
    assert_matches_sql(
        result_df.select("id", "name", "price"), sample_dir, expected_sql
    )
    pdf = result_df.toPandas()
    test = pdf[pdf.held_out]
    assert_beats_mean_baseline(pdf)
    assert_within_training_range(pdf)
    assert pdf.prediction[~pdf.held_out].isna().all()
    test_rmse = rmse(test.price - test.prediction)
    assert pdf.rmse.to_numpy() == pytest.approx(test_rmse)
    assert pdf.r2.to_numpy() == pytest.approx(1 - test_rmse**2 / test.price.var(ddof=0))
    report = spark.read.parquet(str(tmp_path / "report")).toPandas()
    assert sorted(report.draw_no) == list(range(1, 21))
    assert set(report.name) <= set(test.name)


def test_price_job_handles_edge_case_lines(spark, awkward_dir):
    result_df = price_job.price_model_job(spark, awkward_dir)
    expected_sql = f"SELECT id, name, price FROM ({INGESTED_ROWS})"
    assert_matches_sql(
        result_df.select("id", "name", "price"), awkward_dir, expected_sql
    )


def test_price_job_spreads_duplicates_across_splits_and_ignores_file_layout(
    spark, tmp_path
):
    records = [card(i, eur=f"{i % 7}", cmc=i % 7) for i in range(200)] + [
        card(None)
    ] * 100
    lines = [
        json.dumps(record)
        for record in [*records, card(0, legalities={"voyage": "legal"})]
    ]
    runs = []
    for layout, files in {"whole": [lines], "cut": [lines[:40:-1], lines[:41]]}.items():
        (tmp_path / layout).mkdir()
        for i, file_lines in enumerate(files):
            (tmp_path / layout / f"{i}.json").write_text("\n".join(file_lines))
        runs.append(
            price_job.run_price_job(
                spark, str(tmp_path / layout), str(tmp_path / f"{layout}-out")
            )
        )
    assert collect_sorted_rows(runs[0].predictions) == collect_sorted_rows(
        runs[1].predictions
    )
    assert 5 < runs[0].predictions.where("id IS NULL AND held_out").count() < 40
    formats = [
        slot.term for slot in runs[0].model.stages[0].slots if slot.family == "legality"
    ]
    assert formats == ["casual", "ranked", "voyage"]


def test_forest_feature_importances(spark, sample_dir, tmp_path):
    pdf = forest.forest_fit(spark, sample_dir, str(tmp_path)).toPandas()
    features, _ = build_feature_matrix(sample_dir)
    assert list(pdf.slot) == list(range(features.shape[1]))
    assert pdf.importance.min() >= 0
    assert pdf.importance.sum() == pytest.approx(1)
    assert (pdf.importance[np.ptp(features, axis=0) == 0] == 0).all()
    assert (
        get_most_correlated_feature(sample_dir).slot
        in pdf.nlargest(5, "importance").slot.values
    )
    saved_model = PipelineModel.load(str(tmp_path / "model")).stages[1]
    assert (
        saved_model.getNumTrees,
        saved_model.getMaxDepth(),
        saved_model.getSeed(),
    ) == (100, 10, 42)


def test_reloaded_forest_matches_retrained_forest(spark, sample_dir, tmp_path):
    predictions_df = forest.forest_predict(spark, sample_dir, str(tmp_path))
    catalog_df = cards.read_cards(spark, sample_dir)
    data, model = forest.train_forest(cards.eligible(catalog_df).repartition(3))
    expected_df = data.with_encoder(model).transform(cards.creatures(catalog_df))
    saved_df = spark.read.parquet(str(tmp_path / "predictions"))
    assert dict(collect_sorted_rows(saved_df, "id", "prediction")) == pytest.approx(
        dict(collect_sorted_rows(expected_df, "id", "prediction"))
    )

    pdf = predictions_df.toPandas().assign(
        held_out=lambda rows: rows.split_name == "test"
    )
    assert ((pdf.split_name == "unpriced") == pdf.price.isna()).all()
    assert_within_training_range(pdf)
    assert_beats_mean_baseline(pdf.dropna())
    rarity = pdf.id.map(dict(collect_sorted_rows(catalog_df, "id", "rarity")))
    rarity_baseline = rarity.map(
        pdf.price[pdf.split_name == "train"].groupby(rarity).mean()
    )
    test = pdf.assign(by_rarity=rarity_baseline)[pdf.held_out]
    assert rmse(test.price - test.prediction) < rmse(test.price - test.by_rarity)


def test_forest_is_independent_of_default_parallelism(spark, sample_dir, monkeypatch):
    predictions = []
    for parallelism in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        data = forest.hold_out_cards(cards.read_eligible_cards(spark, sample_dir))
        model = regressors.forest("price", num_trees=3, max_depth=3).fit(data.train)
        predictions.append(
            dict(collect_sorted_rows(model.transform(data.test), "id", "prediction"))
        )
    assert predictions[0] == pytest.approx(predictions[1])


def test_session_config_sets_training_partition_count(spark, tiny_dir):
    with settings(spark, {training.TRAINING_PARTITIONS_SETTING: "3"}):
        data = forest.hold_out_cards(cards.read_eligible_cards(spark, tiny_dir))
    assert data.rows.rdd.getNumPartitions() == 3


def test_mispriced_cards_use_out_of_fold_predictions(spark, tmp_path):
    catalog = [card(i, eur=str(10 + i % 2 * 10), cmc=i % 2) for i in range(100)]
    catalog += [card(100, eur="0.5", cmc=1), card(101, eur="90", cmc=0)]
    pdf = forest.mispriced_cards(spark, add_rows(tmp_path, cards=catalog)).toPandas()
    sorted_pdf = pdf.sort_values(["difference", "id"])
    assert list(sorted_pdf.rank_no) == list(range(1, 103))
    assert (sorted_pdf.id.iloc[0], sorted_pdf.id.iloc[-1]) == (100, 101)
    assert (pdf.difference == pdf.price - pdf.prediction).all()
    assert set(pdf.fold_no) == {1, 2, 3, 4, 5}
    for fold_no, fold in pdf.groupby("fold_no"):
        train_prices = pdf.price[pdf.fold_no != fold_no]
        assert fold.prediction.between(train_prices.min(), train_prices.max()).all()


def test_prediction_report(spark, data_dir):
    report_df = forest.prediction_report(spark, data_dir)
    data = forest.hold_out_cards(cards.read_eligible_cards(spark, data_dir), "name")
    test_rows = collect_sorted_rows(data.test, "id", "name", "price")
    assert set(collect_sorted_rows(report_df, "id", "name", "price")) <= set(test_rows)
    pdf = report_df.toPandas()
    assert sorted(pdf.draw_no) == list(range(1, min(20, len(test_rows)) + 1))
    assert pdf.id.is_unique
    assert (pdf.prediction == pdf.prediction.round(2)).all()
    assert (pdf.price - pdf.prediction - pdf.difference).abs().max() < 0.00501


def test_error_breakdown_totals_match_across_dimensions(spark, awkward_dir):
    result_df = diagnostics.forest_error_breakdown(spark, awkward_dir)
    assert_matches_sql(
        result_df.select("dimension", "band", "cards", "mean_price"),
        awkward_dir,
        f"""WITH {cards_sql.ELIGIBLE}
        SELECT dimension, ['low', 'mid', 'high'][1 + coalesce(level, 0)] AS band,
            count(*) AS cards, avg(price) AS mean_price
        FROM (SELECT price, unnest(['price', 'text', 'keywords']) AS dimension, unnest([
            (price >= 1)::INT + (price >= 5)::INT,
            (length(oracle_text) > 0)::INT + (length(oracle_text) > 100)::INT,
            (list_count(keywords) > 0)::INT + (list_count(keywords) > 1)::INT]) AS level
            FROM eligible)
        GROUP BY ALL""",
    )
    pdf = result_df.toPandas().dropna()
    error_sums = pdf.assign(
        bias=pdf.test_cards * pdf.bias, rmse=pdf.test_cards * pdf.rmse**2
    )
    totals = (
        error_sums.groupby("dimension")[["test_cards", "bias", "rmse"]].sum().to_numpy()
    )
    assert totals == pytest.approx(np.tile(totals[0], (3, 1)))


def test_permuting_most_correlated_family_increases_rmse(spark, sample_dir):
    pdf = (
        diagnostics.permutation_importance(spark, sample_dir)
        .toPandas()
        .set_index("family")
    )
    assert list(pdf.index) == [family.name for family in cards.FEATURES]
    assert pdf.slots.sum() == build_feature_matrix(sample_dir)[0].shape[1]
    assert pdf.base_rmse.nunique() == 1
    most_correlated = pdf.loc[get_most_correlated_feature(sample_dir).family]
    assert most_correlated.shuffled_rmse > most_correlated.base_rmse


def test_permuting_constant_family_leaves_rmse_unchanged(spark, tmp_path):
    data_dir = add_rows(
        tmp_path, cards=[card(i, eur=str(i % 5), cmc=i % 5) for i in range(150)]
    )
    for row in diagnostics.permutation_importance(spark, data_dir).collect():
        assert (row.shuffled_rmse > row.base_rmse) == (row.family == "cmc")
        assert (row.shuffled_rmse == row.base_rmse) == (row.family != "cmc")


def test_baseline_and_contributions_sum_to_forest_prediction(spark, data_dir):
    catalog_df = cards.read_cards(spark, data_dir)
    data, model = forest.train_forest(cards.eligible(catalog_df))
    expected = dict(
        collect_sorted_rows(
            data.with_encoder(model).transform(cards.creatures(catalog_df)),
            "id",
            "prediction",
        )
    )
    pdf = diagnostics.prediction_explanations(spark, data_dir).toPandas()
    per_card = pdf.groupby("id")
    assert dict(
        per_card.baseline.first() + per_card.contribution.sum()
    ) == pytest.approx(expected)
    assert dict(per_card.prediction.first()) == pytest.approx(expected)


def test_explanations_attribute_price_to_predictive_feature(spark, tmp_path):
    catalog = [
        card(i, eur="9", keywords=["Haste"]) if i % 2 else card(i, eur="1")
        for i in range(100)
    ]
    pdf = diagnostics.prediction_explanations(
        spark, add_rows(tmp_path, cards=catalog)
    ).toPandas()
    assert set(pdf.family) == {"keyword"}
    assert ((pdf.contribution > 0) == (pdf.term == "Haste")).all()


def test_explain_forest_rejects_categorical_splits(spark):
    df = spark.range(30).selectExpr(
        "id", "string(id % 3) AS kind", "double(id % 3) AS price"
    )
    indexed_df = StringIndexer(inputCol="kind", outputCol="index").fit(df).transform(df)
    encoded_df = VectorAssembler(inputCols=["index"], outputCol="features").transform(
        indexed_df
    )
    with pytest.raises(ValueError, match="categorical"):
        explain_forest(
            regressors.forest("price", 1, 1).fit(encoded_df), encoded_df, [], "id"
        )


def test_backtest_beats_mean_of_earlier_years(spark, sample_dir):
    result_df = diagnostics.release_year_backtest(spark, sample_dir)
    baseline_sql = f"""WITH {cards_sql.ELIGIBLE}, dated AS (
            SELECT id, year(try_cast(released_at AS DATE))::INTEGER AS release_year, price
            FROM eligible WHERE release_year IS NOT NULL)
        SELECT *, count(*) OVER earlier AS train_cards, avg(price) OVER earlier AS mean FROM dated
        WINDOW earlier AS (ORDER BY release_year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY dense_rank() OVER (ORDER BY release_year DESC) <= 3"""
    assert_matches_sql(
        result_df.drop("prediction"),
        sample_dir,
        f"SELECT * EXCLUDE mean FROM ({baseline_sql})",
    )
    pdf = result_df.toPandas()
    baseline_pdf = run_sql(sample_dir, baseline_sql).to_pandas()
    assert rmse(pdf.price - pdf.prediction) < rmse(
        baseline_pdf.price - baseline_pdf["mean"]
    )


def test_backtest_has_no_leakage_from_test_or_later_years(spark, tmp_path):
    catalog = [card(i, eur="2", released_at="2020-03-01") for i in range(5)]
    catalog += [
        card(5, eur="50", released_at="2021-03-01"),
        card(6, eur="90", released_at="2019-02-30"),
    ]
    result_df = diagnostics.release_year_backtest(
        spark, add_rows(tmp_path / "two", cards=catalog)
    )
    assert collect_sorted_rows(result_df) == [(5, 2021, 50.0, 5, 2.0)]
    assert diagnostics.release_year_backtest(
        spark, add_rows(tmp_path / "one", cards=catalog[:5])
    ).isEmpty()


def test_prediction_intervals_have_90_percent_coverage(spark, sample_dir):
    pdf = forest.prediction_intervals(spark, sample_dir).toPandas()
    test = pdf[pdf.held_out]
    assert_beats_mean_baseline(pdf)
    assert pdf[~pdf.held_out].loc[:, "prediction":"upper_price"].isna().all(axis=None)
    assert test.prediction.between(test.lower_price, test.upper_price).all()
    assert (test.upper_price - test.lower_price).corr(test.prediction) > 0.5
    coverage = test.price.between(test.lower_price, test.upper_price).mean()
    assert coverage == pytest.approx(0.9, abs=4 / math.sqrt(len(pdf)))


def test_tuning_saves_model_with_lowest_cv_rmse(spark, sample_dir, tmp_path):
    pdf = forest.forest_tuning(spark, sample_dir, str(tmp_path)).toPandas()
    assert set(zip(pdf.num_trees, pdf.max_depth)) == {
        (20, 5),
        (20, 10),
        (100, 5),
        (100, 10),
    }
    assert pdf.cv_rmse.to_numpy() == pytest.approx(pdf.filter(like="fold").mean(axis=1))
    assert (pdf.is_best == (pdf.cv_rmse == pdf.cv_rmse.min())).all()
    assert (pdf.test_rmse.notna() == pdf.is_best).all()
    best = pdf[pdf.is_best].iloc[0]
    assert best.test_rmse < best.baseline_rmse
    saved_model = PipelineModel.load(str(tmp_path / "model")).stages[1]
    assert (saved_model.getNumTrees, saved_model.getMaxDepth()) == (
        best.num_trees,
        best.max_depth,
    )


def test_linear_weights_minimise_ridge_objective(spark, data_dir):
    features, prices = build_feature_matrix(data_dir)
    stddev = features.std(axis=0)
    non_constant = np.ptp(features, axis=0) > 0
    scaled = (features - features.mean(axis=0))[:, non_constant] / stddev[non_constant]
    regularised_gram = scaled.T @ scaled / len(prices) + 0.1 * np.eye(
        non_constant.sum()
    )
    optimal_weights = np.linalg.solve(regularised_gram, scaled.T @ prices / len(prices))

    pdf = alternatives.linear_price_model(spark, data_dir).toPandas()
    assert (pdf.weight[~non_constant] == 0).all()
    assert (pdf.weight * stddev)[non_constant].to_numpy() == pytest.approx(
        optimal_weights, abs=1e-4
    )
    predictions = features @ pdf.weight + pdf.intercept[0]
    assert predictions.mean() == pytest.approx(prices.mean(), abs=1e-3)


def test_lasso_weights_minimise_lasso_objective(spark, data_dir):
    rows = run_sql(
        data_dir, f"WITH {cards_sql.ELIGIBLE} FROM eligible WHERE price > 0"
    ).to_pylist()
    trait_sets = [
        {("rarity", row["rarity"]), *[("keyword", k) for k in row["keywords"] or []]}
        for row in rows
    ]
    pdf = alternatives.lasso_keyword_selection(spark, data_dir).toPandas()
    feature_names = list(zip(pdf.kind, pdf.term))
    assert sorted(feature_names) == sorted(
        set().union(*trait_sets) - {("keyword", None)}
    )
    flags = np.array(
        [[name in traits for name in feature_names] for traits in trait_sets], float
    )
    labels = np.log([row["price"] for row in rows])
    assert list(pdf.cards) == list(flags.sum(axis=0))

    def compute_objective(weights, intercept):
        residuals = labels - flags @ weights - intercept
        return np.mean(residuals**2) / 2 + 0.001 * np.abs(weights).sum()

    centred = flags - flags.mean(axis=0)
    gram = centred.T @ centred / len(labels)
    label_cov = centred.T @ labels / len(labels)
    optimal_weights = np.zeros(len(feature_names))
    for _ in range(300):
        for i in np.flatnonzero(gram.diagonal()):
            residual_cov = (
                label_cov[i]
                - gram[i] @ optimal_weights
                + gram[i, i] * optimal_weights[i]
            )
            optimal_weights[i] = (
                np.sign(residual_cov) * max(abs(residual_cov) - 0.001, 0) / gram[i, i]
            )
    minimum = compute_objective(
        optimal_weights, (labels - flags @ optimal_weights).mean()
    )
    assert compute_objective(pdf.weight.to_numpy(), pdf.intercept[0]) < 1.001 * minimum
    assert (pdf.weight == 0).sum() >= 0.9 * (optimal_weights == 0).sum()


def test_boosted_trees_beat_mean_baseline(spark, sample_dir):
    pdf = alternatives.boosted_price_model(spark, sample_dir).toPandas()
    assert np.isfinite(pdf.prediction).all()
    assert_beats_mean_baseline(pdf)


def test_log_price_forest_beats_mean_log_price_baseline(spark, sample_dir):
    pdf = alternatives.log_price_forest(spark, sample_dir).toPandas()
    assert pdf.price.min() > 0
    assert pdf.prediction.notna().all()
    assert_within_training_range(pdf)
    assert_beats_mean_baseline(
        pdf.assign(price=np.log(pdf.price), prediction=np.log(pdf.prediction))
    )


def test_log_price_forest_includes_zero_price_cards_when_fitting_encoder(
    spark, tmp_path
):
    catalog = [card(i, eur=str(1 + i % 2 * 8), cmc=i % 2) for i in range(60)]
    catalog += [card(i, eur="0", cmc=-100) for i in range(60, 70)]
    catalog += [card(i, eur="9", cmc=1) for i in range(70, 100)]
    test_row = (
        spark.range(100, 200)
        .where(training.split_name("id", cards.SEED) == "test")
        .first()
    )
    data_dir = add_rows(tmp_path, cards=[*catalog, card(test_row.id, cmc=None)])
    predictions = dict(
        collect_sorted_rows(
            alternatives.log_price_forest(spark, data_dir), "id", "prediction"
        )
    )
    assert predictions[test_row.id] == predictions[0] < predictions[1]


def test_comparison_saves_model_with_lowest_rmse(spark, sample_dir, tmp_path):
    pdf = alternatives.model_comparison(spark, sample_dir, str(tmp_path)).toPandas()
    test = pdf[pdf.held_out]
    rmse_by_model = {
        name: rmse(test.price - test[name]) for name in pdf.filter(like="by_")
    }
    assert list(rmse_by_model) == ["by_rarity", "by_linear", "by_forest", "by_boosting"]
    for name in rmse_by_model:
        assert_beats_mean_baseline(pdf, name)
        assert pdf[name][~pdf.held_out].isna().all()
    best_model = min(rmse_by_model, key=rmse_by_model.get)
    assert set(pdf.best_model) == {best_model}
    metrics_df = spark.read.parquet(str(tmp_path / "metrics"))
    assert dict(collect_sorted_rows(metrics_df, "model", "rmse")) == pytest.approx(
        rmse_by_model
    )
    rescored_df = forest.predict_creature_prices(
        cards.read_cards(spark, sample_dir), str(tmp_path / "model")
    )
    saved_model_predictions = test.id.map(
        dict(collect_sorted_rows(rescored_df, "id", "prediction"))
    )
    assert saved_model_predictions.to_numpy() == pytest.approx(test[best_model])


def test_rules_text_features_change_predictions(spark, sample_dir, tmp_path):
    pdf = rules_text.rules_text_price_model(spark, sample_dir, str(tmp_path)).toPandas()
    for prediction_col in ("base_prediction", "text_prediction"):
        assert_beats_mean_baseline(pdf, prediction_col)
        assert_within_training_range(pdf, prediction_col)
    assert (pdf.base_prediction != pdf.text_prediction)[pdf.held_out].any()
    assert spark.read.parquet(str(tmp_path / "metrics")).where("r2 > 0").count() == 2


def test_uncommon_token_improves_text_model(spark, tmp_path):
    filler = " ".join(
        first + second for first in "abcdefghijk" for second in "abcdefghij"
    )
    catalog = [
        (
            card(i, eur="9", oracle_text=f"{filler} Jackpot")
            if i % 4 == 0
            else card(i, eur="1", oracle_text=f"{filler} aa")
        )
        for i in range(200)
    ]
    data_dir = add_rows(tmp_path, cards=catalog)
    test = (
        rules_text.rules_text_price_model(spark, data_dir).where("held_out").toPandas()
    )
    assert rmse(test.price - test.text_prediction) < 0.8 * rmse(
        test.price - test.base_prediction
    )
