"""Tests comparing the sparse forest for large datasets with Spark ML's RandomForestRegressor."""

import tracemalloc
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from pricewright.ml import regressors, sparse_forest, training
from pricewright.ml.metrics import rmse
from pricewright.ml.sparse_forest import grow_forest
from pricewright.ml.tuning import cross_validate
from pricewright.operators.sampling import assign_random_split
from pricewright.session import checkpoint, create_local_dataframe

ROWS, SLOTS = 4_000, 9


def generate_training_data(spark, seed, levels=9):
    rng = np.random.default_rng(seed)
    flags = rng.random((ROWS, SLOTS - 2)) < [0, 0.05, 0.2, 0.3, 0.5, 0.9, 1]
    signed_feature = rng.integers(levels, size=ROWS) / (levels - 1) * 8 - 3
    features = np.column_stack([signed_feature, rng.integers(1, 5, ROWS), flags])
    prices = (
        features @ np.linspace(1, 3, SLOTS)
        + signed_feature * flags[:, 4]
        + rng.normal(size=ROWS)
    )
    feature_cols = [f"x{slot}" for slot in range(SLOTS)]
    schema = ", ".join(f"{name} double" for name in ["price", *feature_cols])
    df = create_local_dataframe(
        spark, np.column_stack([prices, features]).tolist(), schema
    )
    return checkpoint(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(df)
    )


def predictions(model, df):
    return model.transform(df).select("prediction").toArrow()["prediction"].to_numpy()


def test_sparse_forest_matches_spark_ml_without_subsampling(spark):
    train_df = generate_training_data(spark, 1)
    estimator = RandomForestRegressor(labelCol="price", numTrees=2, maxDepth=5, seed=1)
    estimator.setParams(bootstrap=False, featureSubsetStrategy="all")
    spark_model = estimator.fit(train_df)
    sparse_model = grow_forest(estimator, train_df, ROWS, SLOTS)
    assert sparse_model.totalNumNodes == spark_model.totalNumNodes
    assert predictions(sparse_model, train_df) == pytest.approx(
        predictions(spark_model, train_df)
    )
    expected_importances = spark_model.featureImportances.toArray()
    assert sparse_model.featureImportances.toArray() == pytest.approx(
        expected_importances
    )


def test_forest_on_large_input_is_reproducible_and_as_accurate_as_spark_ml(
    spark, monkeypatch, tmp_path
):
    train_df = generate_training_data(spark, 1, levels=999)
    test_df = generate_training_data(spark, 2, levels=999)
    estimator = regressors.forest("price", max_depth=7)
    expected_rmse = (
        estimator.fit(train_df).transform(test_df).agg(rmse("price")).first()[0]
    )
    monkeypatch.setattr(training, "PARTITION_BYTES", 1_000)
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    sparse_model = estimator.fit(train_df)
    assert sparse_model.transform(test_df).agg(rmse("price")).first()[
        0
    ] == pytest.approx(expected_rmse, rel=0.08)
    estimator.fit(train_df).save(str(tmp_path / "model"))
    reloaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert predictions(reloaded_model, test_df) == pytest.approx(
        predictions(sparse_model, test_df)
    )
    forest = reloaded_model.stages[0]
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getSeed()) == (100, 7, 42)


def test_constant_labels_produce_no_splits(spark):
    train_df = generate_training_data(spark, 1).selectExpr("features", "0.1D AS price")
    estimator = RandomForestRegressor(labelCol="price", numTrees=3, seed=1)
    sparse_model = grow_forest(estimator, train_df, ROWS, SLOTS)
    assert sparse_model.totalNumNodes == 3
    assert predictions(sparse_model, train_df) == pytest.approx(0.1)


def test_assigns_rows_to_deep_leaves_without_allocating_per_node_row_sets():
    rng = np.random.default_rng(1)
    num_rows = 50_001
    depth = 10
    flags = rng.random((SLOTS, num_rows)) < 0.4
    slots_by_level = [rng.integers(-1, SLOTS, (1, 2**level)) for level in range(depth)]
    levels = [
        np.maximum(slots * sparse_forest.BINS, sparse_forest.NO_SPLIT)
        for slots in slots_by_level
    ]
    plan = SimpleNamespace(trees=1, levels=levels, usual_bins=np.zeros(SLOTS, int))
    non_default_rows = [{1: np.flatnonzero(flag)} for flag in flags]
    block = SimpleNamespace(labels=np.zeros(num_rows), unusual=non_default_rows)
    expected = np.zeros(num_rows, int)
    for (slots,) in slots_by_level:
        expected += len(slots) * (
            (slots[expected] >= 0) & flags[slots[expected], np.arange(num_rows)]
        )

    tracemalloc.start()
    try:
        (assigned_nodes,) = sparse_forest._assign_rows_to_nodes(plan, block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (assigned_nodes == expected).all()
    assert peak_bytes < num_rows * 2**depth / 8


def test_cross_validation_shares_computation_and_matches_standalone_rmse(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "PARTITION_BYTES", 1_000)
    train_df = generate_training_data(spark, 1).selectExpr(
        "features", "price", "xxhash64(price) AS id"
    )
    estimators = {
        params: regressors.forest("price", *params)
        for params in [(5, 3), (2, 2), (5, 1)]
    }
    to_blocks_spy = Mock(wraps=sparse_forest.to_blocks)
    group_by_key_spy = Mock(wraps=RDD.groupByKey)
    monkeypatch.setattr(sparse_forest, "to_blocks", to_blocks_spy)
    monkeypatch.setattr(RDD, "groupByKey", lambda *args: group_by_key_spy(*args))
    fold_rmses = cross_validate(estimators, train_df, "id", "price", seed=1, folds=2)
    # Each fold calls to_blocks once for its training rows and once for its validation rows.
    assert (to_blocks_spy.call_count, group_by_key_spy.call_count) == (
        2 * 2,
        2 * (3 + 2),
    )

    fold = assign_random_split({0: 1, 1: 1}, ["id"], 1, "fold")
    for params, estimator in estimators.items():
        standalone_df = estimator.fit(train_df.filter(fold == 0)).transform(
            train_df.filter(fold == 1)
        )
        assert fold_rmses[params][1] == pytest.approx(
            standalone_df.agg(rmse("price")).first()[0], rel=1e-12
        )
