"""Regressors and their hyperparameters. All except the baseline use the ``features`` vector."""

import json
from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import (
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import map_literal
from pricewright.ml import sparse_forest
from pricewright.ml.encoder import FEATURES_COLUMN
from pricewright.ml.families import MAX_TERMS
from pricewright.ml.metrics import rmse
from pricewright.ml.training import BASE_PARTITIONS, estimate_tree_partitions
from pricewright.operators.joins import lookup_join

MODEL_SEED = 42


class Clamp(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Clamps ``prediction`` to the range [low, high]."""

    bounds = Param(
        Params._dummy(), "bounds", "the range's two ends", TypeConverters.toListFloat
    )

    def __init__(self, low: float = 0.0, high: float = 0.0):
        super().__init__()
        self._set(bounds=[low, high])

    @property
    def ends(self) -> list[float]:
        """The lower and upper prediction bounds."""
        return self.getOrDefault(self.bounds)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        low, high = map(F.lit, self.ends)
        return dataset.withColumn(
            "prediction", F.least(F.greatest("prediction", low), high)
        )


class Forest(Estimator):
    """Fits a two-stage pipeline: a random forest and a ``Clamp`` to the training label range.

    A tree with an empty bootstrap sample predicts 0, which could pull the mean out of that range.

    Spark ML's estimator densifies sparse rows. When the dense data would not fit in the base
    partitions, ``sparse_forest`` trains the trees instead, with the same hyperparameters.
    """

    def __init__(self, label: str, num_trees: int, max_depth: int):
        super().__init__()
        self.label = label
        self.num_trees = num_trees
        self.max_depth = max_depth

    def learner(self) -> RandomForestRegressor:
        """Return a Spark ML estimator configured with this forest's hyperparameters."""
        return RandomForestRegressor(
            labelCol=self.label,
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            seed=MODEL_SEED,
            cacheNodeIds=True,
            # With one pass per level, the lineage is too short to be worth checkpointing.
            checkpointInterval=self.max_depth + 2,
        )

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        num_rows, num_slots, label_range = _summarize_training_data(dataset, self.label)
        if num_slots and self.max_depth <= sparse_forest.MAX_DEPTH:
            model = sparse_forest.grow_forest(
                self.learner(), dataset, num_rows, num_slots
            )
        else:
            model = self.learner().fit(dataset)
        return PipelineModel([model, Clamp(*label_range)])


def _summarize_training_data(
    train_df: DataFrame, label: str
) -> tuple[int, int | None, list[float]]:
    """Return the row count, slot count (None unless ``sparse_forest`` applies) and label range."""
    num_rows, *label_range = train_df.agg(
        F.count("*"), F.min(label), F.max(label)
    ).first()
    metadata = train_df.schema[FEATURES_COLUMN].metadata.get("ml_attr", {})
    num_slots = metadata.get("num_attrs")
    is_large = (
        num_slots and estimate_tree_partitions(num_rows, num_slots) > BASE_PARTITIONS
    )
    return (
        num_rows,
        num_slots if is_large and "nominal" not in metadata.get("attrs", {}) else None,
        label_range,
    )


def evaluate_learners(
    estimators: Sequence[Estimator], train_df: DataFrame, test_df: DataFrame, label: str
) -> list[float]:
    """Return each estimator's RMSE on ``test_df``. Forests share computation on large datasets."""
    if estimators and all(
        type(est) is Forest
        and est.label == label
        and est.max_depth <= sparse_forest.MAX_DEPTH
        for est in estimators
    ):
        num_rows, num_slots, label_range = _summarize_training_data(train_df, label)
        if num_slots:
            base_estimator = estimators[0].learner()
            sizes = [(est.num_trees, est.max_depth) for est in estimators]
            return sparse_forest.evaluate_forest_sizes(
                base_estimator,
                sizes,
                train_df,
                num_rows,
                num_slots,
                test_df,
                label_range,
            )
    return [
        est.copy().fit(train_df).transform(test_df).agg(rmse(label)).first()[0]
        for est in estimators
    ]


def forest(label: str, num_trees: int = 100, max_depth: int = 10) -> Forest:
    """Return a random forest estimator that caches node IDs to avoid repeated tree traversal."""
    return Forest(label, num_trees, max_depth)


def boosted_trees(
    label: str, num_trees: int = 20, max_depth: int = 4, step_size: float = 0.15
) -> GBTRegressor:
    """Return a gradient-boosted trees estimator with squared error loss."""
    return GBTRegressor(
        labelCol=label,
        lossType="squared",
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=step_size,
        seed=MODEL_SEED,
    )


def fit_ridge(
    train_df: DataFrame, label: str, penalty: float = 0.1
) -> LinearRegressionModel:
    """Fit a ridge regression that minimises MSE + ``penalty`` * sum(weight^2 * slot variance).

    Weights are in label units per unit of the slot, and exactly 0 for constant slots.
    """
    features = F.col(FEATURES_COLUMN)
    label_std, bounds = train_df.agg(
        F.stddev_pop(label), Summarizer.metrics("min", "max").summary(features)
    ).first()
    is_nonconstant = bounds.min.toArray() < bounds.max.toArray()
    # Zero out constant slots so floating-point noise in their variance cannot give them a weight.
    mask = ElementwiseProduct(
        scalingVec=Vectors.dense(is_nonconstant),
        inputCol="_features",
        outputCol=FEATURES_COLUMN,
    )
    # Compensate for Spark dividing the L2 penalty by the label's standard deviation.
    ridge = LinearRegression(
        labelCol=label, regParam=penalty * label_std, elasticNetParam=0.0
    )
    return ridge.fit(
        mask.transform(train_df.select(label, features.alias("_features")))
    )


class GroupMeanModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts each group's stored mean, falling back to the overall mean for unseen groups."""

    meansJson = Param(
        Params._dummy(), "meansJson", "the means as JSON", TypeConverters.toString
    )

    def __init__(
        self,
        group: str = "",
        means: Mapping[str, float] | None = None,
        overall_mean: float = 0.0,
    ):
        super().__init__()
        self._set(meansJson=json.dumps([group, means or {}, overall_mean]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        group, means, overall_mean = json.loads(self.getOrDefault(self.meansJson))
        group_mean = map_literal(means, "double")[F.col(group)]
        return dataset.withColumn(
            "prediction", F.coalesce(group_mean, F.lit(overall_mean))
        )


def fit_group_means(
    train_df: DataFrame, group: str, label: str, max_groups: int = MAX_TERMS
) -> GroupMeanModel:
    """Fit a persistable model that predicts the mean label for each value of a string column.

    Raises ValueError above ``max_groups`` distinct values; ``with_group_mean`` has no such limit.
    """
    rows = (
        train_df.groupBy(group).agg(F.avg(label), F.count(label)).take(max_groups + 1)
    )
    if len(rows) > max_groups:
        raise ValueError(f"column {group!r} has more than {max_groups} groups")
    overall_mean = fmean(
        [mean for _, mean, _ in rows], weights=[count for _, _, count in rows]
    )
    return GroupMeanModel(
        group, {name: mean for name, mean, _ in rows if name is not None}, overall_mean
    )


def with_group_mean(df: DataFrame, group: str, label: str) -> DataFrame:
    """Add the mean label of each row's group as ``prediction``, for any number of groups."""
    means_df = df.groupBy(group).agg(F.avg(label).alias("prediction"))
    return lookup_join(df, means_df, group, "left")
