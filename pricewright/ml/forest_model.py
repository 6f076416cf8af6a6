"""Convert custom-trained trees to a native Spark ML model for scoring, saving and evaluation."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pricewright.session import new_shared_path, create_local_dataframe

# Models are written in this Spark version's persistence format, which later versions can load.
LAYOUT_VERSION = "4.1.0"
FOREST_ONLY_PARAMS = ("numTrees", "bootstrap", "featureSubsetStrategy")


def build_forest_model(
    spark: SparkSession,
    estimator: RandomForestRegressor,
    num_slots: int,
    splits: Sequence[tuple[np.ndarray, np.ndarray]],
    moments: np.ndarray,
) -> RandomForestRegressionModel:
    """Write the trees to shared storage in Spark ML's model format, and load them as a forest.

    ``splits`` holds each level's split slots and thresholds, indexed by tree and node. A node with
    slot -1 does not split and sends its rows left. ``moments`` holds the row count, weight, label
    sum and sum of squares per tree and node, for the level below the last split level.
    """
    model_path = new_shared_path(spark, "grown-forest")
    forest_params = {
        p.name: estimator.getOrDefault(p)
        for p in estimator.params
        if estimator.isSet(p)
    }
    forest_params["impurity"] = estimator.getImpurity()

    def build_metadata(class_name: str, params: dict, **extra: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": estimator.uid,
        }
        provenance = {"timestamp": 0, "sparkVersion": LAYOUT_VERSION}
        return json.dumps(
            {
                **identity,
                **provenance,
                "paramMap": params,
                "defaultParamMap": {},
                **extra,
            }
        )

    num_trees = estimator.getNumTrees()
    forest_metadata = build_metadata(
        "RandomForestRegressionModel",
        forest_params,
        numFeatures=num_slots,
        numTrees=num_trees,
    )
    create_local_dataframe(spark, [(forest_metadata,)], "value string").write.text(
        f"{model_path}/metadata"
    )
    tree_params = {
        name: value
        for name, value in forest_params.items()
        if name not in FOREST_ONLY_PARAMS
    }
    tree_metadata = build_metadata("DecisionTreeRegressionModel", tree_params)
    create_local_dataframe(
        spark,
        [(tree_id, tree_metadata, 1.0) for tree_id in range(num_trees)],
        "treeID int, metadata string, weights double",
    ).write.parquet(f"{model_path}/treesMetadata")

    split = F.struct(
        F.col("slot").alias("featureIndex"),
        F.array_repeat("threshold", (F.col("slot") >= 0).cast("int")).alias(
            "leftCategoriesOrThreshold"
        ),
        F.lit(-1).alias("numCategories"),
    )
    mean = F.col("total") / F.col("weight")
    node = F.struct(
        "id",
        mean.alias("prediction"),
        F.greatest(F.col("squares") / F.col("weight") - mean * mean, F.lit(0.0)).alias(
            "impurity"
        ),
        F.array("weight", "total", "squares").alias("impurityStats"),
        *["rawCount", "gain", "leftChild", "rightChild"],
        split.alias("split"),
    )
    nodes_df = spark.createDataFrame(_build_node_table(splits, moments))
    nodes_df.select("treeID", node.alias("nodeData")).write.parquet(
        f"{model_path}/data"
    )
    return RandomForestRegressionModel.load(model_path)


def _build_node_table(
    splits: Sequence[tuple[np.ndarray, np.ndarray]], moments: np.ndarray
) -> pa.Table:
    """Build a table of reachable nodes, with IDs assigned in level order within each tree."""
    level_moments = [moments]
    for _ in splits:
        level_moments.insert(0, np.add(*np.split(level_moments[0], 2, axis=2)))
    row_counts, weight, total, squares = np.concatenate(level_moments, axis=2)
    leaves = np.full(moments.shape[1:], -1)
    slot, threshold = (
        np.hstack(levels) for levels in zip(*splits, (leaves, leaves * 1.0))
    )
    roots = np.ones((len(leaves), 1), bool)
    exists = np.hstack(
        [roots, *[np.tile(parent_slots >= 0, 2) for parent_slots, _ in splits]]
    )
    ids, (tree, node) = exists.cumsum(axis=1) - 1, exists.nonzero()

    is_internal = slot[exists] >= 0
    widths = 2 ** np.arange(len(level_moments))
    child_offset = is_internal * widths.repeat(widths)[node]
    left = (tree, node + child_offset)
    right = (tree, node + 2 * child_offset)
    mean_diff = total[left] / weight[left] - total[right] / weight[right]
    gain = weight[left] * weight[right] * (mean_diff / weight[exists]) ** 2
    int_columns = {
        "treeID": tree,
        "id": ids[exists],
        "slot": slot[exists],
        "leftChild": np.where(is_internal, ids[left], -1),
        "rightChild": np.where(is_internal, ids[right], -1),
    }
    float_columns = {
        "threshold": threshold,
        "weight": weight,
        "total": total,
        "squares": squares,
    }
    return pa.table(
        {name: values.astype(np.int32) for name, values in int_columns.items()}
        | {name: values[exists] for name, values in float_columns.items()}
        | {
            "rawCount": row_counts[exists].astype(np.int64),
            "gain": np.where(is_internal, gain, -1.0),
        }
    )
