"""Per-feature contributions to random forest predictions, computed from decision paths.

Each split changes a tree's estimate from the parent node's mean to the child's. Attributing that
change to the split feature and averaging over the trees gives an exact additive decomposition of
the prediction.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.ml.encoder import FEATURES_COLUMN, Slot
from pricewright.session import new_shared_path

MAX_NODES = 10_000_000
CLAMP_FAMILY = "label_range"


def explain_forest(
    model: PipelineModel,
    encoded_df: DataFrame,
    slots: Sequence[Slot],
    key: str,
    max_nodes: int = MAX_NODES,
) -> DataFrame:
    """Decompose each prediction into ``baseline`` plus a ``contribution`` per feature.

    Each non-zero slot with a non-zero contribution gets a row with its ``family, term,
    feature_value``. Contributions of zero-valued slots are summed into one row per family, with a
    null term and the value 0. Any adjustment from clamping is reported as the family 'label_range'.
    The whole forest is broadcast to every task, so more than ``max_nodes`` nodes raises ValueError.
    """
    spark, (forest, clamp) = encoded_df.sparkSession, model.stages
    if forest.totalNumNodes > max_nodes:
        raise ValueError(f"cannot explain a forest of more than {max_nodes} nodes")
    nodes = spark.sparkContext.broadcast(_load_node_arrays(spark, forest))
    bounds = clamp.ends
    families = list(dict.fromkeys(slot.family for slot in slots))
    membership = np.array(
        [[slot.family == family for family in families] for slot in slots], float
    )
    family_names = [slot.family for slot in slots] + [CLAMP_FAMILY, *families]
    term_names = [slot.term for slot in slots] + [None] * (1 + len(families))

    def compute_contributions(values: np.ndarray) -> np.ndarray:
        roots, mean, feature, threshold, left, right = nodes.value
        contribs = np.zeros(values.shape)
        for root in roots:
            rows = np.arange(len(values))
            node = np.full(len(values), root)
            while (is_internal := feature[node] >= 0).any():
                rows, node = rows[is_internal], node[is_internal]
                child = np.where(
                    values[rows, feature[node]] <= threshold[node],
                    left[node],
                    right[node],
                )
                contribs[rows, feature[node]] += mean[child] - mean[node]
                node = child
        return contribs / len(roots)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots, mean = nodes.value[:2]
        baseline = mean[roots].mean()
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(batch.num_rows, -1)
            contribs = compute_contributions(values)
            total = baseline + contribs.sum(axis=1)
            prediction = np.clip(total, *bounds)
            clamp_delta = np.where(
                np.isclose(prediction, total, 1e-12, 1e-12), 0, prediction - total
            )
            absent_contribs = (contribs * (values == 0)) @ membership
            all_contribs = np.column_stack(
                [contribs * (values != 0), clamp_delta, absent_contribs]
            )
            output_mask = all_contribs != 0
            output_mask[~output_mask.any(axis=1), -1] = True
            row, col = output_mask.nonzero()
            yield pa.record_batch(
                {
                    key: batch[key].take(row),
                    "baseline": np.full(len(row), baseline),
                    "prediction": prediction[row],
                    "family": pa.array(family_names).take(col),
                    "term": pa.array(term_names, pa.string()).take(col),
                    "feature_value": np.pad(values, [(0, 0), (0, 1 + len(families))])[
                        row, col
                    ],
                    "contribution": all_contribs[row, col],
                }
            )

    return encoded_df.select(
        key, vector_to_array(FEATURES_COLUMN).alias("values")
    ).mapInArrow(
        explain_batches,
        f"{key} {dict(encoded_df.dtypes)[key]}, baseline double, prediction double, family string,"
        " term string, feature_value double, contribution double",
    )


def _load_node_arrays(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> tuple[np.ndarray, ...]:
    """Return the root indices and each node's mean, feature, threshold, left and right child.

    Spark ML exposes tree nodes to Python only through the saved model. Leaves have feature -1.
    """
    model_path = new_shared_path(spark, "forest-nodes")
    forest.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select(
        "treeID",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.split.featureIndex",
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.split.numCategories",
    )
    table = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, ids, mean, feature, threshold, left, right, num_categories = (
        c.to_numpy() for c in table.columns
    )
    if (num_categories >= 0).any():
        raise ValueError("cannot explain a forest that has categorical splits")
    root = np.arange(len(ids)) - ids
    return np.unique(root), mean, feature, threshold, root + left, root + right
