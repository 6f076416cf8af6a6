"""Feature vectors as NumPy blocks, for iterative algorithms that make many passes over the data."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.ml.encoder import FEATURES_COLUMN


def sparse_entry_columns() -> list[Column]:
    """Return the feature vector's stored indices (``slots``) and ``values`` as array columns."""
    vector_struct = F.unwrap_udt(F.col(FEATURES_COLUMN))
    slots = F.coalesce(
        vector_struct["indices"],
        F.sequence(F.lit(0), F.size(vector_struct["values"]) - 1),
    )
    return [slots.alias("slots"), vector_struct["values"].alias("values")]


def flatten_sparse_entries(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert ``sparse_entry_columns`` to per-row entry counts and flat slot and value arrays."""
    slots, values = batch["slots"], batch["values"]
    return (
        slots.value_lengths().to_numpy(),
        slots.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


def to_blocks(
    df: DataFrame, pack: Callable[[int, Iterator[pa.RecordBatch]], Iterator]
) -> RDD:
    """Return an RDD of the blocks that ``pack`` builds from each partition's id and Arrow batches."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in pack(TaskContext.get().partitionId(), batches):
            yield pa.record_batch({"block": [cloudpickle.dumps(block)]})

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
