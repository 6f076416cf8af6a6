"""Check that training partition size stays bounded regardless of row and feature counts."""

import pytest
from pyspark.sql import functions as F

from pricewright.ml.encoder import FeatureModel
from pricewright.ml.families import ListFlags
from pricewright.ml.training import prepare_training_data


def get_partition_sizes(spark, num_rows, num_features):
    encoder = FeatureModel(
        [ListFlags("tag", "tags", terms=[str(i) for i in range(num_features)])]
    )
    tagged_df = spark.range(num_rows).selectExpr(
        "id", f"array(string(id % {num_features})) AS tags"
    )
    sizes_df = (
        prepare_training_data(tagged_df, encoder, "id")
        .groupBy(F.spark_partition_id())
        .count()
    )
    return [row["count"] for row in sizes_df.collect()]


@pytest.mark.parametrize(("rows", "slots"), [(100_000, 5_000), (450_000, 1_000)])
def test_dense_partition_size_stays_bounded(spark, rows, slots):
    sizes = get_partition_sizes(spark, rows, slots)
    assert sum(sizes) == rows
    assert max(sizes) * slots * 4 < 128 * 2**20


def test_small_input_uses_base_partition_count(spark):
    assert len(get_partition_sizes(spark, 1_000, 200)) == 8
