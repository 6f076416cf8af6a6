"""Tests that samples, shuffles and splits are random and independent of partitioning."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.operators import sampling
from pricewright.plans import samples
from tests.support import collect_sorted_rows

SAMPLERS = {
    "sample": lambda df, seed: sampling.sample(df, 20, ["id"], seed),
    "shuffle": lambda df, seed: sampling.shuffle(df, ["id"], seed),
    "split": lambda df, seed: df.withColumn(
        "part", sampling.assign_random_split({"a": 4, "b": 1}, ["id"], seed)
    ),
}


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_sampling_depends_on_seed_but_not_partitioning(spark, draw):
    single_partition_df = spark.range(500, numPartitions=1)
    repartitioned_df = single_partition_df.orderBy(F.desc("id")).repartition(7)
    assert collect_sorted_rows(draw(single_partition_df, 1)) == collect_sorted_rows(
        draw(repartitioned_df, 1)
    )
    assert collect_sorted_rows(draw(single_partition_df, 1)) != collect_sorted_rows(
        draw(single_partition_df, 2)
    )


def test_sample_larger_than_input_returns_all_rows(spark):
    sampled_df = sampling.sample(spark.range(3), 20, ["id"], 1)
    assert collect_sorted_rows(sampled_df, "draw_no") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(sampled_df, "id") == [(0,), (1,), (2,)]


def test_split_fractions_match_weights(spark):
    split_col = sampling.assign_random_split(
        {"a": 1, "never": 0, "b": 2, "c": 7}, ["id"], 5
    )
    fractions = dict(
        spark.range(50_000).groupBy(split_col).agg(F.count("*") / 50_000).collect()
    )
    assert fractions == pytest.approx({"a": 0.1, "b": 0.2, "c": 0.7}, abs=0.01)
    with pytest.raises(ValueError, match="weights"):
        sampling.assign_random_split({"a": 2, "b": -1}, ["id"], 5)


def test_sample_n_samples_creatures_uniformly(spark, sample_dir):
    candidates = collect_sorted_rows(
        cards.filter_all_creatures(cards.read_cards(spark, sample_dir)),
        "id",
        "name",
        "type_line",
    )
    sampled_rows = samples.sample_n(spark, sample_dir).collect()
    positions = {candidates.index(tuple(row)[1:]) for row in sampled_rows}
    assert [row.draw_no for row in sampled_rows] == list(range(1, 21))
    assert len(positions) == 20
    assert 0.2 < np.mean(list(positions)) / len(candidates) < 0.8


@pytest.mark.usefixtures("small_groups_are_heavy")
def test_shuffle_rows_returns_permutation_uncorrelated_with_ids(spark, sample_dir):
    shuffled_df = samples.shuffle_rows(spark, sample_dir)
    positions = [row.row_no for row in shuffled_df.orderBy("id").collect()]
    assert collect_sorted_rows(shuffled_df, "id", "name") == collect_sorted_rows(
        cards.read_cards(spark, sample_dir), "id", "name"
    )
    assert sorted(positions) == list(range(1, len(positions) + 1))
    assert abs(np.corrcoef(positions, range(len(positions)))[0, 1]) < 5 / math.sqrt(
        len(positions)
    )


def test_train_test_split_holds_out_20_percent_of_each_group(spark, sample_dir):
    eligible_df = cards.read_eligible_cards(spark, sample_dir)
    split_df = samples.train_test_split(spark, sample_dir)
    assert collect_sorted_rows(split_df, "id", "price") == collect_sorted_rows(
        eligible_df, "id", "price"
    )
    pdf = split_df.join(eligible_df.select("id", "rarity"), "id").toPandas()
    assert set(pdf.split_name) == {"train", "test"}
    for group in [
        pdf,
        pdf[pdf.id < pdf.id.median()],
        *dict(list(pdf.groupby("rarity"))).values(),
    ]:
        assert abs((group.split_name == "test").mean() - 0.2) < 2 / math.sqrt(
            len(group)
        )
