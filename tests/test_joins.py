"""Tests that skew-aware joins match plain joins and distribute hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricewright.operators.joins import as_of_join, join_on_key, lookup_join
from pricewright.session import settings, create_local_dataframe
from tests.support import get_executed_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("small_groups_are_heavy", "no_automatic_broadcast")


@pytest.fixture
def no_automatic_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_keyed_df(spark, value_col, **rows_per_key):
    keys = [None, None, *Counter(rows_per_key).elements()]
    return create_local_dataframe(
        spark, [(key, i) for i, key in enumerate(keys)], f"key string, {value_col} int"
    )


def largest_task_share(df):
    rows_per_partition = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


def test_join_on_key_matches_plain_join(spark):
    left = make_keyed_df(spark, "a", x=200, y=3, z=25, only_left=5, cold=2)
    right = make_keyed_df(spark, "b", x=3, y=200, z=25, only_right=5, cold=2)
    assert collect_sorted_rows(join_on_key(left, right, "key")) == collect_sorted_rows(
        left.join(right, "key")
    )


@pytest.mark.parametrize("sizes", [(900, 2), (2, 900), (60, 60)])
def test_join_on_key_distributes_hot_key_on_either_side(spark, sizes):
    joined_df = join_on_key(
        make_keyed_df(spark, "a", x=sizes[0]),
        make_keyed_df(spark, "b", x=sizes[1]),
        "key",
    )
    assert largest_task_share(joined_df) < 0.6


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("max_broadcast_bytes", [0, 1_000])
def test_lookup_join(spark, how, max_broadcast_bytes):
    df = make_keyed_df(spark, "a", x=300, unknown=200, cold=2)
    df = df.union(df.select(F.lit(None), "a"))
    lookup_df = make_keyed_df(spark, "b", x=1, cold=1, unused=1)
    joined_df = lookup_join(df, lookup_df, "key", how, max_broadcast_bytes)
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) == (
        max_broadcast_bytes == 0
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_without_broadcast(spark):
    joined_df = lookup_join(
        make_keyed_df(spark, "a", x=900),
        make_keyed_df(spark, "b", x=1),
        "key",
        max_broadcast_bytes=0,
    )
    assert largest_task_share(joined_df) < 0.6


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(3)
    keys = [1] * 10 + [2, 3, 4, None]
    events = [
        (rng.choice(keys + [5]), rng.choice([None, *range(30)]), i) for i in range(200)
    ]
    prices = [
        (rng.choice(keys), rng.choice([None, *range(5, 30)]), i) for i in range(300)
    ]

    def find_latest_match(key, time):
        is_joinable = key is not None and time is not None
        candidates = [
            row[1:]
            for row in prices
            if is_joinable and row[0] == key and (row[1] or 99) <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        create_local_dataframe(spark, events, "key int, time int, event int"),
        create_local_dataframe(
            spark, prices + prices[:50], "key int, since int, serial int"
        ),
        ["key"],
        "time",
        ["since", "serial"],
    )
    assert Counter(collect_sorted_rows(joined_df)) == Counter(
        (*event, *find_latest_match(*event[:2])) for event in events
    )
