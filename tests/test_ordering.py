"""Tests for ordering operators against brute force, with and without splitting skewed groups."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pricewright.operators import ordering, quantiles
from pricewright.operators.history import field_changes, latest_per_key
from pricewright.operators.skew import find_skewed_groups
from pricewright.session import settings, create_local_dataframe
from tests.support import get_executed_plan, collect_sorted_rows

RNG = random.Random(1)
KEYS = ["hot"] * 12 + [None] * 8 + list("abcdefgh")
ROWS = [(RNG.choice(KEYS), i, RNG.choice([None] * 30 + [1, 2, 3])) for i in range(600)]


@pytest.fixture(params=["whole groups", "split groups"])
def table(request, spark):
    if request.param == "split groups":
        request.getfixturevalue("small_groups_are_heavy")
    return create_local_dataframe(
        spark, random.Random(2).sample(ROWS, len(ROWS)), "key string, at int, value int"
    )


@pytest.mark.usefixtures("small_groups_are_heavy")
def test_groups_above_average_partition_size_are_skewed(spark):
    skewed_df = find_skewed_groups(
        create_local_dataframe(spark, ROWS, "key string, at int, value int"), ["key"]
    )
    assert {group.key: num_splits > 1 for group, num_splits in skewed_df.collect()} == {
        "hot": True,
        None: True,
    }
    assert find_skewed_groups(spark.range(100), ["id"]) is None
    assert find_skewed_groups(spark.range(0), ["id"]) is None


def test_global_row_numbers(table):
    numbered_df = ordering.with_row_number(table, "row_no", [F.desc("at")])
    assert dict(collect_sorted_rows(numbered_df, "at", "row_no")) == {
        i: len(ROWS) - i for _, i, _ in ROWS
    }
    assert ordering.with_row_number(table.limit(0), "row_no", ["at"]).isEmpty()


def test_running_totals(table):
    values = {"rows": F.lit(1), "total": F.coalesce("value", F.lit(0))}
    counts = Counter()
    totals = Counter()
    expected = set()
    for key, i, value in ROWS:
        counts[key] += 1
        totals[key] += value or 0
        expected.add((key, i, value, counts[key], totals[key]))
    assert (
        set(
            collect_sorted_rows(
                ordering.with_running_totals(table, values, ["at"], ["key"])
            )
        )
        == expected
    )


def test_previous_value_ignores_nulls(table):
    last_non_null, expected = {}, {}
    for key, i, value in ROWS:
        expected[i] = last_non_null.get(key)
        if value is not None:
            last_non_null[key] = value
    result_df = ordering.with_previous(table, "before", F.col("value"), ["at"], ["key"])
    assert dict(collect_sorted_rows(result_df, "at", "before")) == expected


def test_group_median(table):
    groups = defaultdict(list)
    for key, i, _ in ROWS:
        groups[key].append(i % 37)
    expected = {
        (key, len(values), sorted(values)[(len(values) - 1) // 2])
        for key, values in groups.items()
    }
    result_df = quantiles.with_group_median(
        table.withColumn("at", F.col("at") % 37), ["key"], "at"
    )
    assert result_df.count() == len(ROWS)
    assert set(collect_sorted_rows(result_df, "key", "rows", "median")) == expected


@pytest.mark.usefixtures("small_groups_are_heavy")
def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(8_000, numPartitions=8).select(
        F.lit("x").alias("key"), F.lit(0).alias("at")
    )
    numbered_df = ordering.with_row_number(duplicates_df, "row_no", ["at"], by=["key"])
    rows = numbered_df.select("row_no", F.spark_partition_id()).collect()
    assert sorted(row_no for row_no, _ in rows) == list(range(1, 8_001))
    assert max(Counter(partition_id for _, partition_id in rows).values()) <= 2_000


@pytest.mark.parametrize("trim_threshold", ["1000", "2"])
def test_top_per_group(spark, trim_threshold):
    df = create_local_dataframe(spark, ROWS, "key string, at int, value int")
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": trim_threshold}
    ):
        actual = set(
            collect_sorted_rows(
                ordering.top_per_group(df, ["key"], ["at"], 3), "key", "rank_no", "at"
            )
        )
    top_by_key = {
        key: [i for row_key, i, _ in ROWS if row_key == key][:3] for key in KEYS
    }
    assert actual == {
        (key, *ranked) for key in top_by_key for ranked in enumerate(top_by_key[key], 1)
    }


@pytest.mark.parametrize("k", [5, 1_000, 1_001])
def test_top_per_group_applies_partial_limit_before_final_shuffle(spark, k):
    df = spark.range(10_000).withColumn("key", F.col("id") % 3)
    plan = get_executed_plan(ordering.top_per_group(df, ["key"], ["id"], k))
    assert f"{k}, Partial" in plan or plan.count(f"<= {k})") == 2


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    rows = [
        (1, None, 9, "seed"),
        (1, 5, 1, "old"),
        (1, 5, 2, None),
        (2, None, None, "only"),
    ]
    df = create_local_dataframe(
        spark, rows, "key int, time int, serial int, `a.b` string"
    )
    assert (
        collect_sorted_rows(latest_per_key(df, ["key"], ["time", "serial"])) == rows[2:]
    )


def test_field_changes_on_map_column(spark):
    rows = [
        (1, 1, {"a": "x"}),
        (1, 2, {"a": "x", "b": "y"}),
        (1, 2, {"a": "x", "b": "y"}),
        (1, 3, None),
    ]
    versions_df = create_local_dataframe(
        spark, rows, "key int, time int, fields map<string, string>"
    )
    assert collect_sorted_rows(
        field_changes(versions_df, "fields", ["key"], ["time"])
    ) == [
        (1, 2, "b", None, "y"),
        (1, 3, "a", "x", None),
        (1, 3, "b", "y", None),
    ]
