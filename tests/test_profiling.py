"""Tests for projections, data profiling, schema validation and sketches."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from pricewright import cards, cards_sql
from pricewright.operators import frequencies, profiling, projection, sketches
from pricewright.plans import catalog, profiles, quotes, vocabulary
from pricewright.schemas import PRICE_KEYS
from pricewright.session import create_local_dataframe
from tests.support import collect_sorted_rows, run_sql


@pytest.mark.parametrize(
    "kind", ["struct<a: string, `b.c`: string>", "map<string, string>"]
)
def test_structs_and_maps_flatten_and_profile_identically(spark, kind):
    rows = [(1, {"a": "", "b.c": "2"}), (2, {"a": "NaN"}), (3, {"a": None}), (4, None)]
    df = create_local_dataframe(spark, rows, f"id int, prices {kind}")
    flattened_df = projection.flatten(df, "prices", keep=["id"])
    assert flattened_df.columns == ["id", "a", "b.c"]
    assert collect_sorted_rows(
        projection.drop_empty_rows(flattened_df, ["a", "b.c"])
    ) == [(1, "", "2"), (2, "NaN", None)]
    profile_df = profiling.completeness(
        df, profiling.field_missing_conditions(df, "prices")
    )
    assert collect_sorted_rows(
        profile_df, "field_name", "rows", "missing", "empty_rows", "valid_pct"
    ) == [
        ("a", 4, 2, 2, 100.0),
        ("b.c", 4, 3, 2, 50.0),
    ]


def test_nan_counts_as_missing(spark):
    df = create_local_dataframe(
        spark, [(1.0, None), (math.nan, None), (None, None)], "x double, y int"
    )
    assert collect_sorted_rows(profiling.column_means(df, ["x", "y"])) == [
        ("x", 1, 2, 1.0),
        ("y", 0, 3, None),
    ]
    profile_df = profiling.completeness(
        df, profiling.column_missing_conditions(df, ["x", "y"])
    )
    assert collect_sorted_rows(profile_df, "missing", "empty_rows", "valid_pct") == [
        (2, 2, 100.0),
        (3, 2, 0.0),
    ]


def test_select_by_prefix_groups_columns_by_prefix(spark):
    df = create_local_dataframe(
        spark, [], "id int, b_1 int, `a_x.y` int, a_raw int, b_0 int, c int"
    )
    selected_df = projection.select_by_prefix(
        df, ["a_", "b_", "b"], exclude=["a_raw"], keep=["id"]
    )
    assert selected_df.columns == ["id", "a_x.y", "b_1", "b_0"]


def test_coverage_and_drift_include_kinds_without_terms(spark):
    df = create_local_dataframe(
        spark, [(["a", "a"], None)], "some array<string>, none array<string>"
    )
    terms_by_kind = {name: F.col(name) for name in df.columns}
    coverage_df = frequencies.frequent_term_coverage(
        frequencies.term_counts(df, terms_by_kind), list(terms_by_kind), [2, 3]
    )
    assert collect_sorted_rows(coverage_df) == [
        ("none", 2, 0, None),
        ("none", 3, 0, None),
        ("some", 2, 1, 100.0),
        ("some", 3, 0, 0.0),
    ]
    assert collect_sorted_rows(
        frequencies.term_drift(df.limit(0), df, terms_by_kind)
    ) == [
        ("none", 0, 0, 0, 0, None),
        ("some", 0, 2, 1, 2, None),
    ]


def test_profile_columns(spark, data_dir):
    table = run_sql(data_dir, "FROM cards")
    expected = set()
    for position, (name, values) in enumerate(table.to_pydict().items()):
        missing_count = sum(value is None or value != value for value in values)
        expected.add(
            (
                name,
                position,
                table.num_rows,
                missing_count,
                table.num_rows - missing_count,
            )
        )
    profile_df = profiles.profile_columns(spark, data_dir)
    assert set(collect_sorted_rows(profile_df.drop("data_type"))) == expected
    assert (
        dict(collect_sorted_rows(profile_df, "column_name", "data_type"))["keywords"]
        == "array<string>"
    )


@pytest.mark.parametrize(
    "name, replacement",
    [
        ("rarity", None),
        ("cmc", "'3'"),
        ("keywords", "array(1)"),
        ("prices", "struct('1' AS usd)"),
    ],
)
def test_validation_error_names_missing_or_mistyped_column(
    spark, tiny_dir, name, replacement
):
    invalid_df = cards.read_cards(spark, tiny_dir).drop(name)
    if replacement:
        invalid_df = invalid_df.withColumn(name, F.expr(replacement))
    with pytest.raises(ValueError, match=f"column '{name}'"):
        catalog.validate_catalog(invalid_df)


def test_validation_accepts_maps_in_place_of_structs(spark, awkward_dir):
    struct_df = cards.read_cards(spark, awkward_dir)
    map_df = struct_df.withColumns(
        {
            name: F.from_json(F.to_json(name), "map<string, string>")
            for name in ("prices", "legalities")
        }
    )
    assert collect_sorted_rows(catalog.validate_catalog(map_df)) == collect_sorted_rows(
        catalog.validate_catalog(struct_df)
    )


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    actual = quotes.approx_price_quantiles(spark, data_dir).collect()
    for key in PRICE_KEYS:
        price_expr = cards_sql.parse_finite_number(f"prices.{key}")
        sql = f"SELECT {price_expr} AS price FROM price_quotes WHERE price IS NOT NULL ORDER BY price"
        values = run_sql(data_dir, sql)["price"].to_pylist()
        rows = [row for row in actual if row.price_key == key]
        assert [row.pct for row in rows] == ([1, 25, 50, 75, 90, 99] if values else [])
        for row in rows:
            min_rank = bisect_left(values, row.price) + 1
            max_rank = bisect_right(values, row.price)
            tolerance = 0.001 * len(values) + 1
            assert row.value_count == len(values)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= row.pct * len(values) / 100
                <= max_rank + tolerance
            )


def test_approx_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    value = (F.col("id") * 7_919 % 2_000_000).cast("double")
    df = spark.range(2_000_000, numPartitions=6).select(value.alias("value"))
    result_df = sketches.approx_quantiles(
        df.withColumn("key", F.lit(1)), ["key"], "value", [1, 50, 99]
    )
    expected = {1: 20_000, 50: 1_000_000, 99: 1_980_000}
    assert dict(collect_sorted_rows(result_df, "pct", "value")) == pytest.approx(
        expected, abs=2_000
    )


def test_approx_distinct_profile_is_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""
        SELECT coalesce(rarity, '(all)'), kind, count(term), count(DISTINCT term) FROM (
            SELECT rarity, 'name' AS kind, name AS term FROM cards
            UNION ALL SELECT rarity, 'type_line', type_line FROM cards
            UNION ALL SELECT rarity, 'keyword', unnest(keywords) FROM cards
            UNION ALL SELECT rarity, 'rules_token', unnest({cards_sql.words("oracle_text")})
                FROM cards)
        GROUP BY kind, ROLLUP (rarity)""",
    )
    expected = {
        (rarity, kind): counts
        for rarity, kind, *counts in zip(*exact_counts.to_pydict().values())
    }
    actual = profiles.approx_distinct_profile(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        occurrences, distinct_count = expected[row.rarity, row.kind]
        assert (row.scope == "all") == (row.rarity == "(all)")
        assert row.occurrences == occurrences
        assert row.distinct_estimate == pytest.approx(distinct_count, rel=0.05)


def test_distinct_sketch_counts_empty_strings_but_not_nulls(spark):
    df = create_local_dataframe(
        spark,
        [("a", [""]), ("b", None), ("b", [None])],
        "key string, terms array<string>",
    )
    result_df = sketches.approx_distinct_terms(df, "key", {"term": F.col("terms")})
    assert set(
        collect_sorted_rows(result_df, "key", "occurrences", "distinct_estimate")
    ) == {
        ("a", 1, 1),
        ("b", 0, 0),
        (None, 1, 1),
    }


def test_approx_frequent_tokens_are_within_error_bounds(spark, data_dir):
    sql = f"SELECT unnest({cards_sql.words('oracle_text')}) AS token FROM cards"
    counts = run_sql(data_dir, sql).to_pandas().token.value_counts()
    total = counts.sum()
    actual = vocabulary.approx_frequent_tokens(spark, data_dir).collect()
    assert set(counts[counts >= 0.002 * total].index) <= {row.token for row in actual}
    for row in actual:
        assert row.total_tokens == total
        assert counts[row.token] >= 0.001 * total
        assert abs(row.estimate - counts[row.token]) <= 0.0005 * total


def test_frequent_terms_are_detected_when_long_tail_exceeds_sketch_capacity(spark):
    term = (
        F.when(F.col("id") % 50 < 2, F.col("id") % 50)
        .otherwise(F.col("id"))
        .cast("string")
    )
    df = spark.range(200_000, numPartitions=6)
    actual = dict(
        collect_sorted_rows(
            sketches.approx_frequent_terms(df, F.array(term), 0.015, 0.005),
            "term",
            "estimate",
        )
    )
    assert actual == pytest.approx({"0": 4_000, "1": 4_000}, abs=1_000)
    assert sketches.approx_frequent_terms(
        df.where("id < 0"), F.array(term), 0.015, 0.005
    ).isEmpty()
