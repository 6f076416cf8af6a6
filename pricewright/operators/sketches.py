"""Approximate aggregations using sketches whose size is fixed regardless of input size.

Each scan task builds one sketch per group. To avoid merging them all in a single task, they are
merged in two stages: first within buckets, then across buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pricewright.functions.columns import array_literal, unpivot_columns

# Keeping this many values per KLL level limits a quantile's rank error to about 0.02%.
QUANTILE_SKETCH_SIZE = 16_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_REGISTER_BITS = 14
MERGE_BUCKETS = 256


def _group_by_merge_bucket(df: DataFrame, *by: str) -> GroupedData:
    return df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        *by, "_lane"
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of a double column, ignoring nulls: ``*by, pct, value_count, value_col``."""
    sketches = _group_by_merge_bucket(df, *by).agg(
        F.count(value_col).alias("value_count"),
        F.kll_sketch_agg_double(value_col, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    fractions = F.lit([p / 100 for p in percentiles])
    summaries = (
        sketches.filter(F.col("value_count") > 0)
        .groupBy(*by)
        .agg(
            F.sum("value_count").alias("value_count"),
            F.kll_sketch_get_quantile_double(merged, fractions).alias("estimates"),
        )
    )
    per_percentile = F.explode(
        F.map_from_arrays(array_literal(percentiles, "int"), "estimates")
    )
    quantiles = summaries.select("*", per_percentile.alias("pct", value_col))
    return quantiles.select(*by, "pct", "value_count", value_col)


def approx_distinct_terms(
    df: DataFrame, by: str, kinds: Mapping[str, Column]
) -> DataFrame:
    """Estimate the number of distinct terms of each kind, per group and across all groups.

    Returns ``by, kind, is_total, occurrences, distinct_estimate``. Totals are computed by merging
    the per-group sketches, so the data is read once.
    """
    terms = df.select(by, unpivot_columns(kinds).alias("kind", "terms")).select(
        by, "kind", F.explode_outer("terms").alias("term")
    )
    # Hash the terms first: the sketch ignores empty strings, which are valid values here.
    hashed = F.when(F.col("term").isNotNull(), F.xxhash64("term"))
    sketches = _group_by_merge_bucket(terms, by, "kind").agg(
        F.count("term").alias("occurrences"),
        F.hll_sketch_agg(hashed, DISTINCT_REGISTER_BITS).alias("sketch"),
    )
    return sketches.groupingSets([[by, "kind"], ["kind"]], by, "kind").agg(
        (F.grouping(by) == 1).alias("is_total"),
        F.sum("occurrences").alias("occurrences"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def approx_frequent_terms(
    df: DataFrame, terms: Column, min_share: float, error: float
) -> DataFrame:
    """Find terms with an estimated share of at least ``min_share``: ``term, estimate, total``.

    Each estimate is within ``error * total`` of the true count, and ``total`` is exact. Only
    sketches are shuffled, never the long tail of rare terms.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    # The sketch's error is at most 3.5 * total / capacity.
    capacity = round(3.5 / error)
    max_terms = round(1 / min_share) + 1
    occurrences = df.select(F.explode(terms).alias("term")).filter(
        F.col("term").isNotNull()
    )
    sketches = _group_by_merge_bucket(occurrences).agg(
        F.expr(f"approx_top_k_accumulate(term, {capacity})").alias("sketch"),
        F.count("*").alias("total"),
    )
    # Group by a constant so that empty input returns no rows instead of failing on an empty merge.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged.select(
            "total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_terms})"))
        )
        .filter(F.col("count") >= F.col("total") * min_share)
        .select(F.col("item").alias("term"), F.col("count").alias("estimate"), "total")
    )
