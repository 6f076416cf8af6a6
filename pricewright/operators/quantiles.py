"""Exact quantiles for groups of any size.

Uses the nearest-rank method: percentile ``p`` of n ascending values is the value at 1-based rank
``ceil(p * n / 100)``, with no interpolation. Values must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.operators.ordering import with_running_totals
from pricewright.operators.skew import GROUP, route_by_group_size, group_key
from pricewright.session import checkpoint


def describe_histogram(
    histogram: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Summarize a ``*by, value_col, count`` histogram by group: ``rows, mean, min, p<N>..., max``."""
    histogram = checkpoint(histogram.select(*by, value_col, "count"))
    # Add each group's size as a null-valued row that sorts first. The running total then propagates
    # it to the other rows, which avoids a join on the group key.
    group_sizes = histogram.groupBy(*by).agg(F.sum("count").alias("size"))
    cumulative = with_running_totals(
        histogram.unionByName(group_sizes, allowMissingColumns=True),
        {"up_to": F.coalesce("count", F.lit(0)), "rows": F.coalesce("size", F.lit(0))},
        order=[F.asc_nulls_first(value_col)],
        by=by,
    )
    quantiles = [
        F.min(
            F.when(F.col("up_to") * 100 >= F.col("rows") * p, F.col(value_col))
        ).alias(f"p{p}")
        for p in percentiles
    ]
    return cumulative.groupBy(*by).agg(
        F.sum("count").alias("rows"),
        (F.sum(F.col(value_col) * F.col("count")) / F.sum("count")).alias("mean"),
        F.min(value_col).alias("min"),
        *quantiles,
        F.max(value_col).alias("max"),
    )


def with_group_median(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add the group's row count (``rows``) and ``median`` to each row."""

    def process_regular(regular_df: DataFrame) -> DataFrame:
        ordered_window = Window.partitionBy(*by).orderBy(value_col)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = regular_df.withColumns(
            {
                "_place": F.row_number().over(ordered_window),
                "rows": F.count("*").over(full_window),
            }
        )
        upper_half = F.when(F.col("_place") >= F.col("rows") / 2, F.col(value_col))
        return ranked.withColumn("median", F.min(upper_half).over(full_window)).drop(
            "_place"
        )

    def process_skewed(skewed_df: DataFrame) -> DataFrame:
        group_stats = describe_histogram(
            skewed_df.groupBy(*by, value_col).count(), by, value_col, [50]
        )
        medians = group_stats.select(
            group_key(by).alias(GROUP), "rows", F.col("p50").alias("median")
        )
        # Safe to broadcast: there are fewer skewed groups than shuffle partitions.
        return skewed_df.join(F.broadcast(medians), group_key(by) == F.col(GROUP)).drop(
            GROUP
        )

    return route_by_group_size(df, by, process_regular, process_skewed)
