"""Detection of skewed groups that are too large for one task, so operators can split them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.session import get_shuffle_partitions, create_local_dataframe

# Session config for the size threshold at or below which a group is not worth splitting.
MIN_HEAVY_ROWS_SETTING = "spark.pricewright.minHeavyRows"
DEFAULT_MIN_HEAVY_ROWS = 20_000

GROUP = "_group"


def group_key(keys: Sequence[str]) -> Column:
    """Combine key columns into a non-null struct in which null keys compare as equal."""
    return F.struct(*keys)


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame | None:
    """Find the groups with more than one shuffle partition's share of the rows, or of ``weight``.

    Returns ``_group`` and ``pieces``, the number of tasks to split the group across, or None if no
    group is skewed. There are always fewer skewed groups than shuffle partitions, so the result is
    safe to broadcast.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    size_threshold = int(
        spark.conf.get(MIN_HEAVY_ROWS_SETTING, str(DEFAULT_MIN_HEAVY_ROWS))
    )
    size = F.count("*") if weight is None else F.sum(weight)
    group_sizes = df.groupBy(*keys).agg(size.alias("_size"))
    skew_ratio = (
        F.col("_size") * num_partitions / group_sizes.agg(F.sum("_size")).scalar()
    )
    skewed_groups = group_sizes.filter(
        (F.col("_size") > size_threshold) & (skew_ratio > 1)
    ).select(
        group_key(keys).alias(GROUP),
        F.least(2 * skew_ratio, F.lit(num_partitions)).cast("int").alias("pieces"),
    )
    rows = skewed_groups.collect()
    return create_local_dataframe(spark, rows, skewed_groups.schema) if rows else None


def route_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    process_regular: Callable[[DataFrame], DataFrame],
    process_skewed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply the costlier ``process_skewed`` to skewed groups and ``process_regular`` to the rest.

    ``df`` is read several times, so it should be checkpointed unless it is cheap to compute.
    """
    skewed_groups = find_skewed_groups(df, keys)
    if skewed_groups is None:
        return process_regular(df)
    is_skewed = group_key(keys) == F.col(GROUP)
    return process_regular(
        df.join(F.broadcast(skewed_groups), is_skewed, "left_anti")
    ).unionByName(
        process_skewed(df.join(F.broadcast(skewed_groups), is_skewed, "left_semi"))
    )
