"""Window calculations that stay parallel when group sizes are skewed.

A plain window sends each group to one task. Here, skewed groups are instead range-partitioned into
ordered slices. Each slice is processed independently, then adjusted by an aggregate of the
preceding slices (the carry).
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricewright.functions.columns import array_literal
from pricewright.operators.skew import GROUP, route_by_group_size, group_key
from pricewright.session import checkpoint, get_shuffle_partitions

Order = Sequence[Column | str]

SLICE = "_slice"
POSITION = "_place"
CARRY = "_carry"
SOURCE = "_source"

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
POSITION_BITS = 33


def with_row_number(
    df: DataFrame, name: str, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or within groups."""
    if by:
        return with_running_totals(df, {name: F.lit(1)}, order, by)
    sliced = _slice(df, order)
    slice_sizes = dict(sliced.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))), initial=1
    )
    row_number = array_literal(offsets, "bigint")[F.col(SLICE)] + F.col(POSITION)
    return sliced.withColumn(name, row_number).drop(SLICE, POSITION)


def with_running_totals(
    df: DataFrame, values: Mapping[str, Column], order: Order, by: Sequence[str]
) -> DataFrame:
    """Add a per-group running total of each non-null value, including the current row."""

    def process_regular(regular_df: DataFrame) -> DataFrame:
        window = _cumulative_window(0, by, order)
        return regular_df.withColumns(
            {name: F.sum(value).over(window) for name, value in values.items()}
        )

    def process_skewed(skewed_df: DataFrame) -> DataFrame:
        sliced = _slice_with_carry(
            skewed_df,
            by,
            order,
            summary=F.struct(
                *[F.sum(value).alias(name) for name, value in values.items()]
            ),
            combine=lambda sums, preceding_window: F.struct(
                *[
                    F.sum(sums[name]).over(preceding_window).alias(name)
                    for name in values
                ]
            ),
        )
        window = _cumulative_window(0, [SLICE, *by], [POSITION])
        totals = {
            name: F.sum(value).over(window) + F.coalesce(F.col(CARRY)[name], F.lit(0))
            for name, value in values.items()
        }
        return sliced.withColumns(totals).drop(SLICE, POSITION, CARRY)

    return route_by_group_size(df, by, process_regular, process_skewed)


def with_previous(
    df: DataFrame, name: str, value: Column, order: Order, by: Sequence[str]
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows in the group."""

    def process_regular(regular_df: DataFrame) -> DataFrame:
        return regular_df.withColumn(
            name, _last_non_null(value, _cumulative_window(-1, by, order))
        )

    def process_skewed(skewed_df: DataFrame) -> DataFrame:
        summary = F.max_by(value, F.when(value.isNotNull(), F.col(POSITION)))
        sliced = _slice_with_carry(
            skewed_df, by, order, summary, combine=_last_non_null
        )
        previous = F.coalesce(
            _last_non_null(value, _cumulative_window(-1, [SLICE, *by], [POSITION])),
            F.col(CARRY),
        )
        return sliced.withColumn(name, previous).drop(SLICE, POSITION, CARRY)

    return route_by_group_size(df, by, process_regular, process_skewed)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    k: int | Column,
    name: str = "rank_no",
) -> DataFrame:
    """Rank and keep the top ``k`` rows per group. Each task emits at most ``k`` rows per group."""

    def keep_top_k(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn(name, rank).filter(F.col(name) <= k)

    # Spark applies the group limit before the shuffle only for a constant k up to this threshold.
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if isinstance(k, Column) or k > threshold:
        df = keep_top_k(
            df.withColumn(SOURCE, F.spark_partition_id()), [*by, SOURCE]
        ).drop(SOURCE)
    return keep_top_k(df, by)


def _cumulative_window(offset: int, by: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, offset)
    )


def _last_non_null(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(window)


def _slice(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition into balanced, sorted slices, adding each row's slice and 0-based position.

    Ties are broken by source partition, so even heavily duplicated rows are spread out. The
    checkpoint fixes the sampled range boundaries, which must be the same for all downstream reads.
    """
    partitioned = df.withColumn(SOURCE, F.spark_partition_id()).repartitionByRange(
        *order, SOURCE
    )
    position_cols = {
        SLICE: F.spark_partition_id(),
        POSITION: F.monotonically_increasing_id().bitwiseAND(2**POSITION_BITS - 1),
    }
    return checkpoint(
        partitioned.sortWithinPartitions(*order).withColumns(position_cols).drop(SOURCE)
    )


def _slice_with_carry(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    summary: Column,
    combine: Callable[[Column, WindowSpec], Column],
) -> DataFrame:
    """Slice skewed groups and add to each row the combined summary of its group's earlier slices.

    Groups are contiguous, so the number of summaries is less than slices plus skewed groups.
    Both are bounded by the number of shuffle partitions, which makes the broadcast safe.
    """
    sliced = _slice(df, [*by, *order]).withColumn(GROUP, group_key(by))
    summaries = sliced.groupBy(GROUP, SLICE).agg(summary.alias(CARRY))
    carries = summaries.withColumn(
        CARRY, combine(F.col(CARRY), _cumulative_window(-1, [GROUP], [SLICE]))
    )
    partitioned_by_slice = sliced.repartitionById(
        get_shuffle_partitions(df.sparkSession), SLICE
    )
    return partitioned_by_slice.join(F.broadcast(carries), [GROUP, SLICE], "left").drop(
        GROUP
    )
