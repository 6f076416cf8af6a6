"""Skew-aware joins that spread hot keys across tasks without dropping matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.operators.ordering import with_previous
from pricewright.operators.skew import GROUP, find_skewed_groups
from pricewright.session import checkpoint

SALT = "_salt"
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Per-row hash table overhead, in addition to the row's values.
ROW_OVERHEAD_BYTES = 64


def join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join on ``key``: m and n rows with the same key produce m * n, and nulls never match.

    Keys that would skew the output are salted: the larger side is split across tasks and the
    smaller side is replicated to each of them. The join key must be the only shared column.
    """
    left = left.filter(F.col(key).isNotNull())
    right = right.filter(F.col(key).isNotNull())
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(key).agg(
        F.count_if("is_left").alias("m"), F.count_if(~F.col("is_left")).alias("n")
    )
    m, n = F.col("m").cast("double"), F.col("n")
    skewed_keys = find_skewed_groups(key_counts, [key], weight=m * n + m + n)
    if skewed_keys is None:
        return left.join(right, key)
    salt_plan = key_counts.join(F.broadcast(_build_salt_plan(skewed_keys, key)), key)
    salt_plan = checkpoint(salt_plan.withColumn("_split_left", m >= n).drop("m", "n"))
    return _salted_join(left, right, key, salt_plan, "inner")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to a lookup with one row per key; ``how`` is 'inner', 'left' or 'left_semi'.

    The lookup is checkpointed and its size estimated. A small lookup is broadcast. A large one is
    shuffled, with the entries for hot keys replicated to as many tasks as their rows need.
    """
    lookup = checkpoint(lookup)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return rows.join(F.broadcast(lookup), key, how)
    skewed_keys = find_skewed_groups(rows, [key])
    if skewed_keys is None:
        return rows.join(lookup, key, how)
    return _salted_join(rows, lookup, key, _build_salt_plan(skewed_keys, key), how)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_order: Sequence[str],
) -> DataFrame:
    """Left-join each row to the latest right row in its group at or before its time.

    ``right_order`` starts with the right side's time column; further columns break ties. Both sides
    are unioned into one checkpointed timeline per group, so each is read once and no candidate
    pairs are generated.
    """
    right_time, *tie_breakers = right_order
    payload = [name for name in right.columns if name not in by]
    timeline = left.withColumn("_time", F.col(left_time)).unionByName(
        right.dropna(subset=[*by, right_time]).select(
            *by, F.col(right_time).alias("_time"), F.struct(*payload).alias("_right")
        ),
        allowMissingColumns=True,
    )
    right_row = F.col("_right")
    order = ["_time", right_row.isNull(), *[right_row[name] for name in tie_breakers]]
    matched = with_previous(checkpoint(timeline), "_match", right_row, order, by)
    return matched.filter(right_row.isNull()).select(*left.columns, "_match.*")


def _build_salt_plan(skewed_keys: DataFrame, key: str) -> DataFrame:
    return skewed_keys.select(
        F.col(GROUP)[key].alias(key),
        F.col("pieces").alias("_pieces"),
        F.lit(True).alias("_split_left"),
    )


def _salted_join(
    left: DataFrame, right: DataFrame, key: str, salt_plan: DataFrame, how: str
) -> DataFrame:
    """Join on key and salt. ``salt_plan`` has one row per skewed key, so it can be broadcast."""
    salt_plan = F.broadcast(salt_plan.withColumnRenamed(key, "_heavy_key"))

    def add_salt(df: DataFrame, is_split: Column) -> DataFrame:
        num_salts = F.coalesce("_pieces", F.lit(1))
        # The salt depends on a row's content and partition but not on its position, so a retried
        # task sends every row to the same shuffle partition.
        hashable_cols = [
            column(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_salts)
        salts = F.when(is_split, F.array(salt)).otherwise(
            F.sequence(F.lit(0), num_salts - 1)
        )
        joined = df.join(salt_plan, F.col(key).eqNullSafe(F.col("_heavy_key")), "left")
        return joined.withColumn(SALT, F.explode(salts)).drop(*salt_plan.columns)

    split_left = F.col("_split_left")
    return (
        add_salt(left, split_left)
        .join(add_salt(right, ~split_left), [key, SALT], how)
        .drop(SALT)
    )
