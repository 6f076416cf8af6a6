"""Shared helpers for corpus operators: staging tables, document keys and skew handling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.session import (
    checkpoint,
    new_shared_path,
    settings,
    get_shuffle_partitions,
)

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
SAMPLED_ROWS_PER_PARTITION = 200


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the table is compact and
    supports column pruning, and its upstream shuffle files are released immediately.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, label)
    with settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a join key from the id and text hash, so rows with null or duplicate ids still match."""
    return F.struct(
        column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("digest")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def apply_edits(
    docs: DataFrame,
    edits: DataFrame,
    join_key: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``edits`` and set the columns that ``build_columns`` derives from each row's edit.

    The edit is null for unmatched rows. ``edits`` has one row per ``document`` and is the build
    side of a shuffle hash join, so the texts are shuffled once and never sorted.
    """
    edit_col = unique_column_name(docs, "edit")
    edit_structs = (
        staged(edits, "edits")
        .select(F.struct("*").alias(edit_col))
        .hint("shuffle_hash")
    )
    joined = docs.join(edit_structs, join_key == F.col(edit_col)["document"], "left")
    return joined.withColumns(dict(build_columns(F.col(edit_col)))).drop(edit_col)


def bounded_sample(df: DataFrame, size: int, *keys: Column | str) -> DataFrame:
    """Sample about ``size`` rows, never more, selected and ordered by a hash of ``keys``."""
    key_hash = F.xxhash64(*keys)
    fraction = size / max(df.count(), 1)
    return df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(size)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate from a sample which keys would fill more than half of a shuffle partition.

    The result is capped at twice the partition count, so it can be broadcast. Callers use it only
    to route rows, so a missed key affects performance but not correctness.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_PARTITION * n_partitions / max(df.count(), 1))
    key_counts = (
        df.select(*keys).sample(fraction=fraction, seed=0).groupBy(*keys).count()
    )
    hot_keys = key_counts.filter(
        2 * F.col("count") > SAMPLED_ROWS_PER_PARTITION
    ).orderBy(F.desc("count"))
    return checkpoint(hot_keys.limit(2 * n_partitions).select(*keys))


def skew_join(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Inner-join with a lookup table that has one row per key. Both sides should be staged.

    Rows with a hot key avoid the shuffle through a broadcast join with their few lookup entries.
    All other rows use a shuffle hash join.
    """
    hot_keys = F.broadcast(find_hot_keys(df, keys))
    broadcast_joined = df.join(
        F.broadcast(lookup.join(hot_keys, keys, "left_semi")), keys
    )
    shuffle_joined = df.join(hot_keys, keys, "left_anti").join(
        lookup.hint("shuffle_hash"), keys
    )
    return broadcast_joined.unionByName(shuffle_joined)
