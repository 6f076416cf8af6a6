"""Deduplication and change detection for tables with multiple versions of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column, array_literal, field
from pricewright.operators.ordering import with_previous
from pricewright.operators.projection import field_names
from pricewright.session import checkpoint


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the ``order`` columns; nulls sort lowest.

    Uses an aggregation, so every task reduces a hot key to one row before the shuffle.
    """
    payload = F.struct(*[column(name) for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(F.max_by(payload, F.struct(*order)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*map(column, df.columns))


def field_changes(
    versions: DataFrame, nested_col: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """List the fields of a struct or map column that differ from the key's previous version.

    Replaces ``nested_col`` with ``field_name, old_value, new_value``. Fields are compared with
    null-safe equality. A key's first version and unchanged versions produce no rows.
    """
    names = field_names(versions, nested_col)
    values = F.array(*[field(versions, nested_col, name) for name in names])
    version_pairs = with_previous(
        checkpoint(versions.withColumn("new_value", values).drop(nested_col)),
        "old_value",
        F.col("new_value"),
        order,
        keys,
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    passthrough_cols = [column(name) for name in versions.columns if name != nested_col]
    return (
        version_pairs.filter(old_value != new_value)
        .withColumn("field_name", array_literal(names))
        .select(
            *passthrough_cols,
            F.inline(F.arrays_zip("field_name", "old_value", "new_value"))
        )
        .filter(~old_value.eqNullSafe(new_value))
    )
