"""Column selection, row filtering and flattening of nested fields."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.functions.columns import all_of, column, field, is_missing
from pricewright.functions.numbers import finite_number
from pricewright.functions.text import matches_ignore_case

MAX_FIELDS = 10_000


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by exact name, in the given order."""
    return df.select(*map(column, names))


def select_by_prefix(
    df: DataFrame,
    prefixes: Sequence[str],
    exclude: Collection[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, then the columns matching each prefix in schema order."""
    matching_cols = [
        name
        for prefix in prefixes
        for name in df.columns
        if name.startswith(prefix) and name not in exclude
    ]
    return select_columns(df, list(dict.fromkeys([*keep, *matching_cols])))


def filter_matching(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """Keep rows where the column matches the pattern anywhere, ignoring case; nulls never match."""
    return df.filter(matches_ignore_case(column(name), pattern))


def field_names(
    df: DataFrame, nested_col: str, max_fields: int = MAX_FIELDS
) -> list[str]:
    """Return a struct column's field names in schema order, or a map column's sorted keys.

    Raises ValueError for a map with more than ``max_fields`` keys; explode it into rows instead.
    """
    data_type = df.schema[nested_col].dataType
    if isinstance(data_type, StructType):
        return data_type.fieldNames()
    keys = df.select(F.explode(F.map_keys(column(nested_col))).alias("key")).distinct()
    key_rows = keys.orderBy("key").take(max_fields + 1)
    if len(key_rows) > max_fields:
        raise ValueError(f"column {nested_col!r} has more than {max_fields} keys")
    return [row.key for row in key_rows]


def flatten(
    df: DataFrame,
    nested_col: str,
    keep: Sequence[str] = (),
    drop_empty: bool = False,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Flatten a struct or map column into one column per field, after the ``keep`` columns.

    ``drop_empty`` drops rows where every field is null.
    """
    fields = {
        name: field(df, nested_col, name)
        for name in field_names(df, nested_col, max_fields)
    }
    if drop_empty:
        df = df.filter(~all_of(value.isNull() for value in fields.values()))
    return df.select(
        *map(column, keep), *[value.alias(name) for name, value in fields.items()]
    )


def drop_empty_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows where all of the named columns are missing."""
    return df.filter(~all_of(is_missing(df, name) for name in names))


def with_nested_number(
    df: DataFrame, name: str, nested_col: str, key: str
) -> DataFrame:
    """Add a column parsing a struct or map's string field as a finite number, or null if invalid."""
    return df.withColumn(name, finite_number(column(nested_col)[key]))


def nested_numbers(
    df: DataFrame, nested_col: str, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse a nested string field into a numeric column, dropping rows with no finite number."""
    parsed = df.select(
        *map(column, keep), finite_number(field(df, nested_col, key)).alias(key)
    )
    return parsed.filter(column(key).isNotNull())
