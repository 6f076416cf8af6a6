"""Column profiling and completeness metrics. Each profile covers all its columns in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import (
    all_of,
    column,
    array_literal,
    field,
    is_missing,
)
from pricewright.functions.numbers import percent
from pricewright.operators.projection import field_names


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: ``column_name, column_no, data_type, row_count, missing, present``."""
    totals = df.agg(
        F.count("*").alias("row_count"),
        _count_matches([is_missing(df, name) for name in df.columns]).alias("gaps"),
    )
    column_index = F.col("column_no")
    return totals.select(
        "row_count", F.posexplode("gaps").alias("column_no", "missing")
    ).select(
        array_literal(df.columns)[column_index].alias("column_name"),
        "column_no",
        array_literal(dtype for _, dtype in df.dtypes)[column_index].alias("data_type"),
        "row_count",
        "missing",
        (F.col("row_count") - F.col("missing")).alias("present"),
    )


def column_means(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Average numeric columns, ignoring nulls and NaNs: ``column_name, present, missing, mean``."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(~is_missing(df, name)).alias("present"),
            F.count_if(is_missing(df, name)).alias("missing"),
            F.avg(F.when(~is_missing(df, name), column(name))).alias("mean"),
        )
        for name in names
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def completeness(
    df: DataFrame, missing_conditions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count missing values per field, given a non-nullable missing-value condition for each.

    Returns one row per group and ``field_name``, with these columns:

    - ``rows``: the number of rows in the group
    - ``missing``: the number of rows where this field is missing
    - ``empty_rows``: the number of rows where every field is missing
    - ``valid_pct``: the percentage of non-empty rows that have this field; null if all are empty
    """
    totals = df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.count_if(all_of(missing_conditions.values())).alias("empty_rows"),
        _count_matches(list(missing_conditions.values())).alias("gaps"),
    )
    per_field = F.explode(F.map_from_arrays(array_literal(missing_conditions), "gaps"))
    row_count = F.col("rows")
    return (
        totals.select("*", per_field.alias("field_name", "missing"))
        .drop("gaps")
        .withColumn(
            "valid_pct",
            percent(row_count - F.col("missing"), row_count - F.col("empty_rows")),
        )
    )


def column_missing_conditions(df: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Build ``completeness`` conditions that flag null or NaN in top-level columns."""
    return {name: is_missing(df, name) for name in names}


def field_missing_conditions(df: DataFrame, nested_col: str) -> dict[str, Column]:
    """Build ``completeness`` conditions that flag each null or absent field of a struct or map."""
    return {
        name: field(df, nested_col, name).isNull()
        for name in field_names(df, nested_col)
    }


def _count_matches(conditions: Sequence[Column]) -> Column:
    return F.array(*map(F.count_if, conditions)).cast("array<bigint>")
