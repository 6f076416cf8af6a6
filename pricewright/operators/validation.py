"""Schema validation and row-level data quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    NumericType,
    StructType,
)

from pricewright.functions.columns import all_of


def require_columns(df: DataFrame, expected_schema: str) -> None:
    """Raise a ValueError listing every expected column that is missing or has the wrong type.

    ``expected_schema`` is a DDL string. Numeric types are interchangeable, as are structs and maps
    with compatible value types. A struct may have extra fields, and ``void`` accepts any type.
    """
    errors = []
    for expected in StructType.fromDDL(expected_schema):
        if expected.name not in df.columns:
            errors.append(f"column {expected.name!r} is absent")
        elif not _is_compatible_type(
            actual := df.schema[expected.name].dataType, expected.dataType
        ):
            errors.append(
                f"column {expected.name!r} is {actual.simpleString()},"
                f" not {expected.dataType.simpleString()}"
            )
    if errors:
        raise ValueError("; ".join(errors))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    match expected, actual:
        case (NullType(), _) | (NumericType(), NumericType()):
            return True
        case ArrayType(), ArrayType():
            return _is_compatible_type(actual.elementType, expected.elementType)
        case MapType(), MapType():
            return _is_compatible_type(actual.valueType, expected.valueType)
        case MapType(), StructType():
            return all(
                _is_compatible_type(field.dataType, expected.valueType)
                for field in actual
            )
        case StructType(), MapType():
            return all(
                _is_compatible_type(actual.valueType, field.dataType)
                for field in expected
            )
        case StructType(), StructType():
            return all(
                field.name in actual.names
                and _is_compatible_type(actual[field.name].dataType, field.dataType)
                for field in expected
            )
    return actual == expected


def count_rule_violations(
    df: DataFrame, violation_conditions: Mapping[str, Column], key: str
) -> DataFrame:
    """Count the rows that violate each rule, in one pass: ``rule_name, violations, first_id``."""
    violation_flags = df.select(
        key,
        *[condition.alias(name) for name, condition in violation_conditions.items()],
    )
    summaries = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(name).alias("violations"),
            F.min(F.when(F.col(name), F.col(key))).alias("first_id"),
        )
        for name in violation_conditions
    ]
    return violation_flags.agg(F.array(*summaries).alias("rules")).select(
        F.inline("rules")
    )


def count_uniqueness_violations(
    df: DataFrame, rule_name: str, unique_col: str, key: str
) -> DataFrame:
    """Count rows with a duplicated non-null value, in the ``count_rule_violations`` schema."""
    groups = df.filter(F.col(unique_col).isNotNull()).groupBy(unique_col)
    value_counts = groups.agg(F.count("*").alias("rows"), F.min(key).alias("first_id"))
    return value_counts.filter(F.col("rows") > 1).agg(
        F.lit(rule_name).alias("rule_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"),
        F.min("first_id").alias("first_id"),
    )


def filter_funnel(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows each filter condition removes; null is treated as false, as in a filter.

    Returns one row per ``step_no`` and ``rule_name``, counting the rows ``failing`` this rule,
    those ``failing_only`` this rule, and those ``remaining`` after this and all earlier rules.
    """
    names = list(conditions)
    pass_flags = df.select(
        *[
            condition.eqNullSafe(True).alias(name)
            for name, condition in conditions.items()
        ]
    )
    passed = [F.col(name) for name in names]
    steps = [
        F.struct(
            F.lit(i + 1).alias("step_no"),
            F.lit(name).alias("rule_name"),
            F.count_if(~passed[i]).alias("failing"),
            F.count_if(~passed[i] & all_of(passed[:i] + passed[i + 1 :])).alias(
                "failing_only"
            ),
            F.count_if(all_of(passed[: i + 1])).alias("remaining"),
        )
        for i, name in enumerate(names)
    ]
    return pass_flags.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))
