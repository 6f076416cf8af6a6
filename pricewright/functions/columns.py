"""Null-safe helpers for columns, arrays, and struct and map fields."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, MapType, StructField, StructType


def column(name: str) -> Column:
    """Return a top-level column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(df: DataFrame, name: str) -> Column:
    """Check whether a column is null or, for floating-point types, NaN."""
    value = column(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def field(df: DataFrame, name: str, key: str) -> Column:
    """Return one field of a struct or map column, or null if there is no such field."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, MapType):
        return column(name)[key]
    if key not in data_type.names:
        return F.lit(None).cast("string")
    names = deduplicate_names(data_type.names)
    if names == data_type.names:
        return column(name)[key]
    # Spark resolves struct fields case-insensitively, so 'eur' and 'EUR' are ambiguous.
    # A cast works around this by renaming the fields by position.
    renamed = StructType(
        [StructField(new, old.dataType) for new, old in zip(names, data_type)]
    )
    return column(name).cast(renamed)[names[data_type.names.index(key)]]


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Append _2, _3, etc. to names that collide case-insensitively with an earlier name."""
    reserved = {name.lower() for name in names}
    unique_names = {}
    for name in names:
        if name.lower() in unique_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in reserved
            )
            reserved.add(name.lower())
        unique_names[name.lower()] = name
    return list(unique_names.values())


def coalesce_to_empty_array(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def contains_value(values: Column, value: str) -> Column:
    """Check whether an array contains a value; never null, even for null arrays or elements."""
    return F.coalesce(F.array_contains(values, value), F.lit(False))


def contains_none(values: Column, search_values: Iterable[str]) -> Column:
    """Check whether an array contains none of ``search_values``; never null."""
    return ~F.arrays_overlap(values, array_literal(search_values)).eqNullSafe(True)


def tagged_terms(terms_by_tag: Mapping[str, Column]) -> Column:
    """Merge term arrays into one array of distinct, non-null ``tag:term`` strings."""

    def prefix_terms(tag: str) -> Column:
        return F.transform(
            coalesce_to_empty_array(terms_by_tag[tag]),
            lambda term: F.concat(F.lit(f"{tag}:"), term),
        )

    return F.array_distinct(F.array_compact(F.concat(*map(prefix_terms, terms_by_tag))))


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build an array from a single literal, which keeps query planning cheap for long arrays."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a map with string keys from a single literal."""
    return F.from_json(F.lit(json.dumps(entries)), f"map<string, {value_type}>")


def unpivot_columns(columns: Mapping[object, Column]) -> Column:
    """Unpivot columns into (label, value) rows so that they are all read in a single scan."""
    stack_args = [
        arg for label, value in columns.items() for arg in (F.lit(label), value)
    ]
    return F.stack(F.lit(len(columns)), *stack_args)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))
