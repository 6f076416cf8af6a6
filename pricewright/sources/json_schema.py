"""Schema inference and profiling over all JSON records, without sampling.

The functions take a DataFrame whose ``record`` column holds one JSON object per row. Fields are
exploded into rows and aggregated, so objects with dynamic keys do not overload a single task.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from pricewright.functions.columns import map_literal
from pricewright.session import checkpoint, settings, create_local_dataframe

ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
UNKNOWN = NullType()
MAX_FIELDS = 1_000
LEVELS_PER_PASS = 3

# Maps Spark variant types to JSON type names.
JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
}

# The key path to a nested value, where None denotes an array element.
Path = tuple[str | None, ...]
# Parent path -> child key -> observed variant types.
ObservedTypes = dict[Path, dict[str | None, set[str]]]


def materialize_variants(records: DataFrame) -> DataFrame:
    """Parse ``record`` into a variant and checkpoint it. Duplicate keys keep their last value."""
    with settings(records.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        return checkpoint(records.withColumn("record", F.try_parse_json("record")))


def profile_fields(variants: DataFrame) -> DataFrame:
    """Profile top-level fields from ``materialize_variants``: ``field_name, json_type, present``.

    Nulls are not counted. If a field has several non-null types, they are joined with '|'.
    """
    entries = variants.sparkSession.tvf.variant_explode(F.col("record").outer())
    json_type = F.nullif(_json_type(F.col("kind")), F.lit("null"))
    fields = (
        variants.select("record")
        .lateralJoin(entries)
        .withColumn("kind", _variant_type("value"))
    )
    type_counts = fields.groupBy(F.col("key").alias("field_name"), "kind").count()
    return type_counts.groupBy("field_name").agg(
        F.array_join(F.sort_array(F.collect_set(json_type)), "|").alias("json_type"),
        F.sum(F.when(json_type.isNull(), 0).otherwise(F.col("count"))).alias("present"),
    )


def path_counts(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the values at every nested path by JSON type: ``*by, path, json_type, occurrences``.

    Paths use dot notation, with ``[]`` for array elements.
    """
    segments = F.transform(
        "path", lambda key: F.coalesce(F.concat(F.lit("."), key), F.lit("[]"))
    )
    path = F.substr(F.array_join(segments, ""), F.lit(2)).alias("path")
    json_type = _json_type(F.col("kind")).alias("json_type")
    groups = _count_values(records, by).groupBy(*by, path, json_type)
    return groups.agg(F.sum("count").alias("occurrences"))


def infer_schema(
    records: DataFrame, hints: str | None = None, max_fields: int = MAX_FIELDS
) -> StructType:
    """Infer a schema that covers every field of every record.

    ``hints`` is DDL for fields with known types, so that one bad value cannot widen a whole column
    to string. In a hint, ``void`` leaves the type to be inferred, and a map keeps an object's keys
    out of the schema. Without a hint, a field with mixed types is read as a string.

    An object falls back to a map of strings, losing no values, if its keys are unusable as field
    names (such as both 'eur' and 'EUR') or would take the schema over ``max_fields``. Raises
    ``ValueError`` only if the top-level keys alone exceed ``max_fields``.
    """
    paths = checkpoint(_count_values(records).select("path", "kind").distinct())
    hint = StructType.fromDDL(hints) if hints else UNKNOWN
    return StructType(
        _resolve_fields(_collect_observed_types(paths, hint, max_fields), (), hint)
    )


def _variant_type(col_name: str) -> Column:
    return F.substring_index(
        F.substring_index(F.schema_of_variant(col_name), "<", 1), "(", 1
    )


def _json_type(variant_type: Column) -> Column:
    return map_literal(JSON_TYPES, "string")[variant_type]


def _count_values(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return partial counts of the values at any depth: ``*by, path, kind, count``."""
    spark = records.sparkSession
    root = F.array().cast("array<string>").alias("path")
    pending = records.select(
        *by, root, F.col("record").alias("rest"), F.lit(1).alias("count")
    )
    partial_counts = []
    with settings(spark, ALLOW_DUPLICATE_KEYS_CONF):
        while not partial_counts or not pending.isEmpty():
            branches = checkpoint(_count_branches(pending, by))
            partial_counts.append(branches.select(*by, F.inline("values"), "count"))
            pending = branches.filter(F.col("rest").isNotNull()).drop("values")
    return reduce(DataFrame.union, partial_counts)


def _count_branches(pending: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode the next nesting levels of the JSON in ``rest`` and count identical branches.

    To avoid double counting, a node is listed in ``values`` only on the branch that leads to its
    first descendant. If a branch ends in an object or array, that value is kept in ``rest`` for the
    next pass.
    """
    df = pending.withColumn("value", F.try_parse_json("rest")).drop("rest")
    levels = range(LEVELS_PER_PASS)
    for level in levels:
        entries = pending.sparkSession.tvf.variant_explode_outer(
            F.col("parent").outer()
        )
        exploded = df.withColumnRenamed("value", "parent").lateralJoin(entries)
        level_cols = {
            f"key{level}": F.col("key"),
            f"kind{level}": _variant_type("value"),
            "fork": F.when(F.col("pos") > 0, level).otherwise(
                F.col("fork") if level else 0
            ),
        }
        df = exploded.withColumns(level_cols).drop("parent", "pos", "key")

    keys, kinds = (
        [F.col(f"{name}{level}") for level in levels] for name in ("key", "kind")
    )
    remaining_json = F.when(
        kinds[-1].isin("OBJECT", "ARRAY"), F.to_json("value")
    ).alias("rest")
    branches = df.groupBy(*by, "path", *keys, *kinds, "fork", remaining_json)
    paths = [
        F.concat("path", F.array(*keys[: level + 1])).alias("path") for level in levels
    ]
    values = [
        F.when(
            kind.isNotNull() & (F.col("fork") <= level),
            F.struct(path, kind.alias("kind")),
        )
        for level, path, kind in zip(levels, paths, kinds)
    ]
    return branches.agg(F.sum("count").alias("count")).select(
        *by,
        paths[-1],
        "rest",
        "count",
        F.array_compact(F.array(*values)).alias("values"),
    )


def _collect_observed_types(
    paths: DataFrame, hint: DataType, max_fields: int
) -> ObservedTypes:
    """Collect observed types for paths that need inference, breadth-first and fewest keys first."""
    spark, path = paths.sparkSession, F.col("path")
    entries = paths.select(
        F.slice(path, 1, F.size(path) - 1), F.element_at(path, -1), "kind"
    )
    entries = entries.toDF("parent", "key", "kind")

    def get_children(parents: Sequence[Path]) -> DataFrame:
        parents_df = create_local_dataframe(spark, zip(parents), "parent array<string>")
        return entries.join(F.broadcast(parents_df), "parent")

    observed, parents, field_budget = (
        defaultdict(lambda: defaultdict(set)),
        [()],
        max_fields,
    )
    while parents:
        widths = (
            get_children(parents)
            .groupBy("parent")
            .agg(F.count_distinct("key").alias("width"))
        )
        selected_parents = []
        for parent, width in widths.orderBy("width", "parent").collect():
            if width <= field_budget:
                selected_parents.append(tuple(parent))
                field_budget -= width
            elif not parent:
                raise ValueError(
                    f"the records have more than {max_fields} keys; declare a schema"
                )
        for parent, key, kind in get_children(selected_parents).collect():
            observed[tuple(parent)][key].add(kind)
        parents = [
            (*parent, key)
            for parent in selected_parents
            for key, kinds in observed[parent].items()
            if kinds & {"OBJECT", "ARRAY"} and _needs_inference(hint, (*parent, key))
        ]
    return observed


def _needs_inference(hint: DataType, path: Path) -> bool:
    for key in path:
        field_hints = {
            field.name: field.dataType for field in getattr(hint, "fields", [])
        }
        hint = field_hints.get(key, getattr(hint, "elementType", UNKNOWN))
    return isinstance(hint, (NullType, StructType, ArrayType))


def _resolve_type(observed: ObservedTypes, path: Path, hint: DataType) -> DataType:
    """Resolve the Spark type at ``path`` from the observed types and the schema hint."""
    kinds = (
        observed[path[:-1]].get(path[-1], set()) - {"VOID"}
        if hint == UNKNOWN
        else set()
    )
    if isinstance(hint, StructType) or kinds == {"OBJECT"}:
        fields = _resolve_fields(observed, path, hint)
        if fields and len({field.name.lower() for field in fields}) == len(fields):
            return StructType(fields)
        return MapType(StringType(), StringType())
    if isinstance(hint, ArrayType) or kinds == {"ARRAY"}:
        return ArrayType(
            _resolve_type(
                observed, (*path, None), getattr(hint, "elementType", UNKNOWN)
            )
        )
    if hint != UNKNOWN:
        return hint
    if {JSON_TYPES[kind] for kind in kinds} == {"number"}:
        return LongType() if kinds == {"BIGINT"} else DoubleType()
    return BooleanType() if kinds == {"BOOLEAN"} else StringType()


def _resolve_fields(
    observed: ObservedTypes, path: Path, hint: DataType
) -> list[StructField]:
    field_hints = {field.name: field.dataType for field in getattr(hint, "fields", [])}
    observed_keys = sorted(key for key in observed[path] if key is not None)
    return [
        StructField(
            name, _resolve_type(observed, (*path, name), field_hints.get(name, UNKNOWN))
        )
        for name in dict.fromkeys([*field_hints, *observed_keys])
    ]
