"""Readers and writers for raw JSON dumps: JSON Lines files and single-array JSON files.

Reading has two steps. The first extracts each record as a JSON string into the ``record`` column,
alongside any source metadata columns. The second parses those strings into typed columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.functions.columns import deduplicate_names
from pricewright.functions.json_text import (
    ARRAY_START,
    extract_array_elements,
    is_delimiter_line,
    is_object_element,
    is_single_json_array,
    is_one_value,
    extract_object_text,
)
from pricewright.operators.ordering import with_row_number
from pricewright.session import checkpoint
from pricewright.sources.folders import listed_files
from pricewright.sources.json_schema import infer_schema


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_text``. Large files are split across tasks."""
    return spark.read.text(path).toDF("line_text")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, fetched_at, line_text, line_no`` (1-based)."""
    lines = spark.read.text(path).select(
        *_file_metadata_columns(),
        F.col("value").alias("line_text"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
    )
    numbered = with_row_number(lines, "line_no", ["place"], by=["file_name"]).drop(
        "place"
    )
    return numbered.withColumn("line_no", F.col("line_no").cast("int"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line_text`` as text files in a new directory, one line per row.

    Embedded line breaks are replaced with tabs, which are valid in the same positions in JSON.
    """
    text = F.col("line_text")
    for line_break in "\r\n":
        text = F.replace(text, F.lit(line_break), F.lit("\t"))
    lines.select(text).write.text(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read whole files as ``file_name, fetched_at, body``. Each file must fit in one task."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        *_file_metadata_columns(), F.col("content").cast("string").alias("body")
    )


def read_export_bodies(spark: SparkSession, exports: DataFrame | str) -> DataFrame:
    """Read a directory of files, or pass through a DataFrame with one file per row in ``body``."""
    return read_whole_files(spark, exports) if isinstance(exports, str) else exports


def _file_metadata_columns() -> list[Column]:
    mtime_utc = F.convert_timezone(
        None, F.lit("UTC"), F.col("_metadata.file_modification_time")
    )
    return [
        F.col("_metadata.file_path").alias("file_name"),
        mtime_utc.alias("fetched_at"),
    ]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind`` ('record', 'framing' or 'malformed') and, for records, ``record``.

    A record is a single JSON object, ignoring surrounding whitespace and one trailing comma. This
    covers JSON Lines as well as arrays written with one object per line.
    """
    line, record = F.col("line_text"), F.col("record")
    kind = (
        F.when(is_delimiter_line(line), "framing")
        .when(is_one_value(record), "record")
        .otherwise("malformed")
    )
    return (
        lines.withColumn("record", _evaluate_once(extract_object_text(line)))
        .withColumn("line_kind", _evaluate_once(kind))
        .withColumn("record", F.when(F.col("line_kind") == "record", record))
    )


def _evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, using a generator to block filter pushdown."""
    return F.explode(F.array(expr))


def line_records(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with ``record``, dropping framing and malformed lines."""
    records = classify_lines(lines).filter(F.col("line_kind") == "record")
    return records.drop("line_text", "line_kind")


def classify_bodies(bodies: DataFrame) -> DataFrame:
    """Explode the JSON array in ``body`` into one ``record_no`` (0-based), ``record`` per object.

    A body that is not a single valid array yields no records, even if it contains complete objects.
    It yields one row with an error ``reason`` instead; ``reason`` is null in all other rows. Each
    body is validated once.
    """
    body, reason = F.col("body"), F.col("reason")
    validation_error = (
        F.when(is_single_json_array(body), None)
        .when(body.isNull() | ~body.rlike(r"\S"), "empty")
        .when(body.rlike(ARRAY_START), "broken array")
        .otherwise("not an array")
    )
    elements = F.when(reason.isNull(), extract_array_elements(body))
    return (
        bodies.withColumn("reason", _evaluate_once(validation_error))
        .select("*", F.posexplode_outer(elements).alias("record_no", "record"))
        .drop("body")
        .filter(reason.isNotNull() | is_object_element(F.col("record")))
    )


def array_records(bodies: DataFrame) -> DataFrame:
    """Return the records extracted by ``classify_bodies``, excluding unreadable files."""
    return classify_bodies(bodies).filter(F.col("reason").isNull()).drop("reason")


def unreadable_files(classified: DataFrame, exports: DataFrame | str) -> DataFrame:
    """List the files in ``exports`` that ``classify_bodies`` rejected, with their ``reason``.

    If ``exports`` is a directory, this includes zero-byte files, which Spark's scan skips.
    """
    spark = classified.sparkSession
    files = read_export_bodies(spark, exports).drop("body")
    report = classified.filter(F.col("reason").isNotNull()).select(
        *files.columns, "reason"
    )
    if not isinstance(exports, str):
        return report
    listed = listed_files(files)
    location = F.regexp_replace("file_name", r"\A\w+:/+", "").alias("location")
    skipped = listed.select("*", location).join(
        files.select(location), "location", "left_anti"
    )
    empty_files = skipped.select("file_name", F.lit("empty").alias("reason"))
    return report.unionByName(empty_files, allowMissingColumns=True)


def parse_records(records: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse ``record`` into one column per field. Values that do not match their type become null.

    A field name that collides (case-insensitively) with an earlier field or a column of ``records``
    gets a numeric suffix.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    source_cols = [name for name in records.columns if name != "record"]
    # The generator ensures the JSON is parsed once, however many fields downstream filters use.
    parsed = records.select(
        *source_cols, F.inline(F.array(F.from_json("record", schema)))
    )
    return parsed.toDF(*deduplicate_names(parsed.columns))


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    hints: str | None = None,
) -> DataFrame:
    """Read files with one record per line, inferring the schema if none is given."""
    return _parse_with_schema(line_records(read_lines(spark, path)), schema, hints)


def read_json_arrays(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    hints: str | None = None,
) -> DataFrame:
    """Read files that each contain one JSON array, inferring the schema if none is given."""
    return _parse_with_schema(
        array_records(read_whole_files(spark, path)), schema, hints
    )


def _parse_with_schema(
    records: DataFrame, schema: StructType | str | None, hints: str | None
) -> DataFrame:
    if schema is None:
        records = checkpoint(records)
        schema = infer_schema(records, hints)
    return parse_records(records, schema)
