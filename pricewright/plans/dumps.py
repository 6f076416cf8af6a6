"""Reading, profiling and loading raw JSON dumps of cards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import field
from pricewright.operators.history import latest_per_key
from pricewright.schemas import RECORD_TYPES, record_schema, with_numeric_cost
from pricewright.session import checkpoint, run_concurrently, new_shared_path, spread
from pricewright.sources import json_dumps
from pricewright.sources.json_schema import infer_schema, path_counts
from pricewright.sources.keyed_table import KeyedTable
from pricewright.sources.reports import write_report, write_reports
from pricewright.sources.staging import ROW_ADDRESS_COLUMNS, filter_by_address, staged
from pricewright.sources.tables import read_table

# Known field types, used as hints for schema inference. Card faces may have arbitrary fields.
RECORD_HINTS = record_schema(card_faces="array<void>")
# Read schema for the scans. Card faces are only counted, so their contents do not matter.
SUMMARY_RECORD = record_schema(
    *"id name type_line digital cmc power edhrec_rank rarity".split(),
    *"prices legalities keywords card_faces".split(),
    prices="struct<eur: string>",
    legalities="struct<ranked: string>",
    card_faces="array<string>",
)
# Deduplication order: for each card, the line that sorts last by these columns is loaded.
LINE_ORDER = ("fetched_at", "line_id", "file_name")


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the line-delimited dumps from text files into typed rows using an explicit schema."""
    dump_dir = unpack_dump_lines(spark, data_dir)
    records = with_numeric_cost(
        json_dumps.read_json_lines(spark, dump_dir, SUMMARY_RECORD)
    )
    return records.select(*_summary_columns(records))


def unpack_dump_lines(spark: SparkSession, data_dir: str) -> str:
    """Write the archived dump lines as text files to a shared directory and return its path."""
    dump_dir = new_shared_path(spark, "dump")
    json_dumps.write_lines(spread(read_table(spark, data_dir, "dump_lines")), dump_dir)
    return dump_dir


def scan_json_array(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the JSON array dumps into typed rows and write ``unreadable_files`` to ``output``."""
    files = spread(read_table(spark, data_dir, "dump_files"))
    classified = json_dumps.classify_bodies(files)
    records = checkpoint(json_dumps.parse_records(classified, SUMMARY_RECORD))
    output = output or new_shared_path(spark, "scan")
    write_report(
        f"{output}/unreadable_files", json_dumps.unreadable_files(records, files)
    )
    valid_records = with_numeric_cost(records.filter(F.col("reason").isNull()))
    return valid_records.select("file_id", *_summary_columns(records))


def convert_exports(
    spark: SparkSession, export_dir: str, output: str
) -> dict[str, DataFrame]:
    """Convert JSON array files to a ``records`` table with all fields and ``unreadable_files``."""
    classified = checkpoint(
        json_dumps.classify_bodies(json_dumps.read_whole_files(spark, export_dir))
    )
    valid_json = classified.filter(F.col("reason").isNull()).drop("reason")
    records = json_dumps.parse_records(
        valid_json, infer_schema(valid_json, RECORD_HINTS)
    )
    tables = {
        "records": with_numeric_cost(records),
        "unreadable_files": json_dumps.unreadable_files(classified, export_dir),
    }
    return write_reports(output, tables)


def _summary_columns(records: DataFrame) -> list[Column | str]:
    return [
        *[
            "id",
            "name",
            "type_line",
            "digital",
            "cmc",
            "power",
            "edhrec_rank",
            "rarity",
        ],
        field(records, "prices", "eur").alias("eur"),
        field(records, "legalities", "ranked").alias("ranked"),
        F.array_size("keywords").alias("keyword_count"),
        F.array_size("card_faces").alias("face_count"),
    ]


def dump_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and its types in the dumps to detect new fields and type conflicts."""
    lines = read_table(spark, data_dir, "dump_lines").select(
        "file_name", "fetched_at", "line_text"
    )
    per_file = path_counts(
        json_dumps.line_records(spread(lines)), ["file_name", "fetched_at"]
    )
    return per_file.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.count_distinct("file_name").alias("files"),
        F.min("fetched_at").alias("first_seen"),
    )


def open_loaded_cards_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table where ``load_dump`` stores the latest record for each card."""
    return KeyedTable(spark, f"{output}/cards", ["id"], LINE_ORDER)


def open_quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table where ``load_dump`` stores rejected lines."""
    return KeyedTable(spark, f"{output}/quarantine", LINE_ORDER)


def load_dump(lines: DataFrame, output: str) -> DataFrame:
    """Upsert lines into a typed card table, quarantine bad ones and return each line's outcome.

    The outcome is 'framing', 'malformed', 'invalid' (missing an integer id or a rarity),
    'superseded' (a newer line exists for the card) or 'loaded'. The load is idempotent: both
    tables reach the same state regardless of line order, batching across runs or duplicates.

    Deduplication uses only ids and ordering columns to avoid shuffling the full records.
    """
    spark = lines.sparkSession
    kind = F.col("line_kind")
    is_incomplete = F.col("id").isNull() | F.col("rarity").isNull()
    reason = F.when(kind != "record", kind).when(is_incomplete, "invalid")
    is_valid = F.col("reason").isNull()
    records = json_dumps.parse_records(
        json_dumps.classify_lines(lines), record_schema()
    )
    table = open_loaded_cards_table(spark, output)
    lineage = [*LINE_ORDER, "line_no"]
    parsed = (
        with_numeric_cost(records)
        .withColumn("reason", reason)
        .withColumn("line_text", F.when(~is_valid, F.col("line_text")))
        .select(*RECORD_TYPES, *lineage, "line_text", "reason")
    )

    with staged(parsed) as staged_df:
        metadata = checkpoint(
            staged_df.select(*ROW_ADDRESS_COLUMNS, "id", *LINE_ORDER, "reason")
        )
        latest = latest_per_key(
            metadata.filter(is_valid).drop("reason"), ["id"], LINE_ORDER
        )
        accepted = filter_by_address(staged_df, latest).select(*RECORD_TYPES, *lineage)
        rejected = staged_df.filter(F.col("reason") != "framing").select(
            *lineage, "line_text", "reason"
        )
        writes = [
            lambda: table.upsert(accepted, unique=True),
            lambda: open_quarantine_table(spark, output).upsert(rejected),
        ]
        run_concurrently(spark, lambda write: write(), writes)

    loaded = table.read(*LINE_ORDER).withColumn("verdict", F.lit("loaded"))
    return metadata.join(loaded, list(LINE_ORDER), "left").select(
        "file_name",
        "line_id",
        F.coalesce("reason", "verdict", F.lit("superseded")).alias("outcome"),
        F.when(is_valid, F.col("id")).alias("card_id"),
    )


def load_dump_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Run ``load_dump`` on a directory of text files, using modification time as ``fetched_at``."""
    lines = json_dumps.read_numbered_lines(spark, path)
    return load_dump(
        lines.withColumn("line_id", F.col("line_no").cast("bigint")), output
    )


def dump_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived dump lines into a table with one row per card, quarantining bad lines."""
    lines = spread(read_table(spark, data_dir, "dump_lines"))
    return load_dump(lines, output or new_shared_path(spark, "load")).drop("file_name")
