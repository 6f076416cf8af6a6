"""Streaming ingestion of dump lines into modelling rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards, schemas
from pricewright.session import new_shared_path
from pricewright.sources import json_dumps
from pricewright.sources.tables import stream_table
from pricewright.streaming import sinks

LINES_TABLE = "lines"
OUTCOME = "outcome"
MODELLING_ROWS = "modelling_rows"
QUARANTINE = "quarantine"


def ingest_dump_lines(lines: DataFrame, output: str) -> DataFrame:
    """Ingest dump lines into ``<output>/lines`` and return all modelling rows written so far.

    Eligible records go to the ``modelling_rows`` partition and malformed lines to ``quarantine``. One
    query writes both, so each line is read and validated once and both partitions commit atomically.
    """
    records = json_dumps.parse_records(
        json_dumps.classify_lines(lines), schemas.MODELLING_RECORD
    )
    is_malformed = F.col("line_kind") == "malformed"
    derived_columns = {
        "price": cards.price(),
        "line_text": F.when(is_malformed, F.col("line_text")),
        OUTCOME: F.when(is_malformed, QUARANTINE).when(
            cards.is_eligible(), MODELLING_ROWS
        ),
    }
    routed_rows = (
        schemas.with_numeric_cost(records)
        .withColumns(derived_columns)
        .filter(F.col(OUTCOME).isNotNull())
        .select(*lines.columns, "id", *cards.MODELLING_FIELDS, OUTCOME)
    )
    sinks.run_available_now(
        lines.sparkSession,
        sinks.append_writer(routed_rows, output, LINES_TABLE).partitionBy(OUTCOME),
    )
    modelling_rows = sinks.read_append_table(routed_rows, output, LINES_TABLE).filter(
        F.col(OUTCOME) == MODELLING_ROWS
    )
    return modelling_rows.select("line_id", "id", *cards.MODELLING_FIELDS)


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw malformed lines quarantined by ``ingest_dump_lines``."""
    reader = spark.read.schema(f"{schemas.DUMP_LINES}, {OUTCOME} string")
    ingested_lines = reader.parquet(f"{output}/{LINES_TABLE}")
    return ingested_lines.filter(F.col(OUTCOME) == QUARANTINE).drop(OUTCOME)


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the stream of dump lines into modelling rows, quarantining malformed lines."""
    lines = stream_table(spark, data_dir, "dump_lines", schemas.DUMP_LINES)
    modelling_rows = ingest_dump_lines(
        lines, output or new_shared_path(spark, "ingest")
    )
    return modelling_rows.select("line_id", "id", "name", "rarity", "price")
