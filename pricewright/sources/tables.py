"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

# Limit each micro-batch to about two splits per core, so a backlog is processed in bounded batches.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# By default the file source skips files over a week older than the latest one, such as backfills.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a table as a file stream with an explicit schema."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The file source requires a directory unless the path is a glob pattern, hence the braces.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(glob_pattern)
