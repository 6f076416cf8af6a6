"""Idempotent table sinks and helpers for running streaming queries to completion."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricewright.session import PARTITIONS_SETTING, is_single_machine, settings
from pricewright.sources.keyed_table import KeyedTable

# Duplicates can arrive arbitrarily late, so deduplication state never expires and grows with the
# data. Keep it on disk rather than on the heap, and upload only each batch's changelog.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_writer(df: DataFrame, output: str, name: str) -> DataStreamWriter:
    """Build a writer that appends a stream to the Parquet table ``<output>/<name>`` exactly once."""
    return (
        _checkpointed_writer(df, output, name)
        .format("parquet")
        .option("path", f"{output}/{name}")
    )


def read_append_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Read the table written by ``append_writer``, even if it has no rows yet."""
    return df.sparkSession.read.schema(df.schema).parquet(f"{output}/{name}")


def upsert_writer(
    df: DataFrame,
    output: str,
    name: str,
    keys: Sequence[str],
    merge_aggs: Sequence[Column],
    aggregate_batch: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that upserts each batch's aggregates into ``<output>/<name>`` exactly once.

    ``aggregate_batch`` must return one row per key. The table combines these rows across batches
    using ``merge_aggs``, so the aggregation needs no streaming state.
    """
    table = KeyedTable(df.sparkSession, f"{output}/{name}", keys, merge=merge_aggs)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_commit():
            table.upsert(aggregate_batch(batch), unique=True, number=batch_id)
        else:
            # A replayed batch must still be fully consumed, or the query cannot commit its state.
            batch.write.format("noop").mode("append").save()

    return foreach_batch_writer(df, output, name, upsert_batch)


def read_upsert_table(
    aggregated_df: DataFrame,
    output: str,
    name: str,
    keys: Sequence[str],
    merge_aggs: Sequence[Column],
) -> DataFrame:
    """Read the table written by ``upsert_writer``.

    If it does not exist yet, return an empty DataFrame with the schema of ``aggregated_df``.
    """
    table = KeyedTable(
        aggregated_df.sparkSession, f"{output}/{name}", keys, merge=merge_aggs
    )
    return (
        table.read()
        if table.exists()
        else table.read(schema=aggregated_df.schema.toDDL())
    )


def foreach_batch_writer(
    df: DataFrame,
    output: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build an update-mode ``foreachBatch`` writer. ``process_batch`` must be idempotent on replay."""
    return (
        _checkpointed_writer(df, output, name)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def _checkpointed_writer(df: DataFrame, output: str, name: str) -> DataStreamWriter:
    checkpoint_path = f"{output}/progress/{name}"
    return df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    )


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until they have processed all available data."""
    queries = []
    try:
        with settings(spark, _stream_settings(spark)):
            for writer in writers:
                queries.append(writer.start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    # Each shuffle partition opens a state store, and Spark's default of 200 overloads a single machine.
    if is_single_machine(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return ROCKSDB_STATE_STORE_CONF | {
            PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)
        }
    return ROCKSDB_STATE_STORE_CONF


def add_to_totals(table: KeyedTable, deltas: DataFrame, batch_id: int) -> None:
    """Add a batch's deltas, one row per key, to a table of running totals.

    Each total records the ID of the last batch applied to it, so a replay is not double-counted.
    """
    value_columns = [name for name in deltas.columns if name not in table.keys]
    if table.exists():
        existing_totals = table.read().select(
            *table.keys, F.struct(*value_columns, "batch_id").alias("stored")
        )
        previous = F.col("stored")
        deltas = (
            deltas.join(existing_totals, list(table.keys), "left")
            .filter(previous.isNull() | (previous["batch_id"] < batch_id))
            .withColumns(
                {
                    name: F.col(name) + F.coalesce(previous[name], F.lit(0))
                    for name in value_columns
                }
            )
            .drop("stored")
        )
    table.upsert(
        deltas.withColumn("batch_id", F.lit(batch_id).cast("bigint")), unique=True
    )
