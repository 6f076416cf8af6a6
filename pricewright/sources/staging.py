"""Stage wide rows in a bucketed table so they can be filtered without being shuffled or broadcast."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.session import new_shared_path, settings

PARTITION, ROW = "_partition", "_row"
ROW_ADDRESS_COLUMNS = (PARTITION, ROW)
# Partition IDs are hashed into buckets. Extra buckets reduce collisions, so most get their own task.
BUCKETS_PER_PARTITION = 4
# The files are used once, so low writer memory usage matters more than file size.
LOW_MEMORY_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 1024 * 1024),
}
BUCKETING_CONF = {
    # Each task writes a single bucket. Allowing a second concurrent writer makes Spark skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Allow a bucketed join when the bucket column is only a subset of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` in the shared folder and yield the table with ``ROW_ADDRESS_COLUMNS`` added.

    Rows are bucketed by their current partition ID, which avoids a shuffle. Spark only tracks
    bucketing in its catalog, so the table stays registered until the ``with`` block exits.
    """
    spark = rows.sparkSession
    table_name = f"pricewright_staged_{uuid.uuid4().hex}"
    address_columns = {
        PARTITION: F.spark_partition_id(),
        ROW: F.monotonically_increasing_id(),
    }
    writer = rows.withColumns(address_columns).write.bucketBy(
        _bucket_count(rows), PARTITION
    )
    with settings(spark, BUCKETING_CONF):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_shared_path(spark, "staged"),
            **LOW_MEMORY_PARQUET_OPTIONS,
        )
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def filter_by_address(staged_df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Filter a ``staged`` table to the rows listed in ``addresses``.

    Only the addresses are shuffled. Each task builds a hash table of its bucket's addresses and
    probes it with the staged rows.
    """
    return staged_df.join(
        addresses.select(*ROW_ADDRESS_COLUMNS).hint("shuffle_hash"),
        list(ROW_ADDRESS_COLUMNS),
        "left_semi",
    )


def _bucket_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    # Disable AQE, which would execute the plan's shuffles just to determine the partition count.
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        num_partitions = rows.select("*").rdd.getNumPartitions()
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(BUCKETS_PER_PARTITION * max(num_partitions, 1), max_buckets)
