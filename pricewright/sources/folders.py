"""Utilities for listing and publishing directories on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def listed_files(df: DataFrame) -> DataFrame:
    """Return the input files of ``df`` as ``file_name``, without moving them out of the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("file_name")


def write_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Create the directory ``path`` with ``write_fn`` unless it exists, and return the path.

    Output goes to a staging directory that Spark's readers ignore, which is then renamed. Where
    renames are atomic, as on HDFS, readers never see a partial write.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        staging_path = f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
        write_fn(staging_path)
        if not fs.rename(_get_filesystem_and_path(spark, staging_path)[1], hadoop_path):
            raise OSError(f"could not publish {staging_path} as {path}")
    return path


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest version published by ``add_version``, if any."""
    version = _latest_version_number(spark, folder)
    return f"{folder}/{version}" if version else None


def add_version(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Publish the next version as a numbered subdirectory (from 1) and return its path."""
    return write_if_absent(
        spark, f"{folder}/{_latest_version_number(spark, folder) + 1}", write_fn
    )


def _latest_version_number(spark: SparkSession, folder: str) -> int:
    return max(
        (int(name) for name in list_folder(spark, folder) if name.isdecimal()),
        default=0,
    )


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
