"""A Parquet table with one row per key that supports upserts and tolerates interrupted writes."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.history import latest_per_key
from pricewright.sources import folders

MAX_COMMITS = 16
COMMIT = "_commit"
BUCKET = "key_bucket"
COMMIT_FOLDER = re.compile(r"([0-9]+)-(snapshot|changes)-[0-9a-f]+")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as a directory of commits, with one current row per key.

    Rows are deduplicated by the highest ``order`` values, with ties going to the latest commit.
    Upserts are therefore idempotent, and a late-arriving older row never replaces a newer one.

    Aggregate tables set ``merge`` instead, with one aggregate per non-key column. Upserts are then
    combined with the stored row, so they must not be replayed; see ``last_commit``.

    An upsert writes only its own rows to a new subdirectory, which becomes visible once Spark
    writes the ``_SUCCESS`` marker. Keys are hash-partitioned into ``buckets``, a count that must
    never change. Once a bucket has ``MAX_COMMITS`` commits, the next upsert to it compacts all the
    buckets it touches into a snapshot, which keeps reads cheap. Nothing is overwritten or deleted.
    Assumes a single writer at a time.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order: Sequence[str] = ()
    buckets: int = 1
    merge: Sequence[Column] = ()

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return any(map(self._is_complete, self._commits()))

    def last_commit(self) -> int:
        """Return the number of the latest completed commit, or -1 if there is none."""
        return next(
            (int(commit[1]) for commit in self._commits() if self._is_complete(commit)),
            -1,
        )

    def read(
        self,
        *columns: str,
        schema: str | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, with all columns or only the named ones.

        ``matching`` filters the table to the keys it contains and prunes all other buckets.
        A table that was never written reads as empty if ``schema`` is given, and raises otherwise.
        """
        paths = sum(self._live_parts(matching), [])
        if not paths and schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        reader = (
            self.spark.read.schema(f"{schema}, {COMMIT} int")
            if schema
            else self.spark.read
        )
        rows = reader.parquet(*paths, mergeSchema=len(paths) > 1)
        columns = columns or [name for name in rows.columns if name != COMMIT]
        if matching is not None:
            rows = rows.join(
                matching.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        if len(paths) > 1:
            required_cols = dict.fromkeys([*self.keys, *self.order, COMMIT, *columns])
            rows = self._one_per_key(
                rows if self.merge else rows.select(*required_cols)
            )
        return rows.select(*columns)

    def upsert(
        self, rows: DataFrame, *, unique: bool = False, number: int | None = None
    ) -> None:
        """Insert or update rows. Set ``unique`` if keys are already unique, to avoid a shuffle.

        ``number`` defaults to the next unused commit number. If set, it must exceed
        ``last_commit``.
        """
        if number is None:
            number = max((int(commit[1]) + 1 for commit in self._commits()), default=0)
        bucket_paths = self._live_parts(rows)
        should_compact = any(len(paths) >= MAX_COMMITS for paths in bucket_paths)
        rows = rows.withColumn(COMMIT, F.lit(number))
        if should_compact:
            existing_rows = self.spark.read.parquet(
                *sum(bucket_paths, []), mergeSchema=True
            )
            rows = rows.unionByName(existing_rows, allowMissingColumns=True)
        if should_compact or not unique:
            rows = self._one_per_key(rows)
        writer = rows.write
        if self.buckets > 1:
            rows = rows.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
            writer = rows.write.partitionBy(BUCKET)
        commit_type = (
            "snapshot" if should_compact or not any(bucket_paths) else "changes"
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{number:010d}-{commit_type}-{uuid.uuid4().hex}")

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        if self.merge:
            return rows.groupBy(*self.keys).agg(
                *self.merge, F.max(COMMIT).alias(COMMIT)
            )
        return latest_per_key(rows, self.keys, [*self.order, COMMIT])

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), self.buckets)

    def _commits(self) -> list[re.Match]:
        """List all commits, including incomplete ones, newest first."""
        names = reversed(folders.list_folder(self.spark, self.path))
        return list(filter(None, map(COMMIT_FOLDER.fullmatch, names)))

    def _is_complete(self, commit: re.Match) -> bool:
        return folders.exists(self.spark, f"{self.path}/{commit[0]}/_SUCCESS")

    def _live_parts(self, rows: DataFrame | None) -> list[list[str]]:
        """List the paths back to the latest snapshot for each bucket in ``rows`` (all if None)."""
        bucket_ids = range(self.buckets)
        if rows is not None and self.buckets > 1:
            bucket_ids = [
                bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
            ]
        bucket_paths = {
            f"{BUCKET}={bucket}" if self.buckets > 1 else "": []
            for bucket in bucket_ids
        }
        pending_buckets = set(bucket_paths)
        for commit in filter(self._is_complete, self._commits()):
            folder = f"{self.path}/{commit[0]}"
            bucket_dirs = (
                set(folders.list_folder(self.spark, folder))
                if self.buckets > 1
                else {""}
            )
            for name in bucket_dirs & pending_buckets:
                bucket_paths[name].append(f"{folder}/{name}")
            if commit[2] == "snapshot":
                pending_buckets -= bucket_dirs
            if not pending_buckets:
                break
        return list(bucket_paths.values())
