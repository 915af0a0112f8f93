"""Parquet tables with atomic, idempotent commits for batch loads and streams.

Each change is written to a new directory and committed by publishing a small marker file. Until
then readers see the previous snapshot, so a job can safely fail at any point. Replaying a committed
change is a no-op. Only directories are tracked, not files, and nothing is deleted. Each table
supports a single writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import (
    broadcast_if_small,
    materialize,
    materialize_with_metric,
    n_cores,
)
from marketlens.sources.folders import Folder
from marketlens.sources.stages import FINISHED_MARKER, resume_stage

# The partition values that identify one partition of a table.
PartitionKey = tuple[int, ...]

# Partition transforms: SQL templates that map a column, substituted for {}, to an integer.
BY_YEAR = "year({})"
BY_DATE = "unix_date({})"
BY_UTC_DAY = "floor(unix_seconds({}) / 86400)"


def default_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a new table, based on the cluster's core count."""
    return max(n_cores(spark) // 2, 2)


def by_hash(spark: SparkSession) -> str:
    """Return a partition transform that hashes values into `default_bucket_count` buckets."""
    return f"pmod(xxhash64({{}}), {default_bucket_count(spark)})"


class Change(NamedTuple):
    """Idempotency key for a change: a load name, or a stream identifier and batch ID."""

    source: str
    number: int = 0


def _read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


class AppendOnlyTable:
    """An append-only table at `path`. Each change is committed as a separate stage."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self.columns = self._schema.names

    def append(self, change_id: Change, df: DataFrame) -> DataFrame:
        """Append rows unless the change is already committed, and return its stored rows."""
        stage_name = (
            f"{uuid.uuid5(uuid.NAMESPACE_URL, change_id.source).hex}-{change_id.number}"
        )
        writer = df.select(self.columns).hint("rebalance").write
        folder = resume_stage(
            self._spark, f"{self._folder.path}/{stage_name}", writer.parquet, ""
        )
        return _read_folders(self._spark, self._schema, [folder])

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return _read_folders(
            self._spark, self._schema, self._folder.parents_of(f"*/*/{FINISHED_MARKER}")
        )


class PartitionedTable:
    """A copy-on-write table at `path` where each change rewrites only the affected partitions.

    `partitioning` maps key columns to partition transforms. Choose them so that a typical change
    touches few partitions and the table has at most a few thousand. An existing table keeps its
    original partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Mapping[str, str],
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self.columns = self._schema.names
        self._version = {
            "number": 0,
            "partitioning": partitioning,
            "applied": {},
            "folders": [],
        }
        if version_files := self._folder.sizes("versions"):
            self._version = json.loads(
                self._folder.read_text(f"versions/{max(version_files)}")
            )

    def has(self, change_id: Change) -> bool:
        """Return whether a change has already been committed."""
        return self._version["applied"].get(change_id.source, -1) >= change_id.number

    def folders(self) -> dict[PartitionKey, str]:
        """Map each partition to its current directory under the table path. Others are obsolete."""
        return {
            tuple(
                int(segment.partition("=")[2]) for segment in folder.split("/")[2:]
            ): folder
            for folder in self._version["folders"]
        }

    def parts_like(self, df: DataFrame, onward: bool = False) -> set[PartitionKey]:
        """Return the existing partitions that match `df` on the partition columns it contains.

        With `onward`, also include later partitions along the last of those columns.
        """
        existing = self.folders()
        partitioning = self._version["partitioning"]
        key_indices = [
            i for i, column in enumerate(partitioning) if column in df.columns
        ]
        if not existing or not key_indices:
            return set(existing)
        partition_exprs = [self._numbers()[i] for i in key_indices]
        target_keys = set(
            map(tuple, df.selectExpr(*partition_exprs).distinct().collect())
        )
        min_by_prefix = {key[:-1]: key for key in sorted(target_keys, reverse=True)}

        def matches(key: PartitionKey) -> bool:
            return (
                key[:-1] in min_by_prefix and key >= min_by_prefix[key[:-1]]
                if onward
                else key in target_keys
            )

        return {
            partition
            for partition in existing
            if matches(tuple(partition[i] for i in key_indices))
        }

    def read(self, partitions: Iterable[PartitionKey] | None = None) -> DataFrame:
        """Read all or selected partitions, as of the latest version known to this instance."""
        folders = self.folders()
        selected_keys = (
            folders.keys() if partitions is None else folders.keys() & partitions
        )
        paths = [f"{self._folder.path}/{folders[key]}" for key in sorted(selected_keys)]
        return _read_folders(self._spark, self._schema, paths)

    def merge(
        self,
        change_id: Change,
        source_df: DataFrame,
        join_keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the existing rows matching `source_df` with `merge_fn(matched_df, source_df)`.

        Rows match when their `join_keys` are equal and non-null. Matched rows that `merge_fn`
        omits are deleted.
        """
        if self.has(change_id):
            return
        if not self.folders():
            self.replace(change_id, (), merge_fn(self.read(), source_df))
            return
        source_df, n_rows = materialize_with_metric(source_df, F.count("*"))
        # Giving the keys their own shuffle before the join lets Spark split skewed target keys.
        keys_df = broadcast_if_small(
            source_df.select(*join_keys).distinct().hint("rebalance"), n_rows
        )
        partitions = self.parts_like(source_df.select(*join_keys))
        target_df = self.read(partitions)
        merged_df = merge_fn(
            target_df.join(keys_df, list(join_keys), "left_semi"), source_df
        )
        unmatched_df = target_df.join(keys_df, list(join_keys), "left_anti")
        self.replace(
            change_id,
            partitions,
            unmatched_df.unionByName(merged_df.select(self.columns)),
        )

    def upsert(
        self, change_id: Change, df: DataFrame, join_keys: Sequence[str]
    ) -> None:
        """Insert rows, replacing any existing rows that match on `join_keys`."""
        self.merge(
            change_id,
            df.select(self.columns),
            join_keys,
            lambda matched_df, source_df: source_df,
        )

    def fold(
        self,
        change_id: Change,
        source_df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge by aggregation: `reduce_fn` reduces each key's existing and new rows to one row.

        It must leave single-row keys unchanged, which makes this cheaper than `merge`.
        """
        if not self.has(change_id):
            source_df = materialize(source_df) if self.folders() else source_df
            partitions = self.parts_like(source_df)
            self.replace(
                change_id,
                partitions,
                reduce_fn(self.read(partitions).unionByName(source_df)),
            )

    def replace(
        self, change_id: Change, partitions: Collection[PartitionKey], df: DataFrame
    ) -> None:
        """Overwrite `partitions` with `df`, which may also contain rows for new partitions."""
        if self.has(change_id):
            return
        unchanged_folders = {
            key: folder
            for key, folder in self.folders().items()
            if key not in partitions
        }
        version = self._version | {
            "number": self._version["number"] + 1,
            "applied": self._version["applied"] | dict([change_id]),
            "folders": [*unchanged_folders.values(), *self._write(df)],
        }
        partition_paths = [folder.split("/", 2)[2] for folder in version["folders"]]
        if len(set(partition_paths)) < len(partition_paths):
            raise ValueError(
                f"{change_id} has rows for a partition that it does not replace"
            )
        self._folder.publish_text(
            f"versions/{version['number']:012d}.json", json.dumps(version)
        )
        self._version = version

    def _numbers(self) -> list[str]:
        transforms = self._version["partitioning"].items()
        return [
            f"coalesce({transform.format(column)}, 0) AS {column}_part"
            for column, transform in transforms
        ]

    def _write(self, df: DataFrame) -> list[str]:
        key_columns = list(self._version["partitioning"])
        partition_columns = [f"{column}_part" for column in key_columns]
        folder = f"data/{uuid.uuid4().hex}"
        output_df = df.selectExpr(*self.columns, *self._numbers()).hint(
            "rebalance", *partition_columns
        )
        writer = output_df.sortWithinPartitions(
            *partition_columns, *key_columns
        ).write.partitionBy(*partition_columns)
        writer.parquet(f"{self._folder.path}/{folder}")
        written_paths = [folder]
        for _ in partition_columns:
            written_paths = [
                f"{path}/{name}"
                for path in written_paths
                for name in self._folder.sizes(path)
            ]
        return written_paths
