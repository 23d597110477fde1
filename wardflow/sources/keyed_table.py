"""Tables that support upserts by key, backed by Cassandra or Parquet."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.operators.numbering import SortKey, sort_keys
from wardflow.operators.upsert import (
    CHANGE_SEQUENCE_FIELD,
    apply_changes,
    to_change_records,
)
from wardflow.sources.files import StagingDirectory, Folder, read_table

SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class TableLayout:
    """A table's name, schema and primary key. `key_order` lists the key columns and sets the query sort order."""

    name: str
    schema: StructType
    key_order: str

    @property
    def order(self) -> list[SortKey]:
        return sort_keys(self.key_order, self.schema.names)

    @property
    def keys(self) -> list[str]:
        return [key.name for key in self.order]


class KeyedTable(Protocol):
    """The interface that jobs use to read and write a serving table."""

    layout: TableLayout

    def read(self) -> DataFrame:
        """Return the current rows, one per key."""

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert at most one row per key. New values, including nulls, overwrite stored values.

        Rows and columns absent from `updates_df` are preserved. Rows with a null key column are skipped.
        """

    def update(self, compute_updates: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert rows computed from the current rows, as an atomic read-modify-write where supported."""

    def retain(self, condition: Column) -> None:
        """Expire rows that do not match `condition`."""


class CassandraTable:
    """A table in a Cassandra keyspace. Requires the Spark Cassandra connector."""

    _FORMAT = "org.apache.spark.sql.cassandra"

    def __init__(self, spark: SparkSession, keyspace: str, layout: TableLayout):
        self.layout = layout
        self._spark = spark
        self._options = {"keyspace": keyspace, "table": layout.name}

    def read(self) -> DataFrame:
        return self._spark.read.load(format=self._FORMAT, **self._options).select(
            *self.layout.schema.names
        )

    def upsert(self, updates_df: DataFrame) -> None:
        updates_df.dropna(subset=self.layout.keys).write.save(
            format=self._FORMAT, mode="append", **self._options
        )

    def update(self, compute_updates: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert computed rows. Cassandra has no cross-partition transactions, so readers may see a partial update."""
        self.upsert(compute_updates(self.read()))

    def retain(self, condition: Column) -> None:
        """Do nothing; the table's TTL expires old rows."""


class FolderTable:
    """A merge-on-read keyed table stored in Parquet directories, initially empty.

    Each upsert writes only its own rows to `change=n`, so its cost is independent of table size.
    `snapshot=n` holds the full table as of version n, and readers apply subsequent changes to the
    latest snapshot. Directories are committed by atomic rename, so a failed write has no effect and
    the batch and speed layers can write to the same table concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        changes_per_snapshot: int = 30,
    ):
        self.layout = layout
        self._spark = spark
        self._folder = Folder(spark, path)
        self._changes_per_snapshot = changes_per_snapshot
        self._published: list[tuple[int, StagingDirectory]] = []

    def read(self) -> DataFrame:
        return self._read_as_of(*self._position())

    def upsert(self, updates_df: DataFrame) -> None:
        with StagingDirectory(self._folder) as staging_dir:
            if self._write_change(staging_dir, updates_df):
                self._consolidate(*self._publish_change(staging_dir))

    def update(self, compute_updates: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert computed rows with optimistic concurrency, recomputing them on a write conflict."""
        while True:
            read_versions = snapshot_version, latest_version = self._position()
            with StagingDirectory(self._folder) as staging_dir:
                if not self._write_change(
                    staging_dir, compute_updates(self._read_as_of(*read_versions))
                ):
                    return
                if self._position() == read_versions and self._publish(
                    staging_dir, CHANGE_SEQUENCE_FIELD, latest_version + 1
                ):
                    self._consolidate(snapshot_version, latest_version + 1)
                    return

    def retain(self, condition: Column) -> None:
        """Delete rows that do not match `condition`."""
        # Reserve the version with an empty change so the snapshot cannot mask a concurrent writer's rows.
        with StagingDirectory(self._folder) as staging_dir:
            staging_dir.write(
                to_change_records(self._read_as_of(0, 0), self.layout.schema)
            )
            snapshot_version, new_version = self._publish_change(staging_dir)
        self._publish_snapshot(
            self._read_as_of(snapshot_version, new_version - 1).filter(condition),
            new_version,
        )
        self._discard_own_folders(before=snapshot_version)

    def _write_change(
        self, staging_dir: StagingDirectory, updates_df: DataFrame
    ) -> int:
        return staging_dir.write(
            to_change_records(
                updates_df.dropna(subset=self.layout.keys), self.layout.schema
            )
        )

    def _consolidate(self, snapshot_version: int, latest_version: int) -> None:
        if latest_version - snapshot_version >= self._changes_per_snapshot:
            self._publish_snapshot(
                self._read_as_of(snapshot_version, latest_version), latest_version
            )
            self._discard_own_folders(before=snapshot_version)

    def _position(self) -> tuple[int, int]:
        """Return the versions of the latest snapshot and the latest change, each 0 if none exists."""
        snapshot_version = max(self._folder.numbers(SNAPSHOT), default=0)
        return snapshot_version, max(
            [snapshot_version, *self._folder.numbers(CHANGE_SEQUENCE_FIELD)]
        )

    def _read_as_of(self, snapshot_version: int, target_version: int) -> DataFrame:
        schema = self.layout.schema
        root = self._folder.path
        snapshot_paths = (
            [f"{root}/{SNAPSHOT}={snapshot_version}"] if snapshot_version else []
        )
        change_paths = [
            f"{root}/{CHANGE_SEQUENCE_FIELD}={version}"
            for version in range(snapshot_version + 1, target_version + 1)
        ]
        if len(snapshot_paths + change_paths) <= 1:
            return read_table(self._spark, schema, *snapshot_paths, *change_paths)
        base_df = to_change_records(
            self._read_as_of(snapshot_version, snapshot_version), schema
        ).withColumn(CHANGE_SEQUENCE_FIELD, F.lit(snapshot_version))
        changes_df = (
            self._spark.read.schema(base_df.schema)
            .option("basePath", root)
            .parquet(*change_paths)
        )
        return apply_changes(base_df.unionByName(changes_df), self.layout.keys)

    def _publish_change(self, staging_dir: StagingDirectory) -> tuple[int, int]:
        """Publish the staged change at the next available version and return (snapshot version, new version)."""
        snapshot_version, latest_version = self._position()
        return snapshot_version, next(
            n
            for n in count(latest_version + 1)
            if self._publish(staging_dir, CHANGE_SEQUENCE_FIELD, n)
        )

    def _publish_snapshot(self, snapshot_df: DataFrame, version: int) -> None:
        with StagingDirectory(self._folder) as staging_dir:
            staging_dir.write(snapshot_df)
            self._publish(staging_dir, SNAPSHOT, version)

    def _publish(
        self, staging_dir: StagingDirectory, prefix: str, version: int
    ) -> bool:
        if published := staging_dir.publish_as(f"{prefix}={version}"):
            self._published.append((version, staging_dir))
        return published

    def _discard_own_folders(self, before: int) -> None:
        """Delete obsolete directories so they do not accumulate in a long-running stream.

        Only directories published by this writer are deleted, and only after two snapshots supersede them,
        which gives readers of the previous snapshot time to finish.
        """
        while self._published and self._published[0][0] < before:
            self._published.pop(0)[1].discard()
