"""File and directory operations for any Hadoop-compatible file system."""

import time
import uuid
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Folder:
    """A path on a session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.location)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.location)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self.file_system.getContentSummary(self.location).getLength()

    def numbers(self, partition_col: str) -> list[int]:
        """Return the integer values of all `<partition_col>=<n>` subdirectories in ascending order."""
        statuses = (
            self.file_system.globStatus((self / f"{partition_col}=*").location) or []
        )
        return sorted(
            int(status.getPath().getName().removeprefix(f"{partition_col}="))
            for status in statuses
        )


class StagingDirectory:
    """A hidden staging directory that is published atomically, so readers never see partial output.

    A job can delete only the directories it staged. Exiting the `with` block deletes the directory if unpublished.
    """

    def __init__(self, parent_dir: Folder):
        self._parent = parent_dir
        self._hidden_name = f"_draft-{uuid.uuid4().hex}"
        self._folder = parent_dir / self._hidden_name
        self._published = False

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if not self._published:
            self.discard()

    def write(self, rows: DataFrame, format: str = "parquet", **options: str) -> int:
        """Write `rows` to the staging directory and return the row count."""
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.save(self._folder.path, format, timeZone="UTC", **options)
        return observation.get["rows"]

    def write_in_turn(self, rows: DataFrame, partition_col: str) -> int:
        """Write one Parquet file per value of `partition_col` and return the number of files.

        Modification times are set so that a file stream reads the files in ascending partition order.
        """
        rows.repartition(partition_col).write.option("maxRecordsPerFile", 0).parquet(
            self._folder.path, partitionBy=partition_col
        )
        partition_values = self._folder.numbers(partition_col)
        file_system = self._folder.file_system
        for mtime_ms, partition_value in enumerate(
            partition_values, start=int(time.time() * 1000)
        ):
            for status in file_system.listStatus(
                (self._folder / f"{partition_col}={partition_value}").location
            ):
                file_system.setTimes(status.getPath(), mtime_ms, -1)
        return len(partition_values)

    def publish_as(self, name: str) -> bool:
        """Publish the directory by renaming it to `name`. Return False if another writer already took that name."""
        target_dir = self._parent / name
        if target_dir.exists():
            return False
        if not target_dir.file_system.rename(
            self._folder.location, target_dir.location
        ):
            raise OSError(f"Could not rename {self._folder.path} to {target_dir.path}")
        # If a concurrent writer won the race, the rename moved this directory inside the target, still hidden.
        nested_dir = target_dir / self._hidden_name
        self._published = not nested_dir.exists()
        self._folder = target_dir if self._published else nested_dir
        return self._published

    def discard(self) -> None:
        self._folder.file_system.delete(self._folder.location, True)


def read_table(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read exactly the columns in `schema` from the Parquet paths. Return an empty DataFrame if no path is given."""
    if not paths:
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()})" for field in schema
        )
        return spark.range(1).selectExpr(*null_exprs).toDF(*schema.names).limit(0)
    quoted_cols = (f"`{name.replace('`', '``')}`" for name in schema.names)
    return spark.read.schema(schema).parquet(*paths).selectExpr(*quoted_cols)


def write_table(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write `rows` as Parquet and return the data read back from `path`, which must not already exist."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return read_table(rows.sparkSession, rows.schema, path)


def write_table_if_absent(rows: DataFrame, parent_path: str, name: str) -> DataFrame:
    """Like `write_table`, but write atomically and skip the write if the table already exists."""
    parent_dir = Folder(rows.sparkSession, parent_path)
    if not (parent_dir / name).exists():
        with StagingDirectory(parent_dir) as staging_dir:
            staging_dir.write(rows)
            staging_dir.publish_as(name)
    return read_table(rows.sparkSession, rows.schema, f"{parent_path}/{name}")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Read a directory (recursively) or a single file as a stream."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, lineSep="\n"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The file source accepts only directories and glob patterns, so match the single file with a glob.
        parent_path, separator, file_name = path.rpartition("/")
        path = f"{parent_path}{separator}{{{file_name}}}"
    return reader.load(path, format)
