"""The master archive: an append-only store of every event received, in JSON Lines or Parquet format."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType, StructType

from wardflow.functions.dates import to_utc_date
from wardflow.operators.messages import decode_json
from wardflow.schemas import (
    ARCHIVED_EVENT_SCHEMA,
    INT,
    JSON_FIELD_NAMES,
    STRING,
    extend_schema,
    build_schema,
    project_schema,
)
from wardflow.sources.files import StagingDirectory, Folder, stream_files

DATE_PARTITION_COLUMNS = {"ano": INT, "mes": INT, "dia": INT}

# Readers ignore files missing from the archiver's commit log, so backfills go in a separate subdirectory.
_BACKFILLS_DIR = "_backfills"

# Compress JSON because it is mostly field names. Gzip is not splittable, so cap the records per file.
_WRITE_OPTIONS = {
    "json": {"compression": "gzip", "maxRecordsPerFile": "250000"},
    "parquet": {},
}


@dataclass(frozen=True)
class Archive:
    """An archive directory, partitioned by ingestion year, month and day when `by_day` is set.

    JSON Lines output is gzip-compressed. Reads support any mix of compressed and uncompressed files.
    """

    path: str
    format: Literal["json", "parquet"] = "json"
    by_day: bool = False
    schema: StructType = ARCHIVED_EVENT_SCHEMA

    def exists(self, spark: SparkSession) -> bool:
        return Folder(spark, self.path).exists()

    def read(
        self, spark: SparkSession, fields: Iterable[str] | None = None
    ) -> DataFrame:
        """Read all committed records, optionally selecting only `fields`.

        For JSON, blank lines are skipped and malformed lines become all-null records.
        """
        records_df = self._read(spark, self._subset(fields))
        if not self._backfilled(spark):
            return records_df
        return records_df.unionByName(
            self._with_day(self._backfills._read(spark, self.schema)).to(
                records_df.schema
            )
        )

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Read every raw line of a JSON archive with its source file name."""
        lines_df = self._text(spark).select("_metadata.file_name", "json_line")
        return (
            lines_df.union(self._backfills.read_lines(spark))
            if self._backfilled(spark)
            else lines_df
        )

    def stream(
        self, spark: SparkSession, fields: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the archive as a stream that processes each file once, regardless of record timestamps."""
        schema = self._subset(fields)
        return self._stream(spark, schema).union(self._backfills._stream(spark, schema))

    def appender(self, records_df: DataFrame) -> DataStreamWriter:
        """Return an append-only stream writer. Its commit log hides uncommitted batches from readers."""
        writer = self._as_stored(self._with_day(records_df)).writeStream.format(
            self.format
        )
        writer = writer.options(
            path=self.path, timeZone="UTC", **_WRITE_OPTIONS[self.format]
        )
        return writer.partitionBy(*DATE_PARTITION_COLUMNS) if self.by_day else writer

    def backfill(self, records_df: DataFrame) -> int:
        """Atomically append records, bypassing the archiver, and return the number written."""
        backfills_dir = Folder(records_df.sparkSession, self.path) / _BACKFILLS_DIR
        with StagingDirectory(backfills_dir) as staging_dir:
            output_df = self._as_stored(records_df.select(*self.schema.names))
            row_count = staging_dir.write(
                output_df, self.format, **_WRITE_OPTIONS[self.format]
            )
            if row_count and not staging_dir.publish_as(
                f"run={len(backfills_dir.numbers('run'))}"
            ):
                raise RuntimeError(f"Another job is adding records to {self.path}")
        return row_count

    @property
    def _backfills(self) -> "Archive":
        return replace(self, path=f"{self.path}/{_BACKFILLS_DIR}/run=*", by_day=False)

    def _backfilled(self, spark: SparkSession) -> bool:
        root = Folder(spark, self.path)
        return not root.is_file() and bool((root / _BACKFILLS_DIR).numbers("run"))

    def _subset(self, fields: Iterable[str] | None) -> StructType:
        return self.schema if fields is None else project_schema(self.schema, fields)

    def _with_day(self, df: DataFrame) -> DataFrame:
        ingest_date = to_utc_date("ingestao_timestamp")
        return df.withColumns(
            {
                "ano": F.year(ingest_date),
                "mes": F.month(ingest_date),
                "dia": F.day(ingest_date),
            }
            if self.by_day
            else {}
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(JSON_FIELD_NAMES) if self.format == "json" else df

    def _read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        partition_cols = DATE_PARTITION_COLUMNS if self.by_day else {}
        if self.format == "parquet":
            return spark.read.schema(extend_schema(schema, **partition_cols)).parquet(
                self.path
            )
        return _decode_json_lines(self._text(spark), schema, partition_cols)

    def _stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        if self.format == "parquet":
            return stream_files(spark, self.path, schema)
        return _decode_json_lines(
            stream_files(
                spark, self.path, build_schema(json_line=STRING), format="text"
            ),
            schema,
            {},
        )

    def _text(self, spark: SparkSession) -> DataFrame:
        # The text source supports only the string type, even for partition columns.
        columns = ["json_line", *(DATE_PARTITION_COLUMNS if self.by_day else ())]
        return spark.read.schema(build_schema(**dict.fromkeys(columns, STRING))).text(
            self.path, lineSep="\n"
        )


def is_blank_line() -> Column:
    """Return whether `json_line` contains only spaces, tabs and line breaks."""
    return ~F.col("json_line").rlike(r"[^ \t\r\n]")


def _decode_json_lines(
    lines_df: DataFrame, schema: StructType, partition_cols: dict[str, DataType]
) -> DataFrame:
    decoded_df = decode_json(
        lines_df.filter(~is_blank_line()),
        F.col("json_line"),
        schema,
        list(partition_cols),
    )
    return decoded_df.select(
        *schema.names,
        *(F.col(name).cast(data_type) for name, data_type in partition_cols.items()),
    )
