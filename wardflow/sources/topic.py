"""Event topic implementations backed by Kafka or by a directory of Parquet files."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.dates import floor_div
from wardflow.operators.lookup import Lookup
from wardflow.operators.numbering import RowBuckets, SortKey, number_rows
from wardflow.schemas import (
    MESSAGE_SCHEMA,
    PARTITION_OFFSET_COLUMNS,
    MESSAGE_WITH_HEADERS_SCHEMA,
)
from wardflow.sources.files import (
    StagingDirectory,
    Folder,
    read_table,
    stream_files,
    write_table_if_absent,
)

StartPosition = Literal["earliest", "latest"] | datetime

_MESSAGES_PER_BLOCK = 4096
# JSON payloads are about twice as large with the default Parquet codec.
_COMPRESSION = "zstd"


class Topic(Protocol):
    """Interface for publishing to and consuming from a topic."""

    def lanes(self, key: Column) -> RowBuckets | None:
        """Return the partitioning if callers should number rows per partition as `lane_no` to avoid a shuffle."""

    def publish(
        self, messages: DataFrame, sent_at: datetime, name: str | None = None
    ) -> None:
        """Append rows with `msg_key`, `msg_value`, a `replay_sequence` sort key and an optional `headers` map.

        Topics that support idempotent writes ignore a second batch with the same `name`.
        """

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all current messages as a batch DataFrame with `MESSAGE_SCHEMA`."""

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition = "earliest",
        max_per_batch: int | None = None,
        catch_up: bool = False,
    ) -> DataFrame:
        """Return a streaming DataFrame with `MESSAGE_SCHEMA` for the consumer that owns `checkpoint`.

        `start` applies only to the first run. If it is a timestamp, each partition starts at its first
        message at or after that time and delivers all subsequent offsets, including late messages.
        `catch_up` indicates that the consumer will stop after reading the currently available messages.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires the `spark-sql-kafka` connector and passes it `options`."""

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
            **self.options,
        }

    def read_options(
        self, start: StartPosition, max_per_batch: int | None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            # Messages are keyed by state, so a batch can be heavily skewed toward one partition.
            "maxRecordsPerPartition": "1000000",
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(int(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        if max_per_batch:
            options["maxOffsetsPerTrigger"] = str(max_per_batch)
        return {**options, **self.options}

    def lanes(self, key: Column) -> None:
        """Return None because the broker assigns offsets."""

    def publish(
        self, messages: DataFrame, sent_at: datetime, name: str | None = None
    ) -> None:
        columns = ["msg_key AS key", "msg_value AS value"]
        if "headers" in messages.columns:
            columns.append(
                "map_entries(CAST(headers AS map<string, binary>)) AS headers"
            )
        messages.selectExpr(*columns).write.format("kafka").options(
            **self.write_options()
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return _to_messages(
            spark.read.format("kafka")
            .options(**self.read_options("earliest", None))
            .load()
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition = "earliest",
        max_per_batch: int | None = None,
        catch_up: bool = False,
    ) -> DataFrame:
        return _to_messages(
            spark.readStream.format("kafka")
            .options(**self.read_options(start, max_per_batch))
            .load()
        )


@dataclass(frozen=True)
class ParquetTopic:
    """A Parquet-backed topic that supports one publisher at a time. Each batch is published atomically.

    The topic partition is only a column value, so publishing doesn't send a high-volume state through one task.

    Spark's file source reads whole files. To limit batch size, the consumer first copies unread messages into
    its checkpoint directory, in files of that size ordered by record timestamp. This requires `catch_up`.
    """

    path: str
    partitions: int = 3

    def read(self, spark: SparkSession, headers: bool = False) -> DataFrame:
        schema = MESSAGE_WITH_HEADERS_SCHEMA if headers else MESSAGE_SCHEMA
        return spark.read.schema(schema).parquet(self.path, recursiveFileLookup=True)

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and record timestamp."""
        messages.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(
            self.path, compression=_COMPRESSION
        )

    def lanes(self, key: Column) -> RowBuckets:
        return RowBuckets(
            F.pmod(F.xxhash64(key), F.lit(self.partitions)), self.partitions
        )

    def publish(
        self, messages: DataFrame, sent_at: datetime, name: str | None = None
    ) -> None:
        partition = self.lanes(F.col("msg_key")).of_row
        records = messages.withColumns(
            {"kafka_partition": partition, "kafka_timestamp": F.lit(sent_at)}
        )
        with StagingDirectory(Folder(messages.sparkSession, self.path)) as staging:
            if staging.write(
                self._with_offsets(records).drop("replay_sequence"),
                compression=_COMPRESSION,
            ):
                staging.publish_as(name or f"load-{uuid.uuid4().hex}")

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition = "earliest",
        max_per_batch: int | None = None,
        catch_up: bool = False,
    ) -> DataFrame:
        if not max_per_batch:
            return self._from(
                start, stream_files(spark, self.path, MESSAGE_SCHEMA), checkpoint
            )
        if not catch_up:
            raise ValueError(
                "A folder topic can cap batches only for a consumer that catches up and stops"
            )
        slices = ParquetTopic(f"{checkpoint}/slices")
        eligible = self._from(start, self.read(spark), checkpoint)
        unread = eligible.join(
            slices._read_if_present(spark), list(PARTITION_OFFSET_COLUMNS), "left_anti"
        )
        numbered = number_rows(
            unread,
            [SortKey(name) for name in ("kafka_timestamp", *PARTITION_OFFSET_COLUMNS)],
        )
        sliced = numbered.withColumn(
            "slice", floor_div(F.col("row_no") - 1, max_per_batch)
        )
        with StagingDirectory(Folder(spark, slices.path)) as staging:
            if staging.write_in_turn(sliced, "slice"):
                staging.publish_as(uuid.uuid4().hex)
        return stream_files(spark, slices.path, MESSAGE_SCHEMA, 1)

    def _from(
        self, start: StartPosition, messages: DataFrame, checkpoint: str
    ) -> DataFrame:
        if start == "earliest":
            return messages
        # Store one start offset per partition with the checkpoint. Recomputing them on restart would skip messages.
        offsets = write_table_if_absent(
            self._start_offsets(messages.sparkSession, start),
            checkpoint,
            "start_offsets",
        )
        in_range = F.col("start_offset").isNull() | (
            F.col("kafka_offset") >= F.col("start_offset")
        )
        return (
            messages.join(F.broadcast(offsets), "kafka_partition", "left")
            .filter(in_range)
            .drop("start_offset")
        )

    def _start_offsets(self, spark: SparkSession, start: StartPosition) -> DataFrame:
        offset = F.max("kafka_offset") + 1
        if isinstance(start, datetime):
            eligible_offset = F.when(
                F.col("kafka_timestamp") >= F.lit(start), F.col("kafka_offset")
            )
            offset = F.coalesce(F.min(eligible_offset), offset)
        elif start != "latest":
            raise ValueError(f"Unknown start position: {start!r}")
        return (
            self._read_if_present(spark)
            .groupBy("kafka_partition")
            .agg(offset.alias("start_offset"))
        )

    def _with_offsets(self, messages: DataFrame) -> DataFrame:
        """Assign contiguous offsets starting at each partition's end offset.

        Uses `lane_no` if present. Otherwise, numbers rows within each block and adds the row count of earlier blocks.
        """
        start_offsets = self._start_offsets(messages.sparkSession, "latest")
        if "lane_no" in messages.columns:
            offset = F.zeroifnull("start_offset") + F.col("lane_no") - 1
            with_start_offset = messages.join(
                F.broadcast(start_offsets), "kafka_partition", "left"
            )
            return with_start_offset.withColumn("kafka_offset", offset).drop(
                "lane_no", "start_offset"
            )
        with_block = messages.withColumn(
            "block", floor_div("replay_sequence", _MESSAGES_PER_BLOCK)
        )
        block_sizes = with_block.groupBy("kafka_partition", "block").count()
        preceding_count = F.sum("count").over(
            Window.partitionBy("kafka_partition").orderBy("block")
        ) - F.col("count")
        block_offsets = block_sizes.join(
            start_offsets, "kafka_partition", "left"
        ).select(
            "kafka_partition",
            "block",
            (F.zeroifnull("start_offset") + preceding_count).alias("first_offset"),
        )
        row_index = (
            F.row_number().over(
                Window.partitionBy("kafka_partition", "block").orderBy(
                    "replay_sequence"
                )
            )
            - 1
        )
        joined = Lookup(block_offsets, "kafka_partition", "block").join(
            with_block, "left"
        )
        return joined.withColumn(
            "kafka_offset", F.col("first_offset") + row_index
        ).drop("block", "first_offset")

    def _read_if_present(self, spark: SparkSession) -> DataFrame:
        return (
            self.read(spark)
            if Folder(spark, self.path).exists()
            else read_table(spark, MESSAGE_SCHEMA)
        )


def _to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").cast("long"), "offset", "timestamp", "key", "value"
    ).toDF(*MESSAGE_SCHEMA.names)
