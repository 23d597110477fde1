"""Speed layer auditing: per-batch message counts and run status."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardflow.functions.dates import write_timestamp
from wardflow.functions.events import rejection_reason
from wardflow.plans.ledger import FAILED, SUCCEEDED, record_status
from wardflow.sources.serving import ServingStore
from wardflow.streaming.windows import TimeWindowConfig

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, int], None]


def union_audit_rows(
    totals: DataFrame, events: DataFrame, windows: TimeWindowConfig
) -> DataFrame:
    """Union a stream's updated totals with one audit row per message, including messages excluded from the totals."""
    event_time = F.when(
        rejection_reason().isNull(), F.unix_micros(windows.time_column)
    ).alias("time")
    return totals.unionByName(
        events.select(F.struct("kafka_offset", event_time).alias("receipt")),
        allowMissingColumns=True,
    )


class AuditedBatchWriter:
    """Writes the totals from `union_audit_rows`, then logs the batch and updates the ledger's speed layer row.

    Audit metrics are collected in the same pass that writes the totals.
    """

    def __init__(
        self,
        write: BatchWriter,
        store: ServingStore,
        windows: TimeWindowConfig,
        now: datetime | None,
    ):
        self._write = write
        self._store = store
        self._windows = windows
        self._now = now
        # Maximum valid record timestamp and maximum offset across all previous batches.
        self._reached: tuple[int | None, int | None] | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_no = batch_id + 1
        observation = Observation()
        try:
            observed = batch_df.observe(
                observation,
                *self._counts(*self._reached or self._logged_before(batch_no)),
            )
            self._write(
                observed.filter(F.col("receipt").isNull()).drop("receipt"), batch_id
            )
        except Exception as error:
            record_status(
                spark,
                self._store.ledger,
                "speed",
                FAILED,
                type(error).__name__,
                self._now,
            )
            raise
        metrics = observation.get
        self._reached = metrics["newest_micros"], metrics["offset_kafka"]
        if not metrics["rows_read"]:
            return
        entry = {
            **metrics,
            "batch_no": batch_no,
            "status": SUCCEEDED,
            "processado_em": write_timestamp(self._now),
        }
        row = spark.range(1, numPartitions=1).select(
            *(F.lit(value).alias(name) for name, value in entry.items())
        )
        self._store.speed_log.upsert(row)
        details = ", ".join(
            f"{name}={count}"
            for name, count in metrics.items()
            if name.startswith("rows_")
        )
        record_status(
            spark,
            self._store.ledger,
            "speed",
            SUCCEEDED,
            details,
            self._now,
            metrics["offset_kafka"],
        )
        log.log(
            logging.WARNING if metrics["rows_dropped_late"] else logging.INFO,
            "Batch %d: %s",
            batch_no,
            details,
        )

    def _logged_before(self, batch_no: int) -> tuple[int | None, int | None]:
        previous_batches = self._store.speed_log.read().filter(
            F.col("batch_no") < batch_no
        )
        return previous_batches.agg(
            F.max("newest_micros"), F.max("offset_kafka")
        ).first()

    def _counts(
        self, max_event_time: int | None, max_offset: int | None
    ) -> list[Column]:
        event_time = F.col("receipt.time")
        is_valid = event_time.isNotNull()
        total_windows = self._windows.ending_after(event_time, event_time)
        open_windows = self._windows.ending_after(
            event_time, self._windows.closed_until(max_event_time)
        )
        return [
            F.count("receipt").alias("rows_read"),
            (F.count("receipt") - F.count(event_time)).alias("rows_rejected"),
            F.count_if(is_valid & (open_windows == 0)).alias("rows_dropped_late"),
            F.count_if(
                is_valid & (open_windows > 0) & (open_windows < total_windows)
            ).alias("rows_partly_late"),
            F.count_if(is_valid & (open_windows == total_windows)).alias(
                "rows_on_time"
            ),
            F.count("janela_fim").alias("rows_written"),
            F.greatest(F.max(event_time), F.lit(max_event_time)).alias("newest_micros"),
            F.greatest(F.max("receipt.kafka_offset"), F.lit(max_offset)).alias(
                "offset_kafka"
            ),
        ]
