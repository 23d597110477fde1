"""Run the archiver, the speed side and periodic batch jobs as a single application."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime
from itertools import count, islice

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardflow.plans import ledger
from wardflow.plans.batch_layer import run_batch_layer
from wardflow.plans.handover import start_speed_side
from wardflow.sources.archive import Archive
from wardflow.sources.serving import ServingStore
from wardflow.sources.topic import Topic
from wardflow.streaming.archiver import start_archiver
from wardflow.streaming.runtime import StreamConfig

BATCH_PAUSE_SECONDS = 3600


@dataclass(frozen=True)
class LambdaPipeline:
    """Orchestrates the jobs that maintain the merged view from one topic. The jobs share only storage.

    The archive should use `EVENT_WITH_OFFSET_SCHEMA` so the cutoff never advances past the slowest partition.
    """

    spark: SparkSession
    topic: Topic
    archive: Archive
    store: ServingStore
    checkpoints: str

    def run(
        self,
        interval_seconds: float = BATCH_PAUSE_SECONDS,
        batch_runs: int | None = None,
    ) -> None:
        """Run both streams, with a batch run after each interval, until a job fails or `batch_runs` is reached."""
        ledger.create_ledger(self.spark, self.store.ledger)
        self.spark.streams.resetTerminated()
        with self._streams(catch_up=False):
            for _ in islice(count(), batch_runs):
                if self.spark.streams.awaitAnyTermination(interval_seconds):
                    raise RuntimeError("A stream was stopped")
                self.run_batch()

    def catch_up(self, now: datetime | None = None) -> None:
        """Run both streams concurrently until all available messages are processed."""
        with self._streams(catch_up=True, now=now) as streams:
            for stream in streams:
                stream.awaitTermination()

    def run_batch(self, now: datetime | None = None) -> None:
        """Run the batch layer once, marking it as running in the ledger until it succeeds or fails."""
        ledger.record_status(
            self.spark, self.store.ledger, "batch", ledger.RUNNING, None, now
        )
        counts = run_batch_layer(self.spark, self.archive, self.store, now)
        if not counts.records:
            ledger.record_status(
                self.spark,
                self.store.ledger,
                "batch",
                ledger.SUCCEEDED,
                counts.details,
                now,
            )

    @contextmanager
    def _streams(
        self, catch_up: bool, now: datetime | None = None
    ) -> Iterator[list[StreamingQuery]]:
        archiver_config = StreamConfig(
            f"{self.checkpoints}/archiver", catch_up=catch_up
        )
        speed_config = StreamConfig(f"{self.checkpoints}/speed_side", catch_up=catch_up)
        with ExitStack() as stack:
            archiver = start_archiver(
                archiver_config.messages(self.spark, self.topic),
                self.archive,
                archiver_config,
            )
            stack.callback(archiver.stop)
            speed_side = start_speed_side(
                speed_config.messages(self.spark, self.topic),
                self.store,
                speed_config,
                now,
            )
            stack.callback(speed_side.stop)
            yield [archiver, speed_side]
