"""Time window aggregation and late data handling for streams."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import floor_div


@dataclass(frozen=True)
class TimeWindowConfig:
    """Windows over the record timestamp. They overlap unless `slide` equals `size`, so don't sum across them.

    `lateness` is the watermark delay. A window closes, and its state is evicted, once the watermark reaches
    its end. Until then, late messages are still counted.
    """

    size: str = "60 seconds"
    slide: str = "30 seconds"
    lateness: str = "2 minutes"
    time_column: str = "kafka_timestamp"

    def aggregate(
        self, events: DataFrame, group_keys: list[str], agg_exprs: list[Column]
    ) -> DataFrame:
        """Aggregate events by key and window. Accepts a streaming DataFrame, or a static one for backfills."""
        window = F.window(self.time_column, self.size, self.slide)
        totals = (
            events.withWatermark(self.time_column, self.lateness)
            .groupBy(*group_keys, window)
            .agg(*agg_exprs)
        )
        bounds = {
            "janela_inicio": F.col("window.start"),
            "janela_fim": F.col("window.end"),
        }
        return totals.withColumns(bounds).drop("window")

    def closed_until(self, max_event_time: int | None) -> Column:
        """Return the watermark up to which windows are closed at `max_event_time`. Both are in epoch microseconds."""
        return F.lit(max_event_time).cast("long") - _duration_to_micros(self.lateness)

    def ending_after(self, event_time: Column, lower_bound: Column) -> Column:
        """Count windows containing `event_time` that end after `lower_bound` (unbounded if null), both in microseconds."""
        slide_micros = _duration_to_micros(self.slide)
        last_window_end = (
            event_time
            - F.pmod(event_time, slide_micros)
            + _duration_to_micros(self.size)
        )
        return F.greatest(
            -floor_div(
                F.greatest(event_time, lower_bound) - last_window_end, slide_micros
            ),
            F.lit(0),
        )


SLIDING_WINDOWS = TimeWindowConfig()
TUMBLING_MINUTE_WINDOWS = TimeWindowConfig(size="60 seconds", slide="60 seconds")


def _duration_to_micros(duration: str) -> Column:
    return F.unix_micros(
        F.timestamp_micros(F.lit(0)) + F.lit(duration).cast("interval")
    )
