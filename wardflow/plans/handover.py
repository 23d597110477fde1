"""Maintain the batch and speed sides of the merged view and the cutoff between them.

The batch layer covers events emitted up to the cutoff; the speed side covers later ones. Speed totals are
stored per emission second, so speed rows can be recomputed for any later cutoff without stopping the stream.
Cutoffs are epoch seconds, or None if no cutoff has been set.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.dates import write_timestamp
from wardflow.functions.events import (
    emission_time,
    partial_aggregates,
    merge_partial_aggregates,
)
from wardflow.operators.messages import decode_events
from wardflow.operators.monthly import MONTH_KEY, MONTHLY_FIELDS, with_admission_month
from wardflow.sources.serving import (
    ADDITIVE_COLUMNS,
    ServingStore,
    get_stored_cutoff,
    build_cutoff_row,
    build_tombstones,
)
from wardflow.streaming.runtime import StreamConfig

SPEED_SIDE_INTERVAL = "30 seconds"


def emission_second() -> Column:
    return F.unix_seconds(emission_time())


def is_speed_side(emitted_at: Column, cutoff: int | None) -> Column:
    """Return whether an emission time belongs to the speed side. Null times belong to the batch layer."""
    return (
        emitted_at.isNotNull()
        if cutoff is None
        else (emitted_at > cutoff).eqNullSafe(True)
    )


def latest_cutoff(*cutoffs: int | None) -> int | None:
    return max((cutoff for cutoff in cutoffs if cutoff is not None), default=None)


def next_cutoff(
    archived_df: DataFrame,
    stored_cutoff: int | None,
    requested_cutoff: datetime | None = None,
) -> int | None:
    """Return the next cutoff, by default the archive's high-water mark (the lowest across Kafka partitions, if recorded).

    The cutoff never decreases. Raises ValueError if `requested_cutoff` is before the stored cutoff or would
    advance it past the high-water mark, since some events would then be counted by neither side.
    """
    by_partition = archived_df.groupBy(
        *{"kafka_partition"}.intersection(archived_df.columns)
    )
    (high_water_mark,) = (
        by_partition.agg(F.max(emission_second()).alias("reached"))
        .agg(F.min("reached"))
        .first()
    )
    max_cutoff = latest_cutoff(stored_cutoff, high_water_mark)
    if requested_cutoff is None:
        return max_cutoff
    cutoff = int(requested_cutoff.timestamp())
    if latest_cutoff(stored_cutoff, cutoff) != cutoff:
        raise ValueError(f"The cutoff cannot move back to {requested_cutoff}")
    if latest_cutoff(max_cutoff, cutoff) != max_cutoff:
        raise ValueError(f"The archive hasn't reached {requested_cutoff} yet")
    return cutoff


def commit_batch_side(
    store: ServingStore, totals: DataFrame, cutoff: int | None, now: datetime
) -> None:
    """Write the batch rows, the cutoff and the remaining speed rows in a single commit."""
    batch_rows = totals.withColumns(
        {"fonte": F.lit("batch"), "atualizado_em": F.lit(now)}
    )
    rows = batch_rows.unionByName(
        build_cutoff_row(totals.sparkSession, cutoff), allowMissingColumns=True
    )

    def build_updates(view_df: DataFrame) -> DataFrame:
        recent_totals = store.recent_totals.read()
        if recent_totals.isEmpty():
            return rows
        return rows.unionByName(
            _build_speed_rows(recent_totals, view_df, cutoff, now),
            allowMissingColumns=True,
        )

    store.merged_view.update(build_updates)
    if not store.recent_totals.read().isEmpty():
        store.recent_totals.retain(is_speed_side(F.col("emitted"), cutoff))


def start_speed_side(
    messages: DataFrame,
    store: ServingStore,
    config: StreamConfig,
    now: datetime | None = None,
) -> StreamingQuery:
    """Start a stream that updates the merged view's 'speed' rows from events emitted after the stored cutoff.

    Like the batch side, it neither validates events nor drops late data. Totals are keyed by batch ID to make
    retries idempotent, so a store must always be used with the same stream checkpoint.
    """

    def process_batch(events: DataFrame, batch_id: int) -> None:
        by_second = with_admission_month(events).groupBy(
            *MONTH_KEY, emission_second().alias("emitted")
        )
        store.recent_totals.upsert(
            by_second.agg(*partial_aggregates(), F.lit(batch_id).alias("batch_id"))
        )
        store.merged_view.update(
            lambda view_df: _build_speed_rows(
                store.recent_totals.read(), view_df, get_stored_cutoff(view_df), now
            )
        )

    events = decode_events(messages, [*MONTHLY_FIELDS, "emitido_em"], keep=[])
    return config.start(
        messages.sparkSession,
        events.writeStream.foreachBatch(process_batch),
        SPEED_SIDE_INTERVAL,
    )


def _build_speed_rows(
    recent_totals: DataFrame,
    view_df: DataFrame,
    cutoff: int | None,
    now: datetime | None,
) -> DataFrame:
    """Build the speed rows for a cutoff, with tombstones for existing speed rows that have no events after it."""
    monthly_df = (
        recent_totals.filter(is_speed_side(F.col("emitted"), cutoff))
        .groupBy(*MONTH_KEY)
        .agg(*merge_partial_aggregates())
    )
    mean_stay = F.try_divide("stay_days", "stays").alias("tempo_medio_permanencia")
    rows = monthly_df.select(
        *MONTH_KEY,
        *ADDITIVE_COLUMNS,
        mean_stay,
        write_timestamp(now).alias("atualizado_em"),
    )
    stale_keys = (
        view_df.filter(F.col("fonte") == "speed")
        .select(*MONTH_KEY)
        .join(monthly_df, list(MONTH_KEY), "left_anti")
    )
    return rows.unionByName(build_tombstones(stale_keys)).withColumn(
        "fonte", F.lit("speed")
    )
