"""Batch layer that recomputes the monthly view from the full archive."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.dates import write_timestamp
from wardflow.operators.lineage import checkpoint_with_metric
from wardflow.operators.monthly import (
    BREAKDOWNS,
    MONTHLY_FIELDS,
    monthly_breakdowns,
    monthly_totals,
)
from wardflow.plans.handover import (
    commit_batch_side,
    emission_second,
    is_speed_side,
    latest_cutoff,
    next_cutoff,
)
from wardflow.plans.ledger import FAILED, RunCounts, record_batch_run, record_status
from wardflow.sources.archive import Archive
from wardflow.sources.serving import ServingStore

log = logging.getLogger(__name__)

BATCH_VERSION = 1


def run_batch_layer(
    spark: SparkSession,
    archive: Archive,
    store: ServingStore,
    now: datetime | None = None,
    archived_before: datetime | None = None,
    cutoff: datetime | None = None,
) -> RunCounts:
    """Upsert the archive's monthly totals into the batch and merged views, then record the run in the ledger.

    Also advances the stored cutoff to `cutoff` (default: the archive's high-water mark) and removes events now
    covered by the batch rows from the speed side. `archived_before` reruns against the archive as of that time.

    Runs are idempotent because totals are overwritten, but must not be concurrent. A missing or empty archive
    is a no-op. Any other read error is recorded in the ledger and re-raised, leaving the views unchanged.
    """
    if not archive.exists(spark):
        log.warning("There is no archive at %s", archive.path)
        return RunCounts()
    now = now or datetime.now(UTC)
    try:
        counts = _write_views(
            _read_history(spark, archive, archived_before), store, now, cutoff
        )
    except Exception as error:
        record_status(spark, store.ledger, "batch", FAILED, type(error).__name__, now)
        raise
    record_batch_run(spark, store.ledger, counts, now)
    if counts.groups_set_aside:
        log.warning(
            "Set aside %d groups that have no state or no admission month",
            counts.groups_set_aside,
        )
    log.info(
        "The batch layer reduced %d records to %d groups", counts.records, counts.groups
    )
    return counts


def run_counts() -> Column:
    """Return an aggregate expression that computes the `RunCounts` fields from monthly totals."""
    return F.struct(
        F.zeroifnull(F.sum("total_internacoes")).alias("records"),
        F.count("*").alias("groups"),
        F.count_if(F.col("uf").isNull() | F.col("ano").isNull()).alias(
            "groups_set_aside"
        ),
    )


def refresh_breakdowns(
    spark: SparkSession,
    archive: Archive,
    store: ServingStore,
    now: datetime | None = None,
) -> None:
    """Refresh the batch view's age band and diagnosis maps in a single scan, leaving its totals unchanged.

    As with the totals, events after the stored cutoff (if any) are excluded.
    """
    events = archive.read(spark, ["uf", "data_internacao", "emitido_em", *BREAKDOWNS])
    if (cutoff := store.merged_view.cutoff()) is not None:
        events = events.filter(~is_speed_side(emission_second(), cutoff))
    store.batch_view.upsert(
        monthly_breakdowns(events, *BREAKDOWNS).withColumn(
            "processado_em", write_timestamp(now)
        )
    )


def _write_views(
    events: DataFrame,
    store: ServingStore,
    now: datetime,
    requested_cutoff: datetime | None,
) -> RunCounts:
    cutoff = store.merged_view.cutoff()
    # Only these cases need a separate scan. Otherwise the cutoff advances to the max emission time, computed with the totals.
    if requested_cutoff or "kafka_partition" in events.columns:
        cutoff = next_cutoff(events, cutoff, requested_cutoff)
        events = events.filter(~is_speed_side(emission_second(), cutoff))
    totals = monthly_totals(events, F.max(emission_second()).alias("newest"))
    totals, (counts, max_emitted_at) = checkpoint_with_metric(
        totals, F.struct(run_counts(), F.max("newest"))
    )
    if counts.records:
        audit_columns = {
            "processado_em": F.lit(now),
            "versao_batch": F.lit(BATCH_VERSION),
        }
        store.batch_view.upsert(totals.drop("newest").withColumns(audit_columns))
        commit_batch_side(
            store, totals.drop("newest"), latest_cutoff(cutoff, max_emitted_at), now
        )
    return RunCounts(*counts)


def _read_history(
    spark: SparkSession, archive: Archive, archived_before: datetime | None
) -> DataFrame:
    fields = [
        *MONTHLY_FIELDS,
        "emitido_em",
        *{"kafka_partition"}.intersection(archive.schema.names),
    ]
    if archived_before is None:
        return archive.read(spark, fields)
    return archive.read(spark, [*fields, "ingestao_timestamp"]).filter(
        F.col("ingestao_timestamp") < archived_before
    )
