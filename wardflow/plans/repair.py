"""Archive repair: backfill missing messages and reprocess events with the current normalization rules."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.audits.topic import unarchived_messages
from wardflow.functions.admissions import STATE_BY_PREFIX, States
from wardflow.functions.dates import parse_event_date
from wardflow.operators.lookup import Lookup
from wardflow.operators.monthly import monthly_totals
from wardflow.operators.normalize import event_rules
from wardflow.operators.projection import select_once
from wardflow.schemas import PARTITION_OFFSET_COLUMNS
from wardflow.sources.archive import Archive
from wardflow.sources.files import write_table
from wardflow.sources.topic import Topic
from wardflow.streaming.archiver import to_archive_records

log = logging.getLogger(__name__)


def recover_lost_messages(spark: SparkSession, topic: Topic, archive: Archive) -> int:
    """Backfill messages the archiver skipped, using their Kafka timestamp as ingestion time, and return the count.

    Messages are not republished to the topic, so no stream double-counts them. The backfill is atomic and
    idempotent. Run it only after the archiver has caught up, or its backlog will be treated as lost.
    """
    if not archive.exists(spark):
        return 0
    messages_df = topic.read(spark)
    findings_df = unarchived_messages(
        messages_df, archive.read(spark, ["id", "emitido_em", "ingestao_timestamp"])
    )
    lost_offsets = Lookup(
        findings_df.filter(F.col("finding") == "lost").select(
            *PARTITION_OFFSET_COLUMNS
        ),
        *PARTITION_OFFSET_COLUMNS,
    )
    recovered_count = archive.backfill(
        to_archive_records(
            lost_offsets.join(messages_df), archive, F.col("kafka_timestamp")
        )
    )
    log.info("Recovered %d messages", recovered_count)
    return recovered_count


def reprocess_archive(
    events_df: DataFrame,
    archive_path: str,
    view_path: str,
    states: States = STATE_BY_PREFIX,
) -> DataFrame:
    """Rebuild each event from its raw record into a new Parquet archive, then write and return its monthly view.

    Events without a raw record pass through unchanged. In addition to the totals, the view counts
    `changed_events` and events that `moved_in` from another state or month. The events are not shuffled.
    """
    rules = event_rules(states)
    passthrough_cols = [name for name in events_df.columns if name not in rules]
    flattened_df = events_df.select(
        *passthrough_cols, F.struct(*rules).alias("before"), "raw_aih.*"
    )
    after = F.when(F.col("raw_aih").isNotNull(), F.struct(*rules)).otherwise(
        F.col("before")
    )
    reprocessed_df = select_once(
        flattened_df.withColumns(rules), *passthrough_cols, "before", after=after
    ).select("*", "after.*")
    has_changed = (F.col("before") != F.col("after")).alias("changed")
    has_moved = (_month_key("before") != _month_key("after")).alias("moved")
    archive_df = write_table(
        reprocessed_df.select(*events_df.columns, has_changed, has_moved), archive_path
    )
    count_exprs = F.count_if("changed").alias("changed_events"), F.count_if(
        "moved"
    ).alias("moved_in")
    return write_table(monthly_totals(archive_df, *count_exprs), view_path)


def _month_key(event_col: str) -> Column:
    return F.struct(
        F.col(f"{event_col}.uf"),
        F.trunc(parse_event_date(f"{event_col}.data_internacao"), "month").alias(
            "month"
        ),
    )
