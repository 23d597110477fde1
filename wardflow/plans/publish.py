"""Producer that publishes raw admissions to the topic as JSON events with sequence numbers."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.admissions import (
    STATE_BY_PREFIX,
    States,
    authorization,
    resolve_state,
)
from wardflow.functions.identity import record_id
from wardflow.operators.deduplicate import deduplicate_new_rows
from wardflow.operators.lineage import stored
from wardflow.operators.lookup import Lookup
from wardflow.operators.messages import encode_events, message_key
from wardflow.operators.normalize import Load, to_events
from wardflow.operators.numbering import RowBuckets
from wardflow.operators.projection import select_once
from wardflow.operators.selection import Selection
from wardflow.sources.topic import Topic

log = logging.getLogger(__name__)

ALL_ROWS = Selection()
# Archived event fields required for publishing.
LINEAGE_FIELDS = ("id", "source_table", "replay_sequence", "replay_cycle")


def build_admission_messages(
    raw_df: DataFrame,
    load: Load,
    selection: Selection = ALL_ROWS,
    states: States = STATE_BY_PREFIX,
    unless_in: DataFrame | None = None,
    buckets: RowBuckets | None = None,
) -> DataFrame:
    """Build one message per selected raw row, numbered in the selection's sort order with ties broken by ID.

    If archived events are passed as `unless_in`, rows already archived are excluded and the rest deduplicated.
    If `buckets` is given for the raw rows, each message also includes its `lane_no`.
    """
    filtered_df = selection.filter(raw_df)
    if unless_in is None:
        numbered_df = selection.number(filtered_df, buckets, id=record_id())
    else:
        # Materialize before sorting: a sort reads its input more than once, which is cheap only for a plain scan.
        unarchived_df = _find_unarchived_rows(filtered_df, unless_in)
        numbered_df = selection.number(
            stored(unarchived_df) if selection.sort_keys() else unarchived_df,
            buckets,
            id=F.col("id"),
        )
    passthrough_columns = ["lane_no"] if buckets else []
    return encode_events(
        to_events(numbered_df, load, states, passthrough_columns), passthrough_columns
    )


def publish_admissions(
    raw_df: DataFrame,
    topic: Topic,
    load: Load,
    selection: Selection = ALL_ROWS,
    states: States = STATE_BY_PREFIX,
    unless_in: DataFrame | None = None,
    dry_run: bool = False,
) -> int:
    """Publish the messages from `build_admission_messages` and return the count. A dry run only builds them."""
    messages = build_admission_messages(
        raw_df,
        load,
        selection,
        states,
        unless_in,
        topic.lanes(message_key(resolve_state(states))),
    )
    if dry_run:
        messages.write.save(format="noop", mode="append")
    else:
        topic.publish(messages, load.sent_at)
    # The numbered rows are materialized as Parquet, so this count reads only the file footers.
    count = messages.count()
    log.info(
        "%s %d messages of load %d", "Built" if dry_run else "Sent", count, load.cycle
    )
    return count


def get_next_load(archived_df: DataFrame, load: Load) -> Load:
    """Return `load` with cycle and sequence numbers continuing from its source table's archived events."""
    latest = (
        archived_df.filter(F.col("source_table") == load.source_table)
        .agg(
            F.max("replay_cycle").alias("cycle"),
            F.max("replay_sequence").alias("sequence"),
        )
        .first()
    )
    return replace(
        load, cycle=(latest.cycle or 0) + 1, last_sequence=latest.sequence or 0
    )


def with_change_kind(df: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Add `change_kind`: 'changed' if the row's authorization number exists in the archive, else 'new'."""
    authorizations = (
        select_once(archived_df, authorization=authorization("raw_aih.n_aih"))
        .dropna()
        .distinct()
    )
    lookup = Lookup(
        authorizations.withColumn("change_kind", F.lit("changed")), "authorization"
    )
    classified_df = lookup.join(df.withColumn("authorization", authorization()), "left")
    return classified_df.fillna("new", "change_kind").drop("authorization")


def _find_unarchived_rows(raw_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    """The distinct rows, with their `id`, that the archive lacks. Ids are compared first, without their rows."""
    return deduplicate_new_rows(raw_df.withColumn("id", record_id()), archived_df, "id")
