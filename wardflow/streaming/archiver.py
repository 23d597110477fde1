"""Write every topic message to the master archive exactly once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.operators.messages import decode_events
from wardflow.schemas import ARCHIVED_EVENT_SCHEMA, EVENT_SCHEMA
from wardflow.sources.archive import Archive
from wardflow.streaming.runtime import StreamConfig

ARCHIVE_TRIGGER_INTERVAL = "30 seconds"


def start_archiver(
    messages: DataFrame,
    archive: Archive,
    config: StreamConfig,
    ingested_at: Column | None = None,
) -> StreamingQuery:
    """Append each message as a decoded event with an ingestion time, which defaults to the batch timestamp.

    Events are not validated or deduplicated, so any view can later be recomputed from the archive.
    """
    records = to_archive_records(
        messages, archive, F.current_timestamp() if ingested_at is None else ingested_at
    )
    return config.start(
        messages.sparkSession, archive.appender(records), ARCHIVE_TRIGGER_INTERVAL
    )


def to_archive_records(
    messages: DataFrame, archive: Archive, ingested_at: Column
) -> DataFrame:
    """Convert messages to the archive's schema, passing through non-event columns such as the offset."""
    passthrough = [
        name for name in archive.schema.names if name not in ARCHIVED_EVENT_SCHEMA.names
    ]
    timestamped = messages.withColumn("ingestao_timestamp", ingested_at)
    return decode_events(
        timestamped, EVENT_SCHEMA.names, ["ingestao_timestamp", *passthrough]
    ).select(*archive.schema.names)
