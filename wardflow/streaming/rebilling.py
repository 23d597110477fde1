"""Bill version history (SCD Type 2) for each hospital stay. A rebilling supersedes the previous bill.

A stay is identified by its authorization number and admission date, and each distinct record id is a version.
A version is valid from its earliest emission time, so resending an old bill doesn't make it current again.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.admissions import authorization
from wardflow.functions.events import emission_time
from wardflow.operators.lineage import checkpointed
from wardflow.operators.lookup import Lookup
from wardflow.operators.messages import decode_events
from wardflow.operators.projection import select_once
from wardflow.schemas import DOUBLE, INT, STRING, TIMESTAMP, build_schema
from wardflow.sources.keyed_table import KeyedTable, TableLayout
from wardflow.streaming.runtime import StreamConfig

BILL_FIELDS = ("id", "emitido_em", "data_internacao", "valor_aih", "raw_aih.n_aih")
# Each micro-batch scans the history table for its stays, so this stream triggers less often than the others.
REBILLING_TRIGGER_INTERVAL = "15 minutes"

# `stay` serializes the authorization number and admission date, because key columns can't be null.
BILL_HISTORY = TableLayout(
    "bill_history",
    build_schema(
        stay=STRING,
        n_aih=STRING,
        data_internacao=STRING,
        id=STRING,
        version_no=INT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        valor_aih=DOUBLE,
        valor_change=DOUBLE,
    ),
    key_order="stay,id",
)


def upsert_bill_history(history_table: KeyedTable, events: DataFrame) -> None:
    """Upsert events into a `BILL_HISTORY` table. Out-of-order and duplicate events don't affect the result.

    Only the stays present in `events` have their versions renumbered and written.
    """
    versions = _build_bill_versions(_extract_bills(events))
    existing_history = history_table.read()
    if not existing_history.isEmpty():
        versions = checkpointed(versions)
        affected_history = Lookup(versions.select("stay").distinct(), "stay").join(
            existing_history, "left_semi"
        )
        versions = _build_bill_versions(
            versions.unionByName(affected_history.select(*versions.columns))
        )
    stay_window = Window.partitionBy("stay").orderBy("valid_from", "id")
    version_columns = {
        "version_no": F.row_number().over(stay_window),
        "valid_to": F.lead("valid_from").over(stay_window),
        "valor_change": F.col("valor_aih") - F.lag("valor_aih").over(stay_window),
    }
    history_table.upsert(versions.withColumns(version_columns))


def start_bill_history(
    messages: DataFrame, history_table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Start a streaming query that upserts each micro-batch into the bill history table."""
    writer = decode_events(messages, BILL_FIELDS, keep=[]).writeStream
    return config.start(
        messages.sparkSession,
        writer.foreachBatch(
            lambda events, _: upsert_bill_history(history_table, events)
        ),
        REBILLING_TRIGGER_INTERVAL,
    )


def _extract_bills(events: DataFrame) -> DataFrame:
    bills = select_once(
        events,
        "id",
        "data_internacao",
        "valor_aih",
        n_aih=authorization("raw_aih.n_aih"),
        valid_from=emission_time(),
    )
    stay_key = F.to_json(F.array("n_aih", "data_internacao"))
    return bills.dropna(subset=["id", "n_aih", "valid_from"]).withColumn(
        "stay", stay_key
    )


def _build_bill_versions(bills: DataFrame) -> DataFrame:
    """Deduplicate resent bills before the shuffle, so the window functions see one row per version."""
    return bills.groupBy("stay", "n_aih", "data_internacao", "id").agg(
        F.min("valid_from").alias("valid_from"), F.max("valor_aih").alias("valor_aih")
    )
