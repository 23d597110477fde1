"""Monthly view refreshed incrementally from newly archived events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.events import partial_aggregates, merge_partial_aggregates
from wardflow.operators.monthly import MONTH_KEY, MONTHLY_FIELDS, with_admission_month
from wardflow.schemas import LONG, build_schema
from wardflow.sources.archive import Archive
from wardflow.sources.keyed_table import KeyedTable, TableLayout
from wardflow.sources.serving import ADDITIVE_COLUMNS, MONTH_COLUMNS
from wardflow.streaming.runtime import StreamConfig

# Averages can't be merged, so length of stay is stored as a sum and a count. `refresh` is the ID of the
# micro-batch that last updated the row, and `new_events` is the number of events it added.
RUNNING_MONTHS = TableLayout(
    "running_months",
    build_schema(
        **MONTH_COLUMNS,
        **ADDITIVE_COLUMNS,
        stay_days=LONG,
        stays=LONG,
        refresh=LONG,
        new_events=LONG,
    ),
    key_order="uf,ano,-mes",
)


def refresh_view(
    spark: SparkSession, archive: Archive, table: KeyedTable, checkpoint_dir: str
) -> None:
    """Merge new archive files into a `RUNNING_MONTHS` table, upserting only the affected months.

    The first call builds the view. The checkpoint tracks processed files, so each event is counted
    exactly once regardless of its ingestion time.
    """
    writer = archive.stream(spark, MONTHLY_FIELDS).writeStream.foreachBatch(
        partial(_merge_events, table)
    )
    StreamConfig(checkpoint_dir, catch_up=True).start(spark, writer).awaitTermination()


def read_view(table: KeyedTable) -> DataFrame:
    """Return the monthly totals with the number of events the latest refresh added to each."""
    view_df = table.read()
    in_last_refresh = F.col("refresh") == view_df.agg(F.max("refresh")).scalar()
    return view_df.select(
        *MONTH_KEY,
        *ADDITIVE_COLUMNS,
        F.try_divide("stay_days", "stays").alias("tempo_medio_permanencia"),
        F.when(in_last_refresh, F.col("new_events")).otherwise(0).alias("new_events"),
    )


def _merge_events(table: KeyedTable, events: DataFrame, refresh: int) -> None:
    """Merge a micro-batch into the totals, storing its ID (`refresh`) with them to make retries idempotent."""
    new_totals = (
        with_admission_month(events).groupBy(*MONTH_KEY).agg(*partial_aggregates())
    )
    if refresh == 0:
        table.upsert(
            new_totals.withColumns({"refresh": F.lit(0), "new_events": F.lit(0)})
        )
        return
    merged_totals = (
        new_totals.withColumn("new_events", F.col("total_internacoes"))
        .unionByName(table.read().drop("new_events"), allowMissingColumns=True)
        .groupBy(*MONTH_KEY)
        .agg(
            *merge_partial_aggregates(),
            F.sum("new_events").alias("new_events"),
            F.zeroifnull(F.max("refresh")).alias("refresh"),
        )
    )
    needs_update = (F.col("new_events") > 0) & (F.col("refresh") < refresh)
    table.upsert(
        merged_totals.filter(needs_update).withColumn("refresh", F.lit(refresh))
    )
