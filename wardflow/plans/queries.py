"""Batch jobs exposed as predefined queries over a warehouse directory.

Jobs that write data use an isolated workspace, and their queries return the output read back from it.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.identity import record_id
from wardflow.operators import monthly
from wardflow.operators.deduplicate import deduplicated_monthly_totals
from wardflow.operators.messages import decode_events
from wardflow.operators.monthly import MONTH_KEY, MONTHLY_FIELDS
from wardflow.operators.normalize import Load, normalize
from wardflow.operators.selection import Selection
from wardflow.plans import incremental, ledger, maintenance, reading, repair
from wardflow.plans.batch_layer import refresh_breakdowns, run_batch_layer, run_counts
from wardflow.plans.end_to_end import run_all_stages
from wardflow.plans.handover import start_speed_side
from wardflow.plans.publish import get_next_load, publish_admissions, with_change_kind
from wardflow.schemas import PARTITION_OFFSET_COLUMNS, EVENT_WITH_OFFSET_SCHEMA
from wardflow.sources.archive import Archive
from wardflow.sources.files import write_table
from wardflow.sources.serving import BATCH_VIEW, MERGED_VIEW, RUN_LEDGER, SPEED_VIEW
from wardflow.sources.topic import ParquetTopic
from wardflow.sources.warehouse import Warehouse
from wardflow.workspace import BATCH_CUTOFF, HISTORY_END, RUN_TIME, Workspace

INITIAL_LOAD = Load(sent_at=RUN_TIME)


def select_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw admissions billed from 2021 to 2023 and admitted from July 2021 to June 2023."""
    selection = Selection(
        start_year=2021, end_year=2023, start_date="20210701", end_date="20230630"
    )
    return selection.filter(Warehouse(spark, data_dir).admissions()).select(
        "n_aih",
        "ano_cmpt",
        "mes_cmpt",
        "dt_inter",
        "dt_saida",
        "cnes",
        "diag_princ",
        "val_tot",
    )


def order_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all raw admissions, ordered by facility and then by descending cost."""
    return _number_rows_by_sort_keys(
        Warehouse(spark, data_dir), Selection(order="cnes,-val_tot,dt_inter,n_aih")
    )


def first_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows selected for a load from 2020 onward with `limit=1000` and `total=500`."""
    return _number_rows_by_sort_keys(
        Warehouse(spark, data_dir), Selection(start_year=2020, limit=1000, total=500)
    )


def normalize_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw admissions as cleaned, typed rows."""
    warehouse = Warehouse(spark, data_dir)
    return normalize(warehouse.admissions(), warehouse.states())


def record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content-based ID and occurrence count of each distinct raw row."""
    raw_df = Warehouse(spark, data_dir).admissions()
    return raw_df.groupBy(record_id().alias("id"), "n_aih").agg(
        F.count("*").alias("copies")
    )


def extract_admissions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table partitioned by billing year and return its control totals."""
    workspace = Workspace(spark, data_dir)
    return maintenance.extract_by_year(
        workspace.inputs.admissions(), workspace.path("extract")
    )


def publish_admissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an initial load of the full raw table and return the decoded messages."""
    workspace = Workspace(spark, data_dir)
    topic = ParquetTopic(workspace.path("topic"))
    publish_admissions(
        workspace.inputs.admissions(),
        topic,
        INITIAL_LOAD,
        states=workspace.inputs.states(),
    )
    fields = [
        "id",
        "emitido_em",
        "uf",
        "cid_principal",
        "faixa_etaria",
        "data_internacao",
        "dias_permanencia",
        "valor_aih",
        "obito",
        "source_table",
        "replay_cycle",
    ]
    published_df = decode_events(
        topic.read(spark),
        ["replay_sequence", *fields, "raw_aih.n_aih"],
        keep=["msg_key"],
    )
    return published_df.select(
        "replay_sequence",
        F.col("msg_key").cast("string"),
        *fields,
        F.col("raw_aih.n_aih").alias("raw_n_aih"),
    )


def publish_next_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the next load, continuing the archive's sequence numbers, and return the decoded messages."""
    workspace = Workspace(spark, data_dir)
    topic = ParquetTopic(workspace.path("topic"))
    load = get_next_load(workspace.inputs.events(), INITIAL_LOAD)
    publish_admissions(
        workspace.inputs.admissions(), topic, load, states=workspace.inputs.states()
    )
    fields = ["replay_sequence", "replay_cycle", "id", "uf", "raw_aih.n_aih"]
    return decode_events(topic.read(spark), fields).select(*fields)


def publish_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only rows missing from the archive and return the messages, classified as new or changed."""
    workspace = Workspace(spark, data_dir)
    topic = ParquetTopic(workspace.path("topic"))
    archived_df = workspace.inputs.events()
    raw_df = workspace.inputs.admissions()
    load = get_next_load(archived_df, INITIAL_LOAD)
    publish_admissions(
        raw_df,
        topic,
        load,
        Selection(order=None),
        workspace.inputs.states(),
        unless_in=archived_df,
    )
    fields = ["id", "raw_aih.n_aih", "uf"]
    return with_change_kind(
        decode_events(topic.read(spark), fields).select(*fields), archived_df
    )


def monthly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions, deaths, cost and mean stay by state and admission month over the full archive."""
    return monthly.monthly_totals(Warehouse(spark, data_dir).events())


def monthly_view_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly view with admissions deduplicated across loads."""
    return deduplicated_monthly_totals(Warehouse(spark, data_dir).events())


def monthly_age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission counts by state, month and age band from the breakdown maps."""
    return _read_breakdown_counts(Workspace(spark, data_dir), "faixa_etaria")


def monthly_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission counts by state, month and primary diagnosis from the breakdown maps."""
    return _read_breakdown_counts(Workspace(spark, data_dir), "cid_principal")


def batch_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch layer on the JSON archive and return the stored batch view."""
    workspace = Workspace(spark, data_dir)
    archive = Archive(workspace.path("archive"))
    store = workspace.store(BATCH_VIEW, MERGED_VIEW, RUN_LEDGER)
    workspace.inputs.archive_lines().select("json_line").write.text(archive.path)
    run_batch_layer(spark, archive, store, RUN_TIME)
    return _with_map_sizes(store.batch_view.read())


def refresh_view_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both breakdown maps from the archive and return the batch view. Totals are unchanged."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store(BATCH_VIEW)
    refresh_breakdowns(spark, workspace.inputs.archive, store, RUN_TIME)
    return _with_map_sizes(store.batch_view.read())


def batch_layer_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch layer on a partial, a full and a missing archive, then return the merged view."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store(MERGED_VIEW)
    first_run_time = datetime(2025, 8, 20, tzinfo=UTC)
    run_batch_layer(
        spark,
        workspace.inputs.archive,
        store,
        first_run_time,
        archived_before=first_run_time,
    )
    run_batch_layer(spark, workspace.inputs.archive, store, RUN_TIME)
    run_batch_layer(
        spark, Archive(workspace.path("missing")), store, RUN_TIME + timedelta(hours=1)
    )
    return store.merged_view.read()


def record_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the record and group counts of a batch run over the archive and return the ledger."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store(RUN_LEDGER)
    (counts,) = (
        monthly.monthly_totals(workspace.inputs.events()).agg(run_counts()).first()
    )
    ledger.record_batch_run(spark, store.ledger, ledger.RunCounts(*counts), RUN_TIME)
    return store.ledger.read()


def incremental_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly view from historical events, refresh it incrementally with later ones, and return it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table(incremental.RUNNING_MONTHS)
    archive = Archive(workspace.path("archive"), "parquet")
    is_history = F.col("ingestao_timestamp") < F.lit(HISTORY_END)
    for batch_filter in (is_history, ~is_history):
        workspace.inputs.events().filter(batch_filter).select(
            *MONTHLY_FIELDS
        ).write.mode("append").parquet(archive.path)
        incremental.refresh_view(spark, archive, table, workspace.path("checkpoint"))
    return incremental.read_view(table)


def raw_to_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on empty stores and return the merged view."""
    workspace = Workspace(spark, data_dir)
    topic = ParquetTopic(workspace.path("topic"))
    archive = Archive(workspace.path("archive"))
    store = workspace.store()
    raw_df = workspace.inputs.admissions()
    states = workspace.inputs.states()
    run_all_stages(
        raw_df,
        topic,
        archive,
        store,
        workspace.path("checkpoints"),
        INITIAL_LOAD,
        states,
    )
    return store.merged_view.read().drop("atualizado_em")


def merged_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged view from archived events up to the cutoff and topic events after it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table(MERGED_VIEW)
    table.upsert(
        monthly.totals_by_layer(_build_merged_view(workspace.inputs)).withColumn(
            "atualizado_em", F.lit(RUN_TIME)
        )
    )
    return table.read().drop("atualizado_em")


def advance_batch_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed side, advance the batch cutoff to the archive's high-water mark, and return the merged view."""
    workspace = Workspace(spark, data_dir)
    store, (messages, config) = workspace.store(MERGED_VIEW), workspace.topic_stream()
    start_speed_side(messages, store, config, RUN_TIME).awaitTermination()
    run_batch_layer(spark, workspace.inputs.archive, store, RUN_TIME)
    return store.merged_view.read()


def serving_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current totals per state and month, combined across the batch and speed sides."""
    return monthly.totals_across_layers(_build_merged_view(Warehouse(spark, data_dir)))


def expire_speed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire rows last written at least seven days ago and return the stored speed view."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table(SPEED_VIEW)
    table.upsert(workspace.inputs.stored(SPEED_VIEW))
    reading.expire_speed_rows(table, RUN_TIME)
    return table.read().drop("internacoes_por_cid")


def browse_speed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the speed view, capped at the reader's row limit."""
    return (
        _create_view_reader(Warehouse(spark, data_dir))
        .query("speed_view", limit=9999)
        .drop("internacoes_por_cid")
    )


def query_merged_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions and cost for the three largest states from March to October of 2023 and 2024."""
    return _create_view_reader(Warehouse(spark, data_dir)).query(
        "merged_view",
        where="uf IN ('SP', 'RJ', 'MG') AND ano IN (2023, 2024) AND mes BETWEEN 3 AND 10",
        columns=[*MERGED_VIEW.keys, "total_internacoes", "total_valor"],
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive compacted to one event per admission and partitioned by admission month."""
    workspace = Workspace(spark, data_dir)
    return maintenance.compact_archive(
        workspace.inputs.events(), workspace.path("compacted")
    ).select(
        "id",
        "ano",
        "mes",
        "uf",
        "valor_aih",
        "replay_sequence",
        "ingestao_timestamp",
        "first_ingested",
        "copies",
    )


def convert_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the JSON archive and return each output row labeled with its sink: table or quarantine."""
    workspace = Workspace(spark, data_dir)
    result = maintenance.convert_json_lines(
        workspace.inputs.archive_lines(),
        workspace.path("table"),
        workspace.path("quarantine"),
    )
    converted_df = result.table.select(
        "file_name",
        F.lit("table").alias("sink"),
        *("id", "uf", "cnes", "idade", "valor_aih", "obito", "replay_sequence"),
        F.col("raw_aih.n_aih").alias("raw_n_aih"),
    )
    quarantined_df = result.quarantine.select(
        "file_name",
        F.lit("quarantine").alias("sink"),
        F.col("json_line").alias("bad_line"),
    )
    return converted_df.unionByName(quarantined_df, allowMissingColumns=True)


def recover_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an archive copy backfilled with messages the archiver skipped. Only those have a partition and offset."""
    workspace = Workspace(spark, data_dir)
    archive = Archive(
        workspace.path("archive"), "parquet", schema=EVENT_WITH_OFFSET_SCHEMA
    )
    workspace.inputs.events().write.parquet(archive.path)
    repair.recover_lost_messages(spark, workspace.inputs.topic, archive)
    return archive.read(spark).select(
        *PARTITION_OFFSET_COLUMNS,
        *(
            "id",
            "emitido_em",
            "uf",
            "cid_principal",
            "data_internacao",
            "valor_aih",
            "obito",
        ),
        *(
            "source_table",
            "replay_sequence",
            F.col("raw_aih.n_aih").alias("raw_n_aih"),
            "ingestao_timestamp",
        ),
    )


def reprocess_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the archived raw rows into a new archive using the current rules and return its monthly view."""
    workspace = Workspace(spark, data_dir)
    return repair.reprocess_archive(
        workspace.inputs.events(),
        workspace.path("archive"),
        workspace.path("view"),
        workspace.inputs.states(),
    )


def _number_rows_by_sort_keys(warehouse: Warehouse, selection: Selection) -> DataFrame:
    filtered_df = selection.filter(warehouse.admissions())
    return selection.number(
        filtered_df.select(*(key.name for key in selection.sort_keys()))
    )


def _with_map_sizes(batch_view: DataFrame) -> DataFrame:
    return batch_view.select(
        *MONTH_KEY,
        *monthly.TOTALS,
        F.array_size(F.map_keys("internacoes_por_faixa_etaria")).alias("faixa_entries"),
        F.array_size(F.map_keys("internacoes_por_cid")).alias("cid_entries"),
        "processado_em",
        "versao_batch",
    )


def _read_breakdown_counts(workspace: Workspace, field: str) -> DataFrame:
    breakdowns = write_table(
        monthly.monthly_breakdowns(workspace.inputs.events(), field),
        workspace.path("breakdown"),
    )
    return monthly.map_to_counts(breakdowns, MONTH_KEY, field)


def _build_merged_view(warehouse: Warehouse) -> DataFrame:
    recent_events = decode_events(warehouse.messages(), [*MONTHLY_FIELDS, "emitido_em"])
    return monthly.union_layers(warehouse.events(), recent_events, BATCH_CUTOFF)


def _create_view_reader(warehouse: Warehouse) -> reading.ViewReader:
    return reading.ViewReader(
        {
            view.name: warehouse.stored(view)
            for view in (BATCH_VIEW, SPEED_VIEW, MERGED_VIEW)
        }
    )
