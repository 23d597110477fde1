"""Serving tables, written by the batch and speed layers and queried by consumers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.schemas import (
    COUNT_MAP,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from wardflow.sources.keyed_table import (
    CassandraTable,
    FolderTable,
    KeyedTable,
    TableLayout,
)

MONTH_COLUMNS = {"uf": STRING, "ano": INT, "mes": INT}
WINDOW_COLUMNS = {"uf": STRING, "janela_inicio": TIMESTAMP, "janela_fim": TIMESTAMP}
ADDITIVE_COLUMNS = {
    "total_internacoes": LONG,
    "total_obitos": LONG,
    "total_valor": DOUBLE,
}

BATCH_VIEW = TableLayout(
    "batch_view",
    build_schema(
        **MONTH_COLUMNS,
        **ADDITIVE_COLUMNS,
        tempo_medio_permanencia=DOUBLE,
        internacoes_por_faixa_etaria=COUNT_MAP,
        internacoes_por_cid=COUNT_MAP,
        processado_em=TIMESTAMP,
        versao_batch=INT,
    ),
    key_order="uf,ano,-mes",
)

SPEED_VIEW = TableLayout(
    "speed_view",
    build_schema(
        **WINDOW_COLUMNS,
        **ADDITIVE_COLUMNS,
        internacoes_por_cid=COUNT_MAP,
        processado_em=TIMESTAMP,
    ),
    key_order="uf,-janela_inicio,-janela_fim",
)

MERGED_VIEW = TableLayout(
    "merged_view",
    build_schema(
        **MONTH_COLUMNS,
        fonte=STRING,
        **ADDITIVE_COLUMNS,
        tempo_medio_permanencia=DOUBLE,
        atualizado_em=TIMESTAMP,
    ),
    key_order="uf,ano,-mes,fonte",
)

RUN_LEDGER = TableLayout(
    "controle_processamento",
    build_schema(
        tipo_processamento=STRING,
        ultima_execucao=TIMESTAMP,
        offset_kafka=LONG,
        status=STRING,
        detalhes=STRING,
    ),
    key_order="tipo_processamento",
)

# One row per speed layer micro-batch. `offset_kafka` and `newest_micros` are running maximums as of that batch.
SPEED_LOG = TableLayout(
    "speed_log",
    build_schema(
        batch_no=INT,
        rows_read=LONG,
        rows_rejected=LONG,
        rows_dropped_late=LONG,
        rows_partly_late=LONG,
        rows_on_time=LONG,
        rows_written=LONG,
        status=STRING,
        offset_kafka=LONG,
        newest_micros=LONG,
        processado_em=TIMESTAMP,
    ),
    key_order="-batch_no",
)

# Partial aggregates per micro-batch and emission second, used to compute the merged view's speed rows.
RECENT_TOTALS = TableLayout(
    "recent_totals",
    build_schema(
        **MONTH_COLUMNS,
        emitted=LONG,
        batch_id=LONG,
        **ADDITIVE_COLUMNS,
        stay_days=LONG,
        stays=LONG,
    ),
    key_order="uf,ano,-mes,emitted,batch_id",
)

SERVING_LAYOUTS = {
    layout.name: layout
    for layout in (BATCH_VIEW, SPEED_VIEW, MERGED_VIEW, RUN_LEDGER, SPEED_LOG)
}

_CUTOFF_KEY = {"uf": "", "ano": 0, "mes": 0, "fonte": "cutoff"}
_EMPTY_TOTALS = {
    "total_internacoes": 0,
    "total_obitos": 0,
    "total_valor": None,
    "tempo_medio_permanencia": None,
    "atualizado_em": None,
}


class MergedView:
    """The merged view. Its table also stores the batch/speed cutoff, so one write updates both data and cutoff.

    Reads exclude the cutoff row and tombstones (speed rows whose events are all covered by the batch layer).
    """

    def __init__(self, table: KeyedTable):
        self.layout = table.layout
        self.upsert = table.upsert
        self.update = table.update
        self.retain = table.retain
        self._table = table

    def read(self) -> DataFrame:
        return self._table.read().filter(
            ~_matches_values(_CUTOFF_KEY) & ~_matches_values(_EMPTY_TOTALS)
        )

    def cutoff(self) -> int | None:
        return get_stored_cutoff(self._table.read())


class ServingStore:
    """The batch, speed and merged views, the run ledger and the speed layer's internal tables."""

    def __init__(self, table_factory: Callable[[TableLayout], KeyedTable]):
        self.tables = {
            name: table_factory(layout) for name, layout in SERVING_LAYOUTS.items()
        }
        self.merged_view = self.tables[MERGED_VIEW.name] = MergedView(
            self.tables[MERGED_VIEW.name]
        )
        self.batch_view = self.tables[BATCH_VIEW.name]
        self.speed_view = self.tables[SPEED_VIEW.name]
        self.ledger = self.tables[RUN_LEDGER.name]
        self.speed_log = self.tables[SPEED_LOG.name]
        self.recent_totals = table_factory(RECENT_TOTALS)

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> "ServingStore":
        return cls(lambda layout: FolderTable(spark, f"{path}/{layout.name}", layout))

    @classmethod
    def in_cassandra(cls, spark: SparkSession, keyspace: str) -> "ServingStore":
        return cls(lambda layout: CassandraTable(spark, keyspace, layout))


def build_cutoff_row(spark: SparkSession, cutoff: int | None) -> DataFrame:
    """Build the sentinel row that stores `cutoff`, given in epoch seconds, in the merged view's table."""
    key_cols = (F.lit(value).alias(name) for name, value in _CUTOFF_KEY.items())
    cutoff_ts = F.timestamp_seconds(F.lit(cutoff).cast("long"))
    return spark.range(1, numPartitions=1).select(
        *key_cols, cutoff_ts.alias("atualizado_em")
    )


def get_stored_cutoff(stored_df: DataFrame) -> int | None:
    """Return the cutoff from the merged view's stored rows in epoch seconds, or None if it is not set."""
    cutoff_rows = (
        stored_df.filter(_matches_values(_CUTOFF_KEY))
        .select(F.unix_seconds("atualizado_em"))
        .collect()
    )
    return cutoff_rows[0][0] if cutoff_rows else None


def build_tombstones(keys_df: DataFrame) -> DataFrame:
    """Build tombstone rows that soft-delete the given keys from the merged view."""
    return keys_df.withColumns(
        {name: F.lit(value) for name, value in _EMPTY_TOTALS.items()}
    )


def _matches_values(expected_values: dict[str, object]) -> Column:
    return F.least(
        *(F.col(name).eqNullSafe(value) for name, value in expected_values.items())
    )
