"""Helpers to build skewed, empty and chunked copies of a sample warehouse and run queries concurrently."""

import os
import shutil
from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from tests.compare import run_sql
from wardflow.catalog import Query

FACT_TABLES = (
    "aih",
    "master_events",
    "topic_messages",
    "archive_lines",
    "metric_samples",
)
SERVING_TABLES = (
    "stored_batch_view",
    "stored_merged_view",
    "stored_speed_view",
    "run_ledger",
)

# Synthetic hot keys. Each group overwrites an independently sampled third of its table's rows.
_HOT_KEY_VALUES = {
    "aih": [
        {"cnes": "'0990017'"},
        {"nasc": "'19700101'", "sexo": "1", "cep": "'01310100'"},
        {"n_aih": "'1111111111111'"},
        {"proc_rea": "'0303140151'", "diag_princ": "'J189'"},
        {"munic_mov": "'355030'"},
    ],
    "master_events": [{"id": "sha1('hot')"}, {"cnes": "'0990017'", "uf": "'SP'"}],
    "topic_messages": [{"msg_value": "(SELECT median(msg_value) FROM topic_messages)"}],
    "metric_samples": [
        {"metric": "'kafka_server_consumer_lag'", "labels": "MAP {'job': 'kafka'}"}
    ],
}

# Synthetic edge cases. A tenth of each column's values are replaced with values from its list.
_EDGE_CASE_INTEGERS = "[NULL, 0, 2147483647, -2147483648]::INT[]"
_EDGE_CASE_DATES = "[NULL, '00010101', '99991231', '15821010', '+2024011', '19000229']"
_EDGE_CASE_VALUES = {
    "aih": {
        **dict.fromkeys(
            ["ano_cmpt", "mes_cmpt", "idade", "morte", "uti_mes_to"],
            _EDGE_CASE_INTEGERS,
        ),
        **dict.fromkeys(["dt_inter", "dt_saida"], _EDGE_CASE_DATES),
        "munic_res": "[NULL, '35', '35🏥', 'ß']",
        "val_tot": "[NULL, 9999999999.99, -9999999999.99]",
    },
    "master_events": {
        **dict.fromkeys(["obito", "raw_aih"], "[NULL]"),
        "dias_permanencia": _EDGE_CASE_INTEGERS,
        "replay_sequence": "[NULL, -1, 4000000000000000000]",
        "emitido_em": "[NULL, '0001-01-01T00:00:00', '2025-08-29T00:00:00', '2025-08-29 00:00:01']",
        "data_internacao": "[NULL, '0000-01-01', '9999-12-31x', '2024-1-1']",
        "valor_aih": "[NULL, 'NaN', 'Infinity', '0.005']::DOUBLE[]",
    },
}


def create_skewed_copy(source: str, target: Path) -> str:
    """Copy the warehouse with hot keys in a third of the rows, edge cases in a tenth, and a fifth duplicated."""
    _copy_tables(source, target)
    for table, hot_key_groups in _HOT_KEY_VALUES.items():
        column_exprs = {
            name: f"if(hash(n, {salt}) % 3 = 0, {value}, {name})"
            for salt, values in enumerate(hot_key_groups)
            for name, value in values.items()
        }
        for name, edge_cases in _EDGE_CASE_VALUES.get(table, {}).items():
            column_exprs[name] = (
                f"if(hash(n, '{name}') % 10 = 0, ({edge_cases})[1 + n % len({edge_cases})], {name})"
            )
        replacements = ", ".join(
            f"{value} AS {name}" for name, value in column_exprs.items()
        )
        copies = "1" if table == "topic_messages" else "if(n % 5 = 0, 2, 1)"
        numbered_sql = f"SELECT *, row_number() OVER () AS n FROM {table}"
        sql = f"SELECT * EXCLUDE (n, c) REPLACE ({replacements}) FROM ({numbered_sql}), unnest(range({copies})) r(c)"
        pq.write_table(run_sql(sql, source), target / f"{table}.parquet")
    return str(target)


def create_empty_copy(source: str, target: Path) -> str:
    """Copy the warehouse with every table empty except the state lookup."""
    _copy_tables(source, target)
    for table in (*FACT_TABLES, *SERVING_TABLES):
        pq.write_table(
            pq.read_schema(f"{source}/{table}.parquet").empty_table(),
            target / f"{table}.parquet",
        )
    return str(target)


def create_chunked_copy(source: str, target: Path, num_chunks: int = 4) -> str:
    """Copy the warehouse, splitting topic messages and metric samples into files that arrive in timestamp order."""
    timestamp_cols = {"topic_messages": "kafka_timestamp", "metric_samples": "ts"}
    _copy_tables(source, target, skipped=tuple(timestamp_cols))
    for table, timestamp_col in timestamp_cols.items():
        table_dir = target / f"{table}.parquet"
        table_dir.mkdir()
        for chunk in range(1, num_chunks + 1):
            sql = f"FROM {table} QUALIFY ceil({num_chunks} * cume_dist() OVER (ORDER BY {timestamp_col})) = {chunk}"
            pq.write_table(run_sql(sql, source), table_dir / f"{chunk}.parquet")
            os.utime(table_dir / f"{chunk}.parquet", (chunk, chunk))
    return str(target)


def run_queries(
    spark: SparkSession,
    queries: Mapping[str, Query],
    data_dir: str,
    settings: Mapping[str, str] | None = None,
) -> dict[str, Future[pa.Table]]:
    """Run queries concurrently, each in its own session, and return their completed futures by name."""

    def run_query(query: Query) -> pa.Table:
        session = spark.newSession()
        for name, value in (settings or {}).items():
            session.conf.set(name, value)
        return query(session, data_dir).toArrow()

    # PySpark starts the callback server on the first `foreachBatch` call, but that startup is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def _copy_tables(source: str, target: Path, skipped: tuple[str, ...] = ()) -> None:
    for table in {*FACT_TABLES, *SERVING_TABLES, "uf_prefixes"}.difference(skipped):
        shutil.copyfile(f"{source}/{table}.parquet", target / f"{table}.parquet")
