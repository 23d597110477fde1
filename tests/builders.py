"""Builders for small test inputs. All patients, facilities and messages are synthetic."""

import json
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardflow.schemas import MESSAGE_SCHEMA, RAW_ADMISSION_SCHEMA
from wardflow.sources.files import stream_files
from wardflow.streaming.runtime import StreamConfig


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after 2024-01-01 00:00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def raw_date_at_offset(days: int) -> str:
    """Return the date `days` after 2024-01-01 in the raw yyyyMMdd format."""
    return f"{date(2024, 1, 1) + timedelta(days=days):%Y%m%d}"


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_admission(**changes: object) -> dict:
    """Build a raw admission record with all 42 columns, overriding the defaults with `changes`."""
    defaults = {
        "ano_cmpt": 2024,
        "mes_cmpt": 3,
        "dt_inter": "20240228",
        "dt_saida": "20240301",
        "cep": "01310100",
        "munic_res": "355030",
        "munic_mov": "330455",
        "cnes": "0000001",
        "nasc": "19790105",
        "sexo": 1,
        "idade": 45,
        "cod_idade": 4,
        "morte": 0,
        "proc_rea": "0303140151",
        "n_aih": "3524100000001",
        "val_tot": Decimal("100.50"),
        "diag_princ": "J189",
    }
    return dict.fromkeys(RAW_ADMISSION_SCHEMA.names) | defaults | changes


def admissions(spark: SparkSession, changes: Iterable[dict]) -> DataFrame:
    """Build a raw admissions DataFrame with one row per dict of overrides."""
    return make_df(
        spark,
        RAW_ADMISSION_SCHEMA,
        (make_admission(**overrides) for overrides in changes),
    )


def make_event(**changes: object) -> dict:
    """Build an event from valid defaults, overriding them with `changes`."""
    defaults = {
        "id": "a1",
        "uf": "SP",
        "cid_principal": "J189",
        "data_internacao": "2023-05-17 00:00:00",
        "dias_permanencia": 2,
        "valor_aih": 10.0,
        "obito": False,
    }
    return defaults | changes


def message(seconds: float = 0, partition: int = 0, **changes: object) -> dict:
    """Build a Kafka message with a JSON event payload. `FileStreamSource` assigns the offset."""
    payload = json.dumps(make_event(**changes)).encode()
    return {
        "kafka_partition": partition,
        "kafka_timestamp": at(seconds),
        "msg_value": payload,
    }


def batch_sizes(query: StreamingQuery) -> list[int]:
    """Return the input row count of each recent non-empty micro-batch."""
    return [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ]


class FileStreamSource:
    """A source directory that tests append files to, plus the checkpoint of the single query that reads it."""

    def __init__(
        self, spark: SparkSession, root: Path, schema: StructType = MESSAGE_SCHEMA
    ):
        self.folder = root / "feed"
        self.folder.mkdir()
        self.run = StreamConfig(
            str(root / "checkpoint"), catch_up=True, state_partitions=2
        )
        self._spark = spark
        self._schema = schema
        self._files = 0
        self._rows = 0

    def add(self, *rows: dict) -> None:
        rows_with_offsets = (
            {"kafka_offset": offset, **row}
            for offset, row in enumerate(rows, self._rows)
        )
        staging_path = self.folder / "_unfinished"
        pq.write_table(make_arrow_table(self._schema, rows_with_offsets), staging_path)
        staging_path.rename(self.folder / f"{self._files}.parquet")
        self._files += 1
        self._rows += len(rows)

    def consume(
        self,
        start_query: Callable[[DataFrame, StreamConfig], StreamingQuery],
        *rows: dict,
    ) -> int:
        """Append any given rows, restart the query and wait for it to catch up. Return the number of rows read."""
        if rows:
            self.add(*rows)
        query = start_query(
            stream_files(self._spark, str(self.folder), self._schema), self.run
        )
        query.awaitTermination()
        return sum(batch_sizes(query))

    def lose_last_commit(self) -> None:
        """Delete the checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.run.checkpoint, "commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
