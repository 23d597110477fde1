"""Read input tables from a warehouse directory, where each is stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from wardflow.functions.admissions import States
from wardflow.schemas import (
    ARCHIVE_LINE_SCHEMA,
    METRIC_SAMPLE_SCHEMA,
    STATE_PREFIX_SCHEMA,
)
from wardflow.sources.archive import Archive
from wardflow.sources.files import Folder
from wardflow.sources.keyed_table import TableLayout
from wardflow.sources.raw import scan_admissions
from wardflow.sources.serving import RUN_LEDGER
from wardflow.sources.topic import ParquetTopic

_TWO_DIGIT_PREFIXES = 100


@dataclass(frozen=True)
class Warehouse:
    """Read-only access to the tables in a warehouse directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def size(self, table: str) -> int:
        return Folder(self.spark, self.path(table)).size()

    @property
    def topic(self) -> ParquetTopic:
        return ParquetTopic(self.path("topic_messages"))

    @property
    def archive(self) -> Archive:
        return Archive(self.path("master_events"), "parquet")

    def admissions(self) -> DataFrame:
        return scan_admissions(self.spark, self.path("aih"))

    def events(self) -> DataFrame:
        return self.archive.read(self.spark)

    def messages(self) -> DataFrame:
        return self.topic.read(self.spark)

    def archive_lines(self) -> DataFrame:
        return self._read("archive_lines", ARCHIVE_LINE_SCHEMA)

    def samples(self) -> DataFrame:
        return self._read("metric_samples", METRIC_SAMPLE_SCHEMA)

    def stored(self, layout: TableLayout) -> DataFrame:
        """Read the rows that previous runs wrote to a serving table."""
        return self._read(
            "run_ledger" if layout is RUN_LEDGER else f"stored_{layout.name}",
            layout.schema,
        )

    def states(self) -> States:
        """Return a mapping from municipality prefix to state."""
        return {row.prefixo: row.uf for row in self._prefixes()}

    def regions(self) -> dict[str, str]:
        """Return a mapping from state to region."""
        return {row.uf: row.regiao for row in self._prefixes()}

    def _prefixes(self) -> list[Row]:
        rows = self._read("uf_prefixes", STATE_PREFIX_SCHEMA).take(
            _TWO_DIGIT_PREFIXES + 1
        )
        if len(rows) > _TWO_DIGIT_PREFIXES:
            raise ValueError(
                "uf_prefixes has more rows than there are two-digit prefixes"
            )
        return rows

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
