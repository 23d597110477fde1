"""Read the raw admissions table from Parquet files or a relational database."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.selection import Selection
from wardflow.schemas import RAW_ADMISSION_SCHEMA, STRING


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC source table. `properties` holds connection properties such as user and password.

    Reads use one partition per billing month in `years`, plus one for all remaining rows. If `years` is
    omitted, it is queried from the database first. If `selection` has a row limit (`cap`), the selection
    is pushed down to the database so that only those rows are transferred.
    """

    url: str
    name: str = "public.aih"
    years: Sequence[int] | None = None
    fetch_size: int = 1000
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    selection: Selection = Selection()

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", self.name, re.ASCII):
            raise ValueError(f"Not a table name: {self.name!r}")
        if self.fetch_size < 1:
            raise ValueError("The fetch size must be positive")

    def slices(self) -> list[str] | None:
        """Return JDBC partition predicates such that each row matches exactly one."""
        if not self.years:
            return None
        month_predicates = [
            f"ano_cmpt = {year} AND mes_cmpt = {month}"
            for year in self.years
            for month in range(1, 13)
        ]
        years_sql = ", ".join(map(str, self.years))
        catch_all_predicate = f"ano_cmpt IS NULL OR ano_cmpt NOT IN ({years_sql}) OR mes_cmpt IS NULL OR mes_cmpt NOT BETWEEN 1 AND 12"
        return [*month_predicates, catch_all_predicate]

    def capped_query(self) -> str:
        """Build the selection's PostgreSQL query. Ties at the row limit are included so Spark can break them by id."""
        # Use the "C" collation so strings compare by code point, as they do in Spark.
        string_cols = {
            column.name for column in RAW_ADMISSION_SCHEMA if column.dataType == STRING
        }
        select_exprs = (
            f'{name} COLLATE "C" AS {name}' if name in string_cols else name
            for name in RAW_ADMISSION_SCHEMA.names
        )
        query = f"SELECT * FROM (SELECT {', '.join(select_exprs)} FROM {self.name}) AS raw WHERE {self.selection.condition()}"
        sort_exprs = [
            f"{key.name} {'DESC' if key.descending else 'ASC'} NULLS LAST"
            for key in self.selection.sort_keys()
        ]
        fetch_clause = f"FETCH FIRST {self.selection.cap:d} ROWS"
        return (
            f"{query} ORDER BY {', '.join(sort_exprs)} {fetch_clause} WITH TIES"
            if sort_exprs
            else f"{query} {fetch_clause} ONLY"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if self.selection.cap:
            return self._fetch(spark, f"({self.capped_query()}) AS capped")
        return self._fetch(
            spark,
            self.name,
            replace(self, years=self.years or self._billed_years(spark)).slices(),
        )

    def _billed_years(self, spark: SparkSession) -> list[int]:
        subquery = f"(SELECT DISTINCT ano_cmpt FROM {self.name} WHERE ano_cmpt BETWEEN 1900 AND 2199) AS years"
        return sorted(year for (year,) in self._fetch(spark, subquery).collect())

    def _fetch(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {**self.properties, "fetchsize": str(self.fetch_size)}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


def scan_admissions(spark: SparkSession, source: str | JdbcTable) -> DataFrame:
    """Read the 42 raw admission columns from a Parquet path or a JDBC table."""
    raw_df = (
        source.read(spark)
        if isinstance(source, JdbcTable)
        else spark.read.parquet(source)
    )
    return conform_admissions(raw_df)


def conform_admissions(raw_df: DataFrame) -> DataFrame:
    """Select and cast columns to match `RAW_ADMISSION_SCHEMA`. Missing columns raise; failed casts become null."""
    source_fields = {column.name.lower(): column for column in raw_df.schema}
    if missing_cols := [
        name for name in RAW_ADMISSION_SCHEMA.names if name not in source_fields
    ]:
        raise ValueError(f"The admissions table lacks the columns {missing_cols}")
    cast_exprs = {
        target_field.name: F.col(source_fields[target_field.name].name).try_cast(
            target_field.dataType
        )
        for target_field in RAW_ADMISSION_SCHEMA
        if source_fields[target_field.name] != target_field
    }
    return raw_df.withColumns(cast_exprs).selectExpr(*RAW_ADMISSION_SCHEMA.names)
