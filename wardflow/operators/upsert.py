"""Upserts by key with column-level last-write-wins semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WRITTEN_COLUMNS_FIELD = "written_columns"
CHANGE_SEQUENCE_FIELD = "change"


def to_change_records(updates: DataFrame, schema: StructType) -> DataFrame:
    """Align updates to `schema` and record which columns they set, so that an explicit null counts as a write."""
    if unknown_cols := sorted(set(updates.columns) - set(schema.names)):
        raise ValueError(f"The table has no columns {unknown_cols}")
    cast_exprs = (
        f"CAST({field.name if field.name in updates.columns else 'NULL'} AS {field.dataType.simpleString()})"
        for field in schema
    )
    written_cols_sql = ", ".join(map(repr, updates.columns))
    return updates.selectExpr(*cast_exprs, f"array({written_cols_sql})").toDF(
        *schema.names, WRITTEN_COLUMNS_FIELD
    )


def apply_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge changes into one row per key, taking each column from the highest-sequence change that wrote it."""
    columns = [
        name
        for name in changes.columns
        if name not in (WRITTEN_COLUMNS_FIELD, CHANGE_SEQUENCE_FIELD)
    ]
    latest_values = (
        F.expr(
            f"max_by({name}, {CHANGE_SEQUENCE_FIELD}) FILTER (WHERE array_contains({WRITTEN_COLUMNS_FIELD}, '{name}')) AS {name}"
        )
        for name in columns
        if name not in keys
    )
    return changes.groupBy(*keys).agg(*latest_values).select(*columns)
