"""Materialization of reused or iterative results in the shared directory, so they survive executor loss."""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from wardflow.session import new_scratch_path, get_shared_dir
from wardflow.sources.files import StagingDirectory, Folder, read_table, write_table


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint the DataFrame and compute an aggregate metric in the same pass."""
    return _observe_metric(checkpointed, rows, metric)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a Parquet table. Iterative self-joins must use this instead of a checkpoint.

    A checkpoint inherits its plan's size estimate. With self-joins, the number of digits in that estimate
    multiplies each iteration, and planning takes minutes after a dozen iterations. A table reports its actual size.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def store_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame as Parquet and compute an aggregate metric in the same pass."""
    return _observe_metric(stored, rows, metric)


class IterationTable:
    """A table that is rewritten on every iteration. Each version is deleted once the next has been written."""

    def __init__(self) -> None:
        self._current: StagingDirectory | None = None

    def replace(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Write a new version, as in `store_with_metric`. Materialize anything that still reads the previous one first."""
        return _observe_metric(self._write, rows, metric)

    def _write(self, rows: DataFrame) -> DataFrame:
        shared_dir = Folder(rows.sparkSession, get_shared_dir(rows.sparkSession))
        name = f"pass-{uuid.uuid4().hex}"
        with StagingDirectory(shared_dir) as staging_dir:
            staging_dir.write(rows)
            staging_dir.publish_as(name)
        if self._current:
            self._current.discard()
        self._current = staging_dir
        return read_table(rows.sparkSession, rows.schema, (shared_dir / name).path)


def _observe_metric(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    observation = Observation()
    result = materialize(rows.observe(observation, metric.alias("measure")))
    return result, observation.get["measure"]
