"""Spark session helpers and the shared directory for intermediate job data."""

import atexit
import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this bytecode size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a class loader per session, every streaming query would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "wardflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any existing session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which outlives any executor.

    Only a local session may leave the setting out; it then gets a temporary folder for as long as it runs.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_shuffle_partitions(
    spark: SparkSession, total_size: int, min_partition_size: int
) -> int:
    """Estimate the shuffle partition count where AQE does not apply, capped at the session setting.

    Use one partition per `min_partition_size` up to the default parallelism. Beyond that, partitions grow
    to 100 times that size before more are added.
    """
    num_chunks = math.ceil(total_size / min_partition_size)
    target_partitions = max(
        min(num_chunks, spark.sparkContext.defaultParallelism), num_chunks // 100, 1
    )
    return min(target_partitions, get_shuffle_partitions(spark))


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="wardflow-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
