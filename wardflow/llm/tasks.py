"""Helpers for processing Arrow batches in Python workers on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from wardflow.session import new_scratch_path
from wardflow.sources.files import Folder

Batches = Iterator[pa.RecordBatch]

# Vectorised operations need about 30x their input size in working memory, so input is sliced to this size.
SLICE_BYTES = 1024**2
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_DEFAULT_BATCH_BYTES = 4 * SLICE_BYTES
_PACKAGE_DIR = Path(__file__).parents[1]
_ROW_OVERHEAD_BYTES = 64
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def prepare_python_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size unless the session already sets it.

    The default batch size is 10,000 documents. Each task holds several copies of a batch off-heap, where Spark
    neither tracks nor spills them. The setting is read at query execution time, so it must remain set.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors. If loaded from a zip, `spark-submit` has already shipped it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(_PACKAGE_DIR.parent)),
                    module_path.read_bytes(),
                )
        target = Folder(
            spark, f"{new_scratch_path(spark, 'library')}/wardflow-tasks.zip"
        )
        stream = target.file_system.create(target.location)
        stream.write(zip_buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(target.path)
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow` after preparing the Python workers to import this library."""
    prepare_python_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total size, excluding the first item, is less than `limit`."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        )
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        )


def slice_by_text_bytes(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about `SLICE_BYTES` each, without splitting individual texts."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, SLICE_BYTES
    )


def rebatch_by_text_bytes(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches so that each holds about `SLICE_BYTES` of `text`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_bytes(batch["text"])
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows so that no key spans multiple batches. The input must be sorted by `key`."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def to_flat_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a contiguous byte buffer and its n + 1 offsets. Only the offsets are copied."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and element offsets. Inverse of `to_flat_buffers`."""
    if data.nbytes > np.iinfo(np.int32).max:
        raise ValueError("Spark cannot hold values of more than 2 GiB")
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets in a contiguous buffer, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
