from itertools import batched

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wardflow.llm.tasks import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    map_batches,
    slice_by_size,
    prepare_python_workers,
    rebatch_by_key,
)
from wardflow.session import settings_applied


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 5))
def test_rebatch_keeps_groups_intact_and_buffers_at_most_one(keys, batch_size):
    batches = (pa.record_batch({"key": chunk}) for chunk in batched(keys, batch_size))
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert [key for chunk in rebatched_keys for key in chunk] == keys
    assert sum(len(set(chunk)) for chunk in rebatched_keys) == len(set(keys))
    assert all(len(set(chunk)) <= batch_size for chunk in rebatched_keys)


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_within_size_limit(sizes):
    chunks = [sizes[chunk_slice] for chunk_slice in slice_by_size(np.array(sizes), 20)]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(chunk and sum(chunk[1:]) < 20 for chunk in chunks)


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_stats = map_batches(
        texts_df, measure_batches, "rows long, size long"
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 300
    assert max(batch.size for batch in batch_stats) < 5 * SLICE_BYTES


def test_preserves_session_batch_size_override(spark):
    with settings_applied(spark, {BATCH_BYTES_SETTING: "12345"}):
        prepare_python_workers(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "12345"
