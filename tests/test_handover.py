"""Check that the merged view counts each event exactly once across the batch and speed layers."""

import time
from unittest.mock import Mock

import pytest

from tests.builders import at, message
from tests.compare import assert_rows_equal
from wardflow.plans.batch_layer import run_batch_layer
from wardflow.plans.layers import LambdaPipeline
from wardflow.schemas import EVENT_WITH_OFFSET_SCHEMA
from wardflow.sources.archive import Archive
from wardflow.sources.topic import ParquetTopic


def make_timed_message(second, month, partition=0):
    return message(
        partition=partition,
        timestamp=f"2024-01-01T00:00:{second}",
        data_internacao=f"2023-{month:02}-01",
    )


def read_totals_by_source(store):
    return store.merged_view.read().select("mes", "fonte", "total_internacoes")


@pytest.fixture
def layers(spark, feed, store, tmp_path):
    archive = Archive(str(tmp_path / "archive"), schema=EVENT_WITH_OFFSET_SCHEMA)
    return LambdaPipeline(
        spark,
        ParquetTopic(str(feed.folder)),
        archive,
        store,
        str(tmp_path / "checkpoints"),
    )


def test_cutoff_is_monotonic_and_bounded_by_archive_progress(
    spark, feed, store, layers
):
    feed.add(make_timed_message(10, month=5), make_timed_message(20, month=6))
    layers.catch_up()
    assert_rows_equal(read_totals_by_source(store), [(5, "speed", 1), (6, "speed", 1)])
    for _ in range(2):
        run_batch_layer(spark, layers.archive, store, cutoff=at(10))
    for cutoff, expected_error in ((at(9), "move back"), (at(21), "hasn't reached")):
        with pytest.raises(ValueError, match=expected_error):
            run_batch_layer(spark, layers.archive, store, cutoff=cutoff)
    assert_rows_equal(read_totals_by_source(store), [(5, "batch", 1), (6, "speed", 1)])


def test_crash_before_or_after_commit_preserves_exactly_once_counts(
    feed, store, layers, monkeypatch
):
    feed.add(
        make_timed_message(10, month=5),
        make_timed_message(30, month=5),
        make_timed_message(20, month=5, partition=1),
    )
    layers.catch_up()
    failure_cases = [
        (store.merged_view, "update", [(5, "speed", 3)]),
        (store.recent_totals, "retain", [(5, "batch", 2), (5, "speed", 1)]),
    ]
    for table, method_name, expected in failure_cases:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(table, method_name, Mock(side_effect=OSError))
            layers.run_batch()
        assert_rows_equal(read_totals_by_source(store), expected)
        assert_rows_equal(store.ledger.read().select("status"), [("erro",)])

    feed.add(make_timed_message(40, month=5))
    layers.catch_up()
    assert_rows_equal(read_totals_by_source(store), [(5, "batch", 2), (5, "speed", 2)])


def test_layers_run_concurrently_until_batch_runs_complete(
    spark, feed, store, layers, monkeypatch
):
    def wait_for_stream_progress(_manager, _timeout):
        time.sleep(1)
        while not all(query.lastProgress for query in spark.streams.active):
            time.sleep(0.1)

    monkeypatch.setattr(
        type(spark.streams), "awaitAnyTermination", wait_for_stream_progress
    )
    feed.add(
        make_timed_message(10, month=5), make_timed_message(20, month=5, partition=1)
    )
    layers.run(batch_runs=1)
    assert not spark.streams.active
    assert_rows_equal(read_totals_by_source(store), [(5, "batch", 1), (5, "speed", 1)])
