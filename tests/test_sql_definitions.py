"""Check that each query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from tests import warehouses
from tests.compare import assert_tables_equal, run_sql
from wardflow.catalog import QUERIES
from wardflow.definitions import sql_definition
from wardflow.operators.lookup import BROADCAST_LIMIT_SETTING
from wardflow.operators.skew import HOT_KEY_ROWS_SETTING
from wardflow.sources.files import stream_files

QUERIES_WITH_SQL = {
    name: query for name, query in QUERIES.items() if sql_definition(query)
}

STREAMING_QUERIES = (
    "archive_topic_job",
    "archive_partitioned_by_day",
    "speed_layer_job",
    "closed_tumbling_windows",
    "window_diagnosis_counts",
    "stream_speed_months",
    "consume_from_position",
    "route_dead_letters",
    "stream_deduplicate",
    "record_stream_progress",
    "stream_replay_share",
    "stream_feed_sessions",
    "stream_lag_alerts",
    "rebilling_history_job",
    "advance_batch_cutoff",
)

# Force the large-table code paths on small test data, in a non-UTC session.
LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    HOT_KEY_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@pytest.fixture(scope="module")
def on_sample(spark, medium_warehouse):
    return medium_warehouse, warehouses.run_queries(
        spark, QUERIES_WITH_SQL, medium_warehouse
    )


@pytest.fixture(scope="module")
def on_skewed(spark, small_warehouse, tmp_path_factory):
    data_dir = warehouses.create_skewed_copy(
        small_warehouse, tmp_path_factory.mktemp("skewed")
    )
    return data_dir, warehouses.run_queries(
        spark, QUERIES_WITH_SQL, data_dir, LARGE_SCALE_CONF
    )


@pytest.fixture(scope="module")
def on_empty(spark, small_warehouse, tmp_path_factory):
    data_dir = warehouses.create_empty_copy(
        small_warehouse, tmp_path_factory.mktemp("empty")
    )
    return data_dir, warehouses.run_queries(spark, QUERIES, data_dir)


@pytest.fixture(scope="module")
def file_by_file(spark, small_warehouse, tmp_path_factory):
    data_dir = warehouses.create_chunked_copy(
        small_warehouse, tmp_path_factory.mktemp("piecemeal")
    )

    def stream_one_file_per_batch(session, path, schema, _files_per_batch=None):
        return stream_files(session, path, schema, files_per_batch=1)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("wardflow.sources.topic.stream_files", stream_one_file_per_batch)
        patch.setattr(
            "wardflow.monitoring.queries.stream_files", stream_one_file_per_batch
        )
        return data_dir, warehouses.run_queries(
            spark, {name: QUERIES[name] for name in STREAMING_QUERIES}, data_dir
        )


def assert_matches_sql_definition(name, data_dir, results):
    assert_tables_equal(
        results[name].result(), run_sql(sql_definition(QUERIES[name]), data_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(name, on_sample):
    assert_matches_sql_definition(name, *on_sample)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_with_skew_edge_cases_and_broadcast_disabled(name, on_skewed):
    assert_matches_sql_definition(name, *on_skewed)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(name, on_empty):
    _, results = on_empty
    assert results[name].result().num_rows == 0


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_results_are_independent_of_micro_batch_boundaries(name, file_by_file):
    assert_matches_sql_definition(name, *file_by_file)
