"""Source tests that need no external services: mocked Kafka and database requests, and file-based sources."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import admissions, at, batch_sizes, make_df, message
from tests.compare import assert_rows_equal, to_tuples
from wardflow.audits.topic import partition_health
from wardflow.operators.normalize import Load
from wardflow.operators.selection import Selection
from wardflow.plans.publish import publish_admissions
from wardflow.schemas import MESSAGE_SCHEMA, RAW_ADMISSION_SCHEMA
from wardflow.session import SHARED_DIR_CONFIG_KEY, new_scratch_path, get_shared_dir
from wardflow.sources.raw import JdbcTable, conform_admissions, scan_admissions
from wardflow.sources.serving import ServingStore
from wardflow.sources.topic import ParquetTopic, KafkaTopic
from wardflow.streaming.delivery import start_flat_events
from wardflow.streaming.speed_layer import (
    CLOSED_WINDOW_SCHEMA,
    start_speed_layer,
    aggregate_window_totals,
)


def test_conform_admissions_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="cbor"):
        conform_admissions(admissions(spark, [{}]).drop("cbor"))


def test_jdbc_read_is_partitioned_and_conformed_to_schema(spark):
    raw_df = admissions(spark, [{}])
    jdbc_df = raw_df.withColumns(
        {"idade": F.col("idade").cast("smallint"), "unrelated": F.lit(1)}
    )
    mock_spark = Mock()
    mock_spark.read.jdbc.return_value = jdbc_df.toDF(*map(str.upper, jdbc_df.columns))

    scanned_df = scan_admissions(
        mock_spark,
        JdbcTable("jdbc:postgresql://db.invalid/sih", years=range(2020, 2022)),
    )
    assert scanned_df.schema == RAW_ADMISSION_SCHEMA
    assert scanned_df.collect() == raw_df.collect()
    jdbc_kwargs = mock_spark.read.jdbc.call_args.kwargs
    assert (len(jdbc_kwargs["predicates"]), jdbc_kwargs["properties"]) == (
        25,
        {"fetchsize": "1000"},
    )


def test_jdbc_read_discovers_years_when_unbounded(spark):
    mock_spark = Mock()
    mock_spark.read.jdbc.side_effect = [
        make_df(spark, "ano_cmpt int", [(2024,), (2008,)]),
        admissions(spark, [{}]),
    ]
    scan_admissions(mock_spark, JdbcTable("jdbc:postgresql://db.invalid/sih"))
    assert (
        mock_spark.read.jdbc.call_args.kwargs["predicates"]
        == JdbcTable("jdbc:", years=[2008, 2024]).slices()
    )


@pytest.mark.parametrize(
    ("order", "ending"),
    [
        ("-cnes", "ORDER BY cnes DESC NULLS LAST FETCH FIRST 10 ROWS WITH TIES"),
        (None, "FETCH FIRST 10 ROWS ONLY"),
    ],
)
def test_limit_is_pushed_down_to_database(order, ending):
    mock_spark = Mock()
    selection = Selection(start_year=2020, end_date="20210101", order=order, limit=10)
    JdbcTable("jdbc:postgresql://db.invalid/sih", selection=selection).read(mock_spark)
    ((_, query),) = (call.args for call in mock_spark.read.jdbc.call_args_list)
    assert query.endswith(
        f"WHERE ano_cmpt >= 2020 AND dt_inter <= '20210101' {ending}) AS capped"
    )


def test_each_row_matches_exactly_one_partition_predicate(spark):
    periods = [
        (year, month)
        for year in (None, 2019, 2020, 2021, 2022)
        for month in (None, 0, 1, 12, 13)
    ]
    predicates = JdbcTable("jdbc:", years=range(2020, 2022)).slices()
    match_count = sum(F.expr(f"int(({predicate}) IS TRUE)") for predicate in predicates)
    assert_rows_equal(
        make_df(spark, "ano_cmpt int, mes_cmpt int", periods)
        .select(match_count)
        .distinct(),
        [(1,)],
    )


def test_jdbc_table_rejects_sql_injection_in_table_name():
    with pytest.raises(ValueError, match="table name"):
        JdbcTable("jdbc:", "aih; DROP TABLE aih")


def test_kafka_options_set_start_position_rate_limit_and_acks():
    topic = KafkaTopic(
        "broker.invalid:9092", "admissions", {"kafka.compression.type": "zstd"}
    )
    rate_limited_options = topic.read_options("latest", 1000)
    timestamp_options = topic.read_options(at(1), None)
    assert (
        rate_limited_options["startingOffsets"],
        rate_limited_options["maxOffsetsPerTrigger"],
    ) == ("latest", "1000")
    assert (
        timestamp_options["startingTimestamp"],
        timestamp_options["failOnDataLoss"],
    ) == ("1704067201000", "false")
    assert not {"startingOffsets", "maxOffsetsPerTrigger"} & set(timestamp_options)
    assert (
        topic.write_options().items()
        >= {"kafka.acks": "all", "kafka.compression.type": "zstd"}.items()
    )


def test_kafka_records_are_mapped_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    mock_spark = Mock()
    mock_spark.readStream.format().options().load.return_value = make_df(
        spark, kafka_schema, [(b"SP", b"{}", "t", 1, 2, at(3))]
    )
    messages_df = KafkaTopic("broker.invalid:9092", "t").stream(
        mock_spark, "checkpoint"
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert_rows_equal(messages_df, [(1, 2, at(3), b"SP", b"{}")])


def test_kafka_and_cassandra_writes_match_connector_formats(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((writer._df, options)),
    )
    messages_df = make_df(
        spark,
        "msg_key binary, msg_value binary, replay_sequence long",
        [(b"SP", b"{}", 1)],
    )
    KafkaTopic("broker.invalid:9092", "t").publish(messages_df, at(0))
    statuses_df = make_df(
        spark,
        "tipo_processamento string, status string",
        [("batch", None), (None, "no key")],
    )
    ServingStore.in_cassandra(spark, "serving").ledger.upsert(statuses_df)

    (kafka_df, _), (cassandra_df, options) = save_calls
    assert kafka_df.first().asDict() == {"key": b"SP", "value": b"{}"}
    assert_rows_equal(cassandra_df, [("batch", None)])
    assert (
        options.items()
        >= {
            "keyspace": "serving",
            "table": "controle_processamento",
            "mode": "append",
        }.items()
    )


def test_partition_offsets_are_contiguous_across_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wardflow.sources.topic._MESSAGES_PER_BLOCK", 7)
    topic = ParquetTopic(str(tmp_path / "topic"))
    raw_df = admissions(
        spark, ({"munic_res": f"{prefix}0000"} for prefix in range(11, 54))
    )
    for load in (Load(), Load(last_sequence=43)):
        publish_admissions(raw_df, topic, load)
    health_rows = partition_health(topic.read(spark)).collect()
    assert [(row.first_offset, row.missing_offsets) for row in health_rows] == [
        (0, 0)
    ] * 3
    assert (
        topic.read(spark).select("kafka_partition", "kafka_offset").distinct().count()
        == 86
    )


def test_batch_limit_is_enforced_and_preserves_view_with_one_file_per_partition(
    spark, feed, store
):
    for partition in range(3):
        feed.add(*(message(seconds, partition) for seconds in range(0, 3500, 500)))
    topic = ParquetTopic(str(feed.folder))
    query = start_speed_layer(
        feed.run.messages(spark, topic, max_per_batch=8), store.speed_view, feed.run
    )
    query.awaitTermination()
    assert batch_sizes(query) == [8, 8, 5]
    assert_rows_equal(
        store.speed_view.read().select(*CLOSED_WINDOW_SCHEMA.names),
        to_tuples(aggregate_window_totals(topic.read(spark))),
    )


def test_live_parquet_stream_rejects_batch_limit(spark, feed):
    with pytest.raises(ValueError, match="cap"):
        ParquetTopic(str(feed.folder)).stream(
            spark, feed.run.checkpoint, max_per_batch=1000
        )


def test_start_position_applies_only_to_first_run(spark, feed, tmp_path):
    topic = ParquetTopic(str(feed.folder))
    output_path = str(tmp_path / "events")

    def consume():
        query = start_flat_events(
            feed.run.messages(spark, topic, "latest", max_per_batch=1),
            output_path,
            feed.run,
        )
        query.awaitTermination()
        return len(query.recentProgress)

    feed.add(message(id="before"))
    consume()
    feed.add(message(id="while stopped"))
    feed.add(message(partition=7, id="new partition", seconds=-5) | {"kafka_offset": 0})
    assert consume() == 2
    assert_rows_equal(
        spark.read.parquet(output_path).select("id"),
        [("while stopped",), ("new partition",)],
    )


def test_scratch_path_uses_configured_shared_dir(spark):
    assert spark.conf.get(SHARED_DIR_CONFIG_KEY) in new_scratch_path(spark, "anything")


def test_shared_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
