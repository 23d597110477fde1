"""End-to-end CLI tests that run commands in sequence against shared directories."""

import shlex

import pyarrow.parquet as pq
import pytest

from tests.builders import make_admission, make_arrow_table
from tests.compare import assert_rows_equal, run_sql, to_tuples
from wardflow.catalog import QUERIES
from wardflow.cli import build_parser, options
from wardflow.definitions import sql_definition
from wardflow.schemas import RAW_ADMISSION_SCHEMA
from wardflow.sources.archive import Archive
from wardflow.sources.topic import ParquetTopic, KafkaTopic


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to the test's temp directory and returns stdout."""
    rows = [
        make_admission(n_aih="1"),
        make_admission(n_aih="2", ano_cmpt=2025, morte=1),
        make_admission(n_aih="3", diag_princ=None),
    ]
    pq.write_table(make_arrow_table(RAW_ADMISSION_SCHEMA, rows), tmp_path / "raw")

    def run_command(command):
        args = build_parser().parse_args(
            token.replace("@", f"{tmp_path}/") for token in shlex.split(command)
        )
        args.command(spark, args)
        return capsys.readouterr().out

    return run_command


def test_runs_pipeline_stages_individually(spark, run, store, tmp_path):
    archive_command = (
        "archive --topic @topic --archive @archive --checkpoint @archiving --catch-up"
    )
    run(
        "publish --source @raw --topic @topic --archive @archive --end-year 2024 --order=-n_aih"
    )
    run(archive_command)
    run(
        "publish --source @raw --topic @topic --archive @archive --changes-only --no-order"
    )
    run(archive_command)
    fields = ["replay_cycle", "replay_sequence", "raw_aih.n_aih"]
    archived_df = Archive(str(tmp_path / "archive")).read(spark, fields).select(*fields)
    assert_rows_equal(archived_df, [(1, 1, "3"), (1, 2, "1"), (2, 3, "2")])

    run("batch --archive @archive --store @store --breakdowns")
    run(
        "speed --topic @topic --store @store --checkpoint @windows --start earliest --catch-up --diagnoses"
    )
    run("speed-months --topic @topic --store @store --checkpoint @months --catch-up")
    assert_rows_equal(
        store.speed_log.read().select("rows_read", "rows_rejected"), [(3, 1)]
    )
    run("progress --topic @topic --store @store --checkpoint @progress --catch-up")
    assert_rows_equal(
        store.merged_view.read().select("fonte", "total_internacoes"), [("batch", 3)]
    )
    assert_rows_equal(store.ledger.read().select("status"), [("sucesso",)] * 2)
    assert "{J189 -> 2}" in run(
        "read batch_view --store @store --where \"uf = 'SP'\" --columns internacoes_por_cid"
    )
    assert "{J189 -> " in run("read speed_view --store @store")
    assert "|4  |" in run(
        "sql 'SELECT sum(total_internacoes) AS n FROM speed_view' --store @store"
    )

    run("expire --store @store --run-time 2999-01-01")
    assert_rows_equal(store.speed_view.read(), [])


def test_run_all_and_auxiliary_commands(spark, run, store, tmp_path):
    run(
        "run-all --source @raw --topic @topic --archive @archive --by-day --store @store --checkpoints @streams"
    )
    assert_rows_equal(
        store.batch_view.read().select("total_internacoes", "total_obitos"), [(3, 1)]
    )
    assert_rows_equal(store.speed_view.read().select("total_internacoes"), [(2,)] * 2)
    ledger_df = store.ledger.read().select("tipo_processamento", "status")
    assert_rows_equal(ledger_df, [("batch", "sucesso"), ("speed", "aguardando")])

    run(
        "route --topic @topic --output @good --dead-letters @dead --checkpoint @routing --catch-up"
    )
    run("deduplicate --topic @topic --output @first --checkpoint @seen --catch-up")
    run("extract --source @raw --start-year 2025 --output @extract")
    run("compact --archive @archive --by-day --output @compacted")
    run("convert --archive @archive --output @typed --quarantine @quarantine")
    run(
        "route --topic @topic --output @valid --dead-letter-topic @routed --checkpoint @rerouting --catch-up"
    )
    run("dead-letters --topic @topic --to @letters --checkpoint @rejecting --catch-up")
    assert [
        ParquetTopic(str(tmp_path / name)).read(spark).count()
        for name in ("routed", "letters")
    ] == [1, 1]
    assert "Recovered 0 messages" in run(
        "recover --topic @topic --archive @archive --by-day"
    )
    run("reprocess --archive @archive --by-day --output @remade --view @months")
    run("rebillings --topic @topic --output @bills --checkpoint @billing --catch-up")
    expected_counts = {
        "good": 2,
        "dead": 1,
        "first": 3,
        "extract": 1,
        "compacted": 3,
        "typed": 3,
        "quarantine": 0,
    }
    expected_counts |= {"remade": 3, "months": 1, "bills": 3}
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in expected_counts
    } == expected_counts


def test_second_run_all_continues_replay_cycle_and_sequence(spark, run, tmp_path):
    for _ in range(2):
        run(
            "run-all --source @raw --topic @topic --archive @archive --store @store --checkpoints @streams"
        )
    archived_df = Archive(str(tmp_path / "archive")).read(
        spark, ["replay_cycle", "replay_sequence"]
    )
    assert_rows_equal(archived_df, [(1, 1), (1, 2), (1, 3), (2, 4), (2, 5), (2, 6)])


@pytest.mark.parametrize("order", [1, -1], ids=["batch first", "speed first"])
def test_stored_cutoff_prevents_double_counting_across_layers(
    spark, run, store, small_warehouse, order
):
    archive_args = (
        f"--archive {small_warehouse}/master_events.parquet --archive-format parquet"
    )
    stream_args = f"--topic {small_warehouse}/topic_messages.parquet --checkpoint @months --catch-up"
    for command in [
        f"batch {archive_args} --cutoff 2025-08-29",
        f"speed-months {stream_args}",
    ][::order]:
        run(f"{command} --store @store")
    assert_rows_equal(
        store.merged_view.read().drop("atualizado_em"),
        to_tuples(QUERIES["merged_view"](spark, small_warehouse)),
    )


def test_reporting_commands_on_sample_warehouse(spark, run, small_warehouse, tmp_path):
    samples_path = f"{small_warehouse}/metric_samples.parquet"
    topic_path = f"{small_warehouse}/topic_messages.parquet"
    assert "kafka_server_consumer_lag" in run(f"dashboard --samples {samples_path}")
    run(f"query monthly_view --data {small_warehouse} --output @monthly_view")
    run(
        f"alerts --samples {samples_path} --output @stream_lag_alerts --checkpoint @alerting --catch-up"
    )
    run(
        f"minutes --topic {topic_path} --output @closed_tumbling_windows --checkpoint @minutes --catch-up"
    )
    for name in ("monthly_view", "stream_lag_alerts", "closed_tumbling_windows"):
        expected = run_sql(sql_definition(QUERIES[name]), small_warehouse)
        assert spark.read.parquet(str(tmp_path / name)).count() == expected.num_rows > 0


@pytest.mark.parametrize(
    "mistake", ["--start-date 2024", "--order nothing", "--total -1", "--changes-only"]
)
def test_rejects_invalid_options_before_reading_source(run, mistake):
    with pytest.raises(ValueError):
        run(f"publish --source @missing --topic @topic {mistake}")


def test_speed_layer_on_kafka_defaults_to_latest_offset_and_batch_limit():
    args = build_parser().parse_args(
        "speed --topic kafka://a:1,b:2/events --store s --checkpoint c".split()
    )
    assert options.open_topic(args) == KafkaTopic("a:1,b:2", "events")
    assert (args.start, options.get_batch_limit(args)) == ("latest", 1000)


def test_parquet_topic_has_no_batch_limit_by_default():
    assert (
        options.get_batch_limit(
            build_parser().parse_args(
                "speed --topic folder --store s --checkpoint c".split()
            )
        )
        == 0
    )
