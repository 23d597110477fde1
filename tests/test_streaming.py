"""Streaming restart and crash recovery tests. Each `feed.consume` call restarts its job from the same checkpoint."""

import gzip
import json
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_event, make_df, message
from tests.compare import assert_rows_equal, to_tuples
from wardflow.schemas import ARCHIVED_EVENT_SCHEMA
from wardflow.session import settings_applied
from wardflow.sources.archive import Archive
from wardflow.sources.keyed_table import FolderTable
from wardflow.sources.topic import ParquetTopic
from wardflow.streaming import delivery, feed_watch, rebilling, speed_layer
from wardflow.streaming.archiver import start_archiver
from wardflow.streaming.runtime import BatchSink, StreamConfig

# Synthetic message with an intentionally malformed payload.
MALFORMED_MESSAGE = message() | {"msg_key": b"SP", "msg_value": b'\xff{"uf'}


class TestStreamConfig:
    def test_requires_checkpoint(self):
        with pytest.raises(ValueError, match="checkpoint"):
            StreamConfig("")

    def test_trigger_interval_falls_back_to_job_default_and_session_conf_is_unchanged(
        self, spark
    ):
        config = StreamConfig("somewhere", state_partitions=99)
        writer = Mock()
        config.start(spark, writer)
        config.start(spark, writer, "30 seconds")
        replace(config, interval="5 seconds").start(spark, writer, "30 seconds")
        intervals = [
            call.kwargs["processingTime"]
            for call in writer.option().trigger.call_args_list
        ]
        assert intervals == ["1 second", "30 seconds", "5 seconds"]
        assert spark.conf.get("spark.sql.shuffle.partitions") != "99"


class TestArchiver:
    @pytest.mark.parametrize(
        "layout", [{}, {"by_day": True}, {"format": "parquet"}], ids=repr
    )
    def test_archives_messages_exactly_once_after_crash(
        self, spark, feed, tmp_path, layout
    ):
        archive = Archive(str(tmp_path / "archive"), **layout)

        def start_job(messages, config):
            return start_archiver(
                messages, archive, config, ingested_at=F.col("kafka_timestamp")
            )

        def read_part_files():
            return {
                file: file.read_bytes()
                for file in (tmp_path / "archive").rglob("part-*")
            }

        feed.consume(start_job, message(-1, id="a"), MALFORMED_MESSAGE)
        files_before_crash = read_part_files()
        feed.lose_last_commit()
        feed.consume(start_job, message(1, id="a"))
        feed.consume(start_job)

        archived_df = archive.read(spark).select("id", "ingestao_timestamp")
        assert_rows_equal(archived_df, [("a", at(-1)), (None, at(0)), ("a", at(1))])
        assert read_part_files().items() > files_before_crash.items()

    def test_writes_gzip_compressed_json_lines(self, feed, tmp_path):
        archive = Archive(str(tmp_path / "archive"))
        input_messages = (message(id=str(i)) for i in range(100))
        feed.consume(
            lambda messages, config: start_archiver(messages, archive, config),
            *input_messages,
        )
        (compressed,) = (
            file.read_bytes() for file in (tmp_path / "archive").glob("part-*")
        )
        decompressed = gzip.decompress(compressed)
        assert [
            int(json.loads(line)["id"]) for line in decompressed.splitlines()
        ] == list(range(100))
        assert len(compressed) < len(decompressed) / 5

    def test_read_ignores_uncommitted_files(self, spark, feed, tmp_path):
        archive = Archive(str(tmp_path / "archive"))
        feed.consume(
            lambda messages, config: start_archiver(messages, archive, config),
            message(id="committed"),
        )
        (tmp_path / "archive/part-unfinished.json").write_text(
            '{"id": "uncommitted"}\n'
        )
        assert_rows_equal(archive.read(spark, ["id"]), [("committed",)])


class TestSpeedLayer:
    @pytest.fixture
    def job(self, store):
        return lambda messages, config: speed_layer.start_speed_layer(
            messages, store.speed_view, config
        )

    def test_late_messages_only_update_open_windows(self, feed, store, job):
        feed.consume(job, message(10), message(40))
        feed.consume(job, message(190))
        feed.consume(job, message(20), message(50))
        expected_counts = {-30: 1, 0: 2, 30: 2, 150: 1, 180: 1}
        view_df = store.speed_view.read().select(
            "janela_inicio", "janela_fim", "total_internacoes"
        )
        assert_rows_equal(
            view_df,
            [
                (at(start), at(start + 60), count)
                for start, count in expected_counts.items()
            ],
        )

    def test_batch_retry_is_idempotent(self, spark, feed, store, job):
        # Disable no-data micro-batches, or the retried batch would be an empty one that only advances the watermark.
        with settings_applied(
            spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        ):
            feed.consume(job, message(10))
            feed.consume(job, message(11, obito=True))
            rows_before_retry = to_tuples(store.speed_view.read())
            feed.lose_last_commit()
            feed.consume(job)
        assert_rows_equal(store.speed_view.read(), rows_before_retry)
        assert [row[3:6] for row in rows_before_retry] == [(2, 1, 20.0)] * 2

    def test_running_query_processes_new_messages(self, spark, feed, store, job):
        live_config = replace(feed.run, catch_up=False)
        query = job(
            ParquetTopic(str(feed.folder)).stream(spark, live_config.checkpoint),
            live_config,
        )
        try:
            for count in (1, 2):
                feed.add(message(count))
                query.processAllAvailable()
                assert_rows_equal(
                    store.speed_view.read().select("total_internacoes"), [(count,)] * 2
                )
        finally:
            query.stop()

    def test_batch_without_valid_events_writes_nothing(self, feed, job, tmp_path):
        feed.consume(job, MALFORMED_MESSAGE, message(valor_aih=-1))
        assert not list((tmp_path / "store").rglob("*.parquet"))

    def test_closed_window_is_appended_once_and_never_updated(
        self, spark, feed, tmp_path
    ):
        def start_job(messages, config):
            return speed_layer.start_closed_windows(
                messages, str(tmp_path / "minutes"), config
            )

        feed.consume(start_job, message(0), message(179.9))
        feed.consume(start_job, message(59), message(180))
        feed.consume(start_job, message(1))
        windows_df = spark.read.parquet(str(tmp_path / "minutes"))
        assert_rows_equal(
            windows_df.select("janela_inicio", "total_internacoes"), [(at(0), 2)]
        )

    def test_window_preserves_diagnosis_counts_not_updated_by_batch(
        self, feed, store, monkeypatch
    ):
        def start_job(messages, config):
            return speed_layer.start_speed_layer(
                messages, store.speed_view, config, diagnoses=True
            )

        monkeypatch.setattr(speed_layer, "_BATCHES_PER_TIDYING", 1)
        feed.consume(start_job, message(1), message(2, cid_principal="A09"))
        feed.consume(start_job, message(3), message(900))
        feed.lose_last_commit()
        feed.consume(start_job, message(901))
        counts = [
            (row.total_internacoes, row.internacoes_por_cid)
            for row in sorted(store.speed_view.read().collect())
        ]
        assert counts == [(3, {"A09": 1, "J189": 2})] * 2 + [(2, {"J189": 2})] * 2

    def test_logs_each_batch_once_and_records_failure_in_ledger(self, feed, store):
        def make_job(view):
            return lambda messages, config: speed_layer.start_speed_layer(
                messages, view, config, report_to=store
            )

        assert (
            feed.consume(
                make_job(store.speed_view),
                message(180),
                MALFORMED_MESSAGE,
                message(999, uf=None),
            )
            == 3
        )
        with pytest.raises(Exception, match="view is down"):
            feed.consume(
                make_job(Mock(**{"upsert.side_effect": OSError("view is down")})),
                *map(message, (29, 30, 60)),
            )
        assert_rows_equal(
            store.ledger.read().select("status", "offset_kafka"), [("erro", 2)]
        )
        for _ in range(2):
            feed.consume(make_job(store.speed_view))
            log_df = store.speed_log.read().drop(
                "status", "newest_micros", "processado_em"
            )
            assert_rows_equal(
                log_df, [(1, 3, 2, 0, 0, 1, 2, 2), (2, 3, 0, 1, 1, 1, 2, 5)]
            )
            assert_rows_equal(
                store.ledger.read().select("status", "offset_kafka"), [("sucesso", 5)]
            )
            feed.lose_last_commit()

    def test_monthly_totals_resume_after_restart(self, feed, store):
        def start_job(messages, config):
            return speed_layer.start_speed_months(
                messages, store.merged_view, config, cutoff=at(0), now=at(99)
            )

        on_cutoff = "2024-01-01T00:00:00"
        after = "2024-01-01T00:00:01"
        feed.consume(
            start_job,
            message(9e6, timestamp=after),
            message(timestamp=on_cutoff),
            message(timestamp=None),
        )
        feed.consume(start_job, message(0, timestamp=after, dias_permanencia=5))
        assert_rows_equal(
            store.merged_view.read(),
            [("SP", 2023, 5, "speed", 2, 0, 20.0, 3.5, at(99))],
        )


class TestDelivery:
    def test_retry_does_not_duplicate_events_or_dead_letters(
        self, spark, feed, tmp_path
    ):
        valid_sink = BatchSink(str(tmp_path / "good"), delivery.FLAT_EVENT_SCHEMA)
        dlq = BatchSink(str(tmp_path / "dead"), delivery.DEAD_LETTER_SCHEMA)

        def start_job(messages, config):
            return delivery.start_dead_letter_router(
                messages, valid_sink.path, dlq.path, config
            )

        feed.consume(start_job, message(), MALFORMED_MESSAGE)
        feed.lose_last_commit()
        feed.consume(start_job)
        assert_rows_equal(
            valid_sink.read(spark).select("kafka_offset", "uf"), [(0, "SP")]
        )
        assert_rows_equal(
            dlq.read(spark),
            [(0, 1, at(0), b"SP", MALFORMED_MESSAGE["msg_value"], "malformed_json")],
        )

    def test_publishes_dead_letters_unchanged_exactly_once(self, spark, feed, tmp_path):
        topic = ParquetTopic(str(tmp_path / "dead"), partitions=1)

        def start_job(messages, config):
            return delivery.start_dead_letter_publisher(messages, topic, config)

        feed.consume(start_job, MALFORMED_MESSAGE, message())
        feed.lose_last_commit()
        feed.consume(start_job, message() | {"msg_key": b"", "msg_value": None})
        columns = ["kafka_offset", "msg_key", "msg_value", "headers.source_offset"]
        dead_letters_df = topic.read(spark, headers=True).select(*columns)
        assert_rows_equal(
            dead_letters_df,
            [(0, b"SP", MALFORMED_MESSAGE["msg_value"], "0"), (1, b"", None, "2")],
        )

    def test_deduplication_state_survives_restarts_and_crashes(
        self, spark, feed, tmp_path
    ):
        sink = BatchSink(str(tmp_path / "passed"), delivery.FLAT_EVENT_SCHEMA)

        def start_job(messages, config):
            return delivery.start_deduplicator(messages, sink.path, config)

        assert (
            feed.consume(
                start_job,
                message(5, id="a", uf="later"),
                message(4, id="a", uf="first"),
                message(id=None),
            )
            == 3
        )
        feed.lose_last_commit()
        feed.consume(
            start_job,
            message(9e7, id="a", uf="years later"),
            message(9e7, id="A", uf="another"),
        )
        assert_rows_equal(
            sink.read(spark).select("id", "uf"), [("a", "first"), ("A", "another")]
        )


def test_rebilling_supersedes_previous_version_and_ignores_resends(
    spark, feed, tmp_path
):
    history = FolderTable(spark, str(tmp_path / "history"), rebilling.BILL_HISTORY)

    def make_bill(event_id, second, amount, n_aih=" 7 "):
        sent_at = f"2024-01-01T00:00:{second:02}"
        return message(
            id=event_id,
            timestamp=sent_at,
            valor_aih=amount,
            data_internacao=None,
            raw_aih={"n_aih": n_aih},
        )

    def start_job(messages, config):
        return rebilling.start_bill_history(messages, history, config)

    feed.consume(
        start_job,
        make_bill("new", 20, 15.0),
        make_bill("no authorization", 1, 1.0, n_aih="000"),
    )
    feed.consume(start_job, make_bill("old", 10, 10.0), make_bill("old", 30, 10.0))
    versions_df = history.read().drop("stay", "data_internacao")
    assert_rows_equal(
        versions_df,
        [
            ("7", "old", 1, at(10), at(20), 10.0, None),
            ("7", "new", 2, at(20), None, 15.0, 5.0),
        ],
    )


class TestFeedWatch:
    def test_detects_replays_in_new_archive_files_and_reads_each_file_once(
        self, spark, feed, tmp_path
    ):
        archive = Archive(str(tmp_path / "archive"), "parquet")
        counts_sink = BatchSink(
            str(tmp_path / "counts"), feed_watch.REPLAY_COUNTS_SCHEMA
        )

        def append_to_archive(*event_ids):
            events = (
                make_event(id=event_id, ingestao_timestamp=at(5))
                for event_id in event_ids
            )
            make_df(spark, ARCHIVED_EVENT_SCHEMA, events).write.mode("append").parquet(
                archive.path
            )

        def start_job(messages, config):
            return feed_watch.start_replay_counter(
                messages, archive, counts_sink.path, config
            )

        append_to_archive("a", "a", "unsent")
        assert (
            feed.consume(
                start_job, message(5, id="a"), message(6, id="a"), message(1, id="b")
            )
            == 3 + 3
        )
        append_to_archive("b")
        assert (
            feed.consume(
                start_job, message(7, id="b"), message(8, id="a"), message(id=None)
            )
            == 1 + 3
        )
        assert_rows_equal(
            feed_watch.aggregate_replay_counts(counts_sink.read(spark)),
            [(at(0), "SP", 5, 3, 20.0)],
        )

    def test_progress_keeps_idle_partitions_and_ignores_empty_batches(
        self, feed, store
    ):
        def make_job(now):
            return lambda messages, config: feed_watch.start_progress_recorder(
                messages, store.ledger, config, now
            )

        feed.consume(make_job(at(1)), message(partition=10), message(partition=2))
        feed.consume(make_job(at(2)), message(partition=2))
        feed.add()
        feed.consume(make_job(at(3)))
        assert_rows_equal(
            store.ledger.read(), [("speed", at(2), 2, "sucesso", "2:2,10:0")]
        )

    def test_gap_of_exactly_five_minutes_does_not_split_session(
        self, spark, feed, tmp_path
    ):
        activity = FolderTable(
            spark, str(tmp_path / "activity"), feed_watch.FEED_ACTIVITY
        )

        def start_job(messages, config):
            return feed_watch.start_feed_activity(messages, activity, config)

        feed.consume(start_job, message(10), message(20, obito=True))
        feed.consume(start_job, message(320), message(620.001))
        expected = [
            ("SP", at(10), at(320), 3, 1),
            ("SP", at(620.001), at(620.001), 1, 0),
        ]
        assert_rows_equal(
            feed_watch.sessionize_feed_activity(activity.read()), expected
        )
