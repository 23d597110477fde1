import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_event, make_df, message
from tests.compare import assert_rows_equal
from wardflow.audits.topic import unarchived_messages
from wardflow.plans import incremental
from wardflow.plans.repair import recover_lost_messages, reprocess_archive
from wardflow.schemas import ARCHIVED_EVENT_SCHEMA
from wardflow.sources.archive import Archive
from wardflow.sources.keyed_table import FolderTable
from wardflow.sources.topic import ParquetTopic
from wardflow.streaming.archiver import start_archiver


@pytest.mark.parametrize(
    "layout", [{}, {"by_day": True}, {"format": "parquet"}], ids=repr
)
def test_message_recovery_is_idempotent_and_visible_to_all_readers(
    spark, feed, tmp_path, layout
):
    archive = Archive(str(tmp_path / "archive"), **layout)
    topic = ParquetTopic(str(feed.folder))

    def start_lossy_archiver(messages, run):
        return start_archiver(
            messages.filter("kafka_offset >= 2"),
            archive,
            run,
            ingested_at=F.col("kafka_timestamp"),
        )

    def snapshot_files():
        return {
            file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
        }

    feed.consume(
        start_lossy_archiver,
        message(1, id="lost"),
        message(2, id="lost"),
        message(2, id="archived"),
    )
    feed.add(message(3, id="pending"))
    files_before = snapshot_files()
    assert [recover_lost_messages(spark, topic, archive) for _ in range(2)] == [2, 0]
    assert snapshot_files().items() > files_before.items()
    findings_df = unarchived_messages(topic.read(spark), archive.read(spark))
    assert_rows_equal(findings_df.select("id", "finding"), [("pending", "pending")])

    feed.consume(start_lossy_archiver)
    archived_df = archive.read(spark).select("id", "ingestao_timestamp")
    assert_rows_equal(
        archived_df,
        [("lost", at(1)), ("lost", at(2)), ("archived", at(2)), ("pending", at(3))],
    )
    view = FolderTable(spark, str(tmp_path / "view"), incremental.RUNNING_MONTHS)
    incremental.refresh_view(spark, archive, view, str(tmp_path / "refreshing"))
    assert_rows_equal(view.read().select("total_internacoes"), [(4,)])


def test_reprocessing_rebuilds_events_from_raw_rows_and_is_idempotent(spark, tmp_path):
    raw_row = {
        "munic_res": "330455",
        "dt_inter": "20230517",
        "dt_saida": "20230520",
        "val_tot": 7.0,
    }
    events_df = make_df(
        spark,
        ARCHIVED_EVENT_SCHEMA,
        [
            make_event(),
            make_event(raw_aih=raw_row),
            make_event(uf="RJ", raw_aih=raw_row),
            make_event(raw_aih={}),
        ],
    )
    for run_name, (changed_count, moved_count) in {
        "first": (2, 1),
        "second": (0, 0),
    }.items():
        view_df = reprocess_archive(
            events_df, str(tmp_path / run_name), str(tmp_path / f"{run_name}_view")
        )
        expected = [
            ("SP", 2023, 5, 1, 0, 10.0, 2.0, 0, 0),
            ("RJ", 2023, 5, 2, 0, 14.0, 3.0, changed_count, moved_count),
            (None, None, None, 1, 0, 0.0, 0.0, moved_count, moved_count),
        ]
        assert_rows_equal(view_df, expected)
        events_df = Archive(str(tmp_path / run_name), "parquet").read(spark)
