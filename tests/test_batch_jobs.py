import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.builders import admissions, at, make_event, make_df
from tests.compare import assert_rows_equal, physical_plan, to_tuples
from wardflow.operators import lineage
from wardflow.operators.lookup import BROADCAST_LIMIT_SETTING
from wardflow.operators.messages import decode_events
from wardflow.operators.normalize import Load
from wardflow.operators.selection import Selection
from wardflow.plans import incremental, maintenance
from wardflow.plans.batch_layer import refresh_breakdowns, run_batch_layer
from wardflow.plans.ledger import RunCounts, create_ledger
from wardflow.plans.publish import (
    build_admission_messages,
    get_next_load,
    publish_admissions,
)
from wardflow.plans.reading import ViewReader, expire_speed_rows
from wardflow.schemas import ARCHIVED_EVENT_SCHEMA, EVENT_SCHEMA
from wardflow.session import settings_applied
from wardflow.sources.archive import Archive
from wardflow.sources.files import StagingDirectory
from wardflow.sources.keyed_table import FolderTable
from wardflow.sources.serving import BATCH_VIEW, SPEED_VIEW
from wardflow.sources.topic import ParquetTopic

# Synthetic JSON line, deliberately truncated.
TRUNCATED_JSON = '{"uf": "SP", "data_inter'


def make_json_archive(tmp_path, *lines):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    json_lines = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    (archive_dir / "part-0.json").write_text("\n".join(json_lines))
    return Archive(str(archive_dir))


class TestPublishing:
    def test_dry_run_returns_count_without_publishing(self, spark, tmp_path):
        topic = ParquetTopic(str(tmp_path / "topic"))
        assert (
            publish_admissions(admissions(spark, [{}, {}]), topic, Load(), dry_run=True)
            == 2
        )
        assert not list(tmp_path.iterdir())

    def test_publishing_changes_is_idempotent(self, spark, tmp_path):
        topic = ParquetTopic(str(tmp_path))
        raw_df = admissions(spark, [{}, {"n_aih": "9"}, {"n_aih": "8"}, {"n_aih": "9"}])
        publish_admissions(raw_df.limit(1), topic, Load())

        def publish_changes():
            archived_df = decode_events(topic.read(spark), EVENT_SCHEMA.names)
            return publish_admissions(
                raw_df, topic, get_next_load(archived_df, Load()), unless_in=archived_df
            )

        assert [publish_changes(), publish_changes()] == [2, 0]
        fields = ["replay_cycle", "replay_sequence", "raw_aih.n_aih"]
        published_df = decode_events(topic.read(spark), fields).select(*fields)
        assert_rows_equal(
            published_df, [(1, 1, "3524100000001"), (2, 2, "8"), (2, 3, "9")]
        )

    def test_change_detection_does_not_shuffle_full_rows(self, spark, monkeypatch):
        plans, write_table = [], lineage.write_table

        def write_table_spy(df, path):
            plans.append(physical_plan(df))
            return write_table(df, path)

        monkeypatch.setattr(lineage, "write_table", write_table_spy)
        raw_df = admissions(spark, ({"n_aih": str(n % 500)} for n in range(600)))
        archived_df = make_df(spark, EVENT_SCHEMA, [make_event()])
        with settings_applied(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
            assert (
                build_admission_messages(
                    raw_df.coalesce(1),
                    Load(),
                    Selection(order=None),
                    unless_in=archived_df,
                ).count()
                == 500
            )
        assert plans and not any(
            "hashpartitioning" in plan or "Sort" in plan for plan in plans
        )

    @pytest.mark.parametrize(
        "selection", [Selection(), Selection(limit=7)], ids=["whole", "capped"]
    )
    def test_offsets_match_topic_assigned_offsets(self, spark, tmp_path, selection):
        municipalities = ["355030", "330455", "310620", "410690", "292740", None]
        raw_df = admissions(
            spark,
            (
                {"n_aih": str(n), "munic_res": municipalities[n % 6], "munic_mov": None}
                for n in range(40)
            ),
        )
        actual_topic = ParquetTopic(str(tmp_path / "ours"))
        expected_topic = ParquetTopic(str(tmp_path / "theirs"))
        load = Load()
        messages_df = build_admission_messages(raw_df, load, selection)
        for _ in range(2):
            publish_admissions(raw_df, actual_topic, load, selection)
            expected_topic.publish(messages_df, load.sent_at)
        assert_rows_equal(
            actual_topic.read(spark), to_tuples(expected_topic.read(spark))
        )

    def test_writes_compressed_messages_without_window_or_shuffle(
        self, spark, tmp_path, monkeypatch
    ):
        plans, write = [], StagingDirectory.write

        def write_spy(staging_dir, df, *args, **options):
            plans.append(physical_plan(df))
            return write(staging_dir, df, *args, **options)

        monkeypatch.setattr(StagingDirectory, "write", write_spy)
        publish_admissions(
            admissions(spark, [{}, {}]), ParquetTopic(str(tmp_path / "topic")), Load()
        )
        (plan,) = plans
        assert "Window" not in plan and "Exchange" not in plan
        footers = (pq.read_metadata(path) for path in tmp_path.rglob("*.parquet"))
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}

    def test_next_load_ignores_other_source_tables(self, spark):
        archived_df = make_df(
            spark,
            EVENT_SCHEMA,
            [{"source_table": "other.aih", "replay_sequence": 9, "replay_cycle": 9}],
        )
        load = get_next_load(archived_df, Load())
        assert (load.cycle, load.last_sequence) == (1, 0)


class TestBatchLayer:
    def test_writes_both_views_and_ledger(self, spark, store, tmp_path):
        lines = [
            make_event(),
            make_event(obito=True, dias_permanencia=None),
            make_event(uf=None),
            " \t",
            TRUNCATED_JSON,
        ]
        create_ledger(spark, store.ledger, at(0))
        counts = run_batch_layer(
            spark, make_json_archive(tmp_path, *lines), store, at(60)
        )
        create_ledger(spark, store.ledger, at(120))

        assert counts == RunCounts(records=4, groups=3, groups_set_aside=2)
        assert_rows_equal(
            store.batch_view.read(),
            [("SP", 2023, 5, 2, 1, 20.0, 2.0, None, None, at(60), 1)],
        )
        assert_rows_equal(
            store.merged_view.read(),
            [("SP", 2023, 5, "batch", 2, 1, 20.0, 2.0, at(60))],
        )
        success_row = (
            "batch",
            at(60),
            0,
            "sucesso",
            "Processados 4 registros, 3 agregações geradas",
        )
        assert_rows_equal(
            store.ledger.read(), [success_row, ("speed", at(0), 0, "aguardando", None)]
        )

    def test_missing_or_empty_archive_writes_nothing(self, spark, store, tmp_path):
        for archive in (
            Archive(str(tmp_path / "missing")),
            make_json_archive(tmp_path, "", " "),
        ):
            assert run_batch_layer(spark, archive, store) == RunCounts()
        assert not (tmp_path / "store").exists()

    def test_unreadable_archive_fails_run_and_preserves_views(
        self, spark, store, tmp_path
    ):
        archive = make_json_archive(tmp_path, make_event())
        run_batch_layer(spark, archive, store, at(0))
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            run_batch_layer(spark, Archive(archive.path, "parquet"), store, at(60))
        assert_rows_equal(
            store.merged_view.read().select("total_internacoes", "atualizado_em"),
            [(1, at(0))],
        )
        assert_rows_equal(
            store.ledger.read().select("status", "ultima_execucao"), [("erro", at(60))]
        )

    def test_breakdowns_and_totals_are_written_independently(
        self, spark, store, tmp_path
    ):
        archive = make_json_archive(
            tmp_path,
            make_event(),
            make_event(),
            make_event(cid_principal="A09"),
            make_event(cid_principal=None),
        )
        refresh_breakdowns(spark, archive, store)
        run_batch_layer(spark, archive, store)
        (row,) = store.batch_view.read().collect()
        assert row.total_internacoes == 4
        assert (row.internacoes_por_cid, row.internacoes_por_faixa_etaria) == (
            {"A09": 1, "J189": 2},
            {},
        )


def test_incremental_refresh_is_idempotent_and_counts_tied_and_late_events(
    spark, feed, tmp_path
):
    table = FolderTable(spark, str(tmp_path / "view"), incremental.RUNNING_MONTHS)
    archive = Archive(str(tmp_path / "archive"), "parquet")
    initial_events = [
        make_event(),
        make_event(dias_permanencia=None),
        make_event(uf="RJ"),
    ]
    new_events = [
        make_event(dias_permanencia=5),
        make_event(dias_permanencia=5),
        make_event(uf="MG", valor_aih=None),
    ]

    make_df(
        spark,
        ARCHIVED_EVENT_SCHEMA,
        (e | {"ingestao_timestamp": at(1)} for e in initial_events),
    ).write.parquet(archive.path)
    incremental.refresh_view(spark, archive, table, feed.run.checkpoint)
    archive.backfill(
        make_df(
            spark,
            ARCHIVED_EVENT_SCHEMA,
            (e | {"ingestao_timestamp": at(n)} for n, e in enumerate(new_events)),
        )
    )
    for simulate_crash in (False, True, False):
        if simulate_crash:
            feed.lose_last_commit()
        incremental.refresh_view(spark, archive, table, feed.run.checkpoint)
        view_df = incremental.read_view(table).drop("ano", "mes", "total_obitos")
        assert_rows_equal(
            view_df,
            [("SP", 4, 40.0, 4.0, 2), ("RJ", 1, 10.0, 2.0, 0), ("MG", 1, None, 2.0, 1)],
        )


class TestMaintenance:
    def test_conversion_applies_schema_and_quarantines_malformed_lines(
        self, spark, tmp_path
    ):
        timestamps = {
            "timestamp": "2024-01-01T00:00:00",
            "_ingestao_timestamp": "2024-01-01T00:00:01.500Z",
        }
        valid_event = make_event(**timestamps, raw_aih={"sexo": 3})
        lines_df = make_json_archive(
            tmp_path, valid_event, "", TRUNCATED_JSON, "{}"
        ).read_lines(spark)
        result = maintenance.convert_json_lines(
            lines_df, str(tmp_path / "table"), str(tmp_path / "quarantine")
        )
        assert result.table.columns == [*ARCHIVED_EVENT_SCHEMA.names, "file_name"]
        typed_df = result.table.select(
            "emitido_em", "ingestao_timestamp", "raw_aih.sexo"
        )
        assert_rows_equal(
            typed_df, [("2024-01-01T00:00:00", at(1.5), 3), (None, None, None)]
        )
        assert_rows_equal(result.quarantine, [("part-0.json", TRUNCATED_JSON)])

    def test_compaction_keeps_latest_record_in_its_month_partition(
        self, spark, tmp_path
    ):
        events = [
            make_event(ingestao_timestamp=at(0), raw_aih={"cbor": "old"}),
            make_event(
                ingestao_timestamp=at(9),
                raw_aih={"cbor": "new"},
                data_internacao="2022-01-31",
            ),
            *[make_event(ingestao_timestamp=at(5), id=None, data_internacao="soon")]
            * 2,
        ]
        compacted_df = maintenance.compact_archive(
            make_df(spark, ARCHIVED_EVENT_SCHEMA, events), str(tmp_path / "compacted")
        )
        actual_df = compacted_df.select(
            "id", "ano", "raw_aih.cbor", "copies", "first_ingested"
        )
        assert_rows_equal(
            actual_df,
            [("a1", 2022, "new", 2, at(0)), *[(None, None, None, 1, at(5))] * 2],
        )
        assert (tmp_path / "compacted/ano=2022/mes=1").is_dir()

    def test_does_not_overwrite_existing_directory(self, spark, tmp_path):
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            maintenance.extract_by_year(admissions(spark, [{}]), str(tmp_path))


class TestReading:
    @pytest.fixture
    def reader(self, spark):
        monthly_rows = [
            {"uf": "SP", "ano": year, "mes": month}
            for year in range(1970, 2020)
            for month in range(1, 13)
        ]
        return ViewReader(
            {"batch_view": make_df(spark, BATCH_VIEW.schema, monthly_rows)}
        )

    @pytest.mark.parametrize(
        ("limit", "rows"), [(-1, 1), (0, 1), (50, 50), (9999, 500)]
    )
    def test_clamps_limit(self, reader, limit, rows):
        assert reader.query("batch_view", limit=limit).count() == rows
        assert reader.sql("SELECT * FROM batch_view LIMIT 600;", limit).count() == rows

    def test_sorts_months_descending_within_year(self, reader):
        page_df = reader.query(
            "batch_view", where="ano > 2017", columns=["ano", "mes"], limit=2
        )
        assert_rows_equal(page_df, [(1, 2018, 12), (2, 2018, 11)])

    def test_sql_preserves_order_by(self, reader):
        result_df = reader.sql(
            "SELECT DISTINCT ano, '{x}' FROM batch_view ORDER BY ano DESC -- newest",
            limit=2,
        )
        assert to_tuples(result_df) == [(2019, "{x}"), (2018, "{x}")]

    def test_rejects_unknown_view(self, reader):
        with pytest.raises(ValueError, match="Unknown view"):
            reader.query("aih")

    @pytest.mark.parametrize(
        "statement",
        [
            "DROP TABLE batch_view",
            "INSERT INTO batch_view SELECT 1",
            "SET a=b",
            "SELECT 1); DROP VIEW x; (SELECT 1",
        ],
    )
    def test_rejects_non_select_statements(self, reader, statement):
        with pytest.raises(AnalysisException, match="PARSE_SYNTAX_ERROR"):
            reader.sql(statement)

    @pytest.mark.parametrize(
        "expression",
        [
            "(SELECT max(cep) FROM parquet.`/somewhere/aih.parquet`)",
            "(SELECT max(id) FROM private)",
            "(SELECT max(id) FROM default.batch_view)",
            "(SELECT max(id) FROM (WITH private AS (SELECT 1) SELECT 2), private)",
            "(WITH private AS (SELECT * FROM private) SELECT max(id) FROM private)",
            "(SELECT max(id) FROM IDENTIFIER('pri' || 'vate'))",
            "(SELECT max(id) FROM IDENTIFIER('private'))",
            "(SELECT TRANSFORM(1) USING 'cat' AS x)",
            "(SELECT max(id) FROM range(9))",
            "(SELECT max(1) OVER w FROM VALUES (1) WINDOW w AS (PARTITION BY reflect('java.lang.Math', 'random')))",
            "java_method('java.lang.Math', 'random')",
            "TRY_REFLECT('java.lang.Math', 'random')",
            "IDENTIFIER('ref' || 'lect')('java.lang.Math', 'random')",
            "transform(array(1), x -> `reflect`('java.lang.Math', 'random'))",
            "'${env:HOME}'",
        ],
    )
    def test_rejects_access_outside_allowed_views(self, spark, reader, expression):
        spark.range(1).createOrReplaceTempView("private")
        with pytest.raises(ValueError, match="Not allowed"):
            reader.sql(f"SELECT {expression} FROM batch_view")
        with pytest.raises(ValueError, match="Not allowed"):
            reader.query("batch_view", where=f"{expression} IS NOT NULL")

    def test_sql_supports_joins_and_ctes(self, reader):
        statement = """WITH last AS (SELECT max(ano) AS ano FROM Batch_View), same AS (SELECT * FROM last)
            SELECT count(*) FROM batch_view JOIN same USING (ano) WHERE mes BETWEEN 1 AND 3 AND uf LIKE 'S%'"""
        assert_rows_equal(reader.sql(statement), [(3,)])

    def test_speed_rows_expire_by_last_write_time(self, spark, store):
        write_times = {
            "just in time": at(0.000001),
            "exactly due": at(0),
            "never": None,
        }
        base_row = {
            "janela_inicio": at(-9e6),
            "janela_fim": at(-9e6 + 60),
            "internacoes_por_cid": {"A09": 1},
        }
        rows = (
            base_row | {"uf": label, "processado_em": processed_at}
            for label, processed_at in write_times.items()
        )
        store.speed_view.upsert(make_df(spark, SPEED_VIEW.schema, rows))
        expire_speed_rows(store.speed_view, now=at(0) + timedelta(days=7))
        (row,) = store.speed_view.read().collect()
        assert (row.uf, row.internacoes_por_cid) == ("just in time", {"A09": 1})
