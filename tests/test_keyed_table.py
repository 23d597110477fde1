from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal
from wardflow.schemas import INT, STRING, build_schema
from wardflow.sources.files import Folder
from wardflow.sources.keyed_table import FolderTable, TableLayout

LAYOUT = TableLayout(
    "totals", build_schema(key=STRING, total=INT, note=STRING), key_order="key"
)


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, str(tmp_path), LAYOUT, changes_per_snapshot=3)


def make_totals_df(spark, *rows):
    return make_df(spark, "key string, total int", rows)


def test_upsert_overwrites_only_supplied_rows_and_columns(spark, table):
    initial_df = make_df(
        spark, LAYOUT.schema, [("a", 1, "kept"), ("b", 2, "kept"), ("c", 3, "kept")]
    )
    updates_df = make_totals_df(spark, ("a", 10), ("b", None), ("", 4), (None, 5))
    expected = [("a", 10, "kept"), ("b", None, "kept"), ("c", 3, "kept"), ("", 4, None)]
    table.upsert(initial_df)
    for _ in range(3):
        table.upsert(updates_df)
        assert_rows_equal(table.read(), expected)


def test_upsert_rejects_unknown_column(spark, table):
    with pytest.raises(ValueError, match="typo"):
        table.upsert(make_totals_df(spark).withColumn("typo", F.lit(1)))


def test_upsert_with_no_valid_rows_creates_no_files(spark, table, tmp_path):
    table.upsert(make_totals_df(spark, (None, 1)))
    assert not list(tmp_path.iterdir())
    assert_rows_equal(table.read(), [])


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(make_totals_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(9).selectExpr(
                "string(id) AS key", "if(id = 8, raise_error('lost'), 1) AS total"
            )
        )
    assert_rows_equal(table.read(), [("a", 1, None)])


def test_reads_have_snapshot_isolation(spark, table):
    table.upsert(make_totals_df(spark, ("a", 1)))
    snapshot_df = table.read()
    table.upsert(make_totals_df(spark, ("a", 2)))
    assert_rows_equal(snapshot_df, [("a", 1, None)])


def test_concurrent_upserts_preserve_all_rows(spark, table, tmp_path):
    def upsert_rows(writer_id):
        writer_table = FolderTable(spark, str(tmp_path), LAYOUT)
        for total in range(3):
            writer_table.upsert(make_totals_df(spark, (f"{writer_id}{total}", total)))

    with ThreadPoolExecutor() as pool:
        list(pool.map(upsert_rows, "abcd"))
    assert_rows_equal(
        table.read(),
        [
            (f"{writer_id}{total}", total, None)
            for writer_id in "abcd"
            for total in range(3)
        ],
    )


def test_upsert_retries_with_next_version_on_commit_conflict(
    spark, table, tmp_path, monkeypatch
):
    def simulate_commit_conflict(_folder):
        monkeypatch.undo()
        FolderTable(spark, str(tmp_path), LAYOUT).upsert(
            make_totals_df(spark, ("a", 1), ("rival", 1))
        )
        return False

    monkeypatch.setattr(Folder, "exists", simulate_commit_conflict)
    table.upsert(make_totals_df(spark, ("a", 2)))
    assert_rows_equal(table.read(), [("a", 2, None), ("rival", 1, None)])
    assert not list(tmp_path.rglob("_draft-*"))


def test_update_is_recomputed_after_concurrent_write(spark, table):
    concurrent_writes = [make_totals_df(spark, ("a", 10))]

    def increment_total(df):
        if concurrent_writes:
            table.upsert(concurrent_writes.pop())
        return df.withColumn("total", F.col("total") + 1)

    table.upsert(make_totals_df(spark, ("a", 1)))
    table.update(increment_total)
    assert_rows_equal(table.read(), [("a", 11, None)])


def test_writer_cleans_up_only_its_own_old_versions(spark, table, tmp_path):
    FolderTable(spark, str(tmp_path), LAYOUT).upsert(
        make_totals_df(spark, ("earlier", 0))
    )
    for total in range(2, 10):
        table.upsert(make_totals_df(spark, ("a", total)))
    assert_rows_equal(table.read(), [("earlier", 0, None), ("a", 9, None)])
    change_dirs = {f"change={version}" for version in (1, 6, 7, 8, 9)}
    assert {path.name for path in tmp_path.iterdir()} == {
        *change_dirs,
        "snapshot=6",
        "snapshot=9",
    }


def test_upsert_does_not_restore_deleted_data(spark, table):
    table.upsert(
        make_df(
            spark, LAYOUT.schema, [("a", 1, "old"), ("b", 2, "old"), ("c", None, "old")]
        )
    )
    for _ in range(2):
        table.retain(F.col("total") > 1)
    table.upsert(make_totals_df(spark, ("a", 5)))
    assert_rows_equal(table.read(), [("a", 5, None), ("b", 2, "old")])
