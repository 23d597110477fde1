"""Validate approximate queries against exact counts and ranks."""

import bisect
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import admissions, make_event, make_df, message
from tests.compare import assert_rows_equal, run_sql, to_tuples
from wardflow.analytics import costs, population
from wardflow.catalog import QUERIES
from wardflow.definitions import with_ctes
from wardflow.schemas import BASE_EVENT_SCHEMA
from wardflow.sources.keyed_table import FolderTable
from wardflow.streaming import feed_watch


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=1)


def test_cost_quantiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(8)
    cents = sorted(
        [*(1 + int(rng.lognormvariate(10, 2)) for _ in range(8000)), *[50_000] * 4000]
    )
    ignored_amounts = [None, 0, -1]
    amounts = (
        amount and Decimal(amount) / 100
        for amount in rng.sample(cents, len(cents)) + ignored_amounts
    )
    raw_df = admissions(
        spark, ({"val_tot": amount, "ano_cmpt": None} for amount in amounts)
    ).repartition(5)

    ((state, year, count, *estimates),) = to_tuples(costs.cost_quantiles(raw_df))
    assert (state, year, count) == ("SP", None, len(cents))
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
        estimate_cents = int(estimate * 100 + 0.5)
        min_rank = bisect.bisect_left(cents, estimate_cents) + 1
        max_rank = bisect.bisect_right(cents, estimate_cents)
        assert min_rank <= max_rank
        assert min_rank - count / 500 <= quantile * count <= max_rank + count / 500


def test_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    events_df = spark.range(300_000).selectExpr(
        "string(id % 100003) AS id",
        "if(id < 200000, 'SP', 'RJ') AS uf",
        "concat('2023-0', 1 + id % 3, '-01') AS data_internacao",
    )
    sketches_df = population.id_sketches(events_df)
    assert sketches_df.agg(F.max(F.octet_length("ids"))).first()[0] < 17_000
    assert {
        row[:2]: row[2:]
        for row in to_tuples(population.distinct_admissions(sketches_df))
    } == {
        **dict.fromkeys([("SP", 2023), ("SP", None)], (200_000, approx_count(100_003))),
        **dict.fromkeys([("RJ", 2023), ("RJ", None)], (100_000, approx_count(100_000))),
        (None, None): (300_000, approx_count(100_003)),
    }


def test_distinct_count_includes_empty_ids_and_excludes_nulls(spark):
    rows = [
        make_event(id=""),
        make_event(id=""),
        make_event(id=" "),
        make_event(id=None),
        make_event(uf=None),
        make_event(data_internacao="x"),
    ]
    estimates_df = population.distinct_admissions(
        population.id_sketches(make_df(spark, BASE_EVENT_SCHEMA, rows))
    )
    assert_rows_equal(
        estimates_df, [("SP", 2023, 3, 2), ("SP", None, 3, 2), (None, None, 3, 2)]
    )


def test_hourly_sketches_accumulate_across_restarts(spark, feed, tmp_path):
    cardinality_table = FolderTable(
        spark, str(tmp_path / "variety"), feed_watch.FEED_CARDINALITY
    )

    def start_query(messages_df, run):
        return feed_watch.start_feed_cardinality(messages_df, cardinality_table, run)

    for start_id in (0, 2000):
        feed.consume(
            start_query,
            *(
                message(id=str(n), cnes=str(n % 50))
                for n in range(start_id, start_id + 4000)
            ),
        )
    feed.consume(start_query, message(3600, id=None), message(3600, uf=None))
    assert [row[1:] for row in sorted(to_tuples(cardinality_table.read()))] == [
        (8000, 50, approx_count(6000)),
        (1, 0, 0),
    ]


def test_distinct_record_estimates_are_within_tolerance_on_sample_data(
    spark, medium_warehouse
):
    statement = """
        SELECT uf, ano, count(*), count(DISTINCT id) FROM archived_events
        WHERE id IS NOT NULL AND uf IS NOT NULL AND ano IS NOT NULL GROUP BY ROLLUP (uf, ano)"""
    exact = to_tuples(run_sql(with_ctes(statement), medium_warehouse))
    estimated = to_tuples(QUERIES["approx_distinct_records"](spark, medium_warehouse))
    assert {row[:3]: row[3] for row in estimated} == {
        row[:3]: approx_count(row[3]) for row in exact
    }


def test_feed_cardinality_is_within_tolerance_on_sample_data(spark, medium_warehouse):
    statement = """
        SELECT date_trunc('hour', kafka_timestamp), count(*), count(DISTINCT cnes), count(DISTINCT id)
        FROM topic_events WHERE is_valid GROUP BY 1"""
    exact = to_tuples(run_sql(with_ctes(statement), medium_warehouse))
    estimated = to_tuples(
        QUERIES["stream_distinct_facilities"](spark, medium_warehouse)
    )
    assert {row[:2]: row[2:] for row in estimated} == {
        row[:2]: approx_count(row[2:]) for row in exact
    }
