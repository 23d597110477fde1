"""Check that the skew-handling operators return the same results as their standard equivalents."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal, physical_plan, to_tuples
from wardflow.functions.events import money_sum
from wardflow.operators.blocked_windows import with_preceding_max, with_lookback
from wardflow.operators.deduplicate import (
    deduplicate_new_rows,
    deduplicate_latest,
    deduplicate_latest_wide,
    exclude_existing_keys,
)
from wardflow.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from wardflow.operators.quantiles import exact_percentiles
from wardflow.operators.skew import HOT_KEY_ROWS_SETTING
from wardflow.session import settings_applied

SALTING_CONF = {BROADCAST_LIMIT_SETTING: "100", HOT_KEY_ROWS_SETTING: "20"}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the keys are 0 and another third are null."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(3000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def even_keys(spark):
    return spark.range(0, 3000, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("label")
    )


@pytest.fixture
def series(spark):
    rng = random.Random(2)
    rows = [
        (key, position, rng.choice([None, *range(99)]))
        for key in ("a", "b", None)
        for position in rng.sample(range(-150, 150), 60)
    ]
    return make_df(spark, "key string, position long, value int", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("settings", [{}, SALTING_CONF], ids=["broadcast", "salted"])
def test_lookup_matches_standard_join(spark, facts, even_keys, how, settings):
    with settings_applied(spark, settings):
        joined_df = Lookup(even_keys, "key").join(facts, how)
    assert ("SortMergeJoin" in physical_plan(joined_df)) == bool(settings)
    assert_rows_equal(joined_df, to_tuples(facts.join(even_keys, "key", how)))


@pytest.mark.parametrize(
    "copies", [False, True], ids=["distinct rows in one split", "copies in many splits"]
)
def test_large_lookup_salts_hot_and_null_keys(spark, facts, even_keys, copies):
    facts = facts.select("key") if copies else facts.coalesce(1)
    fixed_partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings_applied(spark, SALTING_CONF | fixed_partition_conf):
        partition_sizes_df = (
            Lookup(even_keys, "key")
            .join(facts, "left")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(size for _, size in to_tuples(partition_sizes_df)) < 500


def test_deduplication_runs_before_join_with_existing_keys(facts, even_keys):
    new_keys_df = exclude_existing_keys(
        facts.select("key").distinct(), even_keys, "key"
    )
    plan = physical_plan(new_keys_df)
    assert plan.index("SortMergeJoin") < plan.index("Aggregate")
    assert plan.count("Exchange") <= 2
    assert_rows_equal(new_keys_df, [(None,), *zip(range(1, 3000, 6))])


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_preceding_max_matches_standard_window(series, block_size):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocked_df = with_preceding_max(
        series,
        "peak",
        F.col("value"),
        keys=["key"],
        position=F.col("position"),
        block_size=block_size,
    )
    assert_rows_equal(
        blocked_df,
        to_tuples(series.withColumn("peak", F.max("value").over(preceding_window))),
    )


@pytest.mark.parametrize("block_size", [4, 10, 25])
def test_lookback_matches_standard_window(series, block_size):
    def add_rolling_sum(df, window):
        return df.withColumn("total", F.sum("value").over(window.rangeBetween(-10, 0)))

    blocked_df = with_lookback(
        series,
        add_rolling_sum,
        keys=["key"],
        position=F.col("position"),
        reach=10,
        block_size=block_size,
    )
    assert_rows_equal(
        blocked_df,
        to_tuples(
            add_rolling_sum(series, Window.partitionBy("key").orderBy("position"))
        ),
    )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(3)
    groups = {
        "single": [5],
        "tied": [7] * 90 + [8] * 10,
        "signed": [rng.randrange(-50, 50) for _ in range(333)],
        None: [rng.randrange(10**17) for _ in range(101)],
    }
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "top": 100}
    df = make_df(
        spark,
        "key string, value long",
        ((key, value) for key in groups for value in groups[key]),
    )
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_percentiles(
            df.groupBy("key", "value").count(), ["key"], "value", percentiles
        ),
        expected,
    )


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    cents = random.Random(4).sample(range(10**11), 2000)
    amounts_df = make_df(spark, "amount double", ((amount / 100,) for amount in cents))
    totals = {
        amounts_df.repartition(num_partitions).agg(money_sum("amount")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {sum(cents) / 100}


def test_money_sum_preserves_fractional_cents_and_ignores_nulls(spark):
    amounts_df = make_df(
        spark,
        "key int, amount double",
        [(1, 0.004), (1, 0.004), (1, None), (2, None), (3, 1e307)],
    )
    assert_rows_equal(
        amounts_df.groupBy("key").agg(money_sum("amount")),
        [(1, 0.008), (2, None), (3, 1e307)],
    )


@pytest.mark.parametrize(
    "settings", [{}, SALTING_CONF], ids=["few repeated", "many repeated"]
)
def test_wide_deduplication_shuffles_once_regardless_of_duplicate_count(
    spark, settings
):
    events_df = spark.range(3000, numPartitions=4).selectExpr(
        "nullif(id % 2000, 7) AS id",
        "timestamp_seconds(id) AS ingestao_timestamp",
        "hex(id) AS description",
    )
    with settings_applied(spark, settings):
        deduplicated_df = deduplicate_latest_wide(events_df, ["ingestao_timestamp"])
        assert physical_plan(deduplicated_df).count("Exchange hashpartitioning") == 1
        assert_rows_equal(
            deduplicated_df,
            to_tuples(deduplicate_latest(events_df, ["ingestao_timestamp"])),
        )


@pytest.mark.parametrize("limit", ["1000000", "1"], ids=["broadcast", "shuffled"])
def test_deduplicate_new_rows_keeps_first_row_per_new_key(spark, limit):
    incoming_df = spark.range(80_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id % 75000) AS key", "id"
    )
    existing_keys_df = spark.range(1, 80_000, 7).selectExpr("nullif(id, 8) AS key")
    new_keys = [
        key for key in range(75_000) if key in (0, 8) or (key % 3 and key % 7 != 1)
    ]
    with settings_applied(spark, {BROADCAST_LIMIT_SETTING: limit}):
        assert_rows_equal(
            deduplicate_new_rows(incoming_df, existing_keys_df, "key"),
            zip(new_keys, new_keys),
        )
