import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import admissions, make_df
from tests.compare import assert_rows_equal, to_tuples
from wardflow.operators.numbering import (
    RowBuckets,
    SortKey,
    take_first_rows,
    number_rows,
)
from wardflow.operators.selection import Selection
from wardflow.operators.skew import HOT_KEY_ROWS_SETTING
from wardflow.session import settings_applied


@pytest.mark.parametrize(
    "arguments",
    [
        {"start_date": "2024-01-01"},
        {"end_date": "2024011"},
        {"order": "cnes,-nothing"},
        {"total": -1},
        {"limit": -1},
    ],
    ids=repr,
)
def test_selection_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Selection(**arguments)


def test_empty_order_uses_default_sort_keys():
    assert Selection(order=" , ").sort_keys() == Selection().sort_keys()


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        (Selection(), ["00000000", "19990229", "20000101", None]),
        (Selection(start_date="19990101", end_date="19991231"), ["19990229"]),
        (Selection(end_date="19991231"), ["00000000", "19990229"]),
        (Selection(start_year=2024, start_date="20000101"), ["20000101"]),
        (Selection(end_year=2023), []),
    ],
)
def test_bounds_are_optional_and_compare_dates_as_strings(spark, selection, kept):
    raw_df = admissions(
        spark,
        (
            {"dt_inter": raw_date}
            for raw_date in ("00000000", "19990229", "20000101", None)
        ),
    )
    assert_rows_equal(selection.filter(raw_df).select("dt_inter"), zip(kept))


@pytest.mark.parametrize(
    ("order", "amounts"), [("val_tot", [1, 3, None]), ("-val_tot", [3, 1, None])]
)
def test_nulls_sort_last_in_both_directions(spark, order, amounts):
    raw_df = admissions(
        spark, ({"val_tot": amount} for amount in (Decimal(1), None, Decimal(3)))
    )
    assert_rows_equal(
        Selection(order=order).number(raw_df).select("row_no", "val_tot"),
        enumerate(amounts, 1),
    )


@pytest.mark.parametrize(
    ("limit", "total", "rows"), [(0, 0, 5), (2, 0, 2), (0, 3, 3), (4, 3, 3), (9, 9, 5)]
)
@pytest.mark.parametrize("order", ["", None])
def test_selection_applies_smaller_of_limit_and_total(spark, order, limit, total, rows):
    numbered_df = Selection(order=order, limit=limit, total=total).number(
        admissions(spark, [{}] * 5)
    )
    assert_rows_equal(numbered_df.select("row_no"), zip(range(1, rows + 1)))


@pytest.mark.parametrize("count", [10, 1000, 1001, 1190, 10**6])
def test_row_numbering_matches_local_sort(spark, count):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "", "B", "a", "é"]), rng.randrange(20), tag)
        for tag in range(1500)
    ]
    df = make_df(spark, "code string, size int, tag int", rows).repartition(5)
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = take_first_rows(
            df,
            [SortKey("code"), SortKey("size", descending=True)],
            count,
            tie=-F.col("tag"),
        )
    rows.sort(key=lambda row: (row[0] is None, row[0] or "", -row[1], -row[2]))
    assert_rows_equal(
        numbered_df.select("row_no", "tag"),
        enumerate((tag for _, _, tag in rows[:count]), 1),
    )


@pytest.mark.parametrize("count", [1000, 1001, 20_000])
@pytest.mark.parametrize(
    "order", [[], [SortKey("id", descending=True)]], ids=["no order", "order"]
)
def test_take_first_rows_materializes_few_rows_beyond_limit(spark, order, count):
    numbered_df = take_first_rows(spark.range(200_000), order, count)
    assert numbered_df.count() == count
    assert spark.read.parquet(*numbered_df.inputFiles()).count() < 1.5 * count


def test_underestimated_boundary_does_not_drop_rows(spark, monkeypatch):
    monkeypatch.setattr("wardflow.operators.numbering._BOUNDARY_MARGIN", 0.5)
    assert_rows_equal(
        take_first_rows(spark.range(100), [SortKey("id")], 10), enumerate(range(10), 1)
    )


@pytest.mark.parametrize(
    "tie_breaker", ["id", "0"], ids=["distinct rows", "exact copies"]
)
def test_identical_sort_keys_do_not_skew_partitions(spark, tie_breaker):
    tied_df = spark.range(8000, numPartitions=16).withColumn("key", F.lit("same"))
    with settings_applied(
        spark, {HOT_KEY_ROWS_SETTING: "100", "spark.sql.adaptive.enabled": "false"}
    ):
        numbered_df = number_rows(tied_df, [SortKey("key")], tie=F.expr(tie_breaker))
    assert (
        max(
            size
            for _, size in to_tuples(
                numbered_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 3000
    )
    row_numbers, tie_values = zip(
        *sorted(to_tuples(numbered_df.select("row_no", "tie")))
    )
    assert list(row_numbers) == list(range(1, 8001))
    assert list(tie_values) == sorted(tie_values)


@pytest.mark.parametrize("mode", ["FALLBACK", "NO_CODEGEN"])
def test_bucket_row_numbers_are_contiguous_across_partitions(spark, mode):
    settings = {
        "spark.sql.codegen.factoryMode": mode,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    buckets = RowBuckets(F.expr("if(id < 300, 2, id * id % 5)"), 5)
    bucket_counts, expected = [0] * buckets.count, []
    for row_no, row_id in enumerate(reversed(range(1000)), 1):
        bucket = 2 if row_id < 300 else row_id**2 % 5
        bucket_counts[bucket] += 1
        expected.append((row_no, bucket_counts[bucket], row_id))
    with settings_applied(spark, settings):
        assert_rows_equal(
            number_rows(
                spark.range(1000), [SortKey("id", descending=True)], lanes=buckets
            ),
            expected,
        )
