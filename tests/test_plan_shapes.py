"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.compare import physical_plan
from wardflow.catalog import QUERIES
from wardflow.session import settings_applied

EXPECTED_SHUFFLES = {
    "select_admissions": 0,
    "normalize_admissions": 0,
    "monthly_view": 1,
    "serving_month_totals": 1,
    "age_sex_profile": 1,
    "raw_quality_profile": 1,
    "renormalize_audit": 1,
    "threshold_status": 1,
    "monthly_view_deduplicated": 2,
    "dashboard_refresh_job": 2,
    "latest_gauges": 2,
    "facility_scorecard": 2,
    "weekly_surge_signals": 2,
}


@pytest.fixture
def plan_of(spark, small_warehouse):
    with settings_applied(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda name: physical_plan(QUERIES[name](spark, small_warehouse))


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLES.items())
def test_plan_has_expected_shuffles_and_no_expensive_operators(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|SinglePartition|CartesianProduct|NestedLoop", plan)


def test_range_filters_are_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(ano_cmpt,2021)" in plan_of("select_admissions")
    assert "LessThanOrEqual(dt_inter,20230630)" in plan_of("select_admissions")
    assert "GreaterThanOrEqual(ts," in plan_of("dashboard_refresh_job")


def test_monthly_view_prunes_unused_columns(plan_of):
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan_of("monthly_view"))
    assert re.findall(r"(\w+):", read_schema) == [
        "uf",
        "data_internacao",
        "dias_permanencia",
        "valor_aih",
        "obito",
    ]


def test_filters_on_decoded_fields_do_not_reparse_json(plan_of):
    assert plan_of("serving_month_totals").count("from_json(StructField(uf") == 1
