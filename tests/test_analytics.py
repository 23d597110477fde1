"""Test the analytics on small synthetic inputs with hand-computed results, covering ties, nulls and thresholds."""

from datetime import date
from decimal import Decimal

from tests.builders import admissions, raw_date_at_offset, make_df
from tests.compare import assert_rows_equal
from tests.test_audits import events
from wardflow.analytics import (
    billing,
    costs,
    diagnoses,
    facilities,
    flows,
    population,
    queries,
)


def test_regional_rollup_averages_over_events_and_excludes_unknown_states(spark):
    rows = [
        {},
        {},
        {"uf": "RJ", "dias_permanencia": 5, "data_internacao": "2022-01-01"},
    ]
    rows = events(spark, *rows, {"uf": "sp"}, {"data_internacao": None})
    rollup_df = population.regional_rollup(rows, {"SP": "SE", "RJ": "SE"})
    totals_df = rollup_df.filter("ano IS NULL").select(
        "area", "total_internacoes", "tempo_medio_permanencia"
    )
    assert_rows_equal(
        totals_df, [("SP", 2, 2.0), ("RJ", 1, 5.0), ("SE", 3, 3.0), ("BR", 3, 3.0)]
    )
    assert rollup_df.count() == 10


def test_monthly_trends_use_calendar_months_not_row_offsets(spark):
    months = ["2022-01", "2022-01", "2022-02", "2022-11", "2023-01"]
    trends_df = population.monthly_trends(
        events(spark, *({"data_internacao": f"{month}-01"} for month in months))
    )
    expected = [
        (2022, 1, 2, 0, 0, 2, None),
        (2022, 2, 1, 2, 0, 3, None),
        (2022, 11, 1, 0, 0, 4, None),
    ]
    assert_rows_equal(trends_df.drop("uf"), [*expected, (2023, 1, 1, 0, 2, 3, -0.5)])


def test_age_sex_profile_keeps_unknown_groups(spark):
    rows = [
        {"idade": 11, "cod_idade": 3, "sexo": 2},
        {"idade": 4, "sexo": 3, "marca_uti": 1, "morte": 1},
    ]
    profile_df = population.age_sex_profile(
        admissions(spark, [*rows, {"idade": None, "sexo": 0, "dt_inter": None}])
    )
    assert_rows_equal(
        profile_df,
        [
            ("SP", 2024, "0-4", "F", 2, 1, 201.0, 2.0, 1),
            ("SP", None, None, None, 1, 0, 100.5, 0.0, 0),
        ],
    )


def test_billing_delay_allows_negative_values_and_excludes_invalid_periods(spark):
    periods = [(2024, 1), (2024, 2), (2024, 2), (2025, 1), (2024, 13), (None, 3)]
    df = admissions(
        spark, ({"ano_cmpt": year, "mes_cmpt": month} for year, month in periods)
    )
    delays_df = billing.billing_delay(df)
    assert_rows_equal(
        delays_df,
        [(2024, 2, -1, 1, 0.25), (2024, 2, 0, 2, 0.75), (2024, 2, 11, 1, 1.0)],
    )


def test_nowcast_scales_by_reporting_completeness_of_settled_months(spark):
    bills = [
        ("20240101", 1),
        *[("20240101", 2)] * 3,
        ("20240101", 9),
        *[("20240301", 3)] * 2,
        ("20240301", 4),
    ]
    df = admissions(
        spark,
        (
            {"dt_inter": admission_date, "mes_cmpt": month}
            for admission_date, month in bills
        ),
    )
    assert_rows_equal(
        billing.nowcast(df, 2024, 3, settled_after=2),
        [("SP", 2024, 3, 2, 0.25, 8.0, 3)],
    )


def test_nowcast_error_is_below_one_third_of_raw_count_error(spark, large_warehouse):
    nowcast_df = queries.billing_nowcast(spark, large_warehouse)
    error, raw_error = nowcast_df.selectExpr(
        "sum(abs(estimated - eventual))", "sum(abs(reported - eventual))"
    ).first()
    assert error < raw_error / 3


def test_top_diagnoses_breaks_ties_by_code_and_computes_shares_before_limit(spark):
    df = events(
        spark, *({"cid_principal": code} for code in ("C", "C", "B", "A", None))
    )
    top_df = diagnoses.top_diagnoses(df, places=2).select(
        "place", "cid_principal", "admission_share"
    )
    assert_rows_equal(top_df, [(1, "C", 0.5), (2, "A", 0.25)])


def test_surge_must_exceed_three_times_eight_calendar_week_mean(spark):
    daily_counts = {6: 16, 56: 6, 63: 5, 700: 4}
    df = admissions(
        spark,
        (
            {"dt_inter": raw_date_at_offset(offset)}
            for offset, count in daily_counts.items()
            for _ in range(count)
        ),
    )
    expected = [
        (date(2024, 1, 1), 16, 0.0, True),
        (date(2024, 2, 26), 6, 2.0, False),
        (date(2024, 3, 4), 5, 0.75, True),
        (date(2025, 12, 1), 4, 0.0, False),
    ]
    assert_rows_equal(diagnoses.weekly_surges(df).drop("uf", "cid_group"), expected)


def test_comorbidity_pairs_deduplicates_per_admission_and_excludes_self_pairs(spark):
    comorbid_row = {
        "diag_princ": "A",
        "diag_secun": "X",
        "diagsec1": " X",
        "diagsec2": "A",
        "diagsec3": "0000",
    }
    rows = [*[comorbid_row] * 3, {"diag_princ": "A"}, {"diag_secun": "X"}, *[{}] * 3]
    rows.append({"diag_princ": " ", "diag_secun": "X"})
    assert_rows_equal(
        diagnoses.comorbidity_pairs(admissions(spark, rows)), [("A", "X", 3, 0.75, 1.5)]
    )


def test_scorecard_uses_valid_dates_for_median_stay_and_breaks_ties_by_code(spark):
    rows = [
        {"proc_solic": "other", "morte": 1},
        {"dt_saida": "20240304", "infehosp": 1, "munic_res": " 355030"},
        {
            "dt_saida": "20240101",
            "diag_princ": "A09",
            "munic_res": "330455",
            "val_tot": None,
        },
        {"dt_saida": None, "diag_princ": "A09", "munic_res": None},
        {"cnes": " "},
    ]
    assert_rows_equal(
        facilities.scorecard(admissions(spark, rows)),
        [("0000001", 2024, 4, 1, 1, 1, 301.5, 3.5, 2, "A09")],
    )


def test_mortality_ratio_is_stratified_and_null_when_no_deaths_expected(spark):
    rows = [
        {"cnes": "a", "morte": 1},
        *[{"cnes": "b"}] * 3,
        {"cnes": "a", "sexo": None},
        {"cnes": "c", "sexo": None},
    ]
    ratios_df = facilities.standardized_mortality(admissions(spark, rows))
    assert_rows_equal(
        ratios_df,
        [("a", 2, 1, 0.25, 4.0), ("b", 3, 0, 0.75, 0.0), ("c", 1, 0, 0.0, None)],
    )


def test_cost_outliers_exceed_iqr_fence_and_require_twenty_bills_per_procedure(spark):
    amounts = [*["10"] * 10, *["20"] * 8, "50", "50.01"]
    rows = [{"val_tot": Decimal(amount)} for amount in amounts]
    rows += [
        {"val_tot": Decimal(amount), "proc_rea": "rare"}
        for amount in ["0", *amounts[1:]]
    ]
    outliers_df = costs.cost_outliers(admissions(spark, rows)).drop("n_aih", "cnes")
    assert_rows_equal(outliers_df, [("0303140151", Decimal("50.01"), 10, 20)])


def test_catchment_parent_requires_one_fifth_of_residents_and_higher_volume(spark):
    edges = [
        ("a", "a", 4),
        ("a", "b", 1),
        ("b", "b", 5),
        ("b", "c", 9),
        ("b", "d", 9),
        ("d", "c", 1),
        ("c", "d", 1),
    ]
    flows_df = make_df(
        spark,
        "munic_res string, munic_mov string, admissions long",
        [*edges, ("e", "e", 5), ("e", "b", 1)],
    )
    hierarchy_df = flows.catchment_hierarchy(flows_df).select(
        "municipio", "parent", "hub", "hops"
    )
    assert_rows_equal(
        hierarchy_df,
        [
            ("a", "b", "c", 2),
            ("b", "c", "c", 1),
            *((name, None, name, 0) for name in "cde"),
        ],
    )
