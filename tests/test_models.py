"""Tests for the models, evaluated on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import admissions, make_event, make_df, message
from tests.compare import run_sql, to_tuples
from wardflow.definitions import with_ctes
from wardflow.models import forecast, outcomes, peer_groups, queries
from wardflow.schemas import BASE_EVENT_SCHEMA, RAW_ADMISSION_SCHEMA

# Synthetic edge cases for which a model must still return a usable prediction.
EDGE_CASE_ROWS = [
    dict.fromkeys(RAW_ADMISSION_SCHEMA.names),
    {"diag_princ": "never seen", "proc_rea": "never seen"},
    {
        "idade": 2**31 - 1,
        "uti_mes_to": 2**31 - 1,
        "dt_inter": "00010101",
        "dt_saida": "99991231",
    },
    {"idade": -(2**31), "uti_mes_to": -5, "dt_saida": "19000101"},
]


def run_reference_sql(statement, data_dir):
    return run_sql(with_ctes(statement), data_dir).to_pandas()


def area_under_roc(scores, labels):
    is_positive = labels.astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_death_risk_beats_age_baseline_and_is_calibrated(spark, medium_warehouse):
    scored_pdf = queries.death_risk_model(spark, medium_warehouse).toPandas()
    reference_pdf = run_reference_sql(
        "SELECT ano_cmpt, coalesce(age, 0) AS age, obito FROM clean_aih",
        medium_warehouse,
    )
    train_pdf = reference_pdf[reference_pdf.ano_cmpt <= 2023]
    holdout_pdf = reference_pdf[reference_pdf.ano_cmpt >= 2024]
    assert len(scored_pdf) == len(holdout_pdf)
    assert (
        area_under_roc(scored_pdf.risk, scored_pdf.obito)
        >= area_under_roc(holdout_pdf.age, holdout_pdf.obito) + 0.02
    )
    assert scored_pdf.risk.mean() == pytest.approx(train_pdf.obito.mean(), rel=0.3)


def test_death_risk_avoids_target_leakage_and_handles_edge_cases(spark, tmp_path):
    model_path = str(tmp_path / "model")
    outcomes.train_death_risk(
        admissions(spark, [{}] * 90 + [{"diag_princ": "A419", "morte": 1}] * 30),
        model_path,
    )
    leakage_fields = {
        "morte": 1,
        "cid_morte": "J189",
        "dt_saida": "20240229",
        "n_aih": "1",
    }
    scored_df = outcomes.with_death_risk(
        admissions(
            spark, [{}, leakage_fields, {"diag_princ": "A419"}, *EDGE_CASE_ROWS]
        ),
        model_path,
    )
    baseline_risk, leakage_risk, severe_risk, *edge_case_risks = (
        row.risk for row in scored_df.collect()
    )
    assert baseline_risk == leakage_risk < severe_risk
    assert all(0 < risk < 1 for risk in edge_case_risks)


def test_evaluate_risk_model_computes_metrics_from_scores(spark):
    scored_df = make_df(
        spark,
        "risk double, died boolean",
        [(0.1, False), (0.4, False), (0.4, True), (0.9, True)],
    )
    expected = {"area_under_roc": 0.875, "mean_risk": 0.45, "actual_rate": 0.5}
    assert outcomes.evaluate_risk_model(scored_df, "died") == pytest.approx(expected)


def test_expected_cost_beats_median_baseline(spark, medium_warehouse):
    scored_pdf = queries.cost_model(spark, medium_warehouse).toPandas()
    statement = (
        "SELECT median(val_tot::DOUBLE) FROM aih WHERE val_tot > 0 AND ano_cmpt <= 2023"
    )
    median_cost = run_reference_sql(statement, medium_warehouse).iloc[0, 0]
    actual_costs = scored_pdf.val_tot.astype(float)
    assert (
        np.log(scored_pdf.expected_valor / actual_costs).abs().mean()
        <= 0.6 * np.log(median_cost / actual_costs).abs().mean()
    )


def test_expected_cost_ignores_amount_columns_and_handles_edge_cases(spark, tmp_path):
    model_path = str(tmp_path / "model")
    train_rows = [
        {"val_tot": 100},
        {"val_tot": 1000, "uti_mes_to": 3},
        {"val_tot": -5},
        {"val_tot": None},
    ]
    outcomes.train_cost(admissions(spark, train_rows * 20), model_path)
    amounts = dict.fromkeys(["val_tot", "val_uti", "val_sh", "val_sp"], 7)
    scored_df = outcomes.with_expected_cost(
        admissions(spark, [{}, amounts, *EDGE_CASE_ROWS]), model_path
    )
    baseline_cost, cost_with_amounts, *edge_case_costs = (
        row.expected_valor for row in scored_df.collect()
    )
    assert baseline_cost == cost_with_amounts == pytest.approx(100, rel=0.05)
    assert all(10 < cost < 100_000 for cost in edge_case_costs)


def test_long_stay_model_generalizes_to_unseen_admissions(spark, medium_warehouse):
    scored_pdf = queries.stream_long_stay_scores(spark, medium_warehouse).toPandas()
    train_pdf = run_reference_sql(
        "SELECT id FROM master_events WHERE ingestao_timestamp < '2025-08-28'",
        medium_warehouse,
    )
    holdout_pdf = scored_pdf[
        scored_pdf.long_stay.notna() & ~scored_pdf.id.isin(train_pdf.id.dropna())
    ]
    assert len(scored_pdf) == len(
        run_reference_sql("SELECT 1 FROM topic_events WHERE is_valid", medium_warehouse)
    )
    assert area_under_roc(holdout_pdf.risk, holdout_pdf.long_stay) >= 0.65


def test_long_stay_scoring_is_exactly_once_and_consistent_across_batches(
    spark, feed, tmp_path
):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "scores")
    train_events = [
        make_event(),
        make_event(cid_principal="F200", dias_permanencia=30),
        make_event(dias_permanencia=None),
    ]
    outcomes.train_long_stay(
        make_df(spark, BASE_EVENT_SCHEMA, train_events * 10), model_path
    )

    def start_scorer(messages, run):
        return outcomes.start_long_stay_scorer(messages, model_path, output_path, run)

    feed.consume(start_scorer, message(dias_permanencia=7), message(uf=None))
    feed.lose_last_commit()
    feed.consume(
        start_scorer, message(dias_permanencia=8), message(dias_permanencia=None)
    )
    labels, risks = zip(
        *to_tuples(
            spark.read.parquet(output_path)
            .orderBy("kafka_offset")
            .select("long_stay", "risk")
        )
    )
    assert labels == (False, True, None)
    assert len(set(risks)) == 1


def test_peer_groups_form_compact_clusters(spark, medium_warehouse):
    groups = (
        queries.facility_peer_groups(spark, medium_warehouse)
        .toPandas()
        .set_index("cnes")
        .peer_group
    )
    statement = """
        SELECT t_cnes, upper(t_diag_princ[1]) AS letter FROM clean_aih
        WHERE t_cnes IS NOT NULL AND regexp_matches(t_diag_princ, '^[A-Za-z]')
        QUALIFY count(*) OVER (PARTITION BY t_cnes) >= 20"""
    reference_pdf = run_reference_sql(statement, medium_warehouse)
    profiles = pd.crosstab(
        reference_pdf.t_cnes, reference_pdf.letter, normalize="index"
    )
    assert (set(groups.index), set(groups)) == (set(profiles.index), set(range(6)))

    centroids = profiles.groupby(groups).mean().to_numpy()
    distances = np.square(profiles.to_numpy()[:, None] - centroids).sum(axis=2)
    assigned_distances = distances[range(len(profiles)), groups[profiles.index]]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.5 * np.square(profiles - profiles.mean()).to_numpy().sum()
    )


def test_peer_groups_handle_fewer_profiles_than_clusters(spark):
    diagnosis_by_facility = {
        "A": "J18",
        "B": " j45",
        "C": "O80",
        "no letter": "123",
        " ": "J18",
    }
    raw_df = admissions(
        spark,
        [
            {"cnes": cnes, "diag_princ": code}
            for cnes, code in diagnosis_by_facility.items()
        ]
        * 20
        + [{}] * 19,
    )
    groups = dict(
        to_tuples(
            peer_groups.assign_peer_groups(
                peer_groups.build_diagnosis_profiles(raw_df)
            ).select("cnes", "peer_group")
        )
    )
    assert set(groups) == {"A", "B", "C"}
    assert groups["A"] == groups["B"] != groups["C"]


def test_forecast_beats_seasonal_naive_baseline(spark, medium_warehouse):
    forecast_pdf = queries.admissions_forecast(spark, medium_warehouse).toPandas()
    assert (forecast_pdf.groupby("uf").mes.nunique() == 12).all()
    assert (forecast_pdf.forecast >= 0).all()
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() < (
        forecast_pdf.last_year - forecast_pdf.actual
    ).abs().sum()


def test_forecast_extrapolates_growth_and_ignores_target_year_data(spark):
    doubling_rows = [
        {"dt_inter": f"{2020 + year_offset}0615"}
        for year_offset in range(4)
        for _ in range(2**year_offset)
    ]
    ignored_rows = [
        {"dt_inter": "20230230"},
        {"dt_inter": "20190615"},
        {"munic_res": None, "munic_mov": None},
    ]
    target_year_rows = [{"dt_inter": "20240115"}] * 50 + [{"munic_res": "530010"}]
    for rows in (doubling_rows, doubling_rows + ignored_rows + target_year_rows):
        forecast_df = forecast.forecast_year(admissions(spark, rows), 2024)
        assert forecast_df.count() == 12
        nonzero_df = forecast_df.where(F.col("forecast") > 0).select(
            "uf", "mes", "last_year", "forecast"
        )
        assert to_tuples(nonzero_df) == [("SP", 6, 8, pytest.approx(16))]


@pytest.mark.parametrize("year", [2021, 2023])
def test_forecast_is_robust_to_single_outlier_month(spark, year):
    baseline_rows = [
        {"dt_inter": f"{past_year}{month:02}15"}
        for past_year in range(2020, 2024)
        for month in range(1, 13)
    ] * 5
    forecast_df = forecast.forecast_year(
        admissions(spark, baseline_rows + [{"dt_inter": f"{year}0315"}] * 200), 2024
    )
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx([5] * 12)
