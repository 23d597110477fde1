"""Model query entry points over a warehouse directory. Models train on historical data and score later data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.models import forecast, linkage, outcomes, peer_groups
from wardflow.sources.files import write_table
from wardflow.sources.warehouse import Warehouse
from wardflow.workspace import HISTORY_END, Workspace

log = logging.getLogger(__name__)

FIRST_HOLDOUT_YEAR = 2024


def death_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mortality risk of admissions billed from 2024 on, using a model trained on earlier years."""
    workspace = Workspace(spark, data_dir)
    train_df, holdout_df = _split_by_billing_year(workspace.inputs.admissions())
    outcomes.train_death_risk(train_df, workspace.path("model"))
    predictions_df = outcomes.with_death_risk(
        holdout_df, workspace.path("model")
    ).select("n_aih", "dt_inter", "obito", "risk")
    scored_df = write_table(predictions_df, workspace.path("scores"))
    _report_metrics(
        workspace, "death risk", outcomes.evaluate_risk_model(scored_df, "obito")
    )
    return scored_df


def cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cost of admissions billed from 2024 on, using a model trained on earlier years."""
    workspace = Workspace(spark, data_dir)
    train_df, holdout_df = _split_by_billing_year(
        workspace.inputs.admissions().filter(F.col("val_tot") > 0)
    )
    outcomes.train_cost(train_df, workspace.path("model"))
    predictions_df = outcomes.with_expected_cost(holdout_df, workspace.path("model"))
    scored_df = write_table(
        predictions_df.select("n_aih", "dt_inter", "val_tot", "expected_valor"),
        workspace.path("scores"),
    )
    _report_metrics(workspace, "cost", outcomes.evaluate_cost_model(scored_df))
    return scored_df


def stream_long_stay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message for the risk of a stay longer than a week, using a model trained on archived events."""
    workspace = Workspace(spark, data_dir)
    history_df = workspace.inputs.events().filter(
        F.col("ingestao_timestamp") < F.lit(HISTORY_END)
    )
    outcomes.train_long_stay(history_df, workspace.path("model"))
    messages_df, stream_config = workspace.topic_stream()
    outcomes.start_long_stay_scorer(
        messages_df, workspace.path("model"), workspace.path("scores"), stream_config
    ).awaitTermination()
    return workspace.read("scores", outcomes.LONG_STAY_SCORE_SCHEMA)


def facility_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into six peer groups by diagnosis mix."""
    workspace = Workspace(spark, data_dir)
    clustered_df = peer_groups.assign_peer_groups(
        peer_groups.build_diagnosis_profiles(workspace.inputs.admissions())
    )
    write_table(
        peer_groups.summarize_peer_groups(clustered_df),
        workspace.path("group_profiles"),
    )
    return clustered_df.drop("profile")


def admissions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's monthly admissions for 2024 from 2020-2023 data, alongside the actuals."""
    warehouse = Warehouse(spark, data_dir)
    return forecast.forecast_year(
        warehouse.admissions(), FIRST_HOLDOUT_YEAR, states=warehouse.states()
    )


def probabilistic_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a patient id to each raw admission, tolerating one missing or mistyped identifier."""
    raw_df = (
        Warehouse(spark, data_dir).admissions().select("n_aih", *linkage.INPUT_COLUMNS)
    )
    return linkage.link_patients(raw_df).select(
        "n_aih",
        "dt_inter",
        "nasc",
        "sexo",
        "cep",
        "patient_id",
        "linkage",
        "match_probability",
    )


def _report_metrics(
    workspace: Workspace, model_name: str, metrics: dict[str, float | None]
) -> None:
    """Log the evaluation metrics and write them next to the saved model."""
    log.info(
        "Quality of the %s model on the years it hasn't seen: %s", model_name, metrics
    )
    metric_cols = (
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    workspace.spark.range(1, numPartitions=1).select(*metric_cols).write.json(
        workspace.path("quality")
    )


def _split_by_billing_year(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_holdout = F.col("ano_cmpt") >= FIRST_HOLDOUT_YEAR
    return raw_df.filter(~is_holdout), raw_df.filter(is_holdout)
