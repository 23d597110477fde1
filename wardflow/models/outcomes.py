"""Admission outcome models: mortality, cost and long stay."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions import admissions
from wardflow.functions.cleaning import trim_to_null
from wardflow.models import linear
from wardflow.operators.messages import decode_events, filter_valid_events
from wardflow.schemas import DOUBLE, BOOLEAN, LONG, STRING, build_schema
from wardflow.streaming.runtime import StreamConfig

LONG_STAY_DAYS = 7
LONG_STAY_SCORE_SCHEMA = build_schema(
    kafka_partition=LONG, kafka_offset=LONG, id=STRING, long_stay=BOOLEAN, risk=DOUBLE
)

_MAX_PLAUSIBLE_AGE = 120
_MAX_PLAUSIBLE_STAY_DAYS = 365


def train_death_risk(raw_df: DataFrame, model_path: str) -> None:
    """Train a mortality classifier on age, sex, diagnoses, procedure and ICU use."""
    linear.train_classifier(
        raw_df, _death_features(), admissions.died(), model_path, shrinkage=10.0
    )


def with_death_risk(raw_df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's `risk` and the actual outcome `obito`."""
    return linear.with_probability(
        raw_df, _death_features(), model_path, "risk"
    ).withColumn("obito", admissions.died())


def evaluate_risk_model(
    scored_df: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Return the ROC AUC of `risk` and its calibration (mean predicted risk and actual rate)."""
    eval_df = scored_df.select(
        "risk", F.col(label_col).cast("double").alias("label")
    ).dropna()
    calibration = (
        eval_df.agg(
            F.avg("risk").alias("mean_risk"), F.avg("label").alias("actual_rate")
        )
        .first()
        .asDict()
    )
    has_both_classes = calibration["actual_rate"] not in (None, 0, 1)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(eval_df)
        if has_both_classes
        else None
    )
    return {"area_under_roc": auc, **calibration}


def train_cost(raw_df: DataFrame, model_path: str) -> None:
    """Train a cost regressor on the clinical features of admissions with a positive billed amount.

    The target is log-transformed, so errors are relative and a few outliers can't dominate the fit.
    """
    billed_df = raw_df.filter(F.col("val_tot") > 0)
    linear.train_regressor(
        billed_df, _cost_features(), F.log("val_tot"), model_path, shrinkage=0.5
    )


def with_expected_cost(raw_df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's `expected_valor`."""
    scored_df = linear.with_estimate(
        raw_df, _cost_features(), model_path, "expected_valor"
    )
    return scored_df.withColumn("expected_valor", F.exp("expected_valor"))


def evaluate_cost_model(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error and bias of predicted versus billed amounts, on the log scale."""
    error = F.log("expected_valor") - F.log("val_tot")
    return (
        scored_df.agg(
            F.avg(F.abs(error)).alias("log_error"), F.avg(error).alias("log_bias")
        )
        .first()
        .asDict()
    )


def train_long_stay(events_df: DataFrame, model_path: str) -> None:
    """Train a classifier for stays longer than a week, using features available on the day of admission."""
    labelled_df = events_df.filter(_long_stay().isNotNull())
    linear.train_classifier(
        labelled_df, _long_stay_features(), _long_stay(), model_path, shrinkage=4.0
    )


def start_long_stay_scorer(
    messages_df: DataFrame,
    model_path: str,
    output_path: str,
    stream_config: StreamConfig,
) -> StreamingQuery:
    """Start a stream that appends a `LONG_STAY_SCORE_SCHEMA` row for each valid event, exactly once."""
    events_df = filter_valid_events(decode_events(messages_df)).withColumn(
        "long_stay", _long_stay()
    )
    scored_df = linear.with_probability(
        events_df, _long_stay_features(), model_path, "risk"
    )
    writer = (
        scored_df.select(*LONG_STAY_SCORE_SCHEMA.names)
        .writeStream.format("parquet")
        .option("path", output_path)
    )
    return stream_config.start(messages_df.sparkSession, writer)


def _long_stay() -> Column:
    return F.col("dias_permanencia") > LONG_STAY_DAYS


def _clinical_features(
    diagnosis: Column, procedure: Column, age: Column, sex: Column
) -> dict[str, Column]:
    """Build the shared features. Diagnoses roll up to ICD chapter and category to pool rare codes with related ones."""
    code = F.upper(diagnosis)
    return {
        "chapter": F.substring(code, 1, 1),
        "category": F.substring(code, 1, 3),
        "procedure": procedure,
        "sex": sex,
        "decades_past_40": F.when(
            age.between(0, _MAX_PLAUSIBLE_AGE), F.floor(age / 5) / 2 - 4
        ),
        "infant": (age == 0).cast("int"),
    }


def _raw_features() -> dict[str, Column]:
    diagnosis = trim_to_null("diag_princ")
    procedure = admissions.main_procedure()
    return _clinical_features(
        diagnosis, procedure, admissions.age_years(), admissions.sex()
    )


def _death_features() -> dict[str, Column]:
    return {
        **_raw_features(),
        "intensive_care": admissions.used_intensive_care(),
        "other_diagnoses": F.size(
            admissions.diagnosis_codes(*admissions.SECONDARY_DIAGNOSIS_COLUMNS)
        ),
    }


def _cost_features() -> dict[str, Column]:
    """Build the cost features. Amount columns would leak the target, so ICU use is derived from ICU days only."""
    icu_days = F.least(
        F.greatest("uti_mes_to", F.lit(0)), F.lit(_MAX_PLAUSIBLE_STAY_DAYS)
    )
    stay_days = admissions.stay_days()
    return {
        **_raw_features(),
        # Intensive care is billed per day and far exceeds the procedure's own tariff.
        "procedure": F.concat_ws("/", admissions.main_procedure(), icu_days > 0),
        "intensive_care": icu_days > 0,
        "intensive_days": F.log1p(icu_days),
        "stay": F.when(
            stay_days.between(0, _MAX_PLAUSIBLE_STAY_DAYS), F.log1p(stay_days)
        ),
    }


def _long_stay_features() -> dict[str, Column]:
    return _clinical_features(
        *map(F.col, ("cid_principal", "procedimento_principal", "idade", "sexo"))
    )
