"""Regularized linear models on categorical and numeric features, trained with MLlib and loaded from disk for scoring.

Features are hashed, so there is no vocabulary to collect and a null or unseen category contributes nothing.
Rows with identical features are aggregated into one weighted row before training.
"""

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.lineage import checkpoint_with_metric

log = logging.getLogger(__name__)

# String columns are categorical, with one coefficient per value; numeric columns have one coefficient each.
Features = Mapping[str, Column]

_HASH_BUCKETS = 2**16
_OPTIMIZER = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 30,
    "tol": 1e-4,
}


def train_classifier(
    df: DataFrame, features: Features, label: Column, path: str, shrinkage: float
) -> None:
    """Train a logistic regression on a boolean label and save the model to a new path.

    `shrinkage` is the L2 penalty, as the precision of the prior on each coefficient. It doesn't scale with
    the row count, so rare categories stay near the mean while frequent ones are barely regularized.
    """
    grouped = _with_feature_columns(df, features).groupBy(
        *_feature_column_names(features), label.cast("double").alias("label")
    )
    # A pseudo-observation per class keeps the odds finite when the data has only one class or is empty.
    prior_df = _build_pseudo_observations(df.sparkSession, labels=2)
    weighted_df = grouped.agg(F.count("*").alias("weight")).unionByName(
        prior_df, allowMissingColumns=True
    )
    train_df, total_weight = _build_training_set(weighted_df, features)
    LogisticRegression(
        family="binomial", regParam=shrinkage / total_weight, **_OPTIMIZER
    ).fit(train_df).save(path)


def train_regressor(
    df: DataFrame, features: Features, target: Column, path: str, shrinkage: float
) -> None:
    """Train a ridge regression on a numeric target and save the model to a new path.

    Each category's coefficient is shrunk towards 0 as if it had `shrinkage` additional rows at the mean.
    """
    grouped = _with_feature_columns(df, features).groupBy(
        *_feature_column_names(features)
    )
    weighted_df = grouped.agg(
        F.avg(target).alias("label"), F.count("*").alias("weight")
    )
    train_df, total_weight = _build_training_set(weighted_df, features)
    if not total_weight:
        log.warning(
            "There are no rows to learn from, so the model at %s will always predict 0",
            path,
        )
        fallback_df = weighted_df.unionByName(
            _build_pseudo_observations(df.sparkSession, labels=1),
            allowMissingColumns=True,
        )
        train_df, total_weight = _build_training_set(fallback_df, features)
    LinearRegression(
        solver="l-bfgs", regParam=shrinkage / total_weight, **_OPTIMIZER
    ).fit(train_df).save(path)


def with_probability(
    df: DataFrame, features: Features, path: str, output_col: str
) -> DataFrame:
    """Add a saved classifier's positive-class probability to a batch or streaming DataFrame."""
    scored_df = LogisticRegressionModel.load(path).transform(
        _hash_features(_with_feature_columns(df, features), features)
    )
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def with_estimate(
    df: DataFrame, features: Features, path: str, output_col: str
) -> DataFrame:
    """Add a saved regressor's prediction to each row."""
    scored_df = LinearRegressionModel.load(path).transform(
        _hash_features(_with_feature_columns(df, features), features)
    )
    return scored_df.select(*df.columns, F.col("prediction").alias(output_col))


def _build_training_set(
    weighted_df: DataFrame, features: Features
) -> tuple[DataFrame, float]:
    """Return the vectorized rows and their total weight. Checkpointing avoids rehashing on each optimizer pass."""
    return checkpoint_with_metric(
        _hash_features(weighted_df, features).select("features", "label", "weight"),
        F.sum("weight"),
    )


def _build_pseudo_observations(spark: SparkSession, labels: int) -> DataFrame:
    """Return one row with weight 0.5 for each label from 0 to `labels` - 1."""
    return spark.range(labels, numPartitions=1).select(
        F.col("id").alias("label"), F.lit(0.5).alias("weight")
    )


def _feature_column_names(features: Features) -> list[str]:
    return [f"feature_{name}" for name in features]


def _with_feature_columns(df: DataFrame, features: Features) -> DataFrame:
    return df.withColumns(dict(zip(_feature_column_names(features), features.values())))


def _hash_features(df: DataFrame, features: Features) -> DataFrame:
    return FeatureHasher(
        numFeatures=_HASH_BUCKETS,
        inputCols=_feature_column_names(features),
        outputCol="features",
    ).transform(df)
