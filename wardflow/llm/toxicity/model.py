"""Gradient-boosted tree toxicity classifier, calibrated with isotonic regression."""

from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import select_doc_text, with_row_struct
from wardflow.llm.tasks import prepare_python_workers
from wardflow.llm.toxicity.features import build_feature_vectors
from wardflow.llm.toxicity.lexicon import Lexicon, learn_lexicons
from wardflow.operators.lineage import stored
from wardflow.operators.projection import select_once

MAX_TRAINING_ROWS = 25_000
THRESHOLD = 0.3

_FOLDS = 4
_CALIBRATION_FOLD = 0
# Calibration maps whole ranges to one value. Blending in the raw probability at this weight preserves their ranking.
_TIE_BREAKER = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by `train_toxicity`. If `trees` is None, every text scores the base rate, `toxic_share`."""

    toxic_share: float
    lexicon: Lexicon = field(default_factory=dict)
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability that the text is toxic, for each row. Does not shuffle.

        Null text is scored as empty, and long text is not truncated. Rows are scored independently, including
        duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
        """
        return self._scored(select_doc_text(docs)).select("doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose `score` is below `threshold`, with all columns unchanged."""
        return (
            self._scored(with_row_struct(docs))
            .filter(F.col("score") < threshold)
            .select("row.*")
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        if self.trees is None:
            return df.withColumn("score", F.lit(self.toxic_share))
        calibrated = self.calibration.transform(
            _with_tree_probability(_with_features(df, self.lexicon), self.trees)
        )
        return calibrated.withColumn(
            "score", (1 - _TIE_BREAKER) * F.col("chance") + _TIE_BREAKER * F.col("vote")
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train on a random sample of at most `max_rows` documents whose `toxic` label is 0 or 1.

    Features come from out-of-fold lexicons, so each example is treated like an unseen document.
    The trees are fitted on three quarters of the examples and calibrated on the rest.

    Other labels, including null, are ignored. Duplicate texts become one example, toxic if any copy is labelled so.
    Unless both classes are present, the model returns a constant score, which is 0 if there are no toxic examples.
    """
    examples = stored(_sample_training_examples(docs, labels, max_rows))
    counts = {
        (row.fold, row.toxic): row["count"]
        for row in examples.groupBy("fold", "toxic").count().collect()
    }
    toxic_share = sum(count * toxic for (_, toxic), count in counts.items()) / max(
        sum(counts.values()), 1
    )
    if toxic_share in (0, 1):
        return ToxicityModel(toxic_share)

    *fold_lexicons, lexicon = learn_lexicons(examples, _FOLDS, toxic_share)
    folds = (
        _with_features(examples.filter(F.col("fold") == fold), lex)
        for fold, lex in enumerate(fold_lexicons)
    )
    # The bounded sample's vectors take only a few megabytes. With one partition, each training pass is a single task.
    vectors = stored(
        reduce(DataFrame.union, folds).repartition(1).sortWithinPartitions("doc_id")
    )
    train_df = calibration_df = vectors
    if len({(fold == _CALIBRATION_FOLD, toxic) for fold, toxic in counts}) == 4:
        is_calibration_fold = F.col("fold") == _CALIBRATION_FOLD
        train_df = vectors.filter(~is_calibration_fold)
        calibration_df = vectors.filter(is_calibration_fold)

    classifier = GBTClassifier(
        labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, maxBins=128, seed=0
    )
    trees = classifier.setMinInstancesPerNode(3).fit(train_df)
    isotonic = IsotonicRegression(
        featuresCol="vote", labelCol="toxic", predictionCol="chance"
    )
    return ToxicityModel(
        toxic_share,
        lexicon,
        trees,
        isotonic.fit(_with_tree_probability(calibration_df, trees)),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    typed = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).toDF("doc_id", "toxic")
    candidates = (
        typed.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "toxic")
    )
    labelled = select_doc_text(docs).join(
        F.broadcast(candidates.limit(max_rows)), "doc_id"
    )
    deduplicated = labelled.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    return deduplicated.withColumn(
        "fold", F.pmod(F.xxhash64("text"), _FOLDS).cast("int")
    )


def _with_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the `text` column with a `features` vector."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return build_feature_vectors(texts, lexicon)

    prepare_python_workers(df.sparkSession)
    return select_once(
        df, *df.drop("text").columns, features=array_to_vector(extract_features("text"))
    )


def _with_tree_probability(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("vote")
    )
