"""A classifier for malicious PHP, trained on analysts' per-file verdicts."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.text import tokens
from fleetwarden.functions.times import timestamp_literal
from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.keyed import latest_per_key
from fleetwarden.operators.sweep.sites import ENTRY_KEY
from fleetwarden.sources.scratch import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
NEUTRAL_SCORE = 0.5

_N_FEATURES = 1 << 16
# Train until the relative change in loss is below this tolerance, with no iteration limit.
_CONVERGENCE_PARAMS = {"tol": 1e-5, "maxIter": (1 << 31) - 1}


def file_labels(reviews: DataFrame, test_from: datetime) -> DataFrame:
    """Label each file with its latest non-null verdict, holding out those from `test_from` on."""
    verdicts = reviews.filter(F.col("malicious").isNotNull())
    split = F.when(
        F.col("reviewed_at") < timestamp_literal(test_from), TRAIN
    ).otherwise(TEST)
    return latest_per_key(verdicts, ENTRY_KEY, "reviewed_at", "review_id").select(
        *ENTRY_KEY, split.alias("split"), F.col("malicious").alias("label")
    )


def _with_features(php_files: DataFrame) -> DataFrame:
    """Add hashed token features. They are binary so that a long file cannot dilute a payload."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    return hashing_tf.transform(php_files.withColumn("words", tokens("content")))


def _has_both_labels(examples: DataFrame) -> bool:
    return bool(examples.select(F.min("label") != F.max("label")).first()[0])


def train_model(
    php_files: DataFrame, labels: DataFrame
) -> LogisticRegressionModel | None:
    """Fit a model on the training files' contents, or return None if either class is missing."""
    train_labels = labels.filter(F.col("split") == TRAIN)
    labelled = (
        php_files.filter(bloom_predicate(train_labels, ENTRY_KEY))
        .join(train_labels, ENTRY_KEY)
        .distinct()
    )
    examples = _with_features(labelled).select(
        "features", F.col("label").cast("double")
    )
    examples = materialize(examples, "examples")
    if not _has_both_labels(examples):
        return None
    # Without standardization, regularization keeps rare tokens (e.g. random names) near zero weight.
    return LogisticRegression(
        regParam=0.01, standardization=False, **_CONVERGENCE_PARAMS
    ).fit(examples)


def score_files(
    php_files: DataFrame, labels: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Return every file with its split, label and score. Files are scored before the shuffle."""
    if model is None:
        scored = php_files.withColumn("score", F.lit(NEUTRAL_SCORE))
    else:
        predictions = model.transform(_with_features(php_files))
        scored = predictions.withColumn(
            "score", vector_to_array(F.col("probability"))[1]
        )
    return (
        scored.groupBy(*ENTRY_KEY)
        .agg(F.max("score").alias("score"))
        .join(labels, ENTRY_KEY, "left")
        .select(
            *ENTRY_KEY,
            F.coalesce("split", F.lit(UNLABELLED)).alias("split"),
            "label",
            "score"
        )
    )


def evaluate_test_split(scores: DataFrame) -> DataFrame:
    """Return one row of test metrics: class counts, ROC AUC, and precision and recall at 0.5."""
    test_scores = scores.filter(F.col("split") == TEST)
    label = F.col("label")
    is_flagged = F.col("score") > NEUTRAL_SCORE
    auc = None
    if _has_both_labels(test_scores):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        auc = evaluator.evaluate(test_scores.select("score", label.cast("double")))
    return test_scores.agg(
        F.count_if(label).alias("n_malicious"),
        F.count_if(~label).alias("n_benign"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.try_divide(F.count_if(label & is_flagged), F.count_if(is_flagged)).alias(
            "precision"
        ),
        F.try_divide(F.count_if(label & is_flagged), F.count_if(label)).alias("recall"),
    )
