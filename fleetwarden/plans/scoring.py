"""Train, save and apply the malicious PHP classifier."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from fleetwarden.operators.sweep import classifier
from fleetwarden.operators.sweep.sites import readable_php
from fleetwarden.sources.scratch import materialize
from fleetwarden.sources.store import Commits, Table

SCORES_SCHEMA = "server string, path string, split string, label boolean, score double"
QUALITY_SCHEMA = "n_malicious bigint, n_benign bigint, area_under_roc double, precision double, recall double"


class ScoringOutput:
    """Saved models, scores and evaluation metrics in an output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.scores = Table(spark, f"{output}/scores", SCORES_SCHEMA)
        self.quality = Table(spark, f"{output}/quality", QUALITY_SCHEMA)
        self._models = Commits(spark, f"{output}/models")

    def save_model(self, model: LogisticRegressionModel) -> None:
        """Save a new model version, keeping earlier versions."""
        with self._models.begin() as version:
            model.save(f"{self._models.root.path}/{version}")

    def load_model(self) -> LogisticRegressionModel:
        """Load the most recently saved model."""
        return LogisticRegressionModel.load(
            f"{self._models.root.path}/{self._models.last()}"
        )


def run_scoring(
    files: DataFrame, reviews: DataFrame, output: str, test_start: datetime
) -> ScoringOutput:
    """Train on reviews before `test_start`, score all files and evaluate on the held-out reviews."""
    result = ScoringOutput(files.sparkSession, output)
    php_files = readable_php(files)
    # Materialize so the planner sees the labels are small and broadcasts them, avoiding a shuffle.
    labels = materialize(classifier.file_labels(reviews, test_start), "labels")
    model = classifier.train_model(php_files, labels)
    if model is not None:
        result.save_model(model)
        model = result.load_model()
    result.scores.replace(classifier.score_files(php_files, labels, model))
    result.quality.replace(classifier.evaluate_test_split(result.scores.read()))
    return result
