"""A trained notes model that can be saved, loaded and applied to new admissions."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardsight.operators.cohort import early_notes_with_counts
from wardsight.operators.svm import LinearModel
from wardsight.operators.topic_model import POOLING_FUNCTIONS, TopicModel
from wardsight.sources.files import join_path
from wardsight.sources.reports import read_record, write_record
from wardsight.sources.store import StoredTable


@dataclass(frozen=True)
class NotesModel:
    """Everything needed for scoring: the observation window in hours, topic model, pooling method and classifier."""

    hours: int
    topics: TopicModel
    pooling: str
    classifier: LinearModel

    def score(self, notes: DataFrame, stays: DataFrame) -> DataFrame:
        """Return ``(hadm_id, n_notes, features, score)`` for every admission with early notes."""
        features = POOLING_FUNCTIONS[self.pooling](
            early_notes_with_counts(notes, stays, self.hours), self.topics
        )
        return features.withColumn("score", self.classifier.margin())

    def save(self, model_dir: str) -> None:
        """Save the model. The metadata record is written last and references its matrix, so two saves never mix."""
        spark = self.topics.matrix.sparkSession
        matrix_name = f"matrix-{uuid.uuid4().hex}"
        self.topics.save(StoredTable(spark, join_path(model_dir, matrix_name)))
        record = {
            "hours": self.hours,
            "matrix": matrix_name,
            "pooling": self.pooling,
            "weights": self.classifier.weights,
            "intercept": self.classifier.intercept,
        }
        write_record(spark, record, join_path(model_dir, "classifier"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NotesModel":
        """Load the latest fully saved model from ``model_dir``."""
        record = read_record(spark, join_path(model_dir, "classifier"))
        if record is None:
            raise FileNotFoundError(f"No saved model in {model_dir}")
        topics = TopicModel.from_table(
            StoredTable(spark, join_path(model_dir, record["matrix"])).read()
        )
        classifier = LinearModel(tuple(record["weights"]), record["intercept"])
        return cls(record["hours"], topics, record["pooling"], classifier)
