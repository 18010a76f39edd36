"""Pipeline steps shared by multiple jobs."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from wardsight.operators import cohort, sampling
from wardsight.operators.evaluation import auroc
from wardsight.operators.topic_model import TopicModel, describe_topics
from wardsight.plans.recipe import Training
from wardsight.sources.files import join_path
from wardsight.sources.reports import read_record, write_topic_report
from wardsight.sources.scratch import checkpoint
from wardsight.sources.tables import Tables

logger = logging.getLogger(__name__)

# Default cutoff for incremental jobs: notes stored at or after this timestamp are treated as new.
NEW_NOTES_FROM = datetime(2205, 1, 1)


def load_baseline_examples(tables: Tables) -> DataFrame:
    """Load the examples for the baseline model."""
    return cohort.baseline_examples(
        cohort.adult_cohort(tables.patients, tables.severity)
    )


def load_adult_cohort_with_incomplete_count(tables: Tables) -> tuple[DataFrame, int]:
    """Return the adult cohort and the number of its rows that are unusable as examples due to a null feature."""
    adults = checkpoint(cohort.adult_cohort(tables.patients, tables.severity))
    n_incomplete = cohort.count_incomplete(adults)
    logger.info(
        "%d rows of the adult cohort are left out for a null gender or severity.",
        n_incomplete,
    )
    return adults, n_incomplete


def load_linked_notes(tables: Tables) -> DataFrame:
    """Load the notes with a non-null admission ID."""
    return tables.notes.filter(col("hadm_id").isNotNull())


def load_topic_model(tables: Tables) -> TopicModel:
    """Load the topic model from the source's topic weights table."""
    return TopicModel.from_table(tables.topic_weights)


def load_risk_model(
    tables: Tables, coefficients: Sequence[float] | None = None
) -> TopicModel:
    """Combine the source's topic model and the classifier coefficients into one risk weight per term.

    If ``coefficients`` is omitted, the topics are assumed to be ordered by risk. For example, 35 topics
    get the coefficients -17 to 17.
    """
    topic_model = load_topic_model(tables)
    if coefficients is None:
        coefficients = [
            topic - topic_model.width // 2 for topic in range(topic_model.width)
        ]
    return topic_model.combined_with(coefficients)


def with_demographics(examples: DataFrame, adults: DataFrame) -> DataFrame:
    """Filter the examples to adults and append their gender code, age and severity to ``features``."""
    demographics = cohort.encode_demographics(adults).select(
        "subject_id", *cohort.DEMOGRAPHIC_FEATURES
    )
    features = concat(
        "features", cohort.build_feature_vector(cohort.DEMOGRAPHIC_FEATURES)
    )
    return examples.join(demographics, "subject_id").withColumn("features", features)


def publish_topics(topic_model: TopicModel, folder: str) -> None:
    """Write the topic report under the run's output folder."""
    write_topic_report(
        describe_topics(topic_model),
        topic_model.width,
        join_path(folder, "topic_report"),
    )


def evaluate_split(predictions: DataFrame) -> dict[str, Any]:
    """Compute the test ``auroc`` and row counts from the ``score``, ``split`` and ``label`` columns."""
    test_score = when(col("split") == sampling.TEST, col("score")).otherwise(0.0)
    split_metrics = {
        row["split"]: row
        for row in auroc(
            predictions.withColumn("score", test_score), ["split"]
        ).collect()
    }
    split_sizes = {
        name: row["n_dead"] + row["n_alive"] for name, row in split_metrics.items()
    }
    return {
        "auroc": (
            split_metrics[sampling.TEST]["auroc"]
            if sampling.TEST in split_metrics
            else None
        ),
        "n_rows": sum(split_sizes.values()),
        "n_dead_rows": sum(row["n_dead"] for row in split_metrics.values()),
        "n_alive_rows": sum(row["n_alive"] for row in split_metrics.values()),
        "n_train": split_sizes.get(sampling.TRAIN, 0),
        "n_test": split_sizes.get(sampling.TEST, 0),
    }


def finished_run(
    spark: SparkSession, folder: str, recipe: Training | None = None
) -> dict[str, Any] | None:
    """Return the metrics of the run in ``folder`` if it completed with the given config, otherwise None."""
    metrics = read_record(spark, join_path(folder, "metrics"))
    return (
        metrics
        if metrics and metrics.get("recipe") == (recipe and asdict(recipe))
        else None
    )


def with_auroc(predictions: DataFrame, metrics: dict[str, Any]) -> DataFrame:
    """Add the run's test ``auroc`` as a constant column."""
    return predictions.withColumn("auroc", lit(metrics["auroc"]).cast("double"))
