"""Apply a stored topic model to notes, admissions and stays."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, posexplode, try_divide

from wardsight.functions.clinical import is_at_or_after, whole_days_between
from wardsight.functions.vectors import divide_elements, sum_elements, vector_sum
from wardsight.operators import cohort, topic_model
from wardsight.operators.frames import union_by_name
from wardsight.operators.topic_model import (
    TopicModel,
    mean_per_topic,
    topic_sum_aggregates,
    topic_sums,
)
from wardsight.operators.topic_quality import coherence
from wardsight.plans.shared import (
    NEW_NOTES_FROM,
    load_linked_notes,
    load_topic_model,
    with_demographics,
)
from wardsight.session import run_concurrently
from wardsight.sources.files import join_path
from wardsight.sources.reports import write_topic_report
from wardsight.sources.scratch import checkpoint, materialise, resolve_output_folder
from wardsight.sources.store import StoredTable
from wardsight.sources.tables import SourceLike, Tables

FEATURE_STORE_HORIZONS = (12, 24, 48)


def topic_report(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    n_terms: int = topic_model.N_TOP_TERMS,
) -> DataFrame:
    """Write a text report of each topic's top terms by weight, and return those terms."""
    model = load_topic_model(Tables(spark, source))
    top_terms = checkpoint(topic_model.describe_topics(model, n_terms))
    write_topic_report(
        top_terms, model.width, resolve_output_folder(spark, output, "topic_report")
    )
    return top_terms


def topic_coherence(
    spark: SparkSession, source: SourceLike, n_terms: int = topic_model.N_TOP_TERMS
) -> DataFrame:
    """Compute each topic's coherence from the co-occurrence of its top terms in the notes."""
    tables = Tables(spark, source)
    return coherence(tables.notes, load_topic_model(tables), n_terms)


def note_topic_projection(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Project each note onto the topics as the unnormalised sum of its token weights."""
    tables = Tables(spark, source)
    sums = topic_sums(tables.notes, load_topic_model(tables), "note_id")
    return sums.select("note_id", posexplode("sums").alias("topic", "feature"))


def admission_topic_mean(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Average the topic features of each admission's notes."""
    tables = Tables(spark, source)
    sums = topic_sums(load_linked_notes(tables), load_topic_model(tables), "hadm_id")
    return mean_per_topic(sums).select("hadm_id", "topic", "n_notes", "feature")


def admission_topic_fold(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Pool each admission's topic features with the fold used in earlier studies, where the last note dominates."""
    tables = Tables(spark, source)
    pooled = topic_model.folded_features(tables.notes, load_topic_model(tables))
    exploded = pooled.select(
        "hadm_id", "n_notes", posexplode("features").alias("topic", "feature")
    )
    return exploded.select("hadm_id", "topic", "n_notes", "feature")


def topic_trajectories(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute daily mean topic features per stay, along with those of the previous day that has notes."""
    tables = Tables(spark, source)
    notes = cohort.join_notes_during_stays(tables.notes, tables.stays)
    notes_with_day = notes.withColumn(
        "stay_day", whole_days_between("intime", "charttime")
    )
    sums = topic_sums(
        notes_with_day, load_topic_model(tables), *cohort.STAY_PERIOD, "stay_day"
    )
    previous = lag("features").over(
        Window.partitionBy(*cohort.STAY_PERIOD).orderBy("stay_day")
    )
    daily_features = sums.withColumn(
        "features", divide_elements("sums", "n_notes")
    ).withColumn("previous", previous)
    per_stay = daily_features.join(tables.stays, list(cohort.STAY_PERIOD))
    exploded = per_stay.select("*", posexplode("features").alias("topic", "feature"))
    return exploded.selectExpr(
        "stay_id",
        "stay_day",
        "topic",
        "n_notes",
        "feature",
        "previous[topic] AS previous_feature",
    )


def topic_death_rates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute in-hospital mortality per topic, weighting admissions equally regardless of note length."""
    tables = Tables(spark, source)
    model = load_topic_model(tables)
    sums = topic_sums(load_linked_notes(tables), model, "hadm_id")
    labelled = sums.join(cohort.label_admissions(tables.admissions), "hadm_id")
    scaled = labelled.withColumn("scale", try_divide(lit(1.0), sum_elements("sums")))
    totals = scaled.withColumn("scale_if_dead", col("scale") * col("label")).agg(
        vector_sum("sums", model.width, "scale").alias("shares"),
        vector_sum("sums", model.width, "scale_if_dead").alias("fatal_shares"),
    )
    per_topic = totals.select(
        "fatal_shares", posexplode("shares").alias("topic", "total_share")
    )
    return per_topic.selectExpr(
        "topic",
        "total_share",
        "try_divide(fatal_shares[topic], total_share) AS death_rate",
    )


def combined_examples(
    spark: SparkSession, source: SourceLike, hours: int = cohort.OBSERVATION_HOURS
) -> DataFrame:
    """Assemble the combined model's features: early-note topics, then gender code, age and severity."""
    tables = Tables(spark, source)
    notes = cohort.early_notes_with_counts(tables.notes, tables.stays, hours)
    features = topic_model.mean_features(notes, load_topic_model(tables))
    labelled = features.join(cohort.label_admissions(tables.admissions), "hadm_id")
    examples = with_demographics(
        labelled, cohort.adult_cohort(tables.patients, tables.severity)
    )
    return examples.select(
        "hadm_id", "label", posexplode("features").alias("feature_idx", "feature")
    )


def labelled_feature_store(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    horizons: Sequence[int] = FEATURE_STORE_HORIZONS,
) -> DataFrame:
    """Store labelled topic examples per horizon, so that classifiers can be retrained without the notes.

    The notes are scanned once for all horizons. Each horizon is written to its own folder, and horizons
    that weren't requested are left untouched. Returns the requested horizons, read back from the store.
    """
    tables, output = Tables(spark, source), resolve_output_folder(spark, output)
    sums = topic_sums_by_horizon(tables, load_topic_model(tables), horizons)
    labelled = sums.join(cohort.label_admissions(tables.admissions), "hadm_id")
    features = divide_elements("sums", "n_notes").alias("features")
    examples = materialise(
        labelled.select("horizon_hours", "hadm_id", "subject_id", "label", features),
        "examples",
    )

    def write_horizon(hours: int) -> DataFrame:
        return open_examples_table(spark, output, hours).replace(
            examples.filter(col("horizon_hours") == hours)
        )

    stored = union_by_name(
        run_concurrently(
            spark, *[partial(write_horizon, hours) for hours in sorted(set(horizons))]
        )
    )
    exploded = stored.select("*", posexplode("features").alias("topic", "feature"))
    return exploded.select("horizon_hours", "hadm_id", "topic", "label", "feature")


def open_examples_table(spark: SparkSession, output: str, hours: int) -> StoredTable:
    """Return the labelled feature store table for one horizon under the output folder."""
    return StoredTable(spark, join_path(output, "feature_store", f"hours={hours}"))


def late_note_feature_refresh(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    new_from: datetime = NEW_NOTES_FROM,
) -> DataFrame:
    """Incrementally merge late-arriving notes into stored topic features, rewriting only affected admissions.

    A missing store is initialised from the old notes: those not saved at or after ``new_from``. Each run
    then merges all notes with unprocessed ids, regardless of their ``storetime``. An admission's
    ``status`` is 'unchanged' with only old notes, 'inserted' with only new ones, and 'updated' otherwise.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, output, "admission_features")
    model = load_topic_model(tables)
    notes = load_linked_notes(tables).withColumn(
        "is_new", is_at_or_after("storetime", new_from)
    )
    store = StoredTable(spark, folder, ["hadm_id"])
    batch_log = StoredTable(spark, join_path(folder, "merged_notes"))

    # Write-ahead log: a batch's note ids are logged before its sums are merged. If a run fails in between,
    # the log identifies exactly which notes still need to be merged.
    def log_batch(batch: DataFrame, batch_id: int) -> None:
        batch_log.merge(batch.select("note_id", lit(batch_id).alias("batch")))

    def apply_batch(batch_id: int) -> None:
        if not store.has_batch(f"batch-{batch_id}"):
            batch_notes = notes.join(
                batch_log.read().filter(col("batch") == batch_id),
                "note_id",
                "left_semi",
            )
            merge_new_notes(store, batch_notes, model, f"batch-{batch_id}")

    if not batch_log.exists():
        log_batch(notes.filter(~col("is_new")), 0)
    last_batch_id = batch_log.read().agg(F.max("batch")).first()[0] or 0
    apply_batch(last_batch_id)
    unprocessed_ids = checkpoint(
        notes.select("note_id").join(batch_log.read(), "note_id", "left_anti")
    )
    if not unprocessed_ids.isEmpty():
        log_batch(unprocessed_ids, last_batch_id + 1)
        apply_batch(last_batch_id + 1)

    status = expr(
        "CASE n_new WHEN 0 THEN 'unchanged' WHEN n_notes THEN 'inserted' ELSE 'updated' END AS status"
    )
    return mean_per_topic(store.read()).select(
        "hadm_id", "topic", "n_notes", "feature", status
    )


def merge_new_notes(
    store: StoredTable, notes: DataFrame, model: TopicModel, batch: str
) -> None:
    """Merge a named batch of notes into a feature store, which keeps sums so that means stay exact."""
    sums = topic_sums(notes, model, "hadm_id", "is_new")
    partials = sums.withColumn("n_new", expr("IF(is_new, n_notes, 0)")).drop("is_new")
    if store.exists():
        updates = checkpoint(partials)
        partials = union_by_name([store.read_matching(updates), updates])
    store.merge(
        partials.groupBy("hadm_id").agg(
            *topic_sum_aggregates(model.width), F.sum("n_new").alias("n_new")
        ),
        batch,
    )


def topic_sums_by_horizon(
    tables: Tables, model: TopicModel, horizons: Sequence[int]
) -> DataFrame:
    """Compute the topic sums of early notes per admission and horizon in a single pass over the text."""
    early_notes = cohort.early_notes_by_horizon(tables.notes, tables.stays, horizons)
    range_sums = topic_sums(
        early_notes, model, "hadm_id", "first_horizon", "last_horizon"
    )
    per_horizon = cohort.explode_horizons(range_sums, horizons).groupBy(
        "hadm_id", "horizon_hours"
    )
    return per_horizon.agg(*topic_sum_aggregates(model.width))
