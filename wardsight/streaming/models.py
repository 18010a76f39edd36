"""Streaming jobs that incrementally update keywords, risk scores and the topic model from incoming notes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardsight.operators import cohort, keywords, lda
from wardsight.operators.frames import union_by_name
from wardsight.operators.skew import lookup_join, apply_per_group
from wardsight.operators.topic_model import TopicModel, topic_sums
from wardsight.plans.shared import load_risk_model, load_topic_model
from wardsight.sources.buckets import N_BUCKETS, BucketedTable
from wardsight.sources.files import join_path
from wardsight.sources.scratch import checkpoint, materialise, resolve_output_folder
from wardsight.sources.store import StoredTable
from wardsight.sources.tables import SourceLike, Tables
from wardsight.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_foreach_batch,
    read_table_stream,
)

# Number of new notes after which the topic model's existing weights have decayed by half.
HALF_LIFE_NOTES = 1_000_000

# In rows with a null term, the df (document frequency) column holds the admission's total note count.
_TERM_COUNTS_SCHEMA = "hadm_id bigint, term string, df bigint, tf bigint"


def stream_admission_keywords(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    n_keywords: int = keywords.KEYWORDS_PER_ADMISSION,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Incrementally update each admission's keywords as its notes arrive.

    Counts are stored for all terms, not just the keywords, so a term that drops out of the ranking can
    re-enter it. They are bucketed by admission into ``n_buckets`` buckets. Each micro-batch appends its
    counts, reads only the affected buckets, and re-ranks only the affected admissions.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, output, "live", "keywords")

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*counts_df.drop("df", "tf").columns).agg(
            F.sum("df").alias("df"), F.sum("tf").alias("tf")
        )

    keywords_table = StoredTable(spark, folder, ["hadm_id"])
    counts_table = BucketedTable(
        spark,
        join_path(folder, "counts"),
        _TERM_COUNTS_SCHEMA,
        "hadm_id",
        sum_counts,
        n_buckets,
    )

    def count_terms(notes_df: DataFrame) -> DataFrame:
        return keywords.term_frequencies(notes_df, tables.stop_words, "hadm_id")

    def rank_terms(counts_df: DataFrame) -> DataFrame:
        return keywords.rank_keywords(sum_counts(counts_df), n_keywords)

    def upsert_keywords(batch_df: DataFrame, batch_name: str) -> None:
        note_counts_df = materialise(
            batch_df.groupBy("hadm_id").agg(count("*").alias("df")),
            "touched-admissions",
        )
        counts_table.add(
            union_by_name(
                [
                    apply_per_group(batch_df, "hadm_id", "n_notes", count_terms),
                    note_counts_df,
                ]
            ),
            batch_name,
        )
        bucket_rows_df = counts_table.read(counts_table.buckets_of(note_counts_df))
        affected_df = bucket_rows_df.filter(col("term").isNull()).join(
            note_counts_df, "hadm_id", "left_semi"
        )
        note_totals_df = materialise(
            affected_df.groupBy("hadm_id").agg(F.sum("df").alias("n_notes")),
            "admission-sizes",
        )
        term_counts_df = lookup_join(
            bucket_rows_df.filter(col("term").isNotNull()), note_totals_df, "hadm_id"
        )
        keywords_table.merge(
            apply_per_group(term_counts_df, "hadm_id", "n_rows", rank_terms), batch_name
        )

    notes_stream = (
        read_table_stream(tables, "noteevents", pace)
        .select("hadm_id", "text")
        .dropna(subset="hadm_id")
    )
    return run_foreach_batch(keywords_table, notes_stream, upsert_keywords, pace)


def stream_risk_scores(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    coefficients: Sequence[float] | None = None,
    hours: int = cohort.OBSERVATION_HOURS,
) -> DataFrame:
    """Update each admission's risk score from a stored notes model as its early notes arrive."""
    tables = Tables(spark, source)
    model = load_risk_model(tables, coefficients)
    stays_df = materialise(
        cohort.deduplicate_tied_stays(cohort.observed_stays(tables.stays, hours)),
        "observed-stays",
    )
    scores_table = StoredTable(
        spark,
        resolve_output_folder(spark, output, "live", "risk_scores", f"hours={hours}"),
        ["hadm_id"],
    )

    def aggregate_scores(partial_scores_df: DataFrame) -> DataFrame:
        return partial_scores_df.groupBy("hadm_id").agg(
            F.sum("n_notes").alias("n_notes"),
            (F.sum("total") / F.sum("n_notes")).alias("score"),
            F.max("last_charttime").alias("last_charttime"),
            F.sum("total").alias("total"),
        )

    def upsert_scores(batch_df: DataFrame, batch_name: str) -> None:
        sums_df = topic_sums(
            cohort.join_notes_before_cutoff(batch_df, stays_df, hours),
            model,
            "hadm_id",
            "charttime",
        )
        updates_df = aggregate_scores(
            sums_df.selectExpr(
                "hadm_id", "n_notes", "sums[0] AS total", "charttime AS last_charttime"
            )
        )
        if scores_table.exists():
            incoming_df = checkpoint(updates_df)
            updates_df = aggregate_scores(
                union_by_name([incoming_df, scores_table.read_matching(incoming_df)])
            )
        scores_table.merge(updates_df, batch_name)

    notes_stream = read_table_stream(tables, "noteevents", pace).select(
        "hadm_id", "charttime", "text"
    )
    return run_foreach_batch(scores_table, notes_stream, upsert_scores, pace).drop(
        "total"
    )


def stream_topic_model_update(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    half_life_notes: int = HALF_LIFE_NOTES,
) -> DataFrame:
    """Incrementally update a stored topic model from incoming notes, without refitting on the whole corpus.

    Each micro-batch infers its notes' topic distributions with the current model and adds their expected
    counts to the model weights, which decay exponentially with each note. The vocabulary and topic IDs
    are fixed, so classifiers trained on the topics remain meaningful. Returns one row per term and topic.
    """
    tables = Tables(spark, source)
    model_table = StoredTable(
        spark, resolve_output_folder(spark, output, "live", "topic_model")
    )

    def update_model(batch_df: DataFrame, batch_name: str) -> None:
        if not model_table.has_batch(batch_name):
            model = (
                TopicModel.from_table(model_table.read())
                if model_table.exists()
                else load_topic_model(tables)
            )
            decay_factor = 0.5 ** (batch_df.count() / half_life_notes)
            lda.update_topics_online(batch_df, model, decay_factor).save(
                model_table, batch_name
            )

    notes_stream = read_table_stream(tables, "noteevents", pace).select(
        col("row_id").alias("note_id"), "text"
    )
    return TopicModel.from_table(
        run_foreach_batch(model_table, notes_stream, update_model, pace)
    ).entries()
