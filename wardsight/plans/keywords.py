"""Term counting, TF-IDF scoring and vocabulary selection for clinical notes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
    year,
)

from wardsight.functions.clinical import is_at_or_after
from wardsight.functions.text import tokenize_for_counting, extract_keyword_terms
from wardsight.operators import cohort, keywords, sampling, vocabulary
from wardsight.operators.keywords import KEYWORDS_PER_ADMISSION
from wardsight.operators.skew import lookup_join, spread
from wardsight.plans.shared import NEW_NOTES_FROM, load_linked_notes
from wardsight.session import run_concurrently
from wardsight.sources.scratch import materialise, resolve_output_folder
from wardsight.sources.store import StoredTable
from wardsight.sources.tables import SourceLike, Tables

VOCABULARY_CAP = 5_000
N_STOP_WORD_CANDIDATES = 200
FREQUENT_TERM_MIN_SHARE = 0.001

# A HyperLogLog sketch with 2^15 registers estimates the distinct term count with a standard error of 0.6%.
_SKETCH_BITS = 15


def note_term_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute case-insensitive term frequencies per note, for terms of two or more letters."""
    notes = spread(Tables(spark, source).notes.select("note_id", "hadm_id", "text"))
    return keywords.count_words(notes, extract_keyword_terms("text")).select(
        "note_id", "term", "hadm_id", "tf"
    )


def admission_term_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute TF-IDF scores per admission and term, using each admission's notes as the corpus."""
    tables = Tables(spark, source)
    return keywords.term_scores(tables.notes, tables.stop_words)


def admission_keywords(
    spark: SparkSession, source: SourceLike, n_keywords: int = KEYWORDS_PER_ADMISSION
) -> DataFrame:
    """Extract each admission's top keywords by TF-IDF. ``Source.stop_words`` can specify a stop-word file."""
    tables = Tables(spark, source)
    return keywords.top_keywords(tables.notes, tables.stop_words, n_keywords)


def keyword_vocabulary(
    spark: SparkSession,
    source: SourceLike,
    n_keywords: int = KEYWORDS_PER_ADMISSION,
    max_terms: int | None = None,
) -> DataFrame:
    """Build the topic model's vocabulary from all admissions' keywords, indexed alphabetically."""
    tables = Tables(spark, source)
    terms = vocabulary.build_vocabulary(
        tables.notes, tables.stop_words, n_keywords, max_terms
    )
    return vocabulary.assign_term_indices(terms).select(
        "term", "term_idx", "n_admissions"
    )


def capped_vocabulary(
    spark: SparkSession,
    source: SourceLike,
    n_keywords: int = KEYWORDS_PER_ADMISSION,
    max_terms: int = VOCABULARY_CAP,
) -> DataFrame:
    """Keep the top ``max_terms`` keywords by admission count, to limit the size of the topic matrix."""
    return keyword_vocabulary(spark, source, n_keywords, max_terms)


def note_bag_of_words(
    spark: SparkSession,
    source: SourceLike,
    n_keywords: int = KEYWORDS_PER_ADMISSION,
    lowercase: bool = False,
) -> DataFrame:
    """Convert each note linked to an admission into a sparse count vector over the keyword vocabulary."""
    indexed_terms = materialise(
        keyword_vocabulary(spark, source, n_keywords), "vocabulary"
    )
    notes = load_linked_notes(Tables(spark, source)).select(
        "note_id", "hadm_id", "text"
    )
    return vocabulary.bag_of_words(notes, indexed_terms, lowercase)


def vocabulary_extension(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    n_keywords: int = KEYWORDS_PER_ADMISSION,
    new_from: datetime = NEW_NOTES_FROM,
) -> DataFrame:
    """Extend a stored vocabulary with newer notes' keywords, preserving the indices that models depend on.

    If there is no stored vocabulary yet, it is built from the notes stored before ``new_from``. Its
    terms are marked 'kept' if they are still keywords and 'retired' otherwise. New terms are marked 'added'.
    """
    tables = Tables(spark, source)
    vocab_table = StoredTable(spark, resolve_output_folder(spark, output, "vocabulary"))

    def extract_terms(notes: DataFrame) -> DataFrame:
        return vocabulary.build_vocabulary(notes, tables.stop_words, n_keywords).select(
            "term"
        )

    def initialise_table() -> None:
        if not vocab_table.exists():
            original_terms = extract_terms(
                tables.notes.filter(~is_at_or_after("storetime", new_from))
            )
            vocab_table.replace(
                vocabulary.assign_term_indices(original_terms).withColumn(
                    "is_original", lit(True)
                )
            )

    current_terms, _ = run_concurrently(
        spark,
        lambda: materialise(extract_terms(tables.notes), "vocabulary"),
        initialise_table,
    )
    vocab_table.merge(
        vocabulary.index_new_terms(vocab_table.read(), current_terms).withColumn(
            "is_original", lit(False)
        )
    )
    flagged = vocab_table.read().join(
        current_terms.withColumn("is_current", lit(True)), "term", "left"
    )
    status = (
        when(~col("is_original"), "added")
        .when(col("is_current"), "kept")
        .otherwise("retired")
    )
    return flagged.select("term", "term_idx", status.alias("status"))


def vocabulary_coverage(
    spark: SparkSession, source: SourceLike, n_keywords: int = KEYWORDS_PER_ADMISSION
) -> DataFrame:
    """Measure the vocabulary's token coverage per note category, with and without case-sensitive matching."""
    tables = Tables(spark, source)
    terms = materialise(
        vocabulary.build_vocabulary(tables.notes, tables.stop_words, n_keywords),
        "vocabulary",
    )
    notes = spread(
        load_linked_notes(tables).select("note_id", "category", "text"), "note_id"
    )
    tokens = notes.select(
        "note_id",
        "category",
        explode_outer(tokenize_for_counting("text")).alias("token"),
    )
    joined = lookup_join(
        tokens.withColumn("term", lower("token")), terms, "term", "left", costly=True
    )
    in_vocabulary = col("n_admissions").isNotNull()
    per_note = joined.groupBy("note_id", "category").agg(
        count("token").alias("n_tokens"),
        count_if(in_vocabulary & (col("token") == col("term"))).alias("n_counted"),
        count_if(in_vocabulary).alias("n_counted_lower"),
    )
    return per_note.groupBy("category").agg(
        count("*").alias("n_notes"),
        *[
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_counted", "n_counted_lower")
        ],
        count_if(col("n_counted") == 0).alias("n_empty_notes"),
    )


def stop_word_candidates(
    spark: SparkSession, source: SourceLike, n_terms: int = N_STOP_WORD_CANDIDATES
) -> DataFrame:
    """Return the top terms by admission count that are not already in the stop-word list."""
    by_term = admission_term_scores(spark, source).groupBy("term")
    counts = by_term.agg(
        count("*").alias("n_admissions"),
        F.sum("df").alias("n_notes"),
        F.sum("tf").alias("n_occurrences"),
    )
    top_terms = counts.orderBy(desc("n_admissions"), "term").limit(n_terms)
    sorted_terms = sort_array(
        collect_list(struct(-col("n_admissions"), *top_terms.columns))
    )
    ranked = top_terms.agg(sorted_terms.alias("leaders")).select(
        posexplode("leaders").alias("position", "leader")
    )
    return ranked.selectExpr(
        "leader.term",
        "position + 1 AS term_rank",
        "leader.n_admissions",
        "leader.n_notes",
        "leader.n_occurrences",
    )


def early_term_death_odds(
    spark: SparkSession, source: SourceLike, hours: int = cohort.OBSERVATION_HOURS
) -> DataFrame:
    """Compute the in-hospital mortality odds ratio for each term in the early notes.

    The odds ratio compares admissions with and without the term. Adding 0.5 to each of the four
    counts (the Haldane-Anscombe correction) keeps it finite for rare terms.
    """
    tables = Tables(spark, source)
    labels = cohort.label_admissions(tables.admissions).select("hadm_id", "label")
    notes = lookup_join(
        cohort.early_notes_with_counts(tables.notes, tables.stays, hours),
        labels,
        "hadm_id",
    )
    notes = materialise(notes.select("hadm_id", "label", "text"), "early-notes")
    total_dead, total_alive = sampling.class_counts(
        notes.select("hadm_id", "label").distinct()
    ).first()
    counts = sampling.class_counts(
        keywords.distinct_terms(notes, tables.stop_words), "term"
    )
    odds_if_dead = (col("n_dead") + 0.5) / (total_dead - col("n_dead") + 0.5)
    odds_if_alive = (col("n_alive") + 0.5) / (total_alive - col("n_alive") + 0.5)
    return counts.withColumn("odds_ratio", odds_if_dead / odds_if_alive)


def approx_vocabulary_size(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate yearly and cumulative distinct term counts, to size the topic matrix in advance.

    Only one fixed-size HyperLogLog sketch per year and task is shuffled. The yearly sketches are then merged.
    """
    tables = Tables(spark, source)
    notes = spread(
        tables.notes.select(year("chartdate").alias("chart_year"), "text").dropna(
            subset="chart_year"
        )
    )
    terms = notes.select(
        "chart_year",
        posexplode_outer(extract_keyword_terms("text")).alias("position", "term"),
    )
    flagged = keywords.flag_stop_words(terms, tables.stop_words)
    per_year = flagged.groupBy("chart_year").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_notes"),
        hll_sketch_agg(
            when(~col("is_stop_word"), col("term").cast("binary")), _SKETCH_BITS
        ).alias("sketch"),
    )

    # The unpartitioned window is safe because there is only one row per calendar year.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("chart_year"))
    return per_year.select(
        "chart_year",
        "n_notes",
        hll_sketch_estimate("sketch").alias("n_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("n_terms_so_far"),
    )


def approx_frequent_terms(
    spark: SparkSession, source: SourceLike, share: float = FREQUENT_TERM_MIN_SHARE
) -> DataFrame:
    """Find the most frequent terms in the notes and flag those that are stop words.

    Uses a single-pass frequent-items sketch with a count error below ``share / 5`` of all occurrences.
    Every term with a relative frequency of at least ``share`` is reported, and none below ``share / 2``.
    """
    tables = Tables(spark, source)
    terms = spread(tables.notes.select("text")).select(
        explode(extract_keyword_terms("text")).alias("term")
    )
    sketch = expr(f"approx_top_k(term, {int(2 / share)}, {int(20 / share)})")
    summary = terms.agg(count("*").alias("total_terms"), sketch.alias("leaders"))
    top_terms = summary.select(
        inline("leaders").alias("term", "n_occurrences"), "total_terms"
    )
    frequent_terms = top_terms.filter(
        col("n_occurrences") >= 0.75 * share * col("total_terms")
    )
    return keywords.flag_stop_words(frequent_terms, tables.stop_words)
