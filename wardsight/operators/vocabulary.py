"""Build a vocabulary from admission keywords, and encode notes as term counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from wardsight.functions.text import tokenize_for_counting, extract_keyword_terms
from wardsight.operators.frames import select_with_copies, union_by_name
from wardsight.operators.keywords import (
    KEYWORDS_PER_ADMISSION,
    count_words,
    remove_stop_words,
    top_keywords,
)
from wardsight.operators.ranking import add_row_numbers
from wardsight.operators.skew import (
    repartition_by_key,
    lookup_join,
    apply_per_group,
    spread,
)
from wardsight.sources.scratch import materialise

# Admissions with at most this many notes have their texts concatenated and tokenised together.
_SMALL_ADMISSION_MAX_NOTES = 24


def build_vocabulary(
    notes: DataFrame,
    stop_words: DataFrame,
    n_keywords: int = KEYWORDS_PER_ADMISSION,
    max_terms: int | None = None,
) -> DataFrame:
    """Return every admission keyword, with ``n_admissions`` counting the admissions it is a keyword of.

    If an admission has at most ``n_keywords`` distinct terms, all of them qualify, so only the other
    admissions' terms are scored and ranked. ``max_terms`` limits the result to the top terms by
    ``n_admissions``; ties are broken alphabetically.
    """
    notes = select_with_copies(notes, "hadm_id", "text").dropna(subset="hadm_id")
    unranked, admissions_to_rank = _count_small_admission_keywords(notes, n_keywords)
    ranked = top_keywords(
        lookup_join(notes, admissions_to_rank, "hadm_id", "left_semi"),
        stop_words,
        n_keywords,
    )
    keywords = remove_stop_words(unranked, stop_words).unionByName(
        ranked.select("term", lit(1).alias("count"))
    )
    terms = keywords.groupBy("term").agg(F.sum("count").alias("n_admissions"))
    return (
        terms
        if max_terms is None
        else terms.orderBy(desc("n_admissions"), "term").limit(max_terms)
    )


def assign_term_indices(terms: DataFrame, start: int = 0) -> DataFrame:
    """Add a consecutive ``term_idx`` in alphabetical order, beginning at ``start``."""
    return add_row_numbers(terms, "term", "term_idx", start)


def assign_term_ids(terms: DataFrame) -> DataFrame:
    """Materialise the terms with a unique ``term_id``. Unlike ``term_idx`` it has gaps, but it needs no sort."""
    return materialise(
        terms.withColumn("term_id", monotonically_increasing_id()), "terms"
    )


def index_new_terms(vocabulary: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the terms missing from an indexed vocabulary, with indices continuing after its last one."""
    return assign_term_indices(
        terms.select("term").join(vocabulary, "term", "left_anti"),
        start=vocabulary.count(),
    )


def bag_of_words(
    notes: DataFrame, vocabulary: DataFrame, lowercase: bool = False
) -> DataFrame:
    """Replace each note's text with ascending ``term_indices`` and their ``term_counts``.

    The other columns must uniquely identify the note. A note with no vocabulary terms gets two empty arrays.
    """
    key_cols = [column for column in notes.columns if column != "text"]
    counts = count_words(spread(notes), tokenize_for_counting("text", lowercase))
    matched = lookup_join(
        counts, vocabulary.select("term", "term_idx"), "term", costly=True
    )
    entries = union_by_name(
        [
            matched.select(*key_cols, struct("term_idx", "tf").alias("entry")),
            notes.select(*key_cols),
        ]
    )
    bags = entries.groupBy(*key_cols).agg(
        sort_array(collect_list("entry")).alias("bag")
    )
    return bags.select(
        *key_cols,
        col("bag.term_idx").alias("term_indices"),
        col("bag.tf").alias("term_counts")
    )


def mean_term_counts(
    notes: DataFrame, term_ids: DataFrame, lowercase: bool = False
) -> DataFrame:
    """Return ``(hadm_id, term_id, value)`` with each vocabulary term's mean count per note of an admission."""

    def compute_means(notes_with_counts: DataFrame) -> DataFrame:
        tokens = notes_with_counts.withColumn(
            "term", explode(tokenize_for_counting("text", lowercase))
        ).drop("text")
        grouped = lookup_join(tokens, term_ids, "term", costly=True).groupBy(
            "hadm_id", "n_notes", "term_id"
        )
        return grouped.agg(expr("sum(copies) / n_notes AS value")).drop("n_notes")

    return apply_per_group(
        select_with_copies(notes, "hadm_id", "text"),
        "hadm_id",
        "n_notes",
        compute_means,
    )


def _count_small_admission_keywords(
    notes: DataFrame, n_keywords: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(term, count)`` over admissions with few notes and distinct terms, and the ``hadm_id`` of the rest."""
    large_admissions = (
        notes.groupBy("hadm_id")
        .count()
        .filter(col("count") > _SMALL_ADMISSION_MAX_NOTES)
        .select("hadm_id")
    )
    small_admission_notes = repartition_by_key(
        lookup_join(notes, large_admissions, "hadm_id", "left_anti"), "hadm_id"
    )
    combined_text = array_join(collect_list("text"), " ")
    admission_terms = small_admission_notes.groupBy("hadm_id").agg(
        array_distinct(extract_keyword_terms(combined_text)).alias("terms")
    )
    has_few_terms = size("terms") <= n_keywords
    ids_or_terms = admission_terms.select(
        when(~has_few_terms, col("hadm_id")), when(has_few_terms, col("terms"))
    ).toDF(*admission_terms.columns)
    rows = union_by_name(
        [
            ids_or_terms.select("hadm_id", explode_outer("terms").alias("term")),
            large_admissions,
        ]
    )
    counts = materialise(rows.groupBy("hadm_id", "term").count(), "brief-admissions")
    return counts.select("term", "count").dropna(), counts.select("hadm_id").dropna()
