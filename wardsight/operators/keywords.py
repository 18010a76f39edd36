"""Extract keywords per admission by TF-IDF, using that admission's notes as the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    log,
    regexp_extract_all,
    sort_array,
    substring_index,
)

from wardsight.functions.text import extract_keyword_terms
from wardsight.operators.frames import select_with_copies
from wardsight.operators.ranking import top_n_per_group
from wardsight.operators.skew import lookup_join, apply_per_group

KEYWORDS_PER_ADMISSION = 500

# Matches a run of identical words in a string of sorted, space-terminated words.
_WORD_RUN_PATTERN = r"([a-zA-Z]+ )\1*+"


def count_words(notes: DataFrame, words: Column) -> DataFrame:
    """Return one row per note and distinct word, with ``term``, its count ``tf`` and all note columns except ``text``.

    A note's words are sorted and counted within its own row to avoid a shuffle.
    """
    note_cols = [column for column in notes.columns if column != "text"]
    sorted_text = concat(array_join(sort_array(words), " "), lit(" "))
    runs = notes.select(
        *note_cols,
        explode(regexp_extract_all(sorted_text, lit(_WORD_RUN_PATTERN), 0)).alias("run")
    )
    terms = runs.withColumn("term", substring_index("run", " ", 1))
    return terms.select(
        *note_cols,
        "term",
        expr("octet_length(run) div (octet_length(term) + 1)").alias("tf")
    )


def remove_stop_words(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``term`` exactly matches a stop word."""
    return lookup_join(terms, stop_words.select("term"), "term", "left_anti")


def flag_stop_words(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add a boolean ``is_stop_word`` column."""
    stop_word_flags = (
        stop_words.select("term").distinct().withColumn("is_stop_word", lit(True))
    )
    return lookup_join(terms, stop_word_flags, "term", "left").fillna(
        {"is_stop_word": False}
    )


def distinct_terms(
    notes: DataFrame, stop_words: DataFrame, group_col: str = "hadm_id"
) -> DataFrame:
    """Return each group's distinct terms. The other note columns, which describe the group, are kept."""

    def extract_terms(group_notes: DataFrame) -> DataFrame:
        terms = group_notes.withColumn(
            "term", explode(extract_keyword_terms("text"))
        ).drop("text", "n_notes")
        return remove_stop_words(terms, stop_words).distinct()

    return apply_per_group(notes, group_col, "n_notes", extract_terms)


def term_frequencies(notes: DataFrame, stop_words: DataFrame, *by: str) -> DataFrame:
    """Compute document frequency (``df``) and term frequency (``tf``) per group and term.

    Each note's distinct terms are concatenated with its full term list, so one aggregation counts both.
    """
    terms = select_with_copies(notes, *by, "text").withColumn(
        "terms", extract_keyword_terms("text")
    )
    with_distinct = terms.withColumn("once", array_distinct("terms"))
    concatenated = with_distinct.selectExpr(
        *by, "copies", "size(once) AS n_distinct", "concat(once, terms) AS listed"
    )
    exploded = concatenated.selectExpr(
        *by, "copies", "n_distinct", "posexplode_outer(listed) AS (position, term)"
    )
    grouped = remove_stop_words(exploded.dropna(subset="term"), stop_words).groupBy(
        *by, "term"
    )
    return grouped.agg(
        expr("sum(if(position < n_distinct, copies, 0)) AS df"),
        expr("sum(if(position < n_distinct, 0, copies)) AS tf"),
    )


def tf_idf() -> Column:
    """Compute a term's TF-IDF within its group from ``tf``, ``df`` and ``n_notes``. The score is always positive."""
    return col("tf") * (1 + log(col("n_notes") / (col("df") + 1)))


def term_scores(
    notes: DataFrame, stop_words: DataFrame, group_col: str = "hadm_id"
) -> DataFrame:
    """Return ``n_notes``, ``df``, ``tf`` and ``score`` per group and term. ``n_notes`` includes notes with no words."""

    def score_terms(group_notes: DataFrame) -> DataFrame:
        frequencies = term_frequencies(group_notes, stop_words, group_col, "n_notes")
        return frequencies.select(
            group_col, "term", "n_notes", "df", "tf", tf_idf().alias("score")
        )

    return apply_per_group(
        select_with_copies(notes, group_col, "text"), group_col, "n_notes", score_terms
    )


def rank_keywords(
    frequencies: DataFrame, n_keywords: int, group_col: str = "hadm_id"
) -> DataFrame:
    """Return each group's top terms by TF-IDF, given their frequencies. Ties are broken alphabetically."""
    scored = frequencies.select(group_col, "term", tf_idf().alias("score"))
    return top_n_per_group(
        scored, group_col, [desc("score"), "term"], n_keywords, "term_rank"
    )


def top_keywords(
    notes: DataFrame,
    stop_words: DataFrame,
    n_keywords: int = KEYWORDS_PER_ADMISSION,
    group_col: str = "hadm_id",
) -> DataFrame:
    """Return each group's top ``n_keywords`` terms with their ``score`` and ``term_rank``."""

    def rank_terms(group_notes: DataFrame) -> DataFrame:
        return rank_keywords(
            term_frequencies(group_notes, stop_words, group_col, "n_notes"),
            n_keywords,
            group_col,
        )

    return apply_per_group(
        select_with_copies(notes, group_col, "text"), group_col, "n_notes", rank_terms
    )
