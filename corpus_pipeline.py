"""Build a training mix from a directory's ``documents`` table: identify languages, clean, deduplicate and mix.

Each stage consumes the previous stage's output. All stages but the last return only :data:`COLUMNS`.
Empty input yields empty output, and edge-case rows are handled as documented by each stage's operator.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wardsight.llm.decontamination import find_contamination
from wardsight.llm.documents import read_table, materialize_and_clean_up
from wardsight.llm.languages import identify_languages, train_tagger
from wardsight.llm.line_templates import drop_template_lines
from wardsight.llm.mixing import build_mixed_texts, plan_mixture
from wardsight.llm.near_duplicates import drop_near_duplicates
from wardsight.llm.queries import repeating_weights

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Low enough that a bilingual text always meets the threshold in one of its languages.
MIN_LANGUAGE_SHARE = 0.45


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping texts with no letters or no dominant language.

    The tagger is trained on the labelled documents. If there are none, all rows pass through unchanged.
    """
    tagger = train_tagger(docs)
    if not tagger.languages:
        return docs.select(*COLUMNS)
    tagged_df = identify_languages(docs.select(*COLUMNS), tagger)
    return (
        tagged_df.filter(col("score") >= MIN_LANGUAGE_SHARE)
        .withColumn("lang", col("lang_pred"))
        .select(*COLUMNS)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document, so one of a set of near-duplicates stays intact."""
    cleaned_df = drop_template_lines(docs.select(*COLUMNS), keep_first=True)
    return cleaned_df.withColumn("n_chars", length("text").cast("long")).select(
        *COLUMNS
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document of each group that shares 80% of its 5-word shingles."""
    return drop_near_duplicates(docs.select(*COLUMNS), width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak any item from the ``benchmark`` table in ``sf_dir``."""
    flagged_df = find_contamination(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per document segment in each shard block, including its text."""
    return build_mixed_texts(docs, plan_mixture(docs, repeating_weights))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
