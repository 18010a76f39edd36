"""Corpus reports, each applying one operator to the full ``documents`` table in a folder."""

import itertools
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wardsight.llm.decontamination import find_contamination
from wardsight.llm.documents import read_table
from wardsight.llm.languages import identify_languages, train_tagger
from wardsight.llm.line_templates import drop_template_lines
from wardsight.llm.mixing import plan_mixture
from wardsight.llm.near_duplicates import jaccard_components
from wardsight.llm.pseudo_likelihood import score_corpus
from wardsight.llm.quality import assess_quality
from wardsight.llm.repeated_passages import remove_repeated_passages
from wardsight.llm.secret_scanning import BASE_RULES, find_secrets
from wardsight.llm.token_counting import UnigramVocabulary, count_tokens

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "piece_bpe_32k.model"


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter for its language and source."""
    docs = _read_documents(spark, folder, "lang", "source")
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(docs, with_text=False).select(
        "doc_id", *metric_columns, "base_failed", "kept", "outliers"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts and a span digest for the base rules, and spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    return find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeats of an earlier 20-word window, and hash the remaining words."""
    normalized_text = trim(regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    deduplicated_df = remove_repeated_passages(
        _read_documents(spark, folder), window=20
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that leak ``benchmark`` items, with the item count and the highest LCS ratio."""
    contamination_df = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    max_lcs = coalesce(array_max("leaks.lcs"), lit(0.0))
    return contamination_df.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        max_lcs.alias("lcs"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    return drop_template_lines(_read_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def token_counts(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document. The default vocabulary is loaded from ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(
        _read_documents(spark, folder), UnigramVocabulary.from_sentencepiece(model_file)
    ).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mixture the size of the corpus."""
    mixture = plan_mixture(_read_documents(spark, folder, "source"), repeating_weights)
    return mixture.usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, folder, "lang").withColumn("held_out", is_held_out)
    tagger = train_tagger(docs.filter(~is_held_out))
    return identify_languages(docs, tagger).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and perplexity under a masked model fit on the corpus."""
    return score_corpus(_read_documents(spark, folder)).drop("text")


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree, linking at 85% Jaccard similarity of 4-word shingles."""
    components_df = jaccard_components(
        _read_documents(spark, folder), width=4, percent=85
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def repeating_weights(sources: Sequence[str | None]) -> list[float]:
    """Return one weight per source, cycling through :data:`SOURCE_WEIGHTS`."""
    return list(itertools.islice(itertools.cycle(SOURCE_WEIGHTS), len(sources)))


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select(
        "doc_id", "text", *extra_columns
    )
