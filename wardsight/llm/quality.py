"""Quality rules with adaptive thresholds per language and source.

Each signal's distribution is stored as a DDSketch (Masson, Rim and Lee, 2019): a histogram with
logarithmic buckets. Sketches merge by summing counts, so they support map-side aggregation, give the
same quantiles regardless of partitioning, and roll up from sources to languages.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    grouping_id,
    lit,
    log,
    posexplode,
    size,
    to_json,
    try_divide,
    when,
)

from wardsight.llm import words as W
from wardsight.llm.documents import (
    Columns,
    settle,
    temp_column_name,
    with_text_batch_columns,
)
from wardsight.operators.skew import lookup_join

# Base rules, applied to every language and source.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Bucket bounds grow by 2%, so quantiles are accurate to 1%. Values below the minimum share one bucket.
_BUCKET_GROWTH = 1.02
_MIN_SKETCH_VALUE = 1e-6

_BY_SOURCE, _BY_LANGUAGE, _OVERALL = 0, 1, 3


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two metrics that is an outlier when unusually high or, if ``two_sided``, unusually low.

    ``least_spread`` is a floor on the spread, so a low-variance group doesn't reject tiny deviations.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a document with no words."""
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", least_spread=0.5, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", least_spread=0.02),
    QualitySignal("capitals", "n_capitals", "word_chars", least_spread=0.04),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.1),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", least_spread=0.06),
)


def assess_quality(
    docs: DataFrame, reach: float = 4.0, min_documents: int = 50, with_text: bool = True
) -> DataFrame:
    """Add the metric columns, ``base_failed``, ``kept`` and ``outliers`` (names of out-of-range signals).

    A document is kept if it passes the base rules and every signal is within the limits for its
    language and source (:func:`compute_adaptive_limits`). A null language or source forms its own
    group. Null and empty texts have all-zero metrics and fail the base rules, limits are inclusive,
    and duplicate rows are counted separately. Metrics are computed once over the full text and
    materialized; ``with_text=False`` drops the text from both the materialized rows and the result.
    """
    metrics_df = add_quality_metrics(docs)
    metrics_df = settle(
        metrics_df if with_text else metrics_df.drop("text"), "measured"
    )
    key_col = temp_column_name()
    limits_col = temp_column_name()
    join_key = to_json(array(col("lang").cast("string"), col("source").cast("string")))
    limits_df = compute_adaptive_limits(
        build_quantile_sketches(metrics_df), reach, min_documents
    )
    limits_df = settle(
        limits_df.select(join_key.alias(key_col), col("limits").alias(limits_col)),
        "limits",
    )

    def flag_outlier(index: int, signal: QualitySignal) -> Column:
        in_range = signal.value().between(
            col(limits_col)[2 * index], col(limits_col)[2 * index + 1]
        )
        return when(~in_range, lit(signal.name))

    outliers = array_compact(
        array(*[flag_outlier(*indexed_signal) for indexed_signal in enumerate(SIGNALS)])
    )
    joined_df = lookup_join(
        metrics_df.withColumn(key_col, join_key), limits_df, key_col, "left"
    )
    result_columns = {
        "kept": ~col("base_failed") & (size(outliers) == 0),
        "outliers": outliers,
    }
    return joined_df.withColumns(result_columns).drop(key_col, limits_col)


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add :data:`METRIC_COLUMNS` and ``base_failed``, which flags too few words or too many in repeated windows."""
    metrics_df = with_text_batch_columns(
        docs,
        _compute_text_metrics,
        ", ".join(f"{name} long" for name in METRIC_COLUMNS),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_quantile_sketches(metrics_df: DataFrame) -> DataFrame:
    """Count the documents that pass the base rules by ``lang``, ``source``, ``signal`` and ``bucket``.

    Sketches are mergeable: the union of two corpora's sketches is a sketch of the combined corpus.
    """
    log_values = [
        log(greatest(signal.value(), lit(_MIN_SKETCH_VALUE))) for signal in SIGNALS
    ]
    buckets = array(
        *[ceil(log_value / math.log(_BUCKET_GROWTH)) for log_value in log_values]
    )
    valid_df = metrics_df.filter(~col("base_failed"))
    exploded_df = valid_df.select(
        "lang", "source", posexplode(buckets).alias("signal", "bucket")
    )
    return exploded_df.groupBy(*exploded_df.columns).agg(count("*").alias("n"))


def compute_adaptive_limits(
    sketches: DataFrame, reach: float = 4.0, min_documents: int = 50
) -> DataFrame:
    """Compute ``limits`` per ``lang`` and ``source``: a flat array of each signal's lower and upper limit.

    Each limit is ``reach`` times as far from the median as the 10th or 90th percentile, so a group
    without outliers loses no documents. A group with fewer than ``min_documents`` falls back to the
    limits of its language's merged sketch, then to the corpus-wide limits if that is also too small.
    """
    rollup_df = sketches.groupingSets(
        [["signal", "bucket", *scope] for scope in (["lang", "source"], ["lang"], [])],
        *["signal", "bucket", "lang", "source"],
    ).agg(grouping_id().alias("scope"), F.sum("n").alias("n"))
    fences_df = settle(_compute_fences(rollup_df, reach), "fences")

    def select_scope_limits(scope: int, column_name: str) -> DataFrame:
        limits = when(col("n_documents") >= min_documents, col("limits"))
        return fences_df.filter(col("scope") == scope).select(
            "lang", "source", limits.alias(column_name)
        )

    overall_row = fences_df.filter(col("scope") == _OVERALL).first()
    fallback_limits = lit(overall_row["limits"] if overall_row else None).cast(
        "array<double>"
    )
    languages_df = select_scope_limits(_BY_LANGUAGE, "shared").select(
        col("lang").alias("language"), "shared"
    )
    groups_df = select_scope_limits(_BY_SOURCE, "own").join(
        languages_df, col("lang").eqNullSafe(col("language"))
    )
    return groups_df.select(
        "lang", "source", coalesce("own", "shared", fallback_limits).alias("limits")
    )


def _compute_fences(sketches: DataFrame, reach: float) -> DataFrame:
    sketch_window = Window.partitionBy("scope", "lang", "source", "signal")
    cumulative_df = sketches.repartition("scope", "lang", "source").withColumns(
        {
            "so_far": F.sum("n").over(sketch_window.orderBy("bucket")),
            "total": F.sum("n").over(sketch_window),
        }
    )

    def quantile(index: int, percent: int) -> Column:
        reaches_rank = (col("signal") == index) & (
            100 * col("so_far") >= percent * col("total")
        )
        return (
            F.pow(lit(_BUCKET_GROWTH), F.min(when(reaches_rank, col("bucket"))))
            * 2
            / (1 + _BUCKET_GROWTH)
        )

    limits = []
    for index, signal in enumerate(SIGNALS):
        median = quantile(index, 50)
        min_spread = lit(signal.least_spread)
        lower = median - reach * greatest(median - quantile(index, 10), min_spread)
        upper = median + reach * greatest(quantile(index, 90) - median, min_spread)
        limits += [lower if signal.two_sided else lit(0.0), upper]
    grouped = cumulative_df.groupBy("scope", "lang", "source")
    return grouped.agg(
        F.max("total").alias("n_documents"), array(*limits).alias("limits")
    )


def _compute_text_metrics(texts: pa.Array) -> Columns:
    words = W.split_words(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))

    continuation_bytes = count_bytes(W.between(words.data, b"\x80", b"\xbf"))
    n_lines, n_distinct_lines = _line_counts(words)
    return {
        "n_words": words.counts,
        "word_chars": W.segment_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": count_bytes(
            np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _repeated_word_counts(words),
        "n_lines": n_lines,
        "n_capitals": count_bytes(W.between(words.data, b"A", b"Z")),
    }


def _line_counts(words: W.TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    n_lines = np.diff(np.searchsorted(starts, words.text_bounds))
    text_ids = W.owners(n_lines)
    _, unique_indices = np.unique(
        W.span_hashes(words.data, starts, ends) + text_ids.astype(np.uint64),
        return_index=True,
    )
    return n_lines, np.bincount(text_ids[unique_indices], minlength=len(n_lines))


def _repeated_word_counts(words: W.TokenizedTexts) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    starts = words.window_starts(REPEAT_WINDOW)
    text_ids = words.owners()
    window_keys = W.window_hashes(words.hashes(), REPEAT_WINDOW)[starts] + text_ids[
        starts
    ].astype(np.uint64)
    repeated_starts = starts[W.duplicate_mask(window_keys)]
    newly_covered = np.minimum(
        np.diff(repeated_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return W.segment_sums(newly_covered, np.searchsorted(repeated_starts, words.bounds))
