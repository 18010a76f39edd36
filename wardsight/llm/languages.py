"""Word-level language identification with a conditional random field, with support for code-switched texts.

A word's features are its affixes, its byte n-grams and its lexicon entry. Documents have only one label,
so training sequences are built by concatenating passages from different documents. This lets the
transition weights learn how often a text switches language.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)

from wardsight.llm import chain_crf
from wardsight.llm import words as W
from wardsight.llm.documents import Columns, valid_utf8_text, with_text_batch_columns
from wardsight.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# Together with the number of hashed features, this caps the model sent to each task at 100 MB.
MAX_LANGUAGES = 200
_FEATURE_BITS = 17

_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = (2, 3)
_LEXICON_MIN_COUNT = 3

_PASSAGE_WORDS = 20
_PASSAGES_PER_SEQUENCE = 3
_SEQUENCES_PER_STEP = 48
_LEARNING_RATE = 0.15

_RESULT_SCHEMA = "lang_pred string, score double, passages array<struct<lang: string, start: int, end: int>>"
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class LanguageTagger:
    """A trained CRF with ``weights`` per feature and language, and ``transitions`` between languages.

    ``entries`` holds the lexicon feature of each word in ``lexicon``, followed by the out-of-vocabulary feature.
    """

    languages: tuple[str, ...]
    lexicon: pd.Index
    entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: pa.Array) -> Columns:
        """Compute the output columns of :func:`identify_languages` for a batch of texts."""
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        words = W.split_normalized_words(
            pc.if_else(pc.and_(has_letter, bool(self.languages)), texts, ""),
            digits=False,
        )
        word_ids, features = self.describe(words)
        potentials = self.potentials(features).take(word_ids, axis=0)
        marginals = chain_crf.compute_marginals(
            potentials, np.exp(self.transitions), words.counts
        )
        fractions = (
            W.segment_sums(marginals.astype(np.float64), words.bounds)
            / np.maximum(words.counts, 1)[:, None]
        )
        label_names = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=1)
        text_indices = words.owners()
        run_starts, run_ends = W.find_equal_runs(labels, text_indices)
        text_starts = words.text_bounds[text_indices[run_starts]]
        char_offsets = (
            W.count_code_points(words.data, text_starts, offsets)
            for offsets in (words.starts[run_starts], words.ends[run_ends])
        )
        passages = pa.StructArray.from_arrays(
            [label_names.take(labels[run_starts]), *char_offsets],
            ["lang", "start", "end"],
        )
        return {
            "lang_pred": label_names.take(
                np.where(
                    words.counts > 0, fractions.argmax(axis=1), len(self.languages)
                )
            ),
            "score": np.minimum(fractions.max(axis=1), 1).round(5),
            "passages": W.to_list_array(
                passages, np.bincount(text_indices[run_starts], minlength=len(texts))
            ),
        }

    def describe(self, words: W.TokenizedTexts) -> tuple[np.ndarray, "_Features"]:
        """Return each word's index into the distinct words, and the features of those distinct words."""
        word_ids, hashes, unique_indices = words.distinct()
        entries = self.entries[self.lexicon.get_indexer(hashes)]
        return word_ids, _Features.of(
            words.data,
            words.starts[unique_indices],
            words.ends[unique_indices],
            entries,
        )

    def potentials(self, features: "_Features") -> np.ndarray:
        """Return the exponentiated score per word and language, relative to the word's highest score."""
        scores = W.segment_sums(
            self.weights.take(features.ids, axis=0), features.bounds
        )
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def train_tagger(
    labelled: DataFrame,
    per_language: int = 500,
    excerpt_chars: int = 2000,
    steps: int = 150,
    seed: int = 0,
) -> LanguageTagger:
    """Train a tagger on ``text`` and ``lang`` by maximising the conditional likelihood with AdaGrad.

    Training uses a seeded sample of at most ``per_language`` distinct texts per language, with long texts
    cut to a seeded excerpt of ``excerpt_chars`` characters. Rows with no label or no letters are ignored;
    if no rows remain, the tagger has no languages.
    """
    sample = _sample_training_texts(labelled, per_language, excerpt_chars, seed)
    words = W.split_normalized_words(sample["text"].combine_chunks(), digits=False)
    languages, text_labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    labels = text_labels[words.owners()]
    n_labels = max(len(languages), 1)
    shapes = (2**_FEATURE_BITS, n_labels), (n_labels, n_labels)
    parameters = [np.zeros(shape, np.float32) for shape in shapes]
    tagger = LanguageTagger(
        tuple(languages), *_build_lexicon(words.hashes(), labels), *parameters
    )
    if len(languages) > 1:
        _fit_tagger(tagger, words, labels, steps, np.random.default_rng(seed))
    return tagger


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and ``passages``, the single-language spans as code point offsets.

    The prediction is the language with the highest expected fraction of the text's words, with ties broken
    by name, and the score is that fraction. It depends only on the text, so duplicate rows get the same result.
    Null texts and texts without letters get 'und' with score 0, as do all texts if the tagger has no languages.
    """
    # Each word needs one score per language, so use smaller batches when there are many languages.
    batch_bytes = _BATCH_BYTES * 4 // max(len(tagger.languages), 4)
    return with_text_batch_columns(
        docs, tagger.tag, _RESULT_SCHEMA, run_bytes=batch_bytes
    )


@dataclass(frozen=True)
class _Features:
    """Hashed feature ``ids`` for a sequence of words, stored in one flat array with per-word offsets in ``bounds``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, entries: np.ndarray
    ) -> "_Features":
        """Extract features for the words in the given byte ranges."""
        byte_windows = np.ndarray(
            len(data) + 1, "<u4", np.pad(data, (0, 4)), strides=(1,)
        )
        masks = np.array([256**count - 1 for count in range(5)], np.uint32)
        lengths = ends - starts
        ones = np.ones(len(starts), np.int64)
        feature_groups = [(entries, ones)]
        for size in (np.minimum(lengths, max_size) for max_size in _AFFIX_BYTES):
            feature_groups += [
                (byte_windows[affix_starts] & masks[size], ones)
                for affix_starts in (starts, ends - size)
            ]
        for size in _NGRAM_BYTES:
            counts = np.maximum(lengths - size + 1, 0)
            feature_groups.append(
                (byte_windows[W.concat_ranges(starts, counts)] & masks[size], counts)
            )

        bounds = W.offsets_from_counts(sum(counts for _, counts in feature_groups))
        ids = np.empty(bounds[-1], np.int32)
        write_offsets = bounds[:-1]
        for multiplier, (values, counts) in zip(
            W.splitmix64(np.arange(len(feature_groups)) + 1),
            feature_groups,
            strict=True,
        ):
            hashed = (values.astype(np.uint64) + np.uint64(1)) * (
                multiplier | np.uint64(1)
            )
            ids[W.concat_ranges(write_offsets, counts)], write_offsets = (
                hashed >> np.uint64(64 - _FEATURE_BITS),
                write_offsets + counts,
            )
        return cls(ids, bounds)

    def take(self, indices: np.ndarray) -> "_Features":
        """Return the features of the words at the given indices."""
        counts = self.bounds[indices + 1] - self.bounds[indices]
        return _Features(
            self.ids[W.concat_ranges(self.bounds[indices], counts)],
            W.offsets_from_counts(counts),
        )


def _sample_training_texts(
    labelled: DataFrame, per_language: int, excerpt_chars: int, seed: int
) -> pa.Table:
    """Draw a stratified sample by language. Rows are downsampled first, so no task has to rank an entire language."""
    df = labelled.select(col("lang").cast("string"), valid_utf8_text()).toDF(
        "lang", "text"
    )
    df = df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = (
        df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"A tagger takes at most {MAX_LANGUAGES} languages.")
    sample_rates = create_map(
        *[
            lit(value)
            for lang, count in counts
            for value in (lang, 2 * per_language / count)
        ]
    )
    sample_hash = pmod(xxhash64(lit(seed), "text"), lit(2**53))
    sampled = df.withColumn("lot", sample_hash).where(
        sample_hash / 2**53 < sample_rates.cast("map<string, double>")[col("lang")]
    )
    start = col("lot") % greatest(length("text") - excerpt_chars + 1, lit(1)) + 1
    excerpts = sampled.withColumn(
        "text", substr(col("text"), start.cast("int"), lit(excerpt_chars))
    ).distinct()
    selected = top_n_per_group(
        excerpts, "lang", ["lot", "text"], per_language, "rank"
    ).toArrow()
    return selected.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the frequent words and their entries, which encode the dominant language and its share rounded down to quarters."""
    counts = (
        pd.DataFrame({"word": hashes, "label": labels})
        .groupby(["word", "label"], as_index=False)
        .size()
    )
    counts["total"] = counts.groupby("word")["size"].transform("sum")
    frequent = counts[counts["total"] >= _LEXICON_MIN_COUNT].sort_values(
        "size", kind="stable"
    )
    dominant = frequent.drop_duplicates("word", keep="last")
    entries = 1 + 5 * dominant["label"] + 4 * dominant["size"] // dominant["total"]
    return pd.Index(dominant["word"].to_numpy(np.uint64)), np.append(
        entries.to_numpy(np.int64), 0
    )


def _fit_tagger(
    tagger: LanguageTagger,
    words: W.TokenizedTexts,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    word_ids, features = tagger.describe(words)
    passage_starts, passage_ends = W.find_equal_runs(
        words.owners(), np.cumsum(rng.random(len(labels)) < 1 / _PASSAGE_WORDS)
    )
    sizes = passage_ends - passage_starts + 1
    one_hot = np.eye(len(tagger.languages), dtype=np.float32)
    sample_weights = 1 / np.bincount(labels[passage_starts])[labels[passage_starts]]
    parameters = tagger.weights, tagger.transitions
    accumulators = [np.ones_like(param) for param in parameters]
    shape = steps, _SEQUENCES_PER_STEP, _PASSAGES_PER_SEQUENCE
    for passages in rng.choice(
        len(passage_starts), shape, p=sample_weights / sample_weights.sum()
    ):
        positions = W.concat_ranges(
            passage_starts[passages.ravel()], sizes[passages.ravel()]
        )
        lengths = sizes[passages].sum(axis=1)
        batch_features, targets = (
            features.take(word_ids[positions]),
            one_hot[labels[positions]],
        )
        marginals, expected_transitions = chain_crf.compute_expectations(
            tagger.potentials(batch_features), np.exp(tagger.transitions), lengths
        )
        errors = np.repeat(targets - marginals, np.diff(batch_features.bounds), axis=0)
        transition_indices = np.flatnonzero(W.positions_in_segments(lengths))
        gradients = (
            np.column_stack(
                [
                    np.bincount(batch_features.ids, column, len(tagger.weights))
                    for column in errors.T
                ]
            ),
            targets[transition_indices - 1].T @ targets[transition_indices]
            - expected_transitions,
        )
        for param, gradient, accumulator in zip(
            parameters, gradients, accumulators, strict=True
        ):
            accumulator += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
