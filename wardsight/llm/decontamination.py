"""Detect documents that leak benchmark items, either verbatim or paraphrased.

Each window of two consecutive corpus passages is compared with every benchmark passage by cosine similarity
in a latent semantic space. The few similar pairs are then verified at the word level, as are all pairs that
share an n-gram hash, so detecting a verbatim leak never depends on the similarity threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    octet_length,
    sort_array,
    struct,
)

from wardsight.llm import words as W
from wardsight.llm.documents import (
    KEY_COLUMNS,
    Columns,
    join_document_results,
    select_keyed_texts,
    flat_map_text_batches,
    settle,
    temp_column_name,
)
from wardsight.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from wardsight.operators.frames import create_local_df, union_by_name
from wardsight.operators.ranking import add_global_running_sums

# The benchmark is processed in blocks of at most this many bytes, plus one item. This bounds the vocabulary
# and therefore the data sent to each task. Each block gets its own latent space and search pass.
BLOCK_BYTES = 2**19

# Number of words of the item to verify on either side of the matched passage.
_CONTEXT_WORDS = 2 * PASSAGE_WORDS

# If an item has no explicit answer, this many trailing words are used as its answer.
_TRAILING_WORDS = 4

_COSINE_BATCH_SIZE = 2**20
_HITS_SCHEMA = "doc_id long, text_key long, item_id long, cosine double, lcs double, longest_run long, answer_found boolean"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for candidate generation and leak verification.

    rank, fit_passages, seed: see :func:`wardsight.llm.latent_space.fit_latent_space`.
    min_cosine: similarity threshold for candidates without an n-gram match. A window's norm is floored at the
        benchmark passage's norm, so a single shared rare word isn't enough.
    min_lcs: an item is leaked if a common subsequence covers this IDF-weighted fraction of its words.
    min_lcs_with_answer: the same threshold for a paraphrase that also contains the item's answer.
    min_run: an item is also leaked if this many consecutive words match. Shorter items must match in full.
    min_words: items with fewer words are ignored, because they occur in clean texts by chance.
    """

    rank: int = 192
    fit_passages: int | None = None
    seed: int = 0
    min_cosine: float = 0.3
    min_lcs: float = 0.6
    min_lcs_with_answer: float = 0.4
    min_run: int = 13
    min_words: int = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array with the best match for each leaked item.

    The benchmark has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and punctuation.
    Texts are never truncated. Null and empty texts are clean, as are all documents if the benchmark is
    empty. Duplicate rows get the same result, and duplicate items count once.
    """
    texts = select_keyed_texts(docs)
    hits = [create_local_df(docs.sparkSession, [], _HITS_SCHEMA)]
    for block in _blocks(benchmark):
        items = block.toArrow().sort_by("n_bytes").combine_chunks()
        vocabulary = pd.Index(
            np.unique(W.split_normalized_words(items["text"].chunk(0)).hashes())
        )
        if len(vocabulary):
            space = fit_latent_space(
                texts, block, vocabulary, config.rank, config.fit_passages, config.seed
            )
            hits.append(
                settle(
                    flat_map_text_batches(
                        texts, _BenchmarkIndex(items, space, config).leaks, _HITS_SCHEMA
                    ),
                    "leaks",
                )
            )

    result_col = temp_column_name()
    hits = union_by_name(hits)
    leaks = hits.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_set(struct(*hits.drop(*KEY_COLUMNS).columns))).alias("leaks")
    )
    output_columns = {
        "contaminated": col(result_col).isNotNull(),
        "leaks": coalesce(col(result_col)["leaks"], array()),
    }
    return (
        join_document_results(docs, leaks, result_col)
        .withColumns(output_columns)
        .drop(result_col)
    )


def _blocks(benchmark: DataFrame) -> Iterator[DataFrame]:
    answer_expr = "answer" if "answer" in benchmark.columns else "NULL"
    text_exprs = (
        f"make_valid_utf8(string({column}))" for column in ("text", answer_expr)
    )
    items = benchmark.selectExpr("bigint(item_id)", *text_exprs).toDF(
        "item_id", "text", "answer"
    )
    item_bytes = octet_length(concat_ws(" ", "text", "answer"))
    items, _ = add_global_running_sums(
        items.where("text <> ''").distinct(),
        struct(*items.columns),
        {"n_bytes": item_bytes},
    )
    block_id_expr = expr(f"n_bytes DIV {BLOCK_BYTES}")
    for (block_id,) in sorted(items.select(block_id_expr).distinct().collect()):
        yield items.where(block_id_expr == block_id)


class _Leak(NamedTuple):
    item_id: int | None
    cosine: float
    lcs: float
    longest_run: int
    answer_found: bool


class _NgramIndex:
    """Maps the hash of each n-gram that counts as a verbatim leak to the benchmark passages where it starts."""

    def __init__(
        self,
        words: W.TokenizedTexts,
        hashes: np.ndarray,
        passages: Passages,
        config: SearchConfig,
    ):
        widths = np.minimum(words.counts, config.min_run)
        n_ngrams = np.where(
            words.counts < max(config.min_words, 1), 0, words.counts - widths + 1
        )
        starts = W.concat_ranges(words.bounds[:-1], n_ngrams)
        widths = np.repeat(widths, n_ngrams)
        self.widths = np.unique(widths).tolist() or [config.min_run]
        self.openings = pd.Index(
            np.unique(W.window_hashes(hashes, self.widths[0])[starts])
        )
        fingerprints = np.empty(len(starts), np.uint64)
        for width in self.widths:
            fingerprints[widths == width] = _ngram_hashes(
                hashes, starts[widths == width], width
            )
        self.prints, self.passages = _deduplicate_pairs(
            fingerprints, W.owners(passages.lengths)[starts]
        )

    def pairs(
        self, hashes: np.ndarray, passage_starts: np.ndarray, end: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the corpus and benchmark passage indices of n-gram matches starting in consecutive passages up to ``end``."""
        prefix_hashes = W.window_hashes(
            hashes[passage_starts[0] : end + self.widths[0] - 1], self.widths[0]
        )
        starts = passage_starts[0] + np.flatnonzero(
            self.openings.get_indexer(prefix_hashes) >= 0
        )
        for width in self.widths:
            starts = starts[starts + width <= len(hashes)]
            corpus_indices = np.searchsorted(passage_starts, starts, "right") - 1
            fingerprints, corpus_indices = _deduplicate_pairs(
                _ngram_hashes(hashes, starts, width), corpus_indices
            )
            low, high = (
                np.searchsorted(self.prints, fingerprints, side)
                for side in ("left", "right")
            )
            yield np.repeat(corpus_indices, high - low), self.passages[
                W.concat_ranges(low, high - low)
            ]


def _ngram_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    fingerprints = hashes[starts]
    for offset in range(1, width):
        fingerprints = W.splitmix64(fingerprints) + hashes[starts + offset]
    return fingerprints


def _deduplicate_pairs(
    fingerprints: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((passages, fingerprints))
    order = order[W.change_mask(fingerprints[order], passages[order])]
    return fingerprints[order], passages[order]


class _BenchmarkIndex:
    """Search index for one block of benchmark items."""

    def __init__(self, items: pa.Table, space: LatentSpace, config: SearchConfig):
        words, answers = (
            W.split_normalized_words(items[name].chunk(0))
            for name in ("text", "answer")
        )
        self.space = space
        self.search = config
        self.item_ids = items["item_id"].to_pylist()
        self.hashes = words.hashes()
        self.bounds = words.bounds
        self.weights = space.idf[space.vocabulary.get_indexer(self.hashes)]
        fallback_answers = [
            item[-_TRAILING_WORDS:]
            for item in np.split(self.hashes, words.bounds[1:-1])
        ]
        explicit_answers = np.split(answers.hashes(), answers.bounds[1:-1])
        self.answers = [
            answer if len(answer) else fallback
            for answer, fallback in zip(explicit_answers, fallback_answers, strict=True)
        ]
        self.passages = Passages.of(words, self.hashes, space.vocabulary)
        self.quotes = _NgramIndex(words, self.hashes, self.passages, config)
        vectors = self.passages.sums(space.term_vectors)
        vectors[words.counts[self.passages.owners] < config.min_words] = 0
        self.lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
        self.directions = (vectors / self.lengths[:, None]).T.copy()

    def leaks(self, docs: pa.RecordBatch) -> Columns:
        """Return one row per document and leaked benchmark item."""
        words = W.split_normalized_words(docs["text"])
        hashes = words.hashes()
        passages = Passages.of(words, hashes, self.space.vocabulary)
        best_leaks: dict[tuple[int, int], _Leak] = {}
        for window, passage, cosine in self._candidates(passages, hashes):
            row, item = passages.owners[window], self.passages.owners[passage]
            best_lcs = best_leaks[row, item].lcs if (row, item) in best_leaks else 0
            if best_lcs < 1:
                text = hashes[words.bounds[row] : words.bounds[row + 1]]
                leak = self._check(
                    text, passages.firsts[window] - words.bounds[row], passage, cosine
                )
                if leak and leak.lcs > best_lcs:
                    best_leaks[row, item] = leak
        rows = np.array([row for row, _ in best_leaks], np.int64)
        leak_columns = {
            name: [getattr(leak, name) for leak in best_leaks.values()]
            for name in _Leak._fields
        }
        return {name: docs[name].take(rows) for name in KEY_COLUMNS} | leak_columns

    def _candidates(
        self, passages: Passages, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (window's first passage, benchmark passage, cosine) for pairs that are similar or share an n-gram."""
        vectors = passages.sums(self.space.term_vectors)
        vectors[:-1] += vectors[1:] * ~W.change_mask(passages.owners)[1:, None]
        norms = np.sqrt(np.vecdot(vectors, vectors))
        step = max(_COSINE_BATCH_SIZE // len(self.lengths), 1)
        for start in range(0, len(vectors), step):
            cosines = vectors[start : start + step] @ self.directions
            cosines /= np.maximum(norms[start : start + step, None], self.lengths)
            is_candidate = cosines >= self.search.min_cosine
            passage_starts = passages.firsts[start : start + step]
            for pairs in self.quotes.pairs(
                hashes,
                passage_starts,
                passage_starts[-1] + passages.lengths[start + len(passage_starts) - 1],
            ):
                is_candidate[pairs] = True
            corpus_indices, benchmark_indices = np.divmod(
                np.flatnonzero(is_candidate), len(self.lengths)
            )
            yield from zip(
                (start + corpus_indices).tolist(),
                benchmark_indices.tolist(),
                cosines[corpus_indices, benchmark_indices].tolist(),
                strict=True,
            )

    def _check(
        self, text: np.ndarray, place: int, passage: int, cosine: float
    ) -> _Leak | None:
        """Verify a candidate near word offset ``place``. Return the leak, or None if it is below the thresholds."""
        item = self.passages.owners[passage]
        passage_start = self.passages.firsts[passage]
        config = self.search
        start = max(passage_start - _CONTEXT_WORDS, self.bounds[item])
        end = min(passage_start + PASSAGE_WORDS + _CONTEXT_WORDS, self.bounds[item + 1])
        context = text[
            max(place - (passage_start - start) - PASSAGE_WORDS, 0) : place
            + 2 * PASSAGE_WORDS
            + end
            - passage_start
        ]
        matches = self.hashes[start:end, None] == context
        weights = self.weights[start:end]

        # Exit early: most candidates can be rejected on word overlap alone, regardless of word order.
        is_present = matches.any(axis=1)
        required_run = min(config.min_run, len(weights))
        may_be_verbatim = b"\x01" * required_run in is_present.tobytes()
        if (
            not may_be_verbatim
            and weights.dot(is_present)
            < min(config.min_lcs, config.min_lcs_with_answer) * weights.sum()
        ):
            return None

        lcs = round(weighted_lcs(matches, weights) / weights.sum(), 6)
        answer = self.answers[item]
        answer_found = bool(
            W.window_hashes(answer, len(answer))[0]
            in W.window_hashes(context, len(answer))
        )
        is_paraphrase = lcs >= config.min_lcs or (
            answer_found and lcs >= config.min_lcs_with_answer
        )
        longest_run = _longest_common_substring(matches)
        is_leak = longest_run >= required_run or (
            is_paraphrase and len(weights) >= config.min_run
        )
        return (
            _Leak(self.item_ids[item], round(cosine, 3), lcs, longest_run, answer_found)
            if is_leak
            else None
        )


def weighted_lcs(matches: np.ndarray, weights: np.ndarray) -> float:
    """Return the maximum weight of a common subsequence. Word i has ``weights[i]`` and equals word j if ``matches[i, j]``."""
    scores = np.zeros(matches.shape[1] + 1)
    for gains in (matches * weights[:, None])[matches.any(axis=1)]:
        np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + gains), out=scores[1:]
        )
    return float(scores[-1])


def _longest_common_substring(matches: np.ndarray) -> int:
    rows, cols = np.nonzero(matches)
    diagonal_positions = np.sort((cols - rows) * (len(matches) + 1) + rows)
    run_starts, run_ends = W.find_equal_runs(diagonal_positions - np.arange(len(rows)))
    return int(np.max(run_ends - run_starts + 1, initial=0))
