"""Latent semantic analysis of short passages using a distributed randomised SVD.

The passage TF-IDF matrix A is never materialized. Following Halko, Martinsson and Tropp (2011), a thin random
matrix is multiplied by A^T A a few times. Each product is one Spark pass that sums per-partition partial products.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from wardsight.llm import words as W
from wardsight.llm.documents import Columns, flat_map_text_batches, settle
from wardsight.operators.arrays import lists_from_matrix, matrix_from_lists
from wardsight.sources.scratch import scratch_scope

PASSAGE_WORDS = 32

# Cap the term frequency per passage so that a repeated word can't dominate the passage's vector.
_MAX_TERM_FREQUENCY = 2

_OVERSAMPLING = 8
_POWER_ITERATIONS = 2

# Total weight of the corpus passages relative to the total weight of the query passages.
_CORPUS_WEIGHT = 0.25

_PASSAGE_CHUNK_SIZE = 256

# Number of passage projections a task holds in memory while accumulating its partial product.
_PASSAGES_PER_BATCH = 2**14

# Up to this vocabulary size a task can hold its partial A^T A in memory, which is faster than projecting passages.
MAX_PAIRED_TERMS = 4096


@dataclass(frozen=True)
class Passages:
    """Texts split evenly into passages. Each passage has a text index (``owners``), a start offset (``firsts``),
    a length, and a row of term ids in ``terms`` that is padded with ``len(vocabulary)``.
    """

    owners: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(
        cls, words: W.TokenizedTexts, hashes: np.ndarray, vocabulary: pd.Index
    ) -> "Passages":
        """Split tokenized texts into passages. Out-of-vocabulary words are treated as padding."""
        n_passages = -(-words.counts // PASSAGE_WORDS)
        pad_id = len(vocabulary)
        text_indices = W.owners(n_passages)
        starts = (
            words.bounds[text_indices]
            + W.positions_in_segments(n_passages)
            * words.counts[text_indices]
            // n_passages[text_indices]
        )
        lengths = np.diff(starts, append=len(hashes))
        terms = np.full((len(starts), PASSAGE_WORDS), pad_id, np.int32)
        term_ids = vocabulary.get_indexer(hashes)
        terms[np.arange(PASSAGE_WORDS) < lengths[:, None]] = np.where(
            term_ids < 0, pad_id, term_ids
        )
        terms.sort(axis=1)
        shifted = terms[:, _MAX_TERM_FREQUENCY:]
        shifted[shifted == terms[:, :-_MAX_TERM_FREQUENCY]] = pad_id
        return cls(text_indices, starts, lengths, terms)

    def sums(self, term_vectors: np.ndarray) -> np.ndarray:
        """Sum the term vectors of each passage. The last vector is used for padding and must be zero."""
        sums = np.zeros((len(self.terms), term_vectors.shape[1]), term_vectors.dtype)
        for start in range(0, len(sums), _PASSAGE_CHUNK_SIZE):
            rows = slice(start, start + _PASSAGE_CHUNK_SIZE)
            for column in self.terms[rows].T:
                if column.min() < len(term_vectors) - 1:
                    sums[rows] += term_vectors.take(column, axis=0)
        return sums


@dataclass(frozen=True)
class LatentSpace:
    """The ``idf`` and IDF-scaled singular vector components of each ``vocabulary`` term, plus a final padding entry."""

    vocabulary: pd.Index
    idf: np.ndarray
    term_vectors: np.ndarray
    singular_values: np.ndarray


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    vocabulary: pd.Index,
    rank: int,
    fit_passages: int | None,
    seed: int,
) -> LatentSpace:
    """Compute the top singular vectors of the L2-normalised TF-IDF passages from both tables' ``text`` columns.

    Document frequencies are computed over all passages of both tables. The vectors are fitted on all queries,
    which they must be able to distinguish, and on every distinct corpus text. If ``fit_passages`` is set, the
    corpus is instead sampled by whole documents down to about that many passages.
    """
    corpus_counts, query_counts = _document_frequencies(corpus, queries, vocabulary)
    counts = corpus_counts + query_counts
    idf = np.append(1 + np.log((1 + counts[-1]) / (1 + counts[:-1])), 0)

    n_passages = max(int(corpus_counts[-1]), 1)
    n_fitted = (
        n_passages if fit_passages is None else max(min(fit_passages, n_passages), 1)
    )
    if n_fitted < n_passages:
        corpus = corpus.where(
            pmod(xxhash64(lit(seed), "text"), lit(2**53)) / 2**53
            < n_fitted / n_passages
        )
    encoded_corpus = _encode_texts(corpus, vocabulary).distinct()
    encoded_corpus = encoded_corpus.withColumn(
        "weight", lit(float(_CORPUS_WEIGHT * query_counts[-1] / n_fitted))
    )
    encoded_queries = _encode_texts(queries, vocabulary).withColumn("weight", lit(1.0))

    product = np.random.default_rng(seed).standard_normal(
        (len(vocabulary), rank + _OVERSAMPLING)
    )
    with scratch_scope():
        texts = settle(
            encoded_corpus.unionByName(encoded_queries).drop("text_key"),
            "fitting-passages",
        )
        for _ in range(_POWER_ITERATIONS + 1):
            basis = np.linalg.qr(product).Q
            product = _gram_product(texts, idf, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    singular_vectors = np.pad(basis @ eigenvectors[:, ::-1][:, :rank], ((0, 1), (0, 0)))
    singular_values = np.sqrt(np.maximum(eigenvalues[::-1][:rank], 0))
    return LatentSpace(
        vocabulary,
        idf,
        (idf[:, None] * singular_vectors).astype(np.float32),
        singular_values,
    )


def _document_frequencies(
    corpus: DataFrame, queries: DataFrame, vocabulary: pd.Index
) -> np.ndarray:
    """Count the passages containing each term, with one row per input table. The last column is the total passage count."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        words = W.split_normalized_words(batch["text"])
        terms = Passages.of(words, words.hashes(), vocabulary).terms
        counts = np.bincount(
            terms[np.diff(terms, prepend=-1) != 0], minlength=len(vocabulary) + 1
        )
        counts[-1] = len(terms)
        return {"term": np.flatnonzero(counts), "n": counts[counts > 0]}

    corpus_counts, query_counts = (
        flat_map_text_batches(
            texts.select("text"), count_terms, "term long, n long"
        ).withColumn("table", lit(table_index))
        for table_index, texts in enumerate([corpus, queries])
    )
    totals = (
        corpus_counts.union(query_counts)
        .groupBy("table", "term")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((2, len(vocabulary) + 1), np.int64)
    counts[totals["table"].to_numpy(), totals["term"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    return counts


def _encode_texts(texts: DataFrame, vocabulary: pd.Index) -> DataFrame:
    """Encode each text as its hash and the packed ``terms`` of its passages, to avoid re-tokenizing on every pass."""

    def encode(batch: pa.RecordBatch) -> Columns:
        words = W.split_normalized_words(batch["text"])
        passages = Passages.of(words, words.hashes(), vocabulary)
        terms = np.sort(passages.terms, axis=1).astype(
            np.min_scalar_type(len(vocabulary))
        )
        terms_by_text = np.split(
            terms, np.searchsorted(passages.owners, np.arange(1, len(batch)))
        )
        return {
            "text_key": batch["text_key"],
            "terms": [text_terms.tobytes() for text_terms in terms_by_text],
        }

    keyed = texts.select("text", xxhash64("text").alias("text_key"))
    return flat_map_text_batches(keyed, encode, "text_key long, terms binary")


def _gram_product(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute A^T A times the basis, with one row per term."""
    multiply = partial(_partial_gram_product, idf, idf[:-1, None] * basis)
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("total")
    partial_products = texts.mapInArrow(multiply, "term long, part array<double>")
    totals = settle(
        partial_products.groupBy("term").agg(vector_sum), "product"
    ).toArrow()
    product = np.zeros_like(basis)
    product[totals["term"].to_numpy()] = matrix_from_lists(
        totals["total"].combine_chunks(), basis.shape[1]
    )
    return product


def _partial_gram_product(
    idf: np.ndarray, vectors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's contribution to the Gram product. ``vectors`` is the basis scaled by ``idf``."""
    n_terms = len(idf) - 1
    multiply = (
        _multiply_by_cooccurrence
        if n_terms <= MAX_PAIRED_TERMS
        else _multiply_by_projections
    )
    sums = multiply(_iter_scaled_passages(batches, idf), vectors)
    nonzero_terms = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {
            "term": nonzero_terms,
            "part": lists_from_matrix(sums[nonzero_terms] * idf[nonzero_terms, None]),
        }
    )


def _iter_scaled_passages(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of passages as (flattened term ids, terms per passage, passage weight divided by squared norm)."""
    pad_id = len(idf) - 1
    dtype = np.min_scalar_type(len(idf) - 1)
    for batch in batches:
        packed = batch["terms"].to_pylist()
        terms = np.frombuffer(b"".join(packed), dtype).reshape(-1, PASSAGE_WORDS)
        weights = (
            batch["weight"]
            .to_numpy()
            .repeat(
                [
                    len(term_bytes) // (PASSAGE_WORDS * dtype.itemsize)
                    for term_bytes in packed
                ]
            )
        )
        for start in range(0, len(terms), _PASSAGES_PER_BATCH):
            batch_slice = slice(start, start + _PASSAGES_PER_BATCH)
            is_term = terms[batch_slice] < pad_id
            term_ids = terms[batch_slice][is_term]
            sizes = is_term.sum(axis=1)
            rows = W.owners(sizes)
            run_starts = np.flatnonzero(np.diff(rows * pad_id + term_ids, prepend=-1))
            tfidf = np.diff(run_starts, append=len(term_ids)) * idf.take(
                term_ids.take(run_starts)
            )
            yield term_ids, sizes, weights[batch_slice] / np.maximum(
                np.bincount(rows.take(run_starts), tfidf**2, len(sizes)), 1
            )


def _multiply_by_cooccurrence(
    runs: Iterator[tuple[np.ndarray, ...]], vectors: np.ndarray
) -> np.ndarray:
    n_terms = len(vectors)
    cooccurrence = np.zeros(n_terms**2)
    diagonal = np.zeros(n_terms)
    for term_ids, sizes, scales in runs:
        diagonal += np.bincount(term_ids, scales.repeat(sizes), n_terms)
        offsets = np.cumsum(sizes) - sizes
        for size in np.unique(sizes[sizes > 1]):
            bucket = np.flatnonzero(sizes == size)
            terms_by_position = term_ids.take(
                offsets[bucket] + np.arange(size)[:, None]
            ).astype(np.intp)
            pair_weights = np.tile(scales[bucket], size).view(np.float64)
            for position in range(1, size):
                flat_indices = (
                    terms_by_position[position - 1] * n_terms
                    + terms_by_position[position:]
                ).ravel()
                np.add.at(cooccurrence, flat_indices, pair_weights[: len(flat_indices)])
    cooccurrence = cooccurrence.reshape(n_terms, n_terms)
    return (
        cooccurrence @ vectors + cooccurrence.T @ vectors + diagonal[:, None] * vectors
    )


def _multiply_by_projections(
    runs: Iterator[tuple[np.ndarray, ...]], vectors: np.ndarray
) -> np.ndarray:
    sums = np.zeros_like(vectors)
    for term_ids, sizes, scales in runs:
        rows = W.owners(sizes)
        term_order = np.argsort(term_ids, kind="stable")
        projected = np.zeros((len(sizes), vectors.shape[1]))
        _scatter_add_rows(projected, rows, vectors, term_ids)
        _scatter_add_rows(
            sums, term_ids[term_order], projected * scales[:, None], rows[term_order]
        )
    return sums


def _scatter_add_rows(
    sums: np.ndarray, targets: np.ndarray, vectors: np.ndarray, sources: np.ndarray
) -> None:
    """Add ``vectors[sources]`` to ``sums[targets]``. Targets must be ascending and are batched by their number of sources."""
    sizes = np.bincount(targets)
    offsets = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        bucket = np.flatnonzero(sizes == size)
        ones = np.ones(size)
        step = max(_PASSAGE_CHUNK_SIZE // size, 1)
        source_rows = sources[offsets[bucket, None] + np.arange(size)].astype(np.intp)
        for start in range(0, len(bucket), step):
            sums[bucket[start : start + step]] += ones @ vectors.take(
                source_rows[start : start + step], axis=0
            )
