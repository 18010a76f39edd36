"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) under a model trained on the corpus.

A window network with a hierarchical softmax estimates each word's probability from its left and right
context: it predicts the word's class, then each branch on the path to the word's leaf in a tree. The most
frequent words each have their own class; the rest are grouped by word shape and frequency.

The vocabulary is unbounded. The ids of frequent words are sent to tasks as an in-memory index, and the
rest stay in a lookup table that is joined to the tokenized texts. The cutoff doesn't affect the scores.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exp,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from wardsight.llm import words as W
from wardsight.llm.documents import (
    KEY_COLUMNS,
    Columns,
    join_document_results,
    select_keyed_texts,
    row_count,
    flat_map_text_batches,
    settle,
    materialize_and_clean_up,
    temp_column_name,
    valid_utf8_text,
)
from wardsight.llm.window_network import WindowNetwork
from wardsight.llm.word_tree import WordTree
from wardsight.operators.ranking import add_row_numbers
from wardsight.operators.skew import (
    repartition_evenly,
    estimate_input_bytes,
    salted_join,
    spread,
)
from wardsight.sources.scratch import scratch_scope

# A word shape combines the class of the first character (lowercase, uppercase, other) with that of the
# last (lowercase, sentence punctuation, clause punctuation, other).
_N_SHAPES = 3 * 4
_STOPS, _PAUSES = b".?!", b",;:"

_COUNTING_RUN_BYTES = 2**23
_WEIGHTS_PER_ROW = 2048

# Stored input bytes per word-count bucket, so larger inputs get more buckets rather than larger ones.
_BUCKET_INPUT_BYTES = 2**23
_MAX_BUCKETS = 2**16

# Fraction of rows sampled to detect hot join keys.
_SAMPLE_FRACTION = 0.01

_SCORES_SCHEMA = "doc_id long, text_key long, n_words long, log_likelihood double"

# Spark's default batches hold thousands of rows, which costs tens of megabytes per copy for full documents.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. The model size bounds the data sent to each task.

    n_listed: maximum size of the in-memory word index sent to tasks, raised to ``n_inputs`` if that is
        larger. Affects performance but not scores.
    n_inputs, n_own_classes: number of most frequent words with their own input embedding and own class.
    n_hashed_words, n_hashed_forks: number of hashed embeddings for all other words and for internal tree nodes.
    reach, n_hidden: number of context words on each side, and number of hidden units.
    n_phases, shard_words: distinct texts are hash-partitioned by fingerprint into phases, then into
        shards of about ``shard_words`` words. Each shard in a phase trains from the same weights for
        ``n_steps`` steps, and the results are averaged. Every word therefore contributes to training,
        and the model doesn't depend on the partitioning or core count.
    """

    n_listed: int = 500_000
    n_inputs: int = 2048
    n_own_classes: int = 24
    n_hashed_words: int = 8192
    n_hashed_forks: int = 32_749
    reach: int = 2
    n_hidden: int = 16
    n_phases: int = 3
    shard_words: int = 1_000_000
    n_steps: int = 160
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """The corpus vocabulary, with word ids assigned in descending order of frequency.

    ``words`` is the in-memory index of the most frequent words, and ``unlisted`` holds any others as
    ``(word, number)`` rows. The last ids in ``tree`` are out-of-vocabulary (OOV) tokens, one per word shape.
    """

    words: pd.Index
    unlisted: DataFrame | None
    tree: WordTree


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained model's vocabulary, network and weights."""

    lexicon: Lexicon
    network: WindowNetwork
    weights: np.ndarray


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add ``n_words``, total ``log_likelihood`` and per-word ``perplexity`` columns.

    Scores depend only on the text, so duplicate rows score the same. OOV words map to one token per word
    shape, with a count of 1. A null or empty text has log-likelihood 0 and a null perplexity.
    """
    with _use_small_batches(docs.sparkSession):
        scores = materialize_and_clean_up(
            docs.sparkSession,
            lambda: _compute_scores(_encode_documents(docs, model.lexicon), model),
            "scores",
        )
    return _with_scores(docs, scores)


def train_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Build the vocabulary from ``text`` and train on the distinct texts. Empty input gives an untrained model."""
    with _use_small_batches(docs.sparkSession):
        lexicon = _build_lexicon(docs, config)
        with scratch_scope():
            texts = (
                docs.select(valid_utf8_text()).distinct().withColumn("doc_id", lit(0))
            )
            return _train(_encode_documents(texts, lexicon), lexicon, config)


def score_corpus(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on ``docs`` and score them as :func:`score_documents` does, encoding the documents only once."""

    def train_and_score() -> DataFrame:
        lexicon = _build_lexicon(docs, config)
        encoded = _encode_documents(docs, lexicon)
        return _compute_scores(encoded, _train(encoded, lexicon, config))

    with _use_small_batches(docs.sparkSession):
        return _with_scores(
            docs, materialize_and_clean_up(docs.sparkSession, train_and_score, "scores")
        )


@contextmanager
def _use_small_batches(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _SMALL_BATCH_CONF}
    try:
        for name, value in _SMALL_BATCH_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _train(
    encoded: DataFrame, lexicon: Lexicon, config: TrainingConfig
) -> MaskedLanguageModel:
    embedding_counts = config.n_inputs, config.n_hashed_words, config.n_hashed_forks
    network = WindowNetwork(
        lexicon.tree, config.reach, config.n_hidden, *embedding_counts
    )
    weights = network.initial_weights(config.seed)
    n_shards = math.ceil(
        lexicon.tree.class_counts.sum() / (config.n_phases * config.shard_words)
    )
    hash_bucket = pmod(
        xxhash64(lit(config.seed), "text_key"), lit(config.n_phases * n_shards)
    )
    texts = encoded.drop("doc_id").where("length(tokens) > 0")
    for phase in range(config.n_phases):
        phase_texts = texts.where(hash_bucket % config.n_phases == phase).distinct()
        shards = phase_texts.withColumn(
            "shard", (hash_bucket / config.n_phases).cast("int")
        )
        weights = _train_phase(
            repartition_evenly(shards, "shard", n_shards),
            network,
            weights,
            config,
            phase,
        )
    return MaskedLanguageModel(lexicon, network, weights)


def _compute_scores(encoded: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Compute the word count and log-likelihood of each distinct document."""
    network, weights = model.network, model.weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[row_slice]
            for batch in batches
            for row_slice in W.iter_batch_slices(batch["tokens"])
        ):
            tokens, lengths = _decode_word_ids(texts, network.tree)
            log_likelihoods = W.segment_sums(
                network.log_probabilities(weights, tokens, lengths),
                W.offsets_from_counts(lengths),
            )
            yield pa.record_batch(
                {name: texts[name] for name in KEY_COLUMNS}
                | {"n_words": lengths, "log_likelihood": log_likelihoods}
            )

    return (
        spread(encoded)
        .mapInArrow(score, _SCORES_SCHEMA)
        .dropDuplicates(list(KEY_COLUMNS))
    )


def _with_scores(docs: DataFrame, scores: DataFrame) -> DataFrame:
    result_col = temp_column_name()
    score_columns = {
        name: col(result_col)[name] for name in scores.drop(*KEY_COLUMNS).columns
    }
    scored = (
        join_document_results(docs, scores, result_col)
        .withColumns(score_columns)
        .drop(result_col)
    )
    return scored.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_words"))
    )


def _encode_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each document as its key, packed ``tokens`` and the ids of unlisted words (``numbers``, -1 if OOV).

    A word in the in-memory index is encoded as its id. Any other is encoded as the OOV token for its shape,
    stored as a negative offset from the end of the vocabulary.
    """
    word_index = lexicon.words
    is_fully_indexed = lexicon.unlisted is None

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        words = W.split_words(batch["text"])
        hashes = words.hashes()
        tokens = word_index.get_indexer(hashes).astype(np.int32)
        unlisted_positions = np.flatnonzero(tokens < 0)
        tokens[unlisted_positions] = _shapes(words, unlisted_positions) - _N_SHAPES
        return {name: batch[name] for name in KEY_COLUMNS} | {
            "tokens": [
                doc_tokens.tobytes()
                for doc_tokens in np.split(tokens, words.bounds[1:-1])
            ],
            "unlisted": W.to_list_array(
                hashes[unlisted_positions].view(np.int64),
                np.diff(np.searchsorted(unlisted_positions, words.bounds)),
            ),
        }

    def build_encoded_df() -> DataFrame:
        schema = "doc_id long, text_key long, tokens binary"
        empty_array = array().cast("array<long>")
        if is_fully_indexed:
            return flat_map_text_batches(
                select_keyed_texts(docs), encode_batch, schema
            ).withColumn("numbers", empty_array)
        texts = settle(
            flat_map_text_batches(
                select_keyed_texts(docs),
                encode_batch,
                f"{schema}, unlisted array<long>",
            ),
            "listed-words",
        )
        unlisted_ids = settle(
            _lookup_unlisted_word_ids(texts, lexicon), "unlisted-words"
        )
        joined = texts.drop("unlisted").join(
            unlisted_ids, struct(*KEY_COLUMNS) == col("key"), "left"
        )
        return joined.select(
            *KEY_COLUMNS, "tokens", coalesce("numbers", empty_array).alias("numbers")
        )

    return materialize_and_clean_up(
        docs.sparkSession, build_encoded_df, "encoded-texts"
    )


def _lookup_unlisted_word_ids(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each document's ``key`` and the ids (``numbers``) of its unlisted words, in text order."""
    occurrences = texts.select(
        *KEY_COLUMNS, posexplode("unlisted").alias("place", "word")
    )

    # A word that was rare in training may be a hot key here. The sample only drives salting; all rows are joined.
    estimated_counts = (
        occurrences.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("word")
        .agg((count("*") / _SAMPLE_FRACTION).alias("n_rows"))
    )
    joined = salted_join(
        occurrences,
        lexicon.unlisted,
        ["word"],
        settle(estimated_counts, "hot-words"),
        "left",
    )

    # Pack the position and word id into one long, which is much faster to collect and sort than a struct.
    radix = lexicon.tree.n_words + 1
    packed_entry = col("place").cast("long") * radix + coalesce(
        col("number") + 1, lit(0)
    )
    word_ids = transform(
        sort_array(collect_set("entry")), lambda packed: packed % radix - 1
    )
    ids_by_doc = (
        joined.select(*KEY_COLUMNS, packed_entry.alias("entry"))
        .repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(word_ids.alias("numbers"))
    )
    return ids_by_doc.select(struct(*KEY_COLUMNS).alias("key"), "numbers")


def _decode_word_ids(
    texts: pa.RecordBatch | pa.Table, tree: WordTree
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word ids of the encoded texts, and the word count per text."""
    tokens = np.frombuffer(b"".join(texts["tokens"].to_pylist()), np.int32).astype(
        np.int64
    )
    unlisted_positions = np.flatnonzero(tokens < 0)
    unlisted_ids = pc.list_flatten(texts["numbers"]).to_numpy()
    tokens[unlisted_positions] += tree.n_words
    in_vocab_indices = np.flatnonzero(unlisted_ids >= 0)
    tokens[unlisted_positions[in_vocab_indices]] = unlisted_ids[in_vocab_indices]
    return tokens, pc.binary_length(texts["tokens"]).to_numpy().astype(np.int64) // 4


def _train_phase(
    shards: DataFrame,
    network: WindowNetwork,
    weights: np.ndarray,
    config: TrainingConfig,
    phase: int,
) -> np.ndarray:
    """Train each shard independently and average the resulting weights, weighted by word count.

    Weight chunks are shuffled as binary values, which Spark copies in bulk rather than element by element.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        tokens, lengths = _decode_word_ids(shard.sort_by("text_key"), network.tree)
        learning_rate = config.learning_rate / (1 + phase)
        trained_weights = network.trained(
            weights, tokens, lengths, config.n_steps, learning_rate, config.seed
        )
        chunks = [
            trained_weights[start : start + _WEIGHTS_PER_ROW].tobytes()
            for start in chunk_starts
        ]
        return pa.table(
            {
                "start": chunk_starts,
                "weights": chunks,
                "n": np.full(len(chunks), len(tokens)),
            }
        )

    chunk_starts = np.arange(0, len(weights), _WEIGHTS_PER_ROW)
    shard_weights = shards.groupBy("shard").applyInArrow(
        train_shard, "start long, weights binary, n long"
    )
    mean_weights = shard_weights.repartition("start").mapInArrow(
        _average_weights, "start long, weights binary"
    )
    chunks = (
        settle(mean_weights, "weights")
        .toArrow()
        .sort_by("start")["weights"]
        .to_pylist()
    )
    return np.frombuffer(b"".join(chunks), np.float32) if chunks else weights


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average each chunk's ``weights``, weighted by ``n``. A task holds one sum per chunk for any shard count."""
    sums = defaultdict(float)
    counts = defaultdict(int)
    for row in (row for batch in batches for row in batch.to_pylist()):
        sums[row["start"]] += (
            np.frombuffer(row["weights"], np.float32).astype(float) * row["n"]
        )
        counts[row["start"]] += row["n"]
    if sums:
        means = [
            (total / counts[start]).astype(np.float32).tobytes()
            for start, total in sums.items()
        ]
        yield pa.record_batch({"start": list(sums), "weights": means})


def _build_lexicon(docs: DataFrame, config: TrainingConfig) -> Lexicon:
    def assign_word_ids() -> DataFrame:
        return add_row_numbers(
            settle(_word_counts(docs), "word-counts"),
            [desc("n"), "shape", "word"],
            "number",
        )

    words = materialize_and_clean_up(docs.sparkSession, assign_word_ids, "words")
    runs = (
        words.groupBy("n", "shape")
        .agg(row_count())
        .toArrow()
        .sort_by([("n", "descending"), ("shape", "ascending")])
    )
    tree = _build_tree(
        *(runs[name].to_numpy() for name in ("n_rows", "n", "shape")), config
    )
    words = words.select("word", "number")
    n_listed = max(config.n_listed, config.n_inputs)
    frequent_words = (
        words.where(col("number") < n_listed)
        .toArrow()
        .sort_by("number")["word"]
        .to_numpy()
    )
    unlisted_words = (
        words.where(col("number") >= n_listed)
        if tree.n_words - _N_SHAPES > n_listed
        else None
    )
    return Lexicon(pd.Index(frequent_words.view(np.uint64)), unlisted_words, tree)


def _build_tree(
    sizes: np.ndarray, counts: np.ndarray, shapes: np.ndarray, config: TrainingConfig
) -> WordTree:
    """Build the word tree from runs of ``sizes`` words with equal count and shape, split at class boundaries."""
    n_inputs = min(config.n_inputs, sizes.sum())
    n_own_classes = min(config.n_own_classes, n_inputs)

    # Reserve one OOV token per word shape.
    offsets = W.offsets_from_counts(np.append(sizes, [1] * _N_SHAPES))
    run_starts = np.union1d(offsets[:-1], [*range(n_own_classes + 1), n_inputs])
    run_indices = np.searchsorted(offsets[1:], run_starts, "right")
    counts = np.append(counts, [1] * _N_SHAPES)[run_indices]
    shapes = np.append(shapes, range(_N_SHAPES))[run_indices]
    classes = np.where(
        run_starts < n_own_classes,
        run_starts,
        n_own_classes + shapes + _N_SHAPES * (run_starts >= n_inputs),
    )
    return WordTree.of(
        np.diff(run_starts, append=offsets[-1]),
        counts,
        np.unique(classes, return_inverse=True)[1],
    )


def _word_counts(docs: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``shape`` and count ``n``. Each batch is shuffled as one row per bucket."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = min(
        max(parallelism, estimate_input_bytes(docs) // _BUCKET_INPUT_BYTES),
        _MAX_BUCKETS,
    )

    def count_by_bucket(batch: pa.RecordBatch) -> Columns:
        counts = _count_batch_words(batch)
        buckets = (counts["word"] % n_buckets).astype(np.uint16)
        order = np.argsort(buckets, kind="stable")
        sizes = np.bincount(buckets)
        list_columns = {
            name: W.to_list_array(values.take(order), sizes[sizes > 0])
            for name, values in counts.items()
        }
        return {"bucket": np.flatnonzero(sizes)} | list_columns

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        counts = _merge_counts(
            *(
                pc.list_flatten(bucket[name]).to_numpy()
                for name in ("word", "shape", "n")
            )
        )
        return pa.table(counts | {"shape": counts["shape"].astype(np.int64)})

    schema = "bucket int, word array<long>, shape array<byte>, n array<long>"
    partial_counts = flat_map_text_batches(
        docs.select(valid_utf8_text()), count_by_bucket, schema, _COUNTING_RUN_BYTES
    )
    return (
        repartition_evenly(partial_counts, "bucket", n_buckets)
        .groupBy("bucket")
        .applyInArrow(merge_bucket, "word long, shape long, n long")
    )


def _count_batch_words(batch: pa.RecordBatch) -> Columns:
    """Count words in short slices to keep temporary arrays small, then merge the counts to emit fewer rows."""
    partial_counts = []
    for row_slice in W.iter_batch_slices(batch["text"]):
        words = W.split_words(batch["text"][row_slice])
        codes, hashes, example_indices = words.distinct()
        partial_counts.append(
            (
                hashes.view(np.int64),
                _shapes(words, example_indices).astype(np.int8),
                np.bincount(codes),
            )
        )
    return _merge_counts(*map(np.concatenate, zip(*partial_counts, strict=True)))


def _merge_counts(
    hashes: np.ndarray, shapes: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    codes, unique_hashes = pd.factorize(hashes)
    shape_by_code = np.empty(len(unique_hashes), np.int8)
    shape_by_code[codes] = shapes
    return {
        "word": unique_hashes,
        "shape": shape_by_code,
        "n": np.bincount(codes, counts).astype(np.int64),
    }


def _shapes(words: W.TokenizedTexts, indices: np.ndarray) -> np.ndarray:
    first_bytes = words.data[words.starts[indices]]
    last_bytes = words.data[words.ends[indices] - 1]
    starts_lowercase, ends_lowercase = (
        W.between(byte_values, b"a", b"z") | (byte_values >= 0x80)
        for byte_values in (first_bytes, last_bytes)
    )
    start_class = np.select(
        [starts_lowercase, W.between(first_bytes, b"A", b"Z")], [0, 1], 2
    )
    end_class = np.select(
        [
            ends_lowercase,
            np.isin(last_bytes, list(_STOPS)),
            np.isin(last_bytes, list(_PAUSES)),
        ],
        [0, 1, 2],
        3,
    )
    return 4 * start_class + end_class
