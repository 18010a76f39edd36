"""Mix sources to target weights using fixed-size blocks of words.

Each source's documents are concatenated in a seeded order, once per epoch, and split into blocks. Blocks
are apportioned to sources with the Sainte-Lague method. The method is house-monotone (no allocation shrinks
as the total grows), so each shard's quotas are the difference of two apportionments, and every shard and
every prefix of shards is balanced too. Blocks are sampled once the quotas are fixed. An exhausted source
may end in a partial block; these go into one extra shard, so even the smallest source meets its target.
"""

import math
import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from wardsight.llm.documents import KEY_COLUMNS, select_keyed_texts, settle
from wardsight.operators.frames import create_local_df
from wardsight.operators.ranking import add_global_running_sums
from wardsight.operators.skew import spread

# One row per source is collected to the driver and broadcast, so a corpus with more sources is rejected.
MAX_SOURCES = 100_000

# Small mixtures use shorter blocks to reach this count, which limits the error from rounding to whole blocks.
MIN_BLOCKS = 50_000

_QUOTAS_SCHEMA = "shard long, source_no int, earlier long, quota long"

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixturePlan:
    """The sampling plan for a data mixture.

    quotas: the block ``quota`` for each ``shard`` and ``source``.
    pieces: the document spans in each block: ``n_words`` words starting at ``first_word``, in a given ``epoch``.
    usage: each input row's ``size``, ``source_size``, source ``target`` and number of words ``taken``.
    """

    block_words: int
    quotas: DataFrame
    pieces: DataFrame
    usage: DataFrame


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 512,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``share`` times the corpus word count, using each word at most ``max_epochs`` times.

    ``weights`` is either a mapping from source to weight (missing sources get zero) or a function that
    returns the weights for all sources, which it receives sorted by code point with null last. A source's
    shortfall is redistributed to the others by weight. Null is treated as a regular source, texts with no
    words are never sampled, rows with null or duplicate ids count separately, and ties go to the source
    that sorts first. Long texts span multiple blocks. Other columns are ignored. The plan depends only on
    the rows and the seed.
    """
    spark = docs.sparkSession
    word_count = coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")
    texts = spread(
        select_keyed_texts(docs, col("source").cast("string").alias("source"))
    )
    doc_sizes = settle(
        texts.withColumns(
            {"size": word_count, "arrival": monotonically_increasing_id()}
        ).drop("text"),
        "sizes",
    )
    names, sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0.0) for name in names]
    )
    targets = allocate_capped_shares(
        share * sizes.sum(), np.array(source_weights, float), max_epochs * sizes
    )

    block_words = int(np.clip(targets.sum() // MIN_BLOCKS, 1, block_words))
    capacities = np.where(targets > 0, max_epochs * sizes // block_words, 0)
    n_blocks = min(round(targets.sum() / block_words), int(capacities.sum()))
    block_counts = apportion_sainte_lague(targets, capacities, n_blocks)
    is_exhausted = (targets == max_epochs * sizes) & (block_counts == capacities)
    sampled_words = np.where(
        is_exhausted, max_epochs * sizes, block_counts * block_words
    )
    sources = broadcast(
        _build_source_table(
            spark, names, sizes, targets, sampled_words, block_words, seed
        )
    )
    last_shard = -(-n_blocks // shard_blocks)
    partial_quotas = [
        (last_shard, source_no, block_counts[source_no], 1)
        for source_no in np.flatnonzero(sampled_words % block_words)
    ]
    quotas = _compute_shard_quotas(
        spark, targets, capacities, n_blocks, shard_blocks
    ).union(create_local_df(spark, partial_quotas, _QUOTAS_SCHEMA))
    quotas = quotas.join(sources, "source_no")

    candidates = _split_into_blocks(
        _assign_word_positions(doc_sizes, sources, seed), block_words, max_epochs
    )

    # Force a sort-merge join: the samples derive from a short range of shards, so Spark would
    # underestimate their size and broadcast them.
    joined = candidates.join(
        _sample_blocks(quotas).hint("merge"), ["source_no", "block"], "left"
    )
    is_sampled = col("shard").isNotNull()
    words_taken = F.sum(when(is_sampled, col("n_words")).otherwise(0)).alias("taken")
    usage = joined.groupBy(
        "row_no", "doc_id", "source", "size", "source_size", "target"
    ).agg(words_taken)
    pieces = joined.filter(is_sampled).select(
        "shard",
        "source",
        "block",
        "offset",
        *KEY_COLUMNS,
        "epoch",
        "first_word",
        "n_words",
    )
    return MixturePlan(
        block_words,
        quotas.select("shard", "source", "quota"),
        pieces,
        usage.drop("row_no"),
    )


def build_mixed_texts(docs: DataFrame, mixture: MixturePlan) -> DataFrame:
    """Return every planned piece with its ``text``. Order a block's pieces by ``offset`` to reassemble it."""
    pieces = mixture.pieces
    non_key_columns = [name for name in pieces.columns if name not in KEY_COLUMNS]

    # Group the pieces of each occurrence of a row, so a long text isn't tokenized again for every piece.
    row_start = col("block") * mixture.block_words + col("offset") - col("first_word")
    occurrences = pieces.groupBy(
        struct(*KEY_COLUMNS).alias("key"), "source", row_start.alias("row_start")
    )
    occurrences = occurrences.agg(
        collect_list(struct(*non_key_columns)).alias("pieces")
    ).drop("source")
    texts = (
        select_keyed_texts(docs)
        .select(struct(*KEY_COLUMNS).alias("key"), "text")
        .dropDuplicates(["key"])
    )
    words = regexp_extract_all("text", lit(r"\S+\s*"), 0)
    tokenized = occurrences.join(texts, "key").select(
        "key.doc_id", "pieces", words.alias("words")
    )
    piece_words = F.slice(
        "words", (col("first_word") + 1).cast("int"), col("n_words").cast("int")
    )
    return (
        tokenized.select("doc_id", "words", inline("pieces"))
        .withColumn("text", concat_ws("", piece_words))
        .drop("words")
    )


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("Weights must be finite and not negative.")
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap], is_active = caps[exceeds_cap], is_active & ~exceeds_cap
    return shares


def apportion_sainte_lague(
    votes: np.ndarray, caps: np.ndarray, n_seats: int
) -> np.ndarray:
    """Allocate seats to the highest quotients ``votes / (2 * seats + 1)``, breaking ties by lowest index.

    The last seat's quotient is found by bisection, so seats don't have to be allocated one at a time.
    The caps of the parties with votes must sum to at least ``n_seats``.
    """

    def count_seats(reciprocal: float) -> np.ndarray:
        return np.minimum((votes * reciprocal + 1) // 2, caps).astype(np.int64)

    low, high = 0.0, 1.0
    while count_seats(high).sum() < n_seats:
        high *= 2
    while n_seats and low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if count_seats(mid).sum() < n_seats else (low, mid)

    # Treat quotients that differ only by floating-point error as tied.
    guaranteed = count_seats(low * (1 - 1e-14))
    tied = count_seats(high * (1 + 1e-14)) - guaranteed
    return guaranteed + np.diff(
        np.minimum(np.cumsum(tied), n_seats - guaranteed.sum()), prepend=0
    )


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], np.ndarray]:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    rows = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES:,} sources; group them first."
        )
    return [row["source"] for row in rows], np.array(
        [row["size"] for row in rows], np.int64
    )


def _build_source_table(
    spark: SparkSession,
    names: list[str | None],
    sizes: np.ndarray,
    targets: np.ndarray,
    sampled_words: np.ndarray,
    block_words: int,
    seed: int,
) -> DataFrame:
    """Build a lookup table of sampling parameters, with one row per source.

    Full epochs supply the first ``n_certain`` blocks; the rest are sampled from the next ``n_pool`` blocks.
    """
    rows, start = [], 0
    for source_no, (name, size, n_sampled) in enumerate(
        zip(names, sizes.tolist(), sampled_words.tolist(), strict=True)
    ):
        whole_epochs = n_sampled // max(size, 1)
        n_certain = -(-whole_epochs * size // block_words)
        n_pool = max((whole_epochs + 1) * size // block_words - n_certain, 1)
        rng = random.Random(f"{seed}:{name}")
        stride = rng.randrange(n_pool)
        shift = rng.randrange(n_pool)
        while math.gcd(stride, n_pool) != 1:
            stride += 1
        rows.append(
            (
                source_no,
                name,
                size,
                start,
                float(targets[source_no]),
                whole_epochs,
                n_certain,
                n_pool,
                stride,
                shift,
            )
        )
        start += size
    schema = (
        "source_no int, source string, source_size long, source_start long, target double, "
        "whole_epochs int, n_certain long, n_pool long, stride long, shift long"
    )
    return create_local_df(spark, rows, schema)


def _compute_shard_quotas(
    spark: SparkSession,
    targets: np.ndarray,
    capacities: np.ndarray,
    n_blocks: int,
    shard_blocks: int,
) -> DataFrame:
    """Compute the block ``quota`` per shard and source, and the source's block count in ``earlier`` shards."""

    def apportion(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            earlier = apportion_sainte_lague(targets, capacities, shard * shard_blocks)
            quota = (
                apportion_sainte_lague(
                    targets, capacities, min((shard + 1) * shard_blocks, n_blocks)
                )
                - earlier
            )
            source_nos = np.flatnonzero(quota)
            columns = [
                np.full(len(source_nos), shard),
                source_nos.astype(np.int32),
                earlier[source_nos],
                quota[source_nos],
            ]
            yield pa.record_batch(columns, ["shard", "source_no", "earlier", "quota"])

    shards = spark.range(-(-n_blocks // shard_blocks))
    return shards.mapInArrow(apportion, _QUOTAS_SCHEMA)


def _sample_blocks(quotas: DataFrame) -> DataFrame:
    """Sample blocks to fill the quotas. The seeded stride is coprime to the pool size, so no block repeats."""
    draws = quotas.withColumn(
        "draw", expr("explode(sequence(earlier, earlier + quota - 1))")
    )
    pool_block_sql = "n_certain + CAST((CAST(draw - n_certain AS DECIMAL(18)) * stride + shift) % n_pool AS BIGINT)"
    return draws.selectExpr(
        "source_no", "shard", f"IF(draw < n_certain, draw, {pool_block_sql}) AS block"
    )


def _assign_word_positions(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add a ``row_no`` and the ``position`` of each row's first word in its source's seeded order.

    ``arrival`` only breaks ties between identical rows, so any number of duplicates can be partitioned.
    """
    source_lookup = sources.select("source_no", col("source").alias("name"))
    with_source_no = doc_sizes.join(
        source_lookup, col("source").eqNullSafe(col("name"))
    ).drop("source", "name")
    sort_key = struct(
        "source_no", xxhash64(lit(seed), *KEY_COLUMNS), *KEY_COLUMNS, "arrival"
    )
    running_sums, _ = add_global_running_sums(
        with_source_no, sort_key, {"end": "size", "row_no": lit(1)}
    )
    return running_sums.join(sources, "source_no").withColumn(
        "position", expr("`end` - size - source_start")
    )


def _split_into_blocks(
    positioned_docs: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Split each row into one piece per block it overlaps. Rows with no words get a block that is never sampled."""
    occurrences = positioned_docs.withColumn(
        "epoch", expr(f"explode(sequence(0, least(whole_epochs, {max_epochs - 1:d})))")
    )
    occurrences = occurrences.withColumn(
        "start", expr("position + epoch * source_size")
    )
    block_range_sql = (
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    pieces = occurrences.withColumn(
        "block", expr(f"explode(IF(size = 0, array(-row_no), {block_range_sql}))")
    )
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    piece_end = least(col("start") + col("size"), block_start + block_words)
    span_columns = {
        "offset": piece_start - block_start,
        "first_word": piece_start - col("start"),
        "n_words": piece_end - piece_start,
    }
    return pieces.withColumns(span_columns)
