"""Run an iterative computation over the blocks of a corpus, keeping the per-term sums on the executors.

Terms are hash-partitioned into shards. In every step, each block sends each shard one message with its values
for that shard's terms, and the shard responds with their sums. Blocks and their states stay in their partitions,
so only messages are shuffled and the blocks are written once. This requires pair RDDs, because checkpointing a
DataFrame under adaptive query execution loses its partitioning.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, Accumulator, AccumulatorParam
from pyspark.sql import DataFrame

from wardsight.operators.arrays import lists_from_matrix, matrix_from_lists
from wardsight.operators.note_blocks import Block, Corpus
from wardsight.sources.scratch import RddCheckpoints, checkpoint

# Each shard aggregates about this many blocks' worth of values, which bounds task memory.
_BLOCKS_PER_SHARD = 8
_SMALL_SHARD_COUNT = 8

# A message is (sender, terms, values). If values is None, it only requests the sums. Shuffled data uses
# plain types because this package's classes are pickled by value, including their code.
_Message = tuple[int, np.ndarray, np.ndarray | None]
_INITIAL_SENDER = -1


class PartialResult(NamedTuple):
    """A block's output for one step: a row of values per term, optional state for the next step, and its
    contribution to two metrics, such as an objective, evaluated on the input sums.
    """

    values: np.ndarray
    state: np.ndarray = np.zeros(0)
    figures: tuple[float, float] = (0.0, 0.0)


class MergedState(NamedTuple):
    """A block's input for one step: the sums for its terms, the number of blocks contributing to each, the
    column totals over all terms, and its flattened state, which is initially empty.
    """

    sums: np.ndarray
    n_blocks: np.ndarray
    totals: np.ndarray
    state: np.ndarray


StepFunction = Callable[[Block, MergedState], PartialResult]


def iterate_on_executors(
    corpus: Corpus,
    initial_df: DataFrame,
    totals: np.ndarray,
    step: StepFunction,
    max_steps: int,
    should_stop: Callable[[np.ndarray], bool],
) -> tuple[DataFrame, np.ndarray]:
    """Apply ``step`` repeatedly, starting from ``(term_id, sums)`` rows and their column ``totals``.

    Returns the final ``(term_id, sums, n_blocks)`` rows and the metrics for the initial state and every step.
    Only per-block totals and metrics are collected to the driver. Each step's files are deleted when the
    next step completes.
    """
    spark = initial_df.sparkSession
    n_blocks = corpus.n_blocks
    width = len(totals)
    history = []
    n_shards = max(
        min(n_blocks, _SMALL_SHARD_COUNT), math.ceil(n_blocks / _BLOCKS_PER_SHARD)
    )
    reports = spark.sparkContext.accumulator({}, _KeyedAccumulatorParam())

    def extract_messages(outputs: RDD) -> RDD:
        return (
            outputs.coalesce(n_shards)
            .values()
            .flatMap(lambda output: enumerate(output["parcels"]))
        )

    with RddCheckpoints(spark) as checkpoints:
        partitioned = _map_batches_to_rdd(corpus.blocks, _compact_blocks).partitionBy(
            n_blocks
        )
        blocks = checkpoints.keep(partitioned.mapValues(tuple))
        partitioned.cleanShuffleDependencies(blocking=True)
        outputs = checkpoints.keep(
            blocks.mapPartitions(
                partial(_initial_requests, n_shards), preservesPartitioning=True
            )
        )
        messages = extract_messages(outputs).union(
            _map_batches_to_rdd(initial_df, partial(_initial_messages, n_shards, width))
        )
        while True:
            by_shard, prev_outputs, iteration = (
                messages.partitionBy(n_shards),
                outputs,
                len(history),
            )
            responses = by_shard.mapPartitions(
                partial(_build_responses, width)
            ).partitionBy(n_blocks)

            # A union of co-partitioned RDDs merges their corresponding partitions.
            step_inputs = blocks.union(prev_outputs).union(
                _with_default_serializer(responses)
            )
            run_step = partial(_run_step, step, iteration, totals, n_shards, reports)
            outputs = checkpoints.keep(
                step_inputs.mapPartitions(run_step, preservesPartitioning=True)
            )
            step_reports = [
                report
                for (step_id, _), report in sorted(reports.value.items())
                if step_id == iteration
            ]
            totals, metrics = np.split(sum(step_reports, np.zeros(width + 2)), [width])
            reports.value = {}
            history.append(metrics)
            if len(history) > max_steps or should_stop(metrics):
                break
            responses.cleanShuffleDependencies(blocking=True)
            checkpoints.remove(prev_outputs)
            messages = extract_messages(outputs)

        serialized_df = spark.createDataFrame(
            by_shard.mapPartitions(partial(_serialize_sums, width)), "packed binary"
        )
        sums_df = checkpoint(
            serialized_df.mapInArrow(
                _deserialize_batches,
                "term_id bigint, sums array<double>, n_blocks bigint",
            )
        )
        responses.cleanShuffleDependencies(blocking=True)
    return sums_df, np.array(history)


class _KeyedAccumulatorParam(AccumulatorParam):
    """Accumulates one value per key so that retried tasks are not double-counted."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        value1.update(value2)
        return value1


def _run_step(
    step: StepFunction,
    number: int,
    totals: np.ndarray,
    n_shards: int,
    reports: Accumulator,
    pairs: Iterable[tuple],
) -> Iterator[tuple[int, dict]]:
    """Compute a block's next state and per-shard messages from its previous output and the shard responses."""
    if not (pairs := list(pairs)):
        return
    (key, (arrays, dtypes)), (_, prev_output), *responses = pairs
    block = Block(*map(np.asarray, arrays, dtypes))
    state = prev_output["state"]
    sums = np.zeros((len(block.terms), len(totals)))
    n_blocks = np.zeros(len(block.terms), np.int64)
    for _, (terms, term_sums, block_counts) in responses:
        indices = np.searchsorted(block.terms, terms)
        sums[indices], n_blocks[indices] = term_sums, block_counts
    del pairs, arrays, prev_output, responses
    result = step(block, MergedState(sums, n_blocks, totals, state))
    reports.add({(number, key): np.append(result.values.sum(axis=0), result.figures)})
    yield key, {
        "state": result.state.ravel(),
        "parcels": _split_into_messages(key, block.terms, result.values, n_shards),
    }


def _initial_requests(
    n_shards: int, blocks: Iterable[tuple]
) -> Iterator[tuple[int, dict]]:
    for key, (arrays, _) in blocks:
        terms = Block(*arrays).terms.astype(np.int64)
        yield key, {
            "state": np.zeros(0),
            "parcels": _split_into_messages(key, terms, None, n_shards),
        }


def _initial_messages(
    n_shards: int, width: int, batch: pa.RecordBatch
) -> Iterable[tuple[int, _Message]]:
    return enumerate(
        _split_into_messages(
            _INITIAL_SENDER,
            batch["term_id"].to_numpy(),
            matrix_from_lists(batch["sums"], width),
            n_shards,
        )
    )


def _split_into_messages(
    sender: int, terms: np.ndarray, values: np.ndarray | None, n_shards: int
) -> list[_Message]:
    shards = (pd.util.hash_array(terms) % n_shards).astype(np.intp)
    rows_by_shard = np.split(
        np.argsort(shards, kind="stable"),
        np.cumsum(np.bincount(shards, minlength=n_shards))[:-1],
    )
    return [
        (sender, terms[rows], None if values is None else values.take(rows, axis=0))
        for rows in rows_by_shard
    ]


def _sum_messages(
    messages: list[_Message], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate a shard's messages into terms, sums and sender counts, independent of arrival order."""
    terms = np.unique(
        np.concatenate(
            [np.zeros(0, np.int64), *(sender_terms for _, sender_terms, _ in messages)]
        )
    )
    sums = np.zeros((len(terms), width))
    n_senders = np.zeros(len(terms), np.int64)
    for _, sender_terms, values in sorted(messages, key=lambda message: message[0]):
        if values is not None:
            indices = np.searchsorted(terms, sender_terms)
            sums[indices] += values
            n_senders[indices] += 1
    return terms, sums, n_senders


def _build_responses(
    width: int, pairs: Iterable[tuple[int, _Message]]
) -> Iterator[tuple[int, tuple]]:
    messages = [message for _, message in pairs]
    terms, sums, n_senders = _sum_messages(messages, width)
    for sender, sender_terms, _ in messages:
        if sender != _INITIAL_SENDER:
            indices = np.searchsorted(terms, sender_terms)
            yield sender, (sender_terms, sums.take(indices, axis=0), n_senders[indices])


def _serialize_sums(
    width: int, pairs: Iterable[tuple[int, _Message]]
) -> Iterator[tuple[bytes]]:
    terms, sums, n_senders = _sum_messages([message for _, message in pairs], width)
    yield (
        pickle.dumps(
            pa.record_batch(
                {
                    "term_id": terms,
                    "sums": lists_from_matrix(sums),
                    "n_blocks": n_senders,
                }
            )
        ),
    )


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pickle.loads(payload)
        for batch in batches
        for payload in batch["packed"].to_pylist()
    )


def _compact_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, list]]:
    """Losslessly downcast each block, since every step reads it, and yield it with its original dtypes."""
    for index, key in enumerate(batch["block"].to_pylist()):
        block = Block.of(pa.table(batch.slice(index, 1)))
        yield key, [
            list(map(_downcast, block)),
            [values.dtype.name for values in block],
        ]


def _downcast(values: np.ndarray) -> np.ndarray:
    if not 0 <= values.min() <= values.max() < 2**32:
        return values
    downcast = values.astype(np.min_scalar_type(int(values.max())))
    return downcast if np.array_equal(downcast, values) else values


def _map_batches_to_rdd(
    df: DataFrame, convert: Callable[[pa.RecordBatch], Iterable]
) -> RDD:
    """Flat-map ``convert`` over Arrow batches. Unlike ``df.rdd``, this never converts arrays to Python lists."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"packed": [pickle.dumps(item)]})
            for batch in batches
            for item in convert(batch)
        )

    return df.mapInArrow(serialize, "packed binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


def _with_default_serializer(shuffled: RDD) -> RDD:
    """Rewrap the pickled batches with the default serializer so a union needs no Python worker to reserialize them."""
    return RDD(shuffled._jrdd, shuffled.context)
