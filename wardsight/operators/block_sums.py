"""Aggregate per-term values across a corpus's blocks and distribute to each block the sums for its terms.

Iterative fits repeat this step. A block emits one ``(term_id, values)`` row for each of its terms, and
``groupBy("term_id")`` sums them, with partial aggregation in each task before the shuffle. The sums are
broadcast to the blocks if they fit the broadcast threshold and joined otherwise, so a model need not fit
on one machine. Results are the same for either strategy and for any number of blocks.

A long-running fit would collect the sums to the driver on every iteration. Unless the corpus has few blocks
and the combined sums of all steps fit the threshold, it runs in :mod:`wardsight.operators.block_exchange`.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit

from wardsight.functions.vectors import vector_sum
from wardsight.operators import skew
from wardsight.operators.arrays import lists_from_matrix, matrix_from_lists
from wardsight.operators.block_exchange import (
    MergedState,
    PartialResult,
    StepFunction,
    iterate_on_executors,
)
from wardsight.operators.frames import union_by_name
from wardsight.operators.note_blocks import (
    BLOCK_SCHEMA,
    SMALL_BLOCK_COUNT,
    Block,
    Corpus,
    note_block_id,
)
from wardsight.sources.scratch import RollingCheckpointer, checkpoint

# A step emits one row per term of a block, plus a summary row with a null term_id. The summary row holds
# the block's column totals, so aggregating the null key yields the corpus-wide totals and metrics.
_STEP_SCHEMA = f"{BLOCK_SCHEMA}, state array<double>, figures array<double>, values array<double>, term_id bigint"
_N_METRICS = 2


class BlockSums:
    """Runs aggregation steps over a corpus from ``start``: one ``(term_id, sums)`` row of ``width`` values per term."""

    def __init__(self, corpus: Corpus, start: DataFrame, width: int):
        self.corpus = corpus
        self.width = width
        self.is_small = skew.can_broadcast(start)
        totals = start.agg(vector_sum("sums", width).alias("sums"))
        self._start = union_by_name([start, totals]).withColumns(
            {"n_blocks": lit(1), "figures": lit([0.0] * _N_METRICS)}
        )
        self._blocks = corpus.blocks.withColumn("state", array().cast("array<double>"))
        self._aggregates = (
            vector_sum("values", width).alias("sums"),
            count("*").alias("n_blocks"),
            vector_sum("figures", _N_METRICS).alias("figures"),
        )

    def per_note(
        self,
        compute: Callable[[Block, MergedState], np.ndarray],
        state_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ``(note_id, values)`` rows that each block computes from the initial sums.

        ``state_df`` optionally supplies such rows for all notes. Each block's state is then set to its notes' values.
        """

        def process_block(row: pa.Table, merged: MergedState) -> pa.Table:
            block = Block.of(row)
            return pa.table(
                {
                    "note_id": block.notes,
                    "values": lists_from_matrix(compute(block, merged)),
                }
            )

        blocks = self._blocks if state_df is None else self._with_state(state_df)
        return self._apply(
            blocks,
            self._share(self._start),
            process_block,
            "note_id bigint, values array<double>",
        )

    def per_term(self, step: StepFunction) -> DataFrame:
        """Return the ``(term_id, sums, n_blocks)`` rows after one step from the initial sums."""
        return _select_term_sums(
            self._add_up(self._step(self._blocks, self._share(self._start), step))
        )

    def iterate(
        self,
        step: StepFunction,
        max_steps: int,
        has_converged: Callable[[np.ndarray], bool] = lambda metrics: False,
    ) -> tuple[DataFrame, np.ndarray]:
        """Repeat a step ``max_steps`` times, or until its metrics indicate convergence.

        Returns the final sums and the metric history: one row for the initial sums and one after each step.
        """
        if self.corpus.n_blocks == 1:
            return self._iterate_alone(step, max_steps, has_converged)
        if not self._is_light(max_steps):
            (totals,) = (
                self._start.filter(col("term_id").isNull()).select("sums").first()
            )
            return iterate_on_executors(
                self.corpus,
                _select_term_sums(self._start),
                np.array(totals),
                step,
                max_steps,
                has_converged,
            )
        blocks = self._blocks
        current = self._share(self._start)
        history = []
        checkpointer = RollingCheckpointer(length=2)
        while True:
            results = checkpointer(self._step(blocks, current, step))
            current.release()
            blocks = results.filter(col("term_id").isNull())
            updated = self._share(self._add_up(results))
            history.append(updated.figures)
            if len(history) > max_steps or has_converged(updated.figures):
                updated.release()
                return _select_term_sums(current.rows), np.array(history)
            current = updated

    def _with_state(self, state_df: DataFrame) -> DataFrame:
        def attach_state(row: pa.Table, note_values: pa.Table) -> pa.Table:
            if not row.num_rows:
                return row
            note_ids, first_indices = np.unique(
                note_values["note_id"].to_numpy(), return_index=True
            )
            block_values = note_values["values"].take(
                first_indices[np.searchsorted(note_ids, Block.of(row).notes)]
            )
            state = block_values.combine_chunks().flatten().to_numpy()
            return row.drop_columns("state").append_column(
                "state", lists_from_matrix(state[None])
            )

        keyed_state = state_df.withColumn("block", note_block_id(self.corpus.n_blocks))
        cogrouped = self.corpus.by_block(self._blocks).cogroup(
            self.corpus.by_block(keyed_state)
        )
        return cogrouped.applyInArrow(
            attach_state, f"{BLOCK_SCHEMA}, state array<double>"
        )

    def _is_light(self, max_steps: int) -> bool:
        """Return whether it is cheap to checkpoint the blocks and broadcast the sums on every step."""
        if not self.is_small or self.corpus.n_blocks > SMALL_BLOCK_COUNT:
            return False
        return (
            skew.measure_size_bytes(self._start) * (max_steps + 2)
            <= skew.BROADCAST_BYTES
        )

    def _iterate_alone(
        self,
        step: StepFunction,
        max_steps: int,
        has_converged: Callable[[np.ndarray], bool],
    ) -> tuple[DataFrame, np.ndarray]:
        """Iterate a single-block corpus in one task. Its values are already the global sums, so steps need no shuffle."""

        def process_block(row: pa.Table, merged: MergedState) -> pa.Table:
            block, history = Block.of(row), []
            while True:
                values, state, metrics = step(block, merged)
                history.append(np.array(metrics))
                if len(history) > max_steps or has_converged(history[-1]):
                    return _build_result_table(
                        row, PartialResult(merged.sums, np.array(history))
                    )
                merged = MergedState(
                    values, np.ones(len(values)), values.sum(axis=0), state.ravel()
                )

        results = checkpoint(
            self._apply(
                self._blocks, self._share(self._start), process_block, _STEP_SCHEMA
            )
        )
        (history,) = results.select("state").dropna().first() or ([],)
        return _select_term_sums(self._add_up(results)), np.reshape(
            history, (-1, _N_METRICS)
        )

    def _step(
        self, blocks: DataFrame, shared: "_Shared", step: StepFunction
    ) -> DataFrame:
        def process_block(row: pa.Table, merged: MergedState) -> pa.Table:
            return _build_result_table(row, step(Block.of(row), merged))

        return self._apply(blocks, shared, process_block, _STEP_SCHEMA)

    def _add_up(self, results: DataFrame) -> DataFrame:
        return results.groupBy("term_id").agg(*self._aggregates)

    def _share(self, sums: DataFrame) -> "_Shared":
        collected = (
            sums if self.is_small else sums.filter(col("term_id").isNull())
        ).toArrow()
        is_term = collected["term_id"].is_valid()
        summary = collected.filter(collected["term_id"].is_null())
        totals = _to_matrix(summary["sums"], self.width).sum(axis=0)
        metrics = _to_matrix(summary["figures"], _N_METRICS)
        sc = sums.sparkSession.sparkContext
        broadcast = (
            sc.broadcast(_to_sorted_arrays(collected.filter(is_term), self.width))
            if self.is_small
            else None
        )
        return _Shared(sums, totals, metrics.sum(axis=0), broadcast)

    def _apply(
        self,
        blocks: DataFrame,
        shared: "_Shared",
        func: Callable[[pa.Table, MergedState], pa.Table],
        schema: str,
    ) -> DataFrame:
        width = self.width
        totals = shared.totals
        broadcast = shared.broadcast

        def apply_to_block(
            row: pa.Table, terms: np.ndarray, sums: np.ndarray, n_blocks: np.ndarray
        ) -> pa.Table:
            indices = np.searchsorted(terms, Block.of(row).terms)
            return func(
                row,
                MergedState(
                    sums[indices],
                    n_blocks[indices],
                    totals,
                    row["state"][0].values.to_numpy(),
                ),
            )

        def apply_with_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                pa.table(batch.slice(index, 1))
                for batch in batches
                for index in range(len(batch))
            ):
                yield from apply_to_block(row, *broadcast.value).to_batches()

        if broadcast is not None:
            return blocks.mapInArrow(apply_with_broadcast, schema)
        term_sums = blocks.select("block", explode("terms").alias("term_id")).join(
            _select_term_sums(shared.rows), "term_id"
        )
        cogrouped = self.corpus.by_block(blocks).cogroup(
            self.corpus.by_block(term_sums)
        )
        return cogrouped.applyInArrow(
            lambda row, joined: apply_to_block(row, *_to_sorted_arrays(joined, width)),
            schema,
        )


class _Shared(NamedTuple):
    """Aggregated sums to distribute to the blocks by broadcast or join."""

    rows: DataFrame
    totals: np.ndarray
    figures: np.ndarray
    broadcast: Broadcast | None

    def release(self) -> None:
        if self.broadcast is not None:
            self.broadcast.destroy()


def _select_term_sums(sums: DataFrame) -> DataFrame:
    return sums.filter(col("term_id").isNotNull()).select("term_id", "sums", "n_blocks")


def _to_sorted_arrays(
    sums: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, order = np.unique(sums["term_id"].to_numpy(), return_index=True)
    return (
        terms,
        _to_matrix(sums["sums"], width)[order],
        sums["n_blocks"].to_numpy()[order],
    )


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return matrix_from_lists(lists.combine_chunks(), width)


def _build_result_table(row: pa.Table, partial: PartialResult) -> pa.Table:
    summary_row = row.select(["block", *Block._fields])
    summary = {
        "state": partial.state,
        "figures": partial.figures,
        "values": partial.values.sum(axis=0),
    }
    for name, values in summary.items():
        summary_row = summary_row.append_column(
            name, lists_from_matrix(np.reshape(values, (1, -1)))
        )
    term_rows = pa.table(
        {"values": lists_from_matrix(partial.values), "term_id": Block.of(row).terms}
    )
    return pa.concat_tables([summary_row, term_rows], promote_options="default")
