"""Exact Jaccard similarity self-join on word shingles, using a forest of signature trees.

The top level of the forest is built in Spark. Prefix filtering selects a few shingles of each distinct set
as blocking keys, such that similar sets always share one. Sets with shared keys are grouped under a root,
whose signature is the union of their keys and the range of their sizes. A join on the keys finds each set's
candidate roots. Near-identical sets under a large root are linked as a clique, using a lower bound on their
overlap. The remaining candidates are split into blocks of bounded size, and each candidate pair of blocks
goes to a task that builds and traverses the lower levels (:mod:`wardsight.llm.signature_trees`).

Shingles and sets are compared by 64-bit fingerprints.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from wardsight.llm import words as W
from wardsight.llm.components import connected_components
from wardsight.llm.documents import (
    KEY_COLUMNS,
    Columns,
    document_key,
    find_frequent_hashes,
    join_back,
    select_keyed_texts,
    row_count,
    settle,
    materialize_and_clean_up,
    temp_column_name,
    with_text_batch_columns,
)
from wardsight.llm.signature_trees import link_sets
from wardsight.operators.ranking import top_n_per_group
from wardsight.operators.skew import salted_join

# Target text size per block. Each set counts as at least _MIN_SET_BYTES, which also bounds the sets per block.
BLOCK_BYTES = 2**22
_MIN_SET_BYTES = 1_000

# Roots with more sets than this are searched for a clique.
LARGE_ROOT = 64

# Up to MAX_COMMON shingles that reach this frequency are treated as boilerplate and used as keys last.
COMMON_SHINGLE_THRESHOLD = 4
MAX_COMMON = 500_000

# Extend each prefix by this percentage of the set size, beyond the minimum needed to overlap every match.
_SLACK_PERCENT = 5

_EDGES_SCHEMA = "a long, b long, n_links long"


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, ``n_links`` and ``is_first`` per row.

    Each document is represented by its distinct ``width``-word shingles after ASCII lowercasing; a shorter
    document forms a single shingle. Two rows are linked if their intersection is at least ``percent`` percent
    of their union. ``component_id`` is the smallest id in the component, and ``is_first`` marks its
    representative document, with ties on id broken by text fingerprint.

    Texts with no words are never linked. Duplicate rows are linked to each other, and null ids sort last.
    Texts are compared in full, regardless of length. Other columns are ignored.
    """
    if not _SLACK_PERCENT <= percent <= 100:
        raise ValueError(
            f"The similarity must be between {_SLACK_PERCENT} and 100 percent."
        )
    shingler = _Shingler(width, percent, pd.Index([], np.uint64))
    return materialize_and_clean_up(
        docs.sparkSession,
        lambda: _similarity_join(select_keyed_texts(docs), shingler),
        "near-duplicates",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate to one row per :func:`jaccard_components` component, preserving all columns.

    The row with the smallest id is kept. The other columns break ties between rows with the same id and text.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    representatives = (
        jaccard_components(docs, width, percent)
        .where("is_first")
        .select(struct(*KEY_COLUMNS).alias(key_col))
    )
    tiebreaker = to_json(struct("*").dropFields("text"))
    deduplicated = top_n_per_group(
        docs.withColumn(key_col, document_key()), key_col, [tiebreaker], 1, rank_col
    )
    return deduplicated.join(representatives.distinct(), key_col, "left_semi").drop(
        key_col, rank_col
    )


@dataclass(frozen=True)
class _Shingler:
    width: int
    percent: int
    common: pd.Index

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated into one array, and the count per text."""
        words = W.split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        starts = words.bounds[:-1]
        counts = words.counts
        shingles = W.window_hashes(np.pad(hashes, (0, self.width - 1)), self.width)
        is_short = (counts > 0) & (counts < self.width)
        positional_hashes = hashes[
            W.concat_ranges(starts[is_short], counts[is_short])
        ] + W.positions_in_segments(counts[is_short]).astype(np.uint64)
        shingles[starts[is_short]] = W.segment_sums(
            W.splitmix64(positional_hashes), W.offsets_from_counts(counts[is_short])
        )

        n_windows = np.maximum(counts - self.width + 1, is_short)
        shingles = _sort_segments(
            shingles[W.concat_ranges(starts, n_windows)], n_windows
        )
        text_indices = W.owners(n_windows)
        is_distinct = W.change_mask(shingles, text_indices)
        return shingles[is_distinct], np.bincount(
            text_indices[is_distinct], minlength=len(texts)
        )

    def describe(self, texts: pa.Array) -> Columns:
        """Return each text's set fingerprint, sizes and prefix (``offered``) under a global shingle ordering."""
        shingles, sizes = self.sets(texts)
        offsets = W.offsets_from_counts(sizes)
        common_indices = self.common.get_indexer(shingles)
        sort_keys = np.where(
            common_indices < 0,
            (shingles >> np.uint64(2)).view(np.int64),
            2**63 - 2 - common_indices,
        )
        max_unmatched = sizes - (self.percent * sizes + 99) // 100
        prefix_lengths = np.minimum(
            max_unmatched + (_SLACK_PERCENT * sizes + 99) // 100, sizes
        )
        return {
            "set_id": W.segment_sums(shingles, offsets).view(np.int64),
            "size": sizes,
            "n_bytes": np.maximum(
                pc.binary_length(texts).fill_null(0).to_numpy(), _MIN_SET_BYTES
            ),
            "offered": W.to_list_array(
                _sort_segments(sort_keys, sizes)[
                    W.concat_ranges(offsets[:-1], prefix_lengths)
                ],
                prefix_lengths,
            ),
        }

    def list_sets(self, texts: pa.Array) -> Columns:
        """Return each text's ``shingles`` as a list column."""
        shingles, sizes = self.sets(texts)
        return {"shingles": W.to_list_array(shingles.view(np.int64), sizes)}

    def join_tile(self, members: pa.Table) -> pa.Table:
        """Join a pair of blocks, returning each linked set ``a``, its link count and the lowest reachable set ``b``."""
        members = members.sort_by("set_id")
        on_left = (
            None if members["on_left"].null_count else members["on_left"].to_numpy()
        )
        sets = self.sets(members["text"].combine_chunks())
        set_ids = members["set_id"].to_numpy()
        link_counts, representatives = link_sets(
            *sets, members["copies"].to_numpy(), on_left, self.percent
        )
        return pa.table(
            {
                "a": set_ids[link_counts > 0],
                "b": set_ids[representatives[link_counts > 0]],
                "n_links": link_counts[link_counts > 0],
            }
        )


def _sort_segments(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    for segment in np.split(values, np.cumsum(counts)):
        segment.sort()
    return values


def _similarity_join(texts: DataFrame, shingler: _Shingler) -> DataFrame:
    spark = texts.sparkSession
    common_shingles = find_frequent_hashes(
        texts.select("text"),
        lambda batch: shingler.sets(batch["text"])[0],
        COMMON_SHINGLE_THRESHOLD,
        MAX_COMMON,
    )
    schema = "set_id long, size long, n_bytes long, offered array<long>"
    doc_sets = settle(
        with_text_batch_columns(
            texts, replace(shingler, common=common_shingles).describe, schema
        ).drop("text"),
        "sets",
    )
    doc_sets = doc_sets.withColumn(
        "place",
        struct(isnull("doc_id").alias("unnamed"), struct(*KEY_COLUMNS).alias("key")),
    )

    sets = doc_sets.where("size > 0").groupBy("set_id", "size")
    sets = sets.agg(
        count("*").alias("copies"),
        F.max("n_bytes").alias("n_bytes"),
        F.min("place").alias("first"),
    )
    rooted_sets = materialize_and_clean_up(
        spark,
        lambda: _assign_roots(_select_blocking_keys(doc_sets, shingler.percent), sets),
        "planted-sets",
    )
    edges = materialize_and_clean_up(
        spark, lambda: _find_edges(_with_texts(rooted_sets, texts), shingler), "links"
    )

    non_empty_docs = _with_representatives(doc_sets.where("size > 0"), sets, edges)
    empty_docs = doc_sets.where("size = 0").withColumns(
        {"leader": col("place"), "n_links": lit(0).cast("long")}
    )
    return non_empty_docs.unionByName(empty_docs).selectExpr(
        *KEY_COLUMNS,
        "size AS n_shingles",
        "leader.key.doc_id AS component_id",
        "n_links",
        "place = leader AS is_first",
    )


def _with_representatives(
    doc_sets: DataFrame, sets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add each row's ``n_links`` and ``leader``, the representative document of its component."""
    labelled = sets.join(
        connected_components(edges).toDF("set_id", "label"), "set_id", "left"
    )
    labelled = labelled.join(
        edges.groupBy("a").sum("n_links").toDF("set_id", "n_links"), "set_id", "left"
    )
    label = coalesce("label", "set_id")
    n_links = expr("coalesce(n_links, 0) + copies - 1")
    labelled = settle(
        labelled.withColumns({"label": label, "n_links": n_links}), "components"
    )
    representatives = labelled.groupBy("label").agg(
        F.min("first").alias("leader"), row_count()
    )
    set_results = salted_join(
        labelled, representatives, ["label"], representatives
    ).select("set_id", "leader", "n_links")
    return salted_join(
        doc_sets,
        set_results,
        ["set_id"],
        labelled.withColumnRenamed("copies", "n_rows"),
    )


def _select_blocking_keys(doc_sets: DataFrame, percent: int) -> DataFrame:
    """Select the blocking keys for each set that may have a match.

    The prefixes of two similar sets share at least k shingles, where k is ``_SLACK_PERCENT`` percent of
    their minimum overlap. Each set can therefore drop k - 1 shared shingles, and drops the most frequent.
    """
    sets = doc_sets.select("set_id", "size", "offered").distinct()
    postings = sets.select("set_id", "size", explode("offered").alias("shingle"))
    shared_postings = join_back(
        postings,
        _shared_shingles(postings).withColumn("n_holders", col("n_rows")),
        "shingle",
    )
    rarest_first = sort_array(collect_list(struct("n_holders", "shingle")))["shingle"]
    ranked = shared_postings.groupBy("set_id", "size").agg(rarest_first.alias("shared"))
    min_prefix_overlap = expr(
        f"({_SLACK_PERCENT} * (({percent:d} * size + 99) DIV 100) + 99) DIV 100"
    ).cast("int")
    keys = F.slice(
        "shared", 1, greatest(size("shared") - min_prefix_overlap + 1, lit(0))
    )
    return settle(ranked.select("set_id", explode(keys).alias("shingle")), "keys")


def _assign_roots(keys: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the sets that share ``keys`` with another set, with the lowest set id on those keys as ``root``."""
    keys_by_set = join_back(
        keys, _shared_shingles(keys, F.min("set_id").alias("lowest")), "shingle"
    ).groupBy("set_id")
    rooted_sets = keys_by_set.agg(
        F.min("lowest").alias("root"), collect_list("shingle").alias("keys")
    )
    return (
        rooted_sets.join(sets, "set_id")
        .withColumn("key", col("first.key"))
        .drop("first")
    )


def _shared_shingles(postings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the shingles that occur in more than one set."""
    return postings.groupBy("shingle").agg(row_count(), *aggregates).where("n_rows > 1")


def _with_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach one representative text to each set, since the text is smaller than its shingles."""
    matched_texts = texts.select(struct(*KEY_COLUMNS).alias("key"), "text").join(
        sets, "key", "left_semi"
    )
    return settle(matched_texts.distinct().join(sets, "key"), "members")


def _find_edges(members: DataFrame, shingler: _Shingler) -> DataFrame:
    """Return ``(a, b)`` edges that connect the similar sets, with partial ``n_links`` counts for each ``a``."""
    with_cliques = members.drop("text").join(
        _find_cliques(members, shingler), "set_id", "left"
    )
    root = expr("IF(clique IS NULL, root, root - 1)")
    with_cliques = settle(with_cliques.withColumn("root", root), "rooted-sets")
    clique_members = with_cliques.where("clique IS NOT NULL")
    clique_totals = clique_members.groupBy("clique").agg(
        F.min("set_id").alias("b"), F.sum("copies").alias("total"), row_count()
    )
    clique_edges = salted_join(
        clique_members, clique_totals, ["clique"], clique_totals
    ).selectExpr("set_id", "b", "total - copies")

    tiles = members.select("set_id", "copies", "text").join(
        _tiles(_assign_candidate_groups(with_cliques, shingler.percent)), "set_id"
    )
    return (
        tiles.groupBy("tile")
        .applyInArrow(lambda tile: shingler.join_tile(tile), _EDGES_SCHEMA)
        .union(clique_edges)
    )


def _find_cliques(members: DataFrame, shingler: _Shingler) -> DataFrame:
    """Return ``(set_id, clique)`` for the sets in each large root that are guaranteed to be pairwise similar.

    A root's core is the shingles that occur in most of its sets. Two sets share the whole core except what
    either is missing, so they match if each deviates from it by at most half of what the threshold allows.
    """
    large_roots = (
        members.groupBy("root")
        .agg(row_count(), count("*").alias("n_sets"))
        .where(col("n_sets") > LARGE_ROOT)
    )
    large_root_members = salted_join(
        members.select("set_id", "root", "size", "text"),
        large_roots,
        ["root"],
        large_roots,
    ).drop("n_rows")
    sets = settle(
        with_text_batch_columns(
            large_root_members, shingler.list_sets, "shingles array<long>"
        ).drop("text"),
        "crowds",
    )
    root_shingles = sets.select("root", "n_sets", explode("shingles").alias("shingle"))
    majority_shingles = (
        root_shingles.groupBy(*root_shingles.columns)
        .count()
        .where("2 * count > n_sets")
    )
    cores = (
        majority_shingles.groupBy("root", "n_sets")
        .agg(collect_list("shingle"))
        .toDF("root", "n_rows", "core")
    )
    min_overlap = 2 * size(array_intersect("shingles", "core")).cast("long") - size(
        "core"
    )
    is_near_core = 100 * min_overlap >= shingler.percent * (
        2 * col("size") - min_overlap
    )
    return (
        join_back(sets, cores, "root")
        .where(is_near_core)
        .selectExpr("set_id", "root AS clique")
    )


def _assign_candidate_groups(members: DataFrame, percent: int) -> DataFrame:
    """Assign each set to candidate groups (``meeting``) by matching its keys and size to root signatures.

    Each root has one group for its self-join, unless it is a clique, and one that joins its sets to the
    candidates from all higher roots, which are marked ``on_left``. A large root's id is the minimum of many
    ids, so it is nearly always the lower root (``host``) and its sets aren't replicated to every small neighbour.
    """
    keys = members.withColumn("shingle", explode("keys")).drop("keys")
    signatures = keys.groupBy("shingle", col("root").alias("other"))
    signatures = settle(
        signatures.agg(
            F.min("size").alias("least"), F.max("size").alias("most"), row_count()
        ),
        "roots",
    )
    key_counts = signatures.groupBy("shingle").agg(F.sum("n_rows").alias("n_rows"))
    candidates = salted_join(keys, signatures, ["shingle"], key_counts).where(
        f"100 * size >= {percent:d} * least AND 100 * most >= {percent:d} * size AND (root <> other OR clique IS NULL)"
    )
    assignments = candidates.selectExpr(
        "set_id",
        "n_bytes",
        "struct(least(root, other) AS host, root = other AS is_private) AS meeting",
        "IF(root = other, NULL, root > other) AS on_left",
    )
    return settle(assignments.distinct(), "seats")


def _tiles(seats: DataFrame) -> DataFrame:
    """Split both sides of each candidate group into blocks; a ``tile`` pairs a left block with a right block."""

    def count_blocks(side_predicate: str) -> Column:
        return ceil(F.sum(when(expr(side_predicate), col("n_bytes"))) / BLOCK_BYTES)

    block_counts = count_blocks("on_left IS NOT FALSE").alias("n_left"), count_blocks(
        "on_left IS NOT TRUE"
    ).alias("n_right")
    block_pairs = join_back(
        seats,
        seats.groupBy("meeting").agg(*block_counts, row_count()).dropna(),
        "meeting",
    ).selectExpr(
        "*",
        "pmod(xxhash64(set_id), IF(on_left, n_left, n_right)) AS own",
        "explode(sequence(0L, IF(on_left, n_right, n_left) - 1)) AS other",
    )
    oriented_pairs = block_pairs.withColumn(
        "on_left", expr("coalesce(on_left, IF(own = other, NULL, own < other))")
    )
    blocks_sql = "IF(on_left, array(own, other), array(other, own))"
    return oriented_pairs.selectExpr(
        "set_id", "on_left", f"struct(meeting, {blocks_sql} AS blocks) AS tile"
    )
