"""Tests for the Jaccard join, signature trees and connected components against an all-pairs reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    make_dataframe,
    collect_by_doc_id,
    make_document,
    replace_random_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
    rows_of,
    split_on_whitespace,
)
from wardsight.llm import near_duplicates, queries, signature_trees
from wardsight.llm.components import connected_components
from wardsight.llm.near_duplicates import drop_near_duplicates, jaccard_components


def shingles(text, width):
    words = split_on_whitespace((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_link_sets(sets, threshold_percent, can_link=lambda i, j: True):
    """Return the neighbours and connected component of each set by comparing all pairs."""
    neighbours = [[] for _ in sets]
    components = [{index} for index in range(len(sets))]
    for i, j in itertools.combinations(range(len(sets)), 2):
        overlap = len(sets[i] & sets[j])
        union = len(sets[i]) + len(sets[j]) - overlap
        if overlap and 100 * overlap >= threshold_percent * union and can_link(i, j):
            neighbours[i].append(j)
            neighbours[j].append(i)
            if components[i] is not components[j]:
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    return neighbours, components


def assert_matches_reference(result_df, documents, width, threshold_percent):
    sets = [shingles(row["text"], width) for row in documents]
    ids = [row["doc_id"] for row in documents]
    neighbours, components = reference_link_sets(sets, threshold_percent)
    component_ids = [
        min({ids[member] for member in component} - {None}, default=None)
        for component in components
    ]
    expected = zip(
        ids, map(len, sets), component_ids, map(len, neighbours), strict=True
    )
    actual = result_df.select(
        "doc_id", "n_shingles", "component_id", "n_links"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def make_near_duplicate_clusters():
    """Build edited copies above and below the threshold, a chain of overlaps, prefixes and shared boilerplate."""
    rng = random.Random(2)
    chain = generate_text("chain", 400).split()
    texts = [
        replace_random_words(
            generate_text(i % 6, 40 + i % 6 * 30), rng.randint(0, 4), i
        )
        for i in range(150)
    ]
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 300, 5)]
    texts += [" ".join(chain[:end]) for end in range(1, 30)]
    texts += [
        f"{generate_text('banner', 60)} {generate_text(i, i % 25, 'south')}"
        for i in range(100)
    ]
    return make_documents(rng.sample(texts, len(texts)))


@pytest.mark.parametrize("two_sided", [False, True])
@pytest.mark.parametrize(
    ("n_families", "percent"), [(1, 60), (1, 85), (3, 75), (60, 70), (2, 100)]
)
def test_tree_traversal_finds_every_link(n_families, percent, two_sided):
    rng = np.random.default_rng(n_families)
    base_sets = [rng.choice(5000, rng.integers(5, 60)) for _ in range(n_families)]
    assigned_bases = [base_sets[i % n_families] for i in range(260)]
    sets = [
        {*base[rng.random(len(base)) < 0.95], *rng.choice(300, rng.integers(4))}
        for base in assigned_bases
    ]
    copy_counts = rng.integers(1, 4, len(sets))
    is_left = rng.random(len(sets)) < 0.2
    elements = np.array([*itertools.chain(*sets)])
    sizes = np.array([*map(len, sets)])
    link_counts, component_ids = signature_trees.link_sets(
        elements, sizes, copy_counts, is_left if two_sided else None, percent
    )
    neighbours, components = reference_link_sets(
        sets, percent, lambda i, j: not two_sided or is_left[i] != is_left[j]
    )
    assert link_counts.tolist() == [copy_counts[linked].sum() for linked in neighbours]
    assert component_ids.tolist() == [min(component) for component in components]


def test_links_large_cluster_without_comparing_all_pairs(monkeypatch):
    batch_sizes = []
    original_popcount = signature_trees._ones
    monkeypatch.setattr(
        signature_trees,
        "_ones",
        lambda bits: batch_sizes.append(len(bits)) or original_popcount(bits),
    )
    elements = np.tile(np.arange(100), (20_000, 1))
    elements[np.arange(20_000), np.arange(20_000) % 100] = 1000 + np.arange(20_000)
    link_counts, component_ids = signature_trees.link_sets(
        elements.ravel(), np.full(20_000, 100), np.ones(20_000, int), None, 85
    )
    assert set(link_counts) == {19_999} and set(component_ids) == {0}
    assert sum(batch_sizes) < 200_000


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [
        " ".join(words),
        " ".join(words[:17]).upper(),
        " ".join(words[4:]),
        "é",
        "É",
        " é\n",
        "",
        "",
    ]
    rows = collect_by_doc_id(
        jaccard_components(
            make_dataframe(spark, make_documents(texts)), width=1, percent=85
        )
    )
    assert [rows[doc_id]["component_id"] for doc_id in range(8)] == [
        0,
        0,
        2,
        3,
        4,
        3,
        6,
        7,
    ]


def test_clusters_and_edge_cases_match_reference(spark):
    documents = make_near_duplicate_clusters() + make_edge_case_documents()
    assert_matches_reference(
        jaccard_components(make_dataframe(spark, documents)), documents, 5, 80
    )


def test_roots_split_into_many_blocks_match_reference(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 8_000)
    monkeypatch.setattr(near_duplicates, "MAX_COMMON", 10)
    monkeypatch.setattr(near_duplicates, "LARGE_ROOT", 5)
    assert_matches_reference(
        jaccard_components(
            make_dataframe(spark, make_near_duplicate_clusters()), width=3, percent=70
        ),
        make_near_duplicate_clusters(),
        3,
        70,
    )


def test_dense_cluster_is_tiled_only_for_comparison_with_non_members(
    spark, monkeypatch
):
    tile_row_counts = []
    original_tiles = near_duplicates._tiles

    def spy_tiles(assignments_df):
        tiles_df = original_tiles(assignments_df)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    documents = make_documents(
        replace_random_words(generate_text(0, 200), 1 if i > 9 else 4, i)
        for i in range(600)
    )
    assert_matches_reference(
        jaccard_components(make_dataframe(spark, documents)), documents, 5, 80
    )
    assert tile_row_counts[0] < 2 * len(documents)


def test_sample_corpus_matches_reference(spark, medium_tables):
    assert_matches_reference(
        queries.jaccard_join(spark, medium_tables), read_rows(medium_tables), 4, 85
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(0, 200)
    documents = [
        *(make_document(3, text, source=source) for source in ("b", "a", "a")),
        make_document(None, text),
        make_document(4, replace_random_words(text, 1, 0)),
        make_document(4, generate_text(1, 200)),
        make_document(5, None),
        make_document(6, None),
    ]
    deduplicated = sorted(
        rows_of(drop_near_duplicates(make_dataframe(spark, documents))),
        key=lambda row: row["doc_id"],
    )
    assert deduplicated == [documents[1], *documents[-3:]]


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(vertex, vertex + 1) for vertex in range(300)]
        + [(999, leaf) for leaf in range(500, 600)]
        + [(7000, 7000)]
    )
    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    components = {
        label: {vertex for vertex, vertex_label in labels if vertex_label == label}
        for _, label in labels
    }
    assert sorted(components.values(), key=min) == [
        set(range(301)),
        {999, *range(500, 600)},
    ]
