"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.count_tree import CountTree, count_vectors
from tallyhouse.llm.jaccard_join import (
    drop_near_duplicates,
    prefix_signatures,
    find_similarity_clusters,
)
from tallyhouse.llm.similarity import Jaccard
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, width, similarity):
    words = {doc_id: text.encode().lower().split() for doc_id, text in rows}
    shingle_sets = {
        doc_id: {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for doc_id, tokens in words.items()
    }
    threshold = Fraction(str(similarity))
    neighbours = {
        a_id: [
            b_id
            for b_id, b in shingle_sets.items()
            if b_id != a_id and a and len(a & b) >= threshold * len(a | b)
        ]
        for a_id, a in shingle_sets.items()
    }
    for doc_id, shingles in shingle_sets.items():
        visited, frontier = set(), {doc_id}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
        yield doc_id, len(shingles), min(visited), len(neighbours[doc_id])


def make_edit_chains():
    rng = random.Random(2)
    texts = [
        generate_text(size, size) for size in (1, 2, 3, 12, 35, 66, 72, 130, 145, 290)
    ]
    for seed in range(290):
        texts.append(apply_random_edits(rng.choice(texts), seed, rng.randint(0, 3)))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "width, similarity, block", [(3, 0.9, 1024), (5, 0.8, 7), (1, 0.3, 20)]
)
def test_matches_brute_force_for_any_block_size(
    spark, monkeypatch, width, similarity, block
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    clusters_df = find_similarity_clusters(
        make_documents_df(spark, make_edit_chains()), width, similarity
    )
    assert collect_sorted_rows(clusters_df) == sort_rows(
        brute_force(make_edit_chains(), width, similarity)
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 700), st.floats(0, 1), st.sampled_from([0.3, 0.8, 0.9, 1.0]))
def test_sets_at_threshold_share_a_prefix_signature(overlap, split_ratio, similarity):
    threshold = Jaccard.at_least(similarity)
    max_difference = threshold.most_different(overlap)
    hashes = np.random.default_rng(overlap).integers(
        0, 2**64, overlap + max_difference, np.uint64
    )
    split_index = round(split_ratio * max_difference)
    left, right = (
        prefix_signatures(np.sort(s), threshold)
        for s in (hashes[split_index:], hashes[: split_index + overlap])
    )
    assert set(left) & set(right)


def test_count_tree_returns_exactly_the_points_meeting_overlap_bound():
    rng = np.random.default_rng(0)
    sets = rng.integers(0, 2**62, (6, 100))[rng.integers(0, 6, 700)]
    sets = np.where(
        rng.random(sets.shape) < 0.08, rng.integers(0, 2**62, sets.shape), sets
    )
    points = count_vectors(sets.ravel(), np.full(700, 100), 64)
    tree = CountTree(points)
    for point in points[:40]:
        overlap_bound = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(9 * overlap_bound >= 4 * 200)
        assert sorted(tree.candidates(point, Jaccard(4, 5))) == expected.tolist()
        assert len(expected) < 200


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (None, "WORD"), (9500, "word")]
    clusters = collect_sorted_rows(
        find_similarity_clusters(
            with_conflicting_columns(make_documents_df(spark, rows))
        )
    )
    assert len(clusters) == len(rows)
    assert all(
        (blank_id, 0, blank_id, 0) in clusters for blank_id in (9000, 9001, 9002, None)
    )
    assert all(
        (duplicate_id, 1, 9003, 2) in clusters for duplicate_id in (9003, 9500, None)
    )
    assert (9007, 1, 9007, 0) in clusters
    assert (
        clusters.count((9008, 66, 9008, 1)) == clusters.count((9009, 66, 9009, 0)) == 2
    )


def test_keeps_one_row_per_cluster(spark, as_if_large):
    duplicates = [
        (9500, apply_random_edits(generate_text(9005, 60_000), 1, 500)),
        (None, "WORD"),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows() + duplicates)
        )
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        set(make_edge_case_rows())
    )
    assert_input_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert find_similarity_clusters(make_documents_df(spark, [])).collect() == []
