"""Test the top-k threshold algorithm against brute-force scoring of all candidates."""

import random

import numpy as np
import pytest

from tallyhouse.llm import top_k
from tallyhouse.llm.top_k import quantize, threshold_search, top_k_search
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


@pytest.mark.parametrize("peak", [2, 100, 700_000_000])
def test_blocked_search_matches_brute_force_with_ties_and_large_values(spark, peak):
    rng = random.Random(peak)
    rows = [
        (vec_id, [rng.randint(-peak, peak) for _ in range(rng.choice([0, 3, 6, 6, 6]))])
        for vec_id in range(-200, 1300)
    ]
    result = top_k_search(
        make_vectors_df(spark, rows[::30]), make_vectors_df(spark, rows), 5, 20, 600
    )
    assert collect_sorted_rows(result) == sort_rows(brute_force(rows[::30], rows, 5))


@pytest.mark.parametrize("peak, most_seen", [(3, 2500), (1000, 700)])
def test_search_terminates_early_without_missing_ties(monkeypatch, peak, most_seen):
    monkeypatch.setattr(top_k, "_ENTRIES_PER_ROUND", 4)
    points = np.random.default_rng(0).integers(-peak, peak + 1, (5000, 2))
    ids = np.random.default_rng(1).permutation(5000)
    neighbour_ids, _, n_scanned = threshold_search(
        np.array([-1]), np.array([[2, -1]]), ids, points, 3
    )
    expected = brute_force([(-1, [2, -1])], list(zip(ids, points)), 3)
    assert neighbour_ids[0].tolist() == [vec_id for _, _, vec_id, _ in expected]
    assert n_scanned < most_seen


def test_handles_edge_case_rows(spark):
    rows = [(0, [1, 1]), (0, [1, 1]), (1, [2, 0]), (1, [2, 0]), (5, [])]
    rows += [(2, None), (3, [1, None]), (None, [9, 9]), (4, [2**62, 0])]
    result = top_k_search(
        make_vectors_df(spark, rows).filter("vec_id IS DISTINCT FROM 1"),
        make_vectors_df(spark, rows),
    )
    assert collect_sorted_rows(result.filter("query_id != 5")) == [
        (0, 1, 1, 2),
        (0, 2, 1, 2),
        (0, 3, 5, 0),
    ]


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    row = ([0.5, -0.001, float("nan"), float("-inf"), 3e38, None],)
    embeddings_df = spark.createDataFrame([row], "embedding array<float>")
    assert embeddings_df.select(quantize("embedding", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_inputs(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1])])
    assert all(
        top_k_search(*inputs).isEmpty()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )
