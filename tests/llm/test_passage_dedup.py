"""Test compact windows and passage deduplication against a brute-force scan of all windows."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import passage_dedup, window_search
from tallyhouse.llm.arrays import sizes_to_offsets, mix64
from tallyhouse.llm.compact_windows import compact_windows, signature_intervals
from tallyhouse.llm.passage_dedup import dedup_passages
from tallyhouse.llm.similarity import Jaccard
from tallyhouse.llm.words import Words
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, threshold, window_size=50, shingle_size=5):
    """Return ``(doc_id, word_index)`` for words in windows that duplicate an earlier document.

    Two windows match if their Jaccard similarity is at least ``threshold``. Words before
    the first shared shingle and after the last one are excluded.
    """
    inverted_index, duplicate_words = {}, set()
    for doc_id, text in sorted(rows):
        words = text.lower().split()
        shingles = [
            hash(tuple(words[i : i + shingle_size]))
            for i in range(len(words) - shingle_size + 1)
        ]
        windows = [
            shingles[i : i + window_size - shingle_size + 1]
            for i in range(len(words) - window_size + 1)
        ]
        for start, window in enumerate(windows):
            shingle_set, shared = frozenset(window), set()
            postings = (inverted_index.get(shingle, ()) for shingle in shingle_set)
            for candidate in (
                [shingle_set]
                if shingle_set in inverted_index.get(window[0], ())
                else set().union(*postings)
            ):
                overlap = shingle_set & candidate
                if (
                    len(overlap) / (len(shingle_set) + len(candidate) - len(overlap))
                    >= threshold
                ):
                    shared |= overlap
            if positions := [
                start + i for i, shingle in enumerate(window) if shingle in shared
            ]:
                duplicate_words.update(
                    (doc_id, i)
                    for i in range(positions[0], positions[-1] + shingle_size)
                )
        for shingle_set in map(frozenset, windows):
            for shingle in shingle_set:
                inverted_index.setdefault(shingle, set()).add(shingle_set)
    return duplicate_words


def get_removed_words(result):
    rows = collect_sorted_rows(result, "doc_id", "removed_spans")
    return {
        (doc_id, word_index)
        for doc_id, spans in rows
        for span in spans
        for word_index in range(*span)
    }


def replace_words(text, *positions):
    """Replace the words at the given positions with synthetic tokens."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def collect_signatures(text):
    shingles, offsets = Words.of([text.encode()]).shingles(5)
    bands = (
        signature_intervals(shingles, offsets, 46, range(i, i + 2)) for i in (0, 2, 4)
    )
    return {signature for _, signatures in bands for signature in signatures}


@given(
    st.lists(st.lists(st.integers(1, 9), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_each_long_span_maps_to_one_compact_window_with_its_min_hash(texts, width):
    hashes = mix64(np.array(sum(texts, []), np.uint64))
    offsets = sizes_to_offsets(np.array(list(map(len, texts))))
    left, node, right = compact_windows(hashes, offsets, width)
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for start in range(doc_start, doc_end):
            for end in range(start + width, doc_end + 1):
                (min_index,) = node[
                    (left <= start) & (start <= node) & (node < end) & (end <= right)
                ]
                assert hashes[min_index] == hashes[start:end].min()


def test_removes_all_exact_and_most_near_duplicates_without_false_positives(spark):
    rng = random.Random(6)
    passages = [
        generate_text(1000 + size, size) for size in (30, 49, 50, 51, 64, 90, 150, 240)
    ]
    rows = [(200, generate_text(200, 2500)), (201, generate_text(200, 2500))]
    for doc_id in range(150):
        passage = apply_random_edits(
            rng.choice(passages), doc_id, rng.choice([0, 1, 2])
        )
        padding = generate_text(doc_id, rng.randrange(90)), generate_text(
            500 + doc_id, rng.randrange(90)
        )
        rows.append((doc_id, f"{padding[0]} {passage}\n{padding[1]}"))
    removed = get_removed_words(dedup_passages(make_documents_df(spark, rows)))
    near_matches = brute_force(rows, 0.8)
    assert brute_force(rows, 1) <= removed <= near_matches
    inexact_matches = near_matches - brute_force(rows, 1)
    assert len(inexact_matches) > 500 and len(removed & inexact_matches) >= 0.9 * len(
        inexact_matches
    )


@pytest.mark.parametrize("block_words", [250_000, 300])
def test_finds_match_when_many_documents_share_a_signature(
    spark, monkeypatch, block_words
):
    monkeypatch.setattr(passage_dedup, "_BLOCK_WORDS", block_words, raising=False)
    rows = []
    for group in range(0, 1000, 100):
        passage = generate_text(group, 50)
        rows += [(group + i, replace_words(passage, 5 + i)) for i in range(30)]
        rows += [(group + 30, passage), (group + 31, replace_words(passage, 42))]
    signatures = {doc_id: collect_signatures(text) for doc_id, text in rows}
    candidate_ids = [
        doc_id
        for doc_id in range(31, 1000, 100)
        if signatures[doc_id] & signatures[doc_id - 1]
    ]
    result = dedup_passages(make_documents_df(spark, rows))
    actual = collect_sorted_rows(
        result.filter(result.doc_id.isin(candidate_ids)), "doc_id", "text", "source_ids"
    )
    assert candidate_ids and actual == sort_rows(
        [(doc_id, "", [doc_id - 1]) for doc_id in candidate_ids]
    )


@pytest.mark.parametrize("at_once", [3, 200])
def test_tile_search_matches_brute_force(monkeypatch, at_once):
    monkeypatch.setattr(window_search, "_WINDOWS_AT_ONCE", at_once)
    monkeypatch.setattr(window_search, "_PARTNERS_AT_ONCE", at_once)
    for seed in range(200):
        rng = random.Random(seed)
        passage = " ".join(
            rng.choices(generate_text(seed, rng.choice([2, 5, 50])).split(), k=30)
        )
        rows = [
            (doc_id, apply_random_edits(passage, 9 * seed + doc_id, rng.randrange(6)))
            for doc_id in range(6)
        ]
        threshold = rng.choice([0.5, 0.8, 1])
        sizes = np.array([len(text.split()) for _, text in rows])
        shingles, _ = Words.of([" ".join(text for _, text in rows).encode()]).shingles(
            2
        )
        spans = window_search.find_repeated_spans(
            shingles,
            sizes,
            np.arange(6),
            np.zeros(6, bool),
            20,
            19,
            Jaccard.at_least(threshold),
        )
        words = [
            ((doc_id, i), source_id)
            for doc_id, *span, source_id in spans
            for i in range(*span)
        ]
        removed = brute_force(rows, threshold, 20, 2)
        removed_in_reverse = brute_force(
            [(-doc_id, text) for doc_id, text in rows], threshold, 20, 2
        )
        assert {word for word, source_id in words if source_id is not None} == removed
        assert {word for word, _ in words} == removed | {
            (-negated_id, i) for negated_id, i in removed_in_reverse
        }
        assert all(
            source_id is None or source_id < doc_id for (doc_id, _), source_id in words
        )


def test_window_match_depends_only_on_similarity(spark):
    passages = [generate_text(seed, 50) for seed in range(1, 4)]
    prefix = " ".join(passages[2].split()[:5])
    texts = [*passages[:2], f"{prefix} {generate_text(4, 20)} {passages[2]}"]
    texts += [
        replace_words(passage, position)
        for passage, position in zip(passages, (4, 45, 25))
    ]
    result = dedup_passages(make_documents_df(spark, list(enumerate(texts)))).filter(
        "doc_id >= 3"
    )
    assert collect_sorted_rows(result, "doc_id", "removed_spans", "source_ids") == [
        (3, [(5, 50)], [0]),
        (4, [(0, 45)], [1]),
        (5, [(0, 50)], [2]),
    ]


def test_keeps_passage_in_first_document(spark):
    passage = generate_text(1, 50)
    rows = [
        (5, f"Before  {passage}\nafter"),
        (3, f"a b c {passage}"),
        (7, f"{generate_text(2, 60)} " * 2),
    ]
    assert collect_sorted_rows(dedup_passages(make_documents_df(spark, rows))) == [
        (3, rows[1][1], [(3, 53)], [], 0, []),
        (5, "Before  \nafter", [(1, 51)], [(1, 51)], 50, [3]),
        (7, rows[2][1], [], [], 0, []),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    duplicates = [
        (9500, generate_text(9005, 60_000)),
        (9501, "AGAIN " * 3000),
        (None, generate_text(9008, 70)),
    ]
    result = dedup_passages(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows() + duplicates)
        )
    )
    expected = [*make_edge_case_rows(), (9500, ""), (9501, " "), duplicates[2]]
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(expected)
    assert_input_columns_preserved(result)


def test_handles_empty_input(spark):
    assert dedup_passages(make_documents_df(spark, [])).collect() == []
