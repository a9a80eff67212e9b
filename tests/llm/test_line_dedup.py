"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest

from tallyhouse.llm import line_dedup
from tallyhouse.llm.line_dedup import dedup_lines
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, similarity):
    threshold = Fraction(str(similarity))
    seen_token_sets = []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            tokens = set(re.findall(r"\S+", line.lower(), re.ASCII))
            if not tokens or all(
                len(tokens & other) < threshold * len(tokens | other)
                for other in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1, text.count(
            "\n"
        ) + 1 - len(retained_lines)


def make_near_duplicates():
    rng = random.Random(1)
    base_lines = [
        generate_text(size, size)
        for size in (1, 2, 4, 5, 9, 10, 20, 45, 62, 70, 80, 150, 600)
    ]

    def make_line():
        base_line = rng.choice(base_lines)
        return apply_random_edits(
            base_line,
            rng.randrange(10**6),
            rng.randint(0, 1 + base_line.count(" ") // 4),
        )

    return [(doc_id, "\n".join(make_line() for _ in range(5))) for doc_id in range(120)]


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1.0])
def test_matches_brute_force(spark, similarity):
    result = dedup_lines(
        make_documents_df(spark, make_near_duplicates()), similarity, rarity_slots=4096
    )
    assert collect_sorted_rows(result) == sort_rows(
        brute_force(make_near_duplicates(), similarity)
    )


def test_skewed_keys_and_few_rarity_slots_do_not_affect_result(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(line_dedup, "BLOCK_ROWS", 8)
    result = dedup_lines(
        make_documents_df(spark, make_near_duplicates()), rarity_slots=3
    )
    assert collect_sorted_rows(result) == sort_rows(
        brute_force(make_near_duplicates(), 0.8)
    )


def test_threshold_is_inclusive_and_removed_lines_still_match(spark):
    rows = [
        (1, "a b c d\n\nD\tC b a a\r"),
        (2, "a b c d e\n \nb c d e"),
        (3, "a b c x"),
    ]
    result = dedup_lines(make_documents_df(spark, rows), rarity_slots=64)
    assert collect_sorted_rows(result) == [
        (1, "a b c d\n", 3, 1),
        (2, " ", 3, 2),
        (3, "a b c x", 1, 0),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    duplicates = [
        (9500, apply_random_edits(generate_text(9005, 60_000), 1, 500)),
        (None, "WORD"),
    ]
    result = dedup_lines(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows() + duplicates)
        ),
        rarity_slots=4096,
    )
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(
        [*make_edge_case_rows(), (9500, ""), (None, "")]
    )
    assert collect_sorted_rows(
        result.filter("doc_id = 9000"), "n_lines", "n_removed"
    ) == [(0, 0)]
    assert_input_columns_preserved(result)


def test_filters_document_with_many_lines_in_linear_time(spark):
    text = "\n".join(map(str, range(100_000)))
    result = dedup_lines(
        make_documents_df(spark, [(1, f"{text}\n{text}")]), rarity_slots=4096
    )
    assert collect_sorted_rows(
        result.filter("text RLIKE '9$'"), "text", "n_removed"
    ) == [(text, 100_000)]


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, []), rarity_slots=64).collect() == []
