"""Test PII detection against plain regular expressions. All personal data is synthetic."""

import hashlib
import random
import re

from tallyhouse.llm.pii import detect_pii
from tallyhouse.llm.spans import summarise_findings
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn_check(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) < 256,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn_check(m),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 10 <= len(extract_digits(m)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "@x.y",
    ".",
    ".1",
    ".0255",
    ".256",
    " ",
    "-",
    "+1",
    "(0)",
    "😀",
    "4242" * 2,
    "0",
]


def brute_force(rows):
    for doc_id, text in rows:
        findings = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )
        serialised = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in findings
        )
        counts = [sum(span[2] == kind for span in findings) for kind in PII_RULES]
        yield doc_id, *counts, hashlib.sha256(serialised.encode()).hexdigest()


def test_base_pii_types_match_brute_force(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, "order " + "".join(rng.choices(TEXT_FRAGMENTS, k=150)))
        for doc_id in range(1500)
    ]
    expected = sort_rows(brute_force(rows))
    assert all(any(row[column] for row in expected) for column in range(1, 5))
    summary_df = summarise_findings(
        detect_pii(make_documents_df(spark, rows)), list(PII_RULES)
    )
    assert collect_sorted_rows(summary_df.drop("spans")) == expected


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "pay 4242 4242 4242 4242": ("pay <CARD>", [0.7]),
        "Visa 4242-4242-4242-4242": ("Visa <CARD>", [1.0]),
        "order 4242424242424242": ("order <CARD>", [0.5]),
        "card 4242424242424243": ("card 4242424242424243", []),
        "to GB82 WEST 1234 5698 7654 32.": ("to <IBAN>.", [0.8]),
        "to GB83WEST12345698765432": ("to GB83WEST12345698765432", []),
        "SSN 123-45-6789": ("SSN <SSN>", [0.65]),
        "part 123-45-6789": ("part 123-45-6789", []),
        "call (807) 555-0100": ("call <LOCAL_PHONE>", [0.65]),
        "call +1 (807) 555-0100": ("call <PHONE>", [0.95]),
        "é me@192.0.2.1!": ("é <EMAIL>!", [0.85, 0.6]),
    }
    result = detect_pii(make_documents_df(spark, list(enumerate(cases))))
    actual = collect_sorted_rows(result, "text", "masked_text", "findings.score")
    assert {text: (masked, scores) for text, masked, scores in actual} == cases


def test_handles_edge_case_rows_and_regex_backtracking_inputs(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "x" * 500_000 + " @"),
        (2, "7" * 500_000 + " 1.2.3"),
        (3, "9" * 9000 + ".1.1.1"),
    ]
    result = detect_pii(with_conflicting_columns(make_documents_df(spark, rows)))
    assert collect_sorted_rows(
        result, "doc_id", "masked_text", "findings"
    ) == sort_rows((*row, []) for row in rows)
    assert_input_columns_preserved(result)


def test_handles_empty_input(spark):
    assert detect_pii(make_documents_df(spark, [])).collect() == []
