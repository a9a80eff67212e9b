"""Test secret scanning against Python regular expressions. All credentials are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tallyhouse.llm.secret_scan import BASE_RULES, Rule, SecretLedger
from tallyhouse.llm.spans import summarise_findings
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "ſecret",
    "=",
    ":",
    '"',
    " ",
    "\n",
    "😀é",
    "AKIA",
    "XXXX0000",
    "ab" * 6,
    "0",
]


def brute_force(rows):
    for doc_id, text in rows:
        findings = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                SECRET_RULES.items()
            )
            for match in filter(is_valid, re.finditer(pattern, text or ""))
        )
        serialised = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in findings
        )
        counts = [sum(span[2] == kind for span in findings) for kind in SECRET_RULES]
        yield doc_id, *counts, hashlib.sha256(
            serialised.encode()
        ).hexdigest(), serialised


def make_revisions_df(spark, rows):
    return spark.createDataFrame(rows, "path string, revision int, text string")


def test_matches_brute_force_without_python_udfs(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=120))) for doc_id in range(300)
    ]
    rows += [
        *make_edge_case_rows(),
        (400, "token:token:abcdefg"),
        (401, "token=abcdef " * 20_000),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    scanned_df = SecretLedger(spark, str(tmp_path)).scan(docs, ["doc_id"])
    assert collect_sorted_rows(
        summarise_findings(scanned_df, list(SECRET_RULES))
    ) == sort_rows(brute_force(rows))
    assert_input_columns_preserved(scanned_df, replaced=("blob",))
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()


def test_default_rules_extend_base_rules(spark, tmp_path):
    text = f"token=ghp_{'X' * 36} db://me:made-up@db.example.test -----BEGIN PRIVATE KEY-----\nAAAA"
    scanned_df = SecretLedger(spark, str(tmp_path)).scan(
        make_revisions_df(spark, [("a", 1, text)])
    )
    assert [tuple(span) for span in scanned_df.first().findings] == [
        ("assign", 0, 46),
        ("github_token", 6, 46),
        ("url_password", 49, 63),
        ("private_key", 79, len(text)),
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def run_scan(rows, rules):
        ledger = SecretLedger(spark, str(tmp_path))
        scanned_df = ledger.scan(make_revisions_df(spark, rows), rules=rules)
        n_pairs = ledger.table.read().select(F.explode("rules")).count()
        return n_pairs, collect_sorted_rows(
            scanned_df, "path", "revision", "findings.kind"
        )

    revisions = [
        ("a", 1, "passwd=madeup"),
        ("a", 2, "clean"),
        ("b", 1, "passwd=madeup"),
    ]
    expected = [("a", 1, ["assign"]), ("a", 2, []), ("b", 1, ["assign"])]
    assert (
        run_scan(revisions, BASE_RULES)
        == run_scan(revisions, BASE_RULES)
        == (6, expected)
    )

    revisions += [("c", 1, "passwd=madeup"), ("c", 2, "beef")]
    expected += [("c", 1, ["assign"])]
    assert run_scan(revisions, BASE_RULES) == (9, [*expected, ("c", 2, [])])
    stricter_rules = [*BASE_RULES[:2], Rule("hex", "[0-9a-f]{4,}")]
    assert run_scan(revisions, stricter_rules) == (12, [*expected, ("c", 2, ["hex"])])
    assert run_scan(revisions, BASE_RULES) == (12, [*expected, ("c", 2, [])])


def test_handles_empty_input(spark, tmp_path):
    assert (
        SecretLedger(spark, str(tmp_path)).scan(make_revisions_df(spark, [])).collect()
        == []
    )
