"""Small synthetic corpora, and the edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü zé".split()

# Column names that operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """row_text doc key line lines size count col pos kept found rate score spans n_words
label features Tile copy blob places""".split() + [
    "odd.name"
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) or 1)
        new_word = f"new{rng.randrange(50)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [*words[index : index + 1], new_word], []]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, very long texts, duplicate rows and duplicate IDs. No ID is in 0..8999."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r\n"),
        (9003, "Word"),
        (9004, "word\x00 😀 ÉCOLE x"),
        (9005, generate_text(9005, 60_000)),
        (9006, "x" * 300_000),
        (9007, "again " * 20_000),
        (9008, generate_text(9008, 70)),
        (9008, generate_text(9008, 70)),
        (9009, generate_text(9009, 70)),
        (9009, generate_text(9010, 70)),
        (None, generate_text(9011, 70)),
        (None, None),
        (-(2**63), generate_text(9012, 20)),
        (2**63 - 1, generate_text(9013, 20)),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMNS`` with the sentinel value "mine"."""
    sentinel_columns = (
        F.lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *sentinel_columns)


def assert_input_columns_preserved(
    result: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    """Assert that each conflicting column appears once and is unchanged, except for ``replaced``."""
    assert len(set(result.columns)) == len(result.columns)
    row = result.first()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        replaced
    )
