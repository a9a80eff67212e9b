"""Test the quality and toxicity classifiers on held-out documents with synthetic noise and insults."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.learning import Linear, bounded_sample
from tallyhouse.llm.quality import co_train
from tallyhouse.llm.string_kernel import Landmarks
from tallyhouse.llm.toxicity import train_toxicity
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["numbskull", "dimwit", "blockhead", "nitwit"]
NOISE_TRANSFORMS = [
    lambda words: [f"{word}###" for word in words],
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: sorted(words[:4] * 30),
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def with_metadata(docs):
    return docs.withColumns(
        {"source": F.col("doc_id") % 3, "lang": F.lit(None).cast("string")}
    )


def make_page(doc_id):
    words = generate_text(doc_id, 30 + doc_id * 7 % 400).split()
    return " ".join(NOISE_TRANSFORMS[doc_id % 3](words) if doc_id % 4 == 0 else words)


def make_comment(doc_id, insults=INSULTS):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 20 + doc_id % 100).split()
    for _ in range(2 * (doc_id % 4 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def accuracy(scored, score_column, label_expr):
    return scored.agg(
        F.avg(((F.col(score_column) >= 0.5) == F.expr(label_expr)).cast("int"))
    ).first()[0]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(doc_id, make_page(doc_id)) for doc_id in range(800)]
    return with_conflicting_columns(
        with_metadata(make_documents_df(spark, rows + make_edge_case_rows()))
    )


@pytest.fixture(scope="module")
def quality(spark, pages):
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)]
    label_rows += [(1, 1), (1, 0), (None, 1), (200, None), (9000, 1), (123_456, 0)]
    return co_train(
        pages,
        with_conflicting_columns(labels(spark, label_rows)),
        rounds=2,
        max_taught=150,
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [(doc_id, make_comment(doc_id)) for doc_id in range(400)]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    label_rows += [(0, 0), (None, 1), (9003, None), (9000, 1), (9008, 0), (123_456, 0)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows + make_edge_case_rows())
    )
    return train_toxicity(
        docs, with_conflicting_columns(labels(spark, label_rows)), landmarks=80
    )


def test_both_views_pseudo_label_and_score_unlabelled_pages(quality, pages):
    assert all(0 < count <= 300 for count in quality.taught.values())
    scored = quality.score(pages.filter("doc_id BETWEEN 100 AND 799"))
    assert accuracy(scored, "quality_score", "doc_id % 4 > 0") >= 0.99
    assert accuracy(scored, "content_score", "doc_id % 4 > 0") >= 0.99
    assert accuracy(scored, "metadata_score", "doc_id % 4 > 0") >= 0.85


def test_toxicity_accuracy_on_held_out_comments(spark, toxicity):
    held_out = make_documents_df(
        spark, [(doc_id, make_comment(doc_id)) for doc_id in range(400, 800)]
    )
    assert accuracy(toxicity.score(held_out), "score", "doc_id % 4 = 0") >= 0.99


@pytest.mark.parametrize(
    "disguise",
    [
        "D.I.M.W.I.T",
        "n i t w i t",
        "block-head!",
        "dimwiit",
        "numbxskull",
        "blockheads",
    ],
)
def test_detects_insults_with_gaps_and_inserted_characters(toxicity, disguise):
    texts = [make_comment(doc_id, [disguise]) for doc_id in range(400, 480, 4)]
    assert (toxicity.scorer()(pa.array(texts)) >= 0.5).mean() >= 0.9


# The obfuscated spellings are synthetic test data.
@pytest.mark.parametrize(
    "disguise",
    ["block head", "di mwit", "n. i. t. w. i. t", "nu mb - sk ull", "block heads"],
)
def test_detects_insults_split_by_spaces(toxicity, disguise):
    texts = [make_comment(doc_id, [disguise]) for doc_id in range(400, 480, 4)]
    assert (toxicity.scorer()(pa.array(texts)) >= 0.5).mean() >= 0.9


def test_tokens_are_not_merged_across_documents(toxicity):
    texts = [f"{generate_text(1, 20)} block", "", f"head {generate_text(2, 20)}"]
    scorer = toxicity.scorer()
    assert np.allclose(
        scorer(pa.array(texts)), [scorer(pa.array([text]))[0] for text in texts]
    )


@pytest.mark.parametrize("max_sentences, taken", [(6, 5), (21, 20), (None, 20)])
def test_sentence_limit_can_be_set_or_disabled(
    spark, monkeypatch, max_sentences, taken
):
    original_fit, toxic_counts = Linear.fit, []

    def spy_fit(rows, is_toxic, *args):
        toxic_counts.append(is_toxic.sum())
        return original_fit(rows, is_toxic, *args)

    monkeypatch.setattr(Linear, "fit", spy_fit)
    docs = make_documents_df(
        spark, [(i, f"{'dimwit' if i % 2 else 'friend'} {i}") for i in range(40)]
    )
    labels_df = labels(spark, [(i, i % 2) for i in range(40)])
    train_toxicity(docs, labels_df, landmarks=20, max_sentences=max_sentences)
    # Each sentence yields two training rows: the original and a misspelt variant.
    assert toxic_counts[0] == 2 * taken


def test_kernel_matches_reference_implementation():
    def build_profile(word):
        padded, weights = b" " + word + b" ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= 3:
                weights[bytes(padded[i] for i in indices)] += 0.75**skipped
        norm = sum(weight**2 for weight in weights.values()) ** 0.5
        return Counter({key: weight / norm for key, weight in weights.items()})

    words = [b"banana", b"bananna", b"nab", b"a", b"", "bänä".encode()]
    profiles = list(map(build_profile, words))
    expected = [
        [sum(a[key] * b[key] for key in a) ** 4 for b in profiles] for a in profiles
    ]
    landmarks = Landmarks(words)
    features = landmarks.project(words, landmarks.whitening())
    assert np.allclose(landmarks.kernel(words), expected) and np.allclose(
        features @ features.T, expected
    )


def test_edge_case_rows_get_valid_probabilities_and_blank_rows_score_zero(
    spark, quality, toxicity
):
    docs = with_conflicting_columns(
        with_metadata(make_documents_df(spark, make_edge_case_rows()))
    )
    scored = toxicity.score(quality.score(docs))
    rows = collect_sorted_rows(scored, "text", "quality_score", "score")
    assert len(rows) == len(make_edge_case_rows())
    for text, *scores in rows:
        assert all(0 <= score <= bool(text and text.strip()) for score in scores)
    assert_input_columns_preserved(scored, replaced=("score",))
    assert toxicity.score(quality.score(docs.limit(0))).collect() == []


@pytest.mark.parametrize(
    "given, good, toxic", [([], 0.5, 0), ([(1, 0)], 0, 0), ([(1, 1)], 1, 1)]
)
def test_handles_empty_or_single_class_labels(spark, given, good, toxic):
    docs = with_metadata(
        make_documents_df(spark, [(1, make_page(1)), (2, make_page(2))])
    )
    models = co_train(docs, labels(spark, given), rounds=1), train_toxicity(
        docs, labels(spark, given)
    )
    for row in models[0].score(models[1].score(docs)).collect():
        assert (row.quality_score, row.score) == pytest.approx((good, toxic), abs=0.02)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 30, "id")
        for num_partitions in (1, 7)
    ]
    assert (
        collect_sorted_rows(samples[0]) == collect_sorted_rows(samples[1])
        and samples[0].count() == 30
    )
