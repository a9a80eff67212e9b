"""Test source mixing against the Poisson distribution and the target source proportions."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import mix_sources, poisson_quantile
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture
def docs(spark):
    """Return 12,000 web documents (10 chars), 2,000 books (30) and 1,000 with no source (20)."""
    return spark.range(15_000).selectExpr(
        "id AS doc_id",
        "repeat('x', CASE WHEN id < 12000 THEN 10 WHEN id < 14000 THEN 30 ELSE 20 END) AS text",
        "CASE WHEN id < 12000 THEN 'web' WHEN id < 14000 THEN 'books' END AS source",
    )


def sizes(mixed_df):
    return dict(mixed_df.groupBy("source").agg(F.sum(F.length("text"))).collect())


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (p, mean)
        for p in (1e-9, 0.1, 0.5, 0.9, 0.999999)
        for mean in (0.01, 1.0, 7.5, 2e3)
    ]
    df = spark.createDataFrame(cases, "p double, mean double")
    for p, mean, quantile in df.select(
        "*", poisson_quantile(df["p"], df["mean"])
    ).collect():
        pmf = [
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(quantile + 1)
        ]
        assert sum(pmf[:-1]) < p <= sum(pmf)


def test_source_sizes_match_target_weights(docs):
    mixed_df = mix_sources(docs, {"web": 1, None: 3, "absent": 5}, epochs=2)
    assert sizes(mixed_df) == pytest.approx({"web": 100_000, None: 300_000}, rel=0.04)


def test_temperature_flattens_source_distribution(docs, as_if_large):
    weights = {"web": 12**0.5, "books": 6**0.5, None: 2**0.5}
    expected = {
        source: 200_000 * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    assert sizes(mix_sources(docs, temperature=2)) == pytest.approx(expected, rel=0.07)


def test_copy_counts_are_poisson_and_order_is_shuffled_deterministically(docs):
    doc_ids = [row.doc_id for row in mix_sources(docs).collect()]
    assert doc_ids == [row.doc_id for row in mix_sources(docs.repartition(7)).collect()]
    assert doc_ids != [row.doc_id for row in mix_sources(docs, seed=1).collect()]
    assert sum(map(int.__lt__, doc_ids, doc_ids[1:])) == pytest.approx(
        len(doc_ids) / 2, rel=0.03
    )
    histogram = Counter(Counter(doc_ids).values())
    for n_copies in (1, 2, 3):
        assert histogram[n_copies] == pytest.approx(
            15_000 / math.e / math.factorial(n_copies), rel=0.1
        )


def test_small_source_is_fully_upsampled(docs):
    input_df = docs.withColumn("source", F.when(F.col("doc_id") == 7, "tiny"))
    copy_indices = sorted(
        index
        for (index,) in collect_sorted_rows(mix_sources(input_df, {"tiny": 1}), "copy")
    )
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(20_000, rel=0.03)


def test_handles_edge_case_rows_and_empty_input(spark):
    source = F.when(F.col("doc_id") == 9001, "only blanks")
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()).withColumn("source", source)
    )
    mixed_df = mix_sources(docs, epochs=12)
    sample_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id")
    )
    assert (
        sample_counts.keys() == {doc_id for doc_id, _ in make_edge_case_rows()} - {9001}
        and sample_counts[9008] % 2 == 0
    )
    assert_input_columns_preserved(mixed_df, replaced=("copy",))
    assert mix_sources(docs.limit(0)).collect() == mix_sources(docs, {}).collect() == []
