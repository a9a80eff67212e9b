"""Test the queries and pipeline on a recorded corpus, and each stage on edge-case rows."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import queries
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture
def corpus(recordings):
    return str(recordings / "sf0.01")


@pytest.mark.parametrize("query", [queries.jaccard_join, queries.top_k_neighbours])
def test_query_matches_sql_definition(spark, corpus, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'"
            )
        expected = connection.sql(queries.sql_definition(query.__name__))
        result = query(spark, corpus)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


# One in sixteen documents labelled toxic contains no insult, which caps recall for any model.
@pytest.mark.parametrize(
    "query, kind, decision, least",
    [
        (queries.quality_scores, "quality", "keep", 0.99),
        (queries.toxicity_scores, "toxic", "predicted", 0.9),
    ],
)
def test_classifier_meets_min_recall_on_held_out_set(
    spark, recordings, query, kind, decision, least
):
    corpus_dir = str(recordings / "sf0.1")
    held_out_df = query(spark, corpus_dir).filter("held_out")
    is_correct = (F.col(decision).cast("int") == F.col("label")).cast("int")
    by_label = held_out_df.join(
        queries.read_labels(spark, corpus_dir, kind), "doc_id"
    ).groupBy("label")
    recalls = dict(by_label.agg(F.avg(is_correct)).collect())
    assert recalls[0] >= 0.98 and recalls[1] >= least


@pytest.mark.parametrize(
    "query, rows",
    [
        (queries.line_dedup, 3),
        (queries.jaccard_join, 3),
        (queries.secret_scan, 3),
        (queries.decontamination, 3),
        (queries.quality_scores, 3),
        (queries.toxicity_scores, 3),
        (queries.personal_data, 3),
        (queries.source_mix, 0),
        (queries.passage_dedup, 3),
    ],
)
def test_query_handles_corpus_of_blank_documents(spark, tmp_path, query, rows):
    blanks, ids = [None, "", " \n"], [1, 2, 3]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": blanks,
            "lang": blanks,
            "source": blanks,
            "keep": ids,
        },
        "labels": {
            "doc_id": ids,
            "quality": [0, 1, None],
            "toxic": [0, 1, None],
            "label": ids,
        },
        "benchmark": {"item_id": ids, "text": blanks},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    assert len(query(spark, str(tmp_path)).collect()) == rows


def test_passage_dedup_includes_unchanged_documents(spark, corpus):
    docs = collect_sorted_rows(
        queries.read_table(spark, corpus, "documents"), "doc_id", "text"
    )
    result = collect_sorted_rows(
        queries.passage_dedup(spark, corpus), "doc_id", "text", "n_removed"
    )
    assert sorted(row[0] for row in result) == sorted(row[0] for row in docs)
    assert {
        (doc_id, text) for doc_id, text, n_removed in result if not n_removed
    } < set(docs)


def test_pipeline_applies_every_stage(spark, corpus, out):
    epoch_df = corpus_pipeline.run(spark, corpus, out.path("run"))
    stage_dfs = [queries.read_table(spark, corpus, "documents")]
    stage_dfs += [
        out.table(f"run/{name}").read() for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, high_quality, _, deduped, decontaminated = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs
    )

    labels = collect_sorted_rows(queries.read_labels(spark, corpus, "quality"))
    assert sum(
        (doc_id in high_quality) == label for doc_id, label in labels
    ) >= 0.99 * len(labels)
    lines = [
        line for text in deduped.values() for line in text.split("\n") if line.strip()
    ]
    assert len(set(lines)) == len(lines)
    assert decontaminated.keys() < deduped.keys() < high_quality.keys() < raw.keys()
    benchmark_items = collect_sorted_rows(
        queries.read_table(spark, corpus, "benchmark"), "text"
    )
    assert not any(
        item in text for (item,) in benchmark_items for text in decontaminated.values()
    )
    assert (
        set(collect_sorted_rows(epoch_df, "doc_id", "text")) <= decontaminated.items()
    )
    assert epoch_df.filter("n_chars != length(text)").isEmpty()
    assert epoch_df.count() == pytest.approx(len(decontaminated), rel=0.15)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage, rows):
    null_column_types = {"lang": "string", "source": "string", "n_chars": "long"}
    docs = make_documents_df(spark, rows).withColumns(
        {c: F.lit(None).cast(t) for c, t in null_column_types.items()}
    )
    result = stage(spark, with_conflicting_columns(docs), corpus)
    assert result.dtypes[:5] == docs.dtypes
    output_rows = set(collect_sorted_rows(result, "doc_id", "text"))
    if name == "quality_classifier":
        assert output_rows == {row for row in rows if row[1] and row[1].strip()}
    else:
        assert (
            output_rows <= set(rows)
            if name == "source_mix"
            else output_rows == set(rows)
        )
