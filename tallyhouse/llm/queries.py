"""Run each operator with its production parameters on a directory of ``<table>.parquet`` tables."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import find_similarity_clusters
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.passage_dedup import dedup_passages
from tallyhouse.llm.pii import BASE_RECOGNIZERS, detect_pii
from tallyhouse.llm.quality import co_train
from tallyhouse.llm.secret_scan import BASE_RULES, SecretLedger
from tallyhouse.llm.spans import summarise_findings
from tallyhouse.llm.top_k import quantize, top_k_search
from tallyhouse.llm.toxicity import train_toxicity
from tallyhouse.session import new_scratch_path

# Weight each source by the square root of its size to reduce the share of dominant sources.
MIX_TEMPERATURE = 2.0


def sql_definition(query_name: str) -> str:
    """Load the DuckDB statement from ``sql/`` that defines a query's result."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``(doc_id, label)`` from the labels table, using ``label_col`` as the label."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out for evaluation."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return bucket.eqNullSafe(0).alias("held_out")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with at least 80% word similarity to an earlier line."""
    return dedup_lines(_read_texts(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links, using 3-word shingles and a 0.9 threshold."""
    return find_similarity_clusters(
        _read_texts(spark, data_dir), shingle_words=3, similarity=0.9
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan documents for secrets, reusing earlier results if ``ledger_dir`` is set."""
    ledger = SecretLedger(spark, ledger_dir or new_scratch_path(spark))
    scanned = ledger.scan(_read_texts(spark, data_dir), located_by=["doc_id"])
    return summarise_findings(scanned, [rule.kind for rule in BASE_RULES], "blob")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: word counts, matched items and spans."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality scores, with a ``keep`` flag."""
    docs = read_table(spark, data_dir, "documents")
    model = co_train(
        docs, read_labels(spark, data_dir, "quality").filter(~_is_held_out())
    )
    keep = (F.col("quality_score") >= 0.5).alias("keep")
    return model.score(docs).select(
        "doc_id",
        keep,
        "quality_score",
        "content_score",
        "metadata_score",
        _is_held_out(),
    )


def top_k_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch of documents with temperature-scaled source weights."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), temperature=MIX_TEMPERATURE
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs = _read_texts(spark, data_dir)
    model = train_toxicity(
        docs, read_labels(spark, data_dir, "toxic").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", _is_held_out(), "score", predicted)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, with a confidence score per finding."""
    scanned = detect_pii(_read_texts(spark, data_dir))
    return summarise_findings(
        scanned, [recognizer.kind for recognizer in BASE_RECOGNIZERS], "findings"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that are near-duplicates of text in an earlier document."""
    return dedup_passages(_read_texts(spark, data_dir))
