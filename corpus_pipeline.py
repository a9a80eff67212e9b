"""Five-stage pipeline that turns raw documents into one shuffled epoch of training text.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and the benchmark. It returns the document columns and drops any others. The quality stage
filters out null and blank text; later stages pass it through. The near-duplicate stage also
removes exact duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import co_train
from tallyhouse.llm.queries import MIX_TEMPERATURE, read_labels, read_table
from tallyhouse.sources.workspace import Workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a quality classifier on the documents and drop those that score below 0.5."""
    model = co_train(docs, read_labels(spark, sf_dir, "quality"))
    return (
        model.score(docs.select(*COLUMNS))
        .filter("quality_score >= 0.5")
        .select(*COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left blank as a result."""
    deduped = dedup_lines(docs.select(*COLUMNS))
    return _measured(
        deduped.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, similarity=0.8)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and strip the overlap from the rest."""
    return _measured(
        decontaminate(docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one epoch using temperature-scaled source weights.

    Adds a ``copy`` column and the ``shuffle_key`` ordering column.
    """
    return mix_sources(docs.select(*COLUMNS), temperature=MIX_TEMPERATURE)


def _measured(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` and select the document columns."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_per_class),
    ("decontamination", drop_benchmark_text),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir`` and return the shuffled epoch.

    Intermediate output is written as Parquet under the stage name and read back by the next
    stage. It goes to ``out_dir``, which defaults to a new shared scratch directory.
    """
    workspace = Workspace(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = workspace.save(name, stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
