"""Mix sources to target weights using Poisson resampling, and shuffle the result."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import pack_columns, unpack_columns
from tallyhouse.operators.footprint import broadcast_or_salted_join
from tallyhouse.operators.keyed import shuffle_partitions
from tallyhouse.session import materialize

# Maximum copies of a document generated per task when its source's sampling rate exceeds this value.
_COPIES_PER_TASK = 1000


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 1.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each ``source`` has its target share of characters in expectation.

    Shares are proportional to ``weights``, which need not sum to 1; unlisted sources are dropped.
    Without weights, shares are proportional to source size raised to 1 / ``temperature``. The
    expected output size is ``epochs`` times the input size.

    Each document's copy count is Poisson distributed with its source's rate as the mean, and is
    determined by a hash of ``seed``, id and text. Adds a zero-based ``copy`` index and sorts globally
    by a new hash column, ``shuffle_key``, so the result is independent of partitioning and retries.

    A null source is treated like any other. Null and empty texts have zero size and are sampled at
    their source's rate, which is 0 if it has only such texts. Duplicate rows get the same copy count.
    """
    if (
        epochs < 0
        or temperature <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs can't be negative, and temperature must be positive"
        )
    source_key = F.struct("source").alias("origin")
    sizes = (
        docs.groupBy(source_key)
        .agg(F.sum(F.length("text")).alias("size"))
        .filter("size > 0")
    )
    rates = materialize(
        _sampling_rates(materialize(sizes), weights, temperature, epochs)
    )
    packed = pack_columns(
        docs, source_key, F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    )
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    sampled = (
        broadcast_or_salted_join(packed, rates, "origin", ["draw"])
        .withColumn("copies", poisson_quantile(uniform, F.col("rate")))
        .withColumn(
            "first",
            F.explode(_range_or_null(F.lit(0), F.col("copies"), _COPIES_PER_TASK)),
        )
    )
    if not rates.filter(F.col("rate") > _COPIES_PER_TASK).isEmpty():
        sampled = sampled.repartition(shuffle_partitions(docs), "draw", "first")
    batch_end = F.least(F.col("first") + _COPIES_PER_TASK, "copies")
    copies = sampled.withColumn(
        "copy", F.explode(_range_or_null(F.col("first"), batch_end))
    )
    mixed = unpack_columns(
        copies, copy=F.col("copy"), shuffle_key=F.xxhash64("draw", "copy")
    )
    return mixed.orderBy("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF is at least ``probability``, for a positive ``mean``.

    Terms are computed in log space because the first one underflows for a mean above 745. The
    search stops where the remaining tail probability is below double precision.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cumulative = acc.cumulative + F.exp(acc.log_term)
        return make_state(
            acc.log_term + F.log(mean / (count + 1)),
            cumulative,
            F.when(cumulative < probability, count + 1).otherwise(acc.quantile),
        )

    def make_state(log_term: Column, cumulative: Column, quantile: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"),
            cumulative.alias("cumulative"),
            quantile.alias("quantile"),
        )

    zero = F.lit(0).cast("long")
    counts = F.sequence(zero, F.ceil(mean + 9 * F.sqrt(mean) + 10))
    return F.aggregate(counts, make_state(-mean, F.lit(0.0), zero), add_term).quantile


def _sampling_rates(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Return ``(origin, rate)``, the expected copies per document, for sources with a positive rate."""
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [
            ((source,), float(weight)) for source, weight in weights.items() if weight
        ]
        schema = "origin struct<source: string>, weight double"
        weighted = sizes.join(
            sizes.sparkSession.createDataFrame(weight_rows, schema), "origin"
        )
    share = F.col("weight") / weighted.agg(F.sum("weight")).scalar()
    target_size = sizes.agg(F.sum("size")).scalar() * float(epochs)
    rate = share * target_size / F.col("size")
    return weighted.select("origin", rate.alias("rate")).filter("rate > 0")


def _range_or_null(start: Column, end: Column, step: int = 1) -> Column:
    """Return ``range(start, end, step)`` as an array column, or null if the range is empty."""
    return F.when(start < end, F.sequence(start, end - 1, F.lit(step)))
