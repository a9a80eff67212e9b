"""Approximate reports based on fixed-size sketches or sampling, with known error bounds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.functions.times import HOUR, MINUTE, floor_time, millis_between
from tallyhouse.operators.messages import decode_votes
from tallyhouse.schemas import VOTE

_PERCENTILES = (50, 90, 99)
_PERCENTILE_ACCURACY = 1000  # Relative rank error is at most 0.1%
_COUNTERS_PER_HEAVY_KEY = 20
_MERGE_GROUPS = 64
_MAX_COPIES_PER_ROW = 4096
_Z_95_PERCENT = 1.96


def build_voter_sketches(messages: DataFrame) -> DataFrame:
    """Count messages and build an HLL sketch of voter ids per candidate and arrival date."""
    return (
        decode_votes(messages, "voter_id", "candidate_id")
        .dropna(subset=["voter_id", "candidate_id"])
        .groupBy("candidate_id", F.col("msg_time").cast("date").alias("arrival_date"))
        .agg(
            F.count("*").alias("messages"),
            distinct_sketch(F.col("voter_id")).alias("voters"),
        )
    )


def estimate_distinct_voters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct voters from ``build_voter_sketches`` output, cubed by candidate and date."""
    return sketches.cube("candidate_id", "arrival_date").agg(
        F.sum("messages").alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("voters")).alias("approx_voters"),
    )


def estimate_delivery_latency(messages: DataFrame) -> DataFrame:
    """Estimate vote-to-topic latency percentiles, in milliseconds, for each arrival hour."""
    delay = F.col("delay")
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    return (
        decode_votes(messages, "voting_time")
        .dropna(subset="voting_time")
        .withColumn("delay", millis_between(F.col("voting_time"), F.col("msg_time")))
        .groupBy(floor_time(F.col("msg_time"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(delay > MINUTE * 1000).alias("over_one_minute"),
            F.max(delay).alias("max_ms"),
            F.percentile_approx(delay, quantiles, _PERCENTILE_ACCURACY).alias("at"),
        )
        .withColumns(
            {
                f"p{percentile}_ms": F.get("at", i)
                for i, percentile in enumerate(_PERCENTILES)
            }
        )
        .drop("at")
    )


def find_heavy_hitters(messages: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find keys that account for more than ``1 / one_in`` of keyed messages, in a single pass.

    The frequent-items sketch is accurate to a fifth of that threshold, so every key above the
    threshold is reported and no key below half of it is. Sketches are merged in two stages so
    that no single task has to collect one from every other task.
    """
    max_items_tracked = one_in * _COUNTERS_PER_HEAVY_KEY
    merged = (
        messages.dropna(subset="msg_key")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(msg_key, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("messages"),
        )
        # Combining zero sketches fails. Group by a literal so a topic without keys yields no rows.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("messages").alias("total_messages"),
        )
    )
    top_keys = F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})")
    return (
        merged.select(F.inline(top_keys), "total_messages")
        .toDF("msg_key", "approx_messages", "total_messages")
        .filter(F.col("approx_messages") * one_in >= F.col("total_messages") * 0.75)
    )


def _with_duplicate_index(votes: DataFrame) -> DataFrame:
    """Number duplicate ledger rows in ``copy``. Only rows with a null voter id can be duplicates."""
    count, start = F.col("count"), F.col("start")
    end = F.least(start + _MAX_COPIES_PER_ROW - 1, count)
    anonymous_votes = (
        votes.filter(F.isnull("voter_id"))
        .groupBy(*VOTE.names)
        .count()
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), count, F.lit(_MAX_COPIES_PER_ROW)))
        )
        .repartition(*VOTE.names, "start")
        .withColumn("copy", F.explode(F.sequence(start, end)))
    )
    keyed_votes = votes.dropna(subset="voter_id").select(
        *VOTE.names, F.lit(1).alias("copy")
    )
    return keyed_votes.unionByName(anonymous_votes.select(*VOTE.names, "copy"))


def estimate_vote_shares(
    votes: DataFrame, candidates: DataFrame, one_in: int = 10, seed: str = "quick count"
) -> DataFrame:
    """Estimate each candidate's share from a random ledger sample, with a 95% margin of error.

    Rows are sampled by hash, so the sample doesn't depend on the ledger's file layout.
    """
    is_sampled = (
        F.pmod(F.xxhash64(F.lit(seed), *VOTE.names, "copy"), F.lit(one_in)) == 0
    )
    indexed_votes = _with_duplicate_index(votes)
    sample_counts = indexed_votes.groupBy("candidate_id").agg(
        F.count_if(is_sampled).alias("sampled")
    )
    share = F.col("est_share")
    sample_size = F.col("sample_size")
    return (
        candidates.join(sample_counts, "candidate_id", "left")
        .fillna({"sampled": 0})
        .select(
            "candidate_id",
            F.sum("sampled").over(Window.partitionBy()).alias("sample_size"),
            "sampled",
        )
        .withColumn("est_share", F.try_divide("sampled", sample_size))
        .withColumn(
            "margin",
            _Z_95_PERCENT * F.sqrt(F.try_divide(share * (1 - share), sample_size)),
        )
    )
