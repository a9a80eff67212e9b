"""Reconciliation and audit reports across the ledger, the ballots and the votes topic."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.checks import any_of, first_failure_reason, too_long
from tallyhouse.functions.hashing import with_seed_prefix
from tallyhouse.functions.people import VOTING_AGE
from tallyhouse.operators.footprint import BatchKeyStats, broadcast_if_small
from tallyhouse.operators.keyed import (
    detect_hot_keys,
    join_null_safe,
    left_join_nullable_key,
    salted_join,
)
from tallyhouse.operators.messages import decode_votes
from tallyhouse.operators.running import chunk_by_sequence, with_previous
from tallyhouse.operators.tallies import sum_or_zero
from tallyhouse.schemas import (
    ARRIVAL_ORDER,
    CANDIDATE_GROUP,
    LEDGER,
    VOTE,
    VOTER,
    VOTER_DETAILS,
)
from tallyhouse.session import materialize


def reconcile_ledger(votes: DataFrame, messages: DataFrame) -> DataFrame:
    """Return voters whose ledger row and first topic message differ, or who are missing either."""
    vote_details = F.struct("candidate_id", F.col("voting_time").alias("time"), "vote")
    ledger_votes = votes.dropna(subset="voter_id").select(
        "voter_id", vote_details.alias("ledger")
    )
    topic_votes = (
        decode_votes(messages, *VOTE.names)
        .dropna(subset="voter_id")
        .groupBy("voter_id")
        .agg(
            F.min_by(vote_details, F.struct(*ARRIVAL_ORDER)).alias("topic"),
            F.count("*").alias("messages"),
        )
    )
    ledger, topic = F.col("ledger"), F.col("topic")
    finding = first_failure_reason(
        ledger_only=topic.isNull(), topic_only=ledger.isNull(), differs=ledger != topic
    )
    return (
        ledger_votes.join(topic_votes, "voter_id", "full")
        .select(
            "voter_id",
            finding.alias("finding"),
            *(
                F.col(source)[name].alias(f"{source}_{name}")
                for name in ("candidate_id", "time", "vote")
                for source in ("ledger", "topic")
            ),
            F.coalesce("messages", F.lit(0)).alias("messages"),
        )
        .dropna(subset="finding")
    )


def recount_audit(votes: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each candidate's live count, recount deduplicated by voter, and ledger total.

    Grouping sets aggregate by both candidate and voter, so the topic is parsed only once.
    """
    is_voter_group = F.grouping("voter_id") == 0
    first_vote = F.min_by(F.struct("chosen", "vote"), F.struct(*ARRIVAL_ORDER))
    topic_votes = (
        decode_votes(messages, "voter_id", "candidate_id", "vote")
        .withColumns(
            {"chosen": F.col("candidate_id"), "anonymous": F.isnull("voter_id")}
        )
        .groupingSets([["voter_id"], ["candidate_id"]], "voter_id", "candidate_id")
        .agg(
            F.when(is_voter_group, first_vote["chosen"])
            .otherwise(F.col("candidate_id"))
            .alias("counts_for"),
            F.when(~is_voter_group, F.sum("vote")).alias("streamed"),
            F.when(~is_voter_group, F.sum(F.when(F.col("anonymous"), F.col("vote"))))
            .when(F.col("voter_id").isNotNull(), first_vote["vote"])
            .alias("recounted"),
        )
        .select(F.col("counts_for").alias("candidate_id"), "streamed", "recounted")
    )
    ledger_votes = votes.select("candidate_id", F.col("vote").alias("ledger"))
    sum_exprs = (
        sum_or_zero(source).alias(f"{source}_votes")
        for source in ("streamed", "recounted", "ledger")
    )
    return (
        topic_votes.unionByName(ledger_votes, allowMissingColumns=True)
        .groupBy("candidate_id")
        .agg(*sum_exprs)
        .withColumn("overcount", F.col("streamed_votes") - F.col("recounted_votes"))
        .withColumn("ledger_gap", F.col("recounted_votes") - F.col("ledger_votes"))
    )


def compare_live_count_to_ledger(
    votes: DataFrame, candidates: DataFrame, messages: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return row, vote and message counts and the indexed total per candidate id in the ledger."""
    join_keys = ["candidate_id"]
    ledger_totals = votes.groupBy(join_keys).agg(
        F.count("*").alias("recorded"), F.sum("vote").alias("ledger_votes")
    )
    message_counts = (
        decode_votes(messages, *join_keys)
        .groupBy(join_keys)
        .agg(F.count("*").alias("messages"))
    )
    index_totals = documents.groupBy(join_keys).agg(
        F.max_by("votes", F.struct(*ARRIVAL_ORDER)).alias("votes")
    )
    joined = join_null_safe(
        join_null_safe(ledger_totals, message_counts, join_keys, "left"),
        index_totals,
        join_keys,
        "left",
    )
    return candidates.select(*CANDIDATE_GROUP).join(joined, join_keys, "right")


def find_repeat_voters(ballots: DataFrame) -> DataFrame:
    """Summarize attempts, candidates and candidate switches for voters with multiple ballots."""
    keyed_ballots = ballots.dropna(subset="voter_id")
    key_cols = ["voter_id"]
    chunk = chunk_by_sequence(keyed_ballots, "seq")
    hot_keys = detect_hot_keys(keyed_ballots, key_cols)
    lagged = with_previous(
        keyed_ballots, key_cols, ["seq"], chunk, ["candidate_id"], hot_keys
    )
    previous = F.col("previous")
    is_switch = previous.isNotNull() & ~previous["candidate_id"].eqNullSafe(
        F.col("candidate_id")
    )
    per_candidate = lagged.groupBy("voter_id", "candidate_id").agg(
        F.count("*").alias("attempts"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count_if(is_switch).alias("switches"),
        F.min("voting_time").alias("earliest_time"),
        F.max("voting_time").alias("latest_time"),
    )
    return (
        per_candidate.groupBy("voter_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.min("first_seq").alias("first_seq"),
            F.count("candidate_id").alias("distinct_candidates"),
            F.min_by("candidate_id", "first_seq").alias("first_candidate_id"),
            F.max_by("candidate_id", "last_seq").alias("last_candidate_id"),
            F.sum("switches").alias("switches"),
            F.min("earliest_time").alias("earliest_time"),
            F.max("latest_time").alias("latest_time"),
        )
        .filter(F.col("attempts") > 1)
    )


def count_changed_votes(ballots: DataFrame) -> DataFrame:
    """Count voters whose first and last valid ballots differ in candidate, by candidate pair.

    These are the votes that would change if the last ballot counted instead of the first.
    """
    first_candidate = F.col("first_candidate_id")
    last_candidate = F.col("last_candidate_id")
    return (
        ballots.dropna(subset="voter_id")
        .filter(~too_long(LEDGER).eqNullSafe(True))
        .groupBy("voter_id")
        .agg(
            F.min_by("candidate_id", "seq").alias("first_candidate_id"),
            F.max_by("candidate_id", "seq").alias("last_candidate_id"),
        )
        .filter(~first_candidate.eqNullSafe(last_candidate))
        .groupBy(first_candidate, last_candidate)
        .agg(F.count("*").alias("voters"))
    )


def find_ledger_violations(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return ledger rows that violate rules not enforced by the ledger's constraints."""
    voter_lookup = voters.select("voter_id", "voter_age", F.lit(True).alias("on_roll"))
    candidate_lookup = candidates.select("candidate_id", F.lit(True).alias("listed"))
    flags = {
        "unknown_voter": F.isnull("on_roll"),
        "unknown_candidate": F.isnull("listed"),
        "underage": F.coalesce(F.col("voter_age") < VOTING_AGE, F.lit(False)),
        "missing_time": F.isnull("voting_time"),
        "odd_weight": ~F.col("vote").eqNullSafe(1),
    }
    return (
        left_join_nullable_key(votes, voter_lookup, "voter_id")
        .join(broadcast_if_small(candidate_lookup), "candidate_id", "left")
        .select(*VOTE.names, *(flag.alias(name) for name, flag in flags.items()))
        .filter(any_of(map(F.col, flags)))
    )


def find_label_variants(messages: DataFrame, candidates: DataFrame) -> DataFrame:
    """List the name and party variants per candidate id. The live tally counts each separately."""
    label = F.struct("candidate_name", "party")
    stored_label = F.col("stored")
    finding = F.when(stored_label.isNull(), "unlisted").when(
        stored_label == label, "current"
    )
    return (
        decode_votes(messages, *CANDIDATE_GROUP)
        .dropna(subset="candidate_id")
        .groupBy(*CANDIDATE_GROUP)
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .join(
            candidates.select("candidate_id", label.alias("stored")),
            "candidate_id",
            "left",
        )
        .withColumn("finding", finding.otherwise("variant"))
        .withColumn("variants", F.count("*").over(Window.partitionBy("candidate_id")))
        .drop("stored")
    )


def find_roll_mismatches(messages: DataFrame, voters: DataFrame) -> DataFrame:
    """Summarize vote events whose voter details differ from the roll, by voter and field.

    Nearly all events match a row in the roll. An anti join drops them in the same shuffle that
    counts them.
    """
    voter_struct = F.struct(*VOTER.names).alias("voter")
    unmatched = materialize(
        decode_votes(messages, *VOTER.names)
        .dropna(subset="voter_id")
        .groupBy(voter_struct)
        .agg(
            F.count("*").alias("messages"),
            F.max(F.struct(*ARRIVAL_ORDER)).alias("last"),
        )
        .join(voters.select(voter_struct), "voter", "left_anti")
        .select("voter.*", "messages", "last")
    )
    affected_voters = BatchKeyStats(unmatched, "voter_id").sharing_keys(voters)
    roll = affected_voters.select("voter_id", F.struct(*VOTER_DETAILS).alias("roll"))
    comparisons = (
        F.struct(
            F.lit(name).alias("field"),
            F.col("roll")[name].cast("string").alias("roll_value"),
            F.col(name).cast("string").alias("event_value"),
        )
        for name in VOTER_DETAILS
    )
    return (
        salted_join(unmatched, roll, ["voter_id"], ["last"], "inner")
        .select("voter_id", "messages", "last", F.inline(F.array(*comparisons)))
        .filter(~F.col("roll_value").eqNullSafe(F.col("event_value")))
        .groupBy("voter_id", "field")
        .agg(
            F.sum("messages").alias("messages"),
            F.max("roll_value").alias("roll_value"),
            F.max_by("event_value", "last").alias("event_value"),
        )
    )


def voter_whereabouts(**sources: DataFrame) -> DataFrame:
    """Count the voter ids in each combination of ``sources``, which must all have ``voter_id``.

    An unexpected combination, such as recorded but never published, shows where the pipeline
    drops voters. A single shuffle handles any number of sources.
    """
    tagged_sources = (
        df.select("voter_id", F.lit(name).alias("place"))
        for name, df in sources.items()
    )
    return (
        reduce(DataFrame.union, tagged_sources)
        .dropna(subset="voter_id")
        .groupBy("voter_id")
        .agg(*(F.bool_or(F.col("place") == name).alias(name) for name in sources))
        .groupBy(*sources)
        .agg(F.count("*").alias("voters"))
    )


def audit_sample(votes: DataFrame, one_in: int = 100, seed: str = "audit") -> DataFrame:
    """Sample ``1 / one_in`` of each candidate's ledger rows, rounded up, for a manual audit.

    Rows are ordered by the MD5 hash of the seed and voter id, so the sample is reproducible.
    Row counts per hash prefix identify the bins that contain the sample. Only those bins are
    sorted, each independently.
    """
    sample_hash = F.md5(with_seed_prefix(seed, F.col("voter_id")))
    hashed_votes = votes.dropna(subset="voter_id").withColumns(
        {"draw": sample_hash, "bin": sample_hash.substr(1, 4)}
    )
    stratum_window = Window.partitionBy("candidate_id")
    stratum_size = F.col("stratum_size")
    sample_bins = materialize(
        hashed_votes.groupBy("candidate_id", "bin")
        .count()
        .select(
            "candidate_id",
            "bin",
            (F.sum("count").over(stratum_window.orderBy("bin")) - F.col("count")).alias(
                "ahead"
            ),
            F.sum("count").over(stratum_window).alias("stratum_size"),
        )
        .filter(F.col("ahead") * one_in < stratum_size)
    )
    bin_window = Window.partitionBy("candidate_id", "bin").orderBy("draw", "voter_id")
    return (
        join_null_safe(
            hashed_votes,
            broadcast_if_small(sample_bins),
            ["candidate_id", "bin"],
            "inner",
        )
        .withColumn("draw_no", F.col("ahead") + F.row_number().over(bin_window))
        .filter((F.col("draw_no") - 1) * one_in < stratum_size)
        .select(*VOTE.names, "draw_no", stratum_size)
    )
