"""Data quality reports for the voter roll: column profiles, crowded addresses and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.people import (
    comparable_email,
    normalize_name,
    comparable_phone,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.electorate import filter_has_location, with_voted
from tallyhouse.operators.footprint import broadcast_if_small
from tallyhouse.operators.keyed import (
    get_first_per_key,
    detect_hot_keys,
    salted_join,
    with_key_totals,
)
from tallyhouse.operators.similar_text import find_similar_pairs
from tallyhouse.operators.tallies import sum_or_zero
from tallyhouse.schemas import CANDIDATE_GROUP
from tallyhouse.session import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, max length and most frequent value per column."""
    column_structs = (
        F.struct(
            F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")
        )
        for name in df.columns
    )
    value_counts = (
        df.select(F.inline(F.array(*column_structs)))
        .groupBy("column_name", "value")
        .count()
    )
    # Ensure every column gets an output row, even when the input is empty.
    column_names = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    value, count = F.col("value"), F.col("count")
    return (
        value_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), count)).alias("null_count"),
            sum_or_zero(F.when(F.trim(value) == "", count)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value))).alias(
                "top_value"
            ),
            F.max(F.when(value.isNotNull(), count)).alias("top_count"),
        )
    )


def find_crowded_addresses(
    voters: DataFrame, votes: DataFrame, max_voters: int = 5
) -> DataFrame:
    """Return addresses with more than ``max_voters`` voters, with distinct name and turnout counts."""
    return (
        with_voted(filter_has_location(voters), votes)
        .groupBy("address")
        .agg(
            F.count("*").alias("registered"),
            F.count_distinct(normalize_name(F.col("voter_name"))).alias(
                "distinct_names"
            ),
            F.count_if("voted").alias("voted"),
        )
        .filter(F.col("registered") > max_voters)
    )


def _with_group_size(voters: DataFrame, group_col: str, output_col: str) -> DataFrame:
    hot_keys = detect_hot_keys(voters, [group_col])
    return with_key_totals(
        voters, [group_col], ["voter_id"], hot_keys, **{output_col: (F.sum, F.lit(1))}
    )


def find_near_duplicates(voters: DataFrame) -> DataFrame:
    """Find all voter pairs with the same address and age whose names are within edit distance 2.

    Names are deduplicated per address and age before comparison. The search uses only a hash of
    those two columns as its blocking key, then checks the actual values on the matched pairs.
    """
    normalized = (
        filter_has_location(voters)
        .dropna(subset=["voter_name", "voter_age"])
        .select(
            "voter_id",
            F.struct("address", "voter_age").alias("household"),
            F.xxhash64("address", "voter_age").alias("block"),
            normalize_name(F.col("voter_name")).alias("text"),
        )
    )
    block_members = materialize(
        _with_group_size(normalized, "block", "peers").filter("peers > 1").drop("peers")
    )

    name_counts = materialize(block_members.groupBy("block", "text").count())
    exact_matches = name_counts.filter(F.col("count") > 1).select(
        "block", "text", F.col("text").alias("partner"), F.lit(0).alias("distance")
    )
    name_pairs = materialize(find_similar_pairs(name_counts).unionByName(exact_matches))

    left_voters = materialize(
        salted_join(block_members, name_pairs, ["block", "text"], ["voter_id"], "inner")
    )
    right_voters = block_members.withColumnsRenamed(
        {"text": "partner", "voter_id": "other", "household": "other_household"}
    )
    return (
        salted_join(
            left_voters, right_voters, ["block", "partner"], ["voter_id"], "inner"
        )
        .filter(F.col("household") == F.col("other_household"))
        .filter((F.col("distance") > 0) | (F.col("voter_id") < F.col("other")))
        .select(
            F.least("voter_id", "other").alias("voter_id_a"),
            F.greatest("voter_id", "other").alias("voter_id_b"),
            F.col("distance").alias("name_distance"),
        )
    )


def cluster_voters_by_contact(voters: DataFrame) -> DataFrame:
    """Cluster voters linked, directly or transitively, by a shared email or phone number.

    Voters who share a contact form a star graph with the lowest voter id as its hub. Stars are
    linked only by voters who belong to both, so connected components runs on a small graph of hubs.
    """
    contact_values = F.array(
        comparable_email(F.col("email")), comparable_phone(F.col("phone"))
    )
    contacts = voters.select(
        "voter_id", F.explode(contact_values).alias("contact")
    ).dropna()
    contact_groups = with_key_totals(
        contacts,
        ["contact"],
        ["voter_id"],
        detect_hot_keys(contacts, ["contact"]),
        hub=(F.min, F.col("voter_id")),
        sharers=(F.sum, F.lit(1)),
    )
    voter_hubs = materialize(
        contact_groups.filter(F.col("sharers") > 1)
        .groupBy("voter_id")
        .agg(F.min("hub").alias("node"), F.max("hub").alias("other_hub"))
    )
    components = connected_components(voter_hubs, "node", "other_hub")
    clusters = materialize(
        salted_join(voter_hubs, components, ["node"], ["voter_id"], "left").select(
            "voter_id", F.coalesce("root", "node").alias("cluster_id")
        )
    )
    clusters_with_size = _with_group_size(clusters, "cluster_id", "cluster_size")
    return clusters_with_size.select("voter_id", "cluster_id", "cluster_size")


def recount_by_cluster(
    votes: DataFrame, clusters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Recount each candidate's votes, keeping only the earliest vote in each voter cluster."""
    clustered_votes = (
        votes.join(clusters.select("voter_id", "cluster_id"), "voter_id")
        .join(
            broadcast_if_small(candidates.select("candidate_id")),
            "candidate_id",
            "left_semi",
        )
        .withColumn("undated", F.isnull("voting_time"))
    )
    clustered_votes = materialize(clustered_votes)
    earliest_votes = get_first_per_key(
        clustered_votes, ["cluster_id"], ["undated", "voting_time", "voter_id"]
    )
    suspect_votes = clustered_votes.select(
        "candidate_id", F.col("vote").cast("long").alias("suspect")
    ).union(earliest_votes.select("candidate_id", -F.col("vote").cast("long")))
    totals = (
        votes.select("candidate_id", "vote")
        .unionByName(suspect_votes, allowMissingColumns=True)
        .groupBy("candidate_id")
        .agg(F.sum("vote").alias("votes"), F.sum("suspect").alias("suspect_votes"))
    )
    deduplicated_total = F.col("votes") - F.col("suspect_votes")
    return (
        candidates.select(*CANDIDATE_GROUP)
        .join(totals, "candidate_id", "left")
        .fillna(0)
        .select(
            *CANDIDATE_GROUP,
            "votes",
            deduplicated_total.alias("kept_votes"),
            "suspect_votes"
        )
    )
