"""Reports on the tally topics, which are changelogs of cumulative totals.

A group's current total comes from its latest message. Totals are cumulative and can decrease, so
neither their sum nor their maximum is correct. Functions that compare topics require a ``topic``
column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR, floor_time, interval_seconds
from tallyhouse.operators.keyed import get_last_per_key
from tallyhouse.operators.messages import decode
from tallyhouse.operators.running import chunk_by_arrival, with_previous
from tallyhouse.schemas import (
    ARRIVAL_ORDER,
    CANDIDATE_GROUP,
    CANDIDATE_TALLY_TOPIC,
    GENDER_GROUP,
    GENDER_TALLY_TOPIC,
    POSITION_COLUMNS,
    TALLY,
)
from tallyhouse.session import materialize


def _decode_totals(messages: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        decode(messages, TALLY)
        .filter("readable")
        .select(*group_cols, "votes", *ARRIVAL_ORDER)
    )


def get_latest_totals(messages: DataFrame) -> DataFrame:
    """Return the latest published total for each group in a single tally topic."""
    return get_last_per_key(
        _decode_totals(messages, GENDER_GROUP), GENDER_GROUP, ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def index_standings(documents: DataFrame) -> DataFrame:
    """Return each candidate's latest document with a non-null total, ranked by votes.

    A renamed candidate appears once, under the name in that document. Ties share a ``standing``.
    """
    output_cols = ("candidate_id", "candidate_name", "party", "votes")
    valid_docs = documents.dropna(subset=["candidate_id", "votes"]).select(
        *output_cols, "doc_id", *ARRIVAL_ORDER
    )
    return get_last_per_key(valid_docs, ["candidate_id"], ARRIVAL_ORDER).select(
        *output_cols,
        F.rank().over(Window.orderBy(F.desc("votes"))).alias("standing"),
        "doc_id",
        F.col("msg_time").alias("updated_at"),
    )


def summarize_current_totals(messages: DataFrame) -> DataFrame:
    """Return the latest total, its publish time and the update count for each topic and group."""
    group_cols = ("topic", *GENDER_GROUP)
    return (
        _decode_totals(messages, group_cols)
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.max_by("votes", F.struct(*ARRIVAL_ORDER)).alias("votes"),
            F.max("msg_time").alias("updated_at"),
            F.count("*").alias("updates"),
        )
    )


def compute_total_deltas(messages: DataFrame) -> DataFrame:
    """Compute deltas between consecutive candidate totals, flagging decreases as ``went_back``."""
    totals = materialize(
        _decode_totals(messages, CANDIDATE_GROUP).dropna(subset="votes").distinct()
    )
    votes = F.col("votes")
    previous_votes = F.col("previous.votes")
    lagged = with_previous(
        totals, CANDIDATE_GROUP, ARRIVAL_ORDER, chunk_by_arrival(totals), ["votes"]
    )
    return lagged.select(
        *POSITION_COLUMNS,
        "msg_time",
        *CANDIDATE_GROUP,
        votes,
        (votes - F.coalesce(previous_votes, F.lit(0))).alias("delta"),
        F.coalesce(votes < previous_votes, F.lit(False)).alias("went_back"),
    )


def compute_hourly_snapshots(messages: DataFrame) -> DataFrame:
    """Return a snapshot of the candidate tally at the end of each hour that had an update."""
    totals = _decode_totals(messages, CANDIDATE_GROUP).dropna(
        subset=["candidate_id", "votes"]
    )
    hourly_updates = totals.withColumn(
        "as_of", floor_time(F.col("msg_time"), HOUR) + interval_seconds(HOUR)
    )
    latest_per_hour = materialize(
        get_last_per_key(hourly_updates, [*CANDIDATE_GROUP, "as_of"], ARRIVAL_ORDER)
    )
    hours = latest_per_hour.select("as_of").distinct()
    hours = hours.withColumns(
        {
            "hour": F.row_number().over(Window.orderBy("as_of")),
            "last_hour": F.count("*").over(Window.partitionBy()).cast("int"),
        }
    )
    next_update = F.lead("hour").over(
        Window.partitionBy(*CANDIDATE_GROUP).orderBy("hour")
    )
    rank_window = Window.partitionBy("as_of").orderBy(F.desc("votes"))
    return (
        latest_per_hour.join(hours, "as_of")
        .withColumn(
            "stands_for", F.sequence("hour", F.coalesce(next_update - 1, "last_hour"))
        )
        .select(
            *CANDIDATE_GROUP, "votes", "msg_time", F.explode("stands_for").alias("hour")
        )
        .join(hours, "hour")
        .select(
            "as_of",
            *CANDIDATE_GROUP,
            "votes",
            F.col("msg_time").alias("updated_at"),
            F.rank().over(rank_window).alias("standing"),
        )
    )


def compare_tallies(messages: DataFrame) -> DataFrame:
    """Compare each candidate's current total with the sum of their current totals by gender."""
    topic = F.col("topic")
    group_cols = ("topic", *GENDER_GROUP)
    totals = (
        _decode_totals(
            messages.filter(topic.isin(CANDIDATE_TALLY_TOPIC, GENDER_TALLY_TOPIC)),
            group_cols,
        )
        .dropna(subset=["candidate_id", "votes"])
        .withColumn(
            "voter_gender", F.when(topic == GENDER_TALLY_TOPIC, F.col("voter_gender"))
        )
    )
    return (
        get_last_per_key(totals, group_cols, ARRIVAL_ORDER)
        .groupBy(*CANDIDATE_GROUP)
        .agg(
            F.sum(F.when(topic == CANDIDATE_TALLY_TOPIC, F.col("votes"))).alias(
                "candidate_total"
            ),
            F.sum(F.when(topic == GENDER_TALLY_TOPIC, F.col("votes"))).alias(
                "gender_total"
            ),
        )
        .withColumn("difference", F.col("candidate_total") - F.col("gender_total"))
        .withColumn("agrees", F.col("difference").eqNullSafe(0))
    )
