"""Keep the voter roll and the voters topic in sync."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.checks import first_failure_reason, too_long
from tallyhouse.functions.times import utc_literal
from tallyhouse.operators.keyed import detect_hot_keys
from tallyhouse.operators.messages import decode, encode_voters
from tallyhouse.operators.running import (
    chunk_by_arrival,
    with_preceding_totals,
    with_previous,
)
from tallyhouse.schemas import ARRIVAL_ORDER, ROLL, VOTER, VOTER_DETAILS
from tallyhouse.session import cached, materialize
from tallyhouse.sources.message_log import append_unseen
from tallyhouse.sources.tables import ParquetTable, Table, new_load_name
from tallyhouse.sources.topics import Topic


def publish_roll(voters: DataFrame, topic: Topic) -> None:
    """Publish every voter who has no message yet, to backfill a new or deleted voters topic."""
    published_df = topic.read().select(F.col("msg_key").alias("voter_id")).distinct()
    topic.publish(
        encode_voters(voters.join(published_df, "voter_id", "left_anti")),
        new_load_name(),
    )


def upsert_roll(
    messages: DataFrame,
    roll: Table,
    rejects_table: ParquetTable,
    baseline: DataFrame | None = None,
) -> None:
    """Upsert each voter's latest valid message into the roll, replacing the entire row.

    Rows are never deleted. If the roll declares an ``outcome`` column, it is set to 'inserted',
    'updated' or 'unchanged' relative to ``baseline``, which defaults to the roll's previous state.
    """
    reason = first_failure_reason(
        unreadable=~F.col("readable"),
        no_id=F.col("voter_id").isNull(),
        too_long=too_long(ROLL),
    )
    validated_df = decode(messages, VOTER).select(
        *ARRIVAL_ORDER, *VOTER.names, reason.alias("reason")
    )
    roll.create()
    with cached(validated_df):
        append_unseen(
            rejects_table,
            validated_df.filter(F.col("reason").isNotNull()),
            new_load_name(),
        )
        roll.replace(
            _apply_latest_updates(
                roll.read(), validated_df.filter(F.isnull("reason")), baseline
            )
        )


def _apply_latest_updates(
    voters: DataFrame, updates: DataFrame, baseline: DataFrame | None
) -> DataFrame:
    details = F.struct(*VOTER_DETAILS)
    latest_df = updates.groupBy("voter_id").agg(
        F.max_by(details, F.struct(*ARRIVAL_ORDER)).alias("new")
    )
    state_dfs = [voters.select("voter_id", details.alias("stored")), latest_df]
    if baseline is not None:
        state_dfs.append(baseline.select("voter_id", details.alias("original")))
    merged_df = reduce(
        lambda left, right: left.join(right, "voter_id", "full"), state_dfs
    )
    previous = F.col("stored" if baseline is None else "original")
    current = F.coalesce("new", "stored", previous)
    outcome = (
        F.when(previous.isNull(), "inserted")
        .when(current != previous, "updated")
        .otherwise("unchanged")
    )
    return merged_df.select(
        "voter_id", current.alias("details"), outcome.alias("outcome")
    ).select("voter_id", "details.*", "outcome")


def build_change_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from the voters topic, with a validity interval per version.

    A message starts a new version if its details differ from the voter's previous message.
    """
    details = F.struct(*VOTER_DETAILS).alias("details")
    voters_df = decode(messages, VOTER).dropna(subset="voter_id")
    events_df = materialize(
        voters_df.select("voter_id", *ARRIVAL_ORDER, details).distinct()
    )
    window_args = (["voter_id"], ARRIVAL_ORDER, chunk_by_arrival(events_df))
    hot_keys = detect_hot_keys(events_df, ["voter_id"])
    changes_df = materialize(
        with_previous(events_df, *window_args, ["details"], hot_keys)
        .filter(~F.col("details").eqNullSafe(F.col("previous.details")))
        .drop("previous")
    )
    numbered_df = with_preceding_totals(
        changes_df, *window_args, hot=hot_keys, older=(F.sum, F.lit(1))
    )
    history_df = with_preceding_totals(
        numbered_df,
        *window_args,
        descending=True,
        hot=hot_keys,
        valid_to=(F.min, F.col("msg_time"))
    )
    return history_df.select(
        "voter_id",
        "details.*",
        (F.coalesce("older", F.lit(0)) + 1).cast("int").alias("version"),
        F.col("msg_time").alias("valid_from"),
        "valid_to",
    )


def roll_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each voter's version valid at ``as_of`` (UTC) from ``build_change_history`` output."""
    still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > utc_literal(as_of))
    return history.filter((F.col("valid_from") <= utc_literal(as_of)) & still_valid)
