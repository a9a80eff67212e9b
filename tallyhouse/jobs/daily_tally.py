"""Incrementally maintain a tally per vote date and candidate, with one load per arrival date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallyhouse.operators.messages import decode_votes
from tallyhouse.operators.tallies import sum_or_zero
from tallyhouse.schemas import LONG, TEXT, record
from tallyhouse.session import materialize
from tallyhouse.sources.message_log import within_offsets
from tallyhouse.sources.tables import Table

DAILY_TALLY = record(
    vote_date=DateType(),
    candidate_id=TEXT,
    messages=LONG,
    votes=LONG,
    last_load_date=DateType(),
)


def _arrival_date() -> Column:
    return F.col("msg_time").cast("date")


@dataclass(frozen=True)
class ArrivalDay:
    """Current message count and per-partition offset ranges for one arrival date."""

    day: date
    messages: int
    offsets: Sequence[tuple[int, int, int]]

    @property
    def load(self) -> str:
        """The load name for this day, which changes when more messages arrive."""
        return f"{self.day}-{self.messages}"


def list_arrival_days(messages: DataFrame) -> list[ArrivalDay]:
    """Return the arrival days in ascending order, without reading message payloads."""
    offsets = F.struct("msg_partition", F.min("msg_offset"), F.max("msg_offset"))
    days = (
        messages.groupBy(_arrival_date().alias("day"), "msg_partition")
        .agg(F.count("*").alias("messages"), offsets.alias("offsets"))
        .groupBy("day")
        .agg(F.sum("messages"), F.collect_list("offsets"))
    )
    return [ArrivalDay(*row) for row in sorted(days.collect())]


def load_days(
    messages: DataFrame, increments: Table, summary: Table, days: Sequence[ArrivalDay]
) -> list[date]:
    """Merge the messages for ``days`` into ``summary``. Both tables use the ``DAILY_TALLY`` schema.

    Late-arriving messages update the totals for their original vote date. ``increments`` stores
    each arrival day's contribution, so a partially loaded day is recomputed when it gains messages.
    Other loaded days are skipped, even if their messages have started to expire. A multi-day
    backfill reads the messages only once. Returns the dates that were loaded.
    """
    loaded_counts = dict(
        increments.read().groupBy("last_load_date").sum("messages").collect()
    )
    unexpired_days = [
        day for day in days if day.messages >= loaded_counts.get(day.day, 0)
    ]
    pending = [day for day in unexpired_days if not summary.has_load(day.load)]
    if not pending:
        return []
    batch = messages.filter(
        within_offsets(span for day in pending for span in day.offsets)
    )
    new_increments = materialize(
        decode_votes(batch, "candidate_id", "voting_time", "vote")
        .groupBy(
            F.col("voting_time").cast("date").alias("vote_date"),
            "candidate_id",
            _arrival_date().alias("last_load_date"),
        )
        .agg(F.count("*").alias("messages"), sum_or_zero("vote").alias("votes"))
    )
    for day in pending:
        is_load_day = F.col("last_load_date") == day.day
        increments.replace(
            increments.read()
            .filter(~is_load_day)
            .unionByName(new_increments.filter(is_load_day)),
            day.load,
        )
        summary.replace(_aggregate_increments(increments.read()), day.load)
    return [day.day for day in pending]


def _aggregate_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy("vote_date", "candidate_id").agg(
        F.sum("messages").alias("messages"),
        F.sum("votes").alias("votes"),
        F.max("last_load_date").alias("last_load_date"),
    )
