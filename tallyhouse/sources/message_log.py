"""Deduplicated message log that stores one row per topic message, even after redelivery."""

from collections.abc import Iterable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.footprint import (
    BatchKeyStats,
    broadcast_if_small,
    with_ordinal,
)
from tallyhouse.operators.keyed import subtract_distinct
from tallyhouse.schemas import POSITION_COLUMNS
from tallyhouse.session import materialize
from tallyhouse.sources.tables import ParquetTable


def append_unseen(table: ParquetTable, rows: DataFrame, load: str) -> None:
    """Append the ``rows`` not yet in the table. Each needs its message's partition and offset.

    The load name makes batch retries idempotent. This also deduplicates messages redelivered in
    a different batch, such as after a full replay. Duplicates share the original's ``msg_time``,
    so only the matching part of the table is scanned.
    """
    if table.has_load(load):
        return
    rows = with_ordinal(rows, "msg_time")
    if table.load_count():
        table.append(
            subtract_distinct(rows, BatchKeyStats(rows).sharing_ordinals(table.read())),
            load,
        )
    else:
        table.append(rows.distinct(), load)


def filter_new_messages(table: ParquetTable, messages: DataFrame) -> DataFrame:
    """Return the messages not yet in the table, comparing only partition and offset."""
    if not table.load_count():
        return messages
    new_positions = materialize(
        subtract_distinct(messages.select(*POSITION_COLUMNS), table.read())
    )
    return messages.join(
        broadcast_if_small(new_positions), list(POSITION_COLUMNS), "left_semi"
    )


def within_offsets(ranges: Iterable[tuple[int, int, int]]) -> Column:
    """Build a predicate matching any inclusive ``(partition, first offset, last offset)`` range.

    Unlike a filter on ``msg_time``, this allows Parquet data skipping, provided each file holds
    a single partition or partitions with similar offsets.
    """
    predicates = [
        f"msg_partition = {p:d} AND msg_offset BETWEEN {lo:d} AND {hi:d}"
        for p, lo, hi in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


def after_offsets(offsets: Mapping[int, int]) -> Column:
    """Build a predicate for messages past their partition's offset or in an unlisted partition."""
    partitions = sorted(offsets)
    if not partitions:
        return F.lit(True)
    predicates = [
        f"msg_partition = {p:d} AND msg_offset > {offsets[p]:d}" for p in partitions
    ]
    # Express unlisted partitions as ranges: Parquet can skip data on ranges, but not on NOT IN.
    predicates += [
        f"msg_partition < {partitions[0]:d}",
        f"msg_partition > {partitions[-1]:d}",
    ]
    predicates += [
        f"msg_partition BETWEEN {lo + 1} AND {hi - 1}"
        for lo, hi in pairwise(partitions)
        if hi > lo + 1
    ]
    return F.expr(" OR ".join(predicates))
