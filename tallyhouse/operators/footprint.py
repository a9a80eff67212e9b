"""Prune a large stored table to the rows relevant to a single batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.keyed import detect_hot_keys, salted_join
from tallyhouse.schemas import TIME

BROADCAST_BYTES = 32 * 1024 * 1024
ORDINAL = "ordinal"

# Maximum number of keys in an IN filter, which Parquet and databases can evaluate using indexes.
MAX_LISTED_KEYS = 500

_ROW_OVERHEAD_BYTES = 32


def _estimate_broadcast_bytes(content: Column) -> Column:
    """Return an aggregate that estimates the broadcast size of a string column in bytes."""
    return F.coalesce(F.sum(F.octet_length(content) + _ROW_OVERHEAD_BYTES), F.lit(0))


def _fits_broadcast(df: DataFrame) -> bool:
    return (
        df.agg(_estimate_broadcast_bytes(F.to_json(F.struct("*")))).first()[0]
        <= BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if its estimated size is within the limit.

    Spark would also choose a broadcast join, but only after shuffling the other side.
    """
    return F.broadcast(df) if _fits_broadcast(df) else df


def broadcast_or_salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``left`` with a materialized ``right`` of any size."""
    if _fits_broadcast(right):
        return left.join(F.broadcast(right), key, how)
    return salted_join(left, right, [key], spread, how, detect_hot_keys(left, [key]))


def ordinal(df: DataFrame, order_col: str) -> Column:
    """Return ``order_col`` as a number, converting timestamps to epoch microseconds.

    Spark can skip Parquet row groups using min/max statistics for numeric columns, but not for
    ``TIMESTAMP_NTZ``.
    """
    return (
        epoch_micros(F.col(order_col))
        if df.schema[order_col].dataType == TIME
        else F.col(order_col)
    )


def with_ordinal(df: DataFrame, order_col: str) -> DataFrame:
    """Add an ``ORDINAL`` column derived from ``order_col``."""
    return df.withColumn(ORDINAL, ordinal(df, order_col))


class BatchKeyStats:
    """A batch's row count, key size and ``ORDINAL`` range, computed in a single pass.

    Joining a micro-batch directly to its history would shuffle the full history on every batch.
    Pruning keeps a superset of the relevant rows, so it never changes the result.
    """

    def __init__(self, batch_df: DataFrame, key: str | None = None):
        self._batch, self._key = batch_df, key
        agg_exprs = [F.count("*").alias("rows")]
        if key:
            agg_exprs.append(_estimate_broadcast_bytes(F.col(key)).alias("key_bytes"))
        if ORDINAL in batch_df.columns:
            agg_exprs += [
                F.min(ORDINAL).alias("least"),
                F.max(ORDINAL).alias("greatest"),
            ]
        self._measured = batch_df.agg(*agg_exprs).first()

    @property
    def few_keys(self) -> bool:
        """Whether the batch's keys, including duplicates, are small enough to broadcast."""
        return self._measured.key_bytes <= BROADCAST_BYTES

    def keys(self) -> DataFrame:
        """Return the batch's non-null keys, with a broadcast hint if they are small enough."""
        keys_df = self._batch.select(self._key).dropna()
        return F.broadcast(keys_df) if self.few_keys else keys_df

    def sharing_keys(self, stored_df: DataFrame) -> DataFrame:
        """Filter to the batch's keys during the scan, if they are small enough to broadcast."""
        if self.few_keys and self._measured.rows <= MAX_LISTED_KEYS:
            key_values = [key for (key,) in self.keys().collect()]
            return stored_df.filter(F.col(self._key).isin(key_values))
        return (
            stored_df.join(self.keys(), self._key, "left_semi")
            if self.few_keys
            else stored_df
        )

    def overlapping(
        self, stored_df: DataFrame, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Filter to the batch's ``ORDINAL`` range, extended by ``before`` and ``after``."""
        min_ordinal = self._measured.least
        max_ordinal = self._measured.greatest
        if min_ordinal is None:
            return stored_df.filter(F.lit(False))
        return stored_df.filter(
            F.col(ORDINAL).between(min_ordinal - before, max_ordinal + after)
        )

    def sharing_ordinals(self, stored_df: DataFrame) -> DataFrame:
        """Apply ``overlapping``, then semi-join on ``ORDINAL`` if the batch is small enough.

        The semi-join prevents a single old row from pulling in all subsequent history.
        """
        in_range_df = self.overlapping(stored_df)
        if self._measured.rows * _ROW_OVERHEAD_BYTES > BROADCAST_BYTES:
            return in_range_df
        return in_range_df.join(
            F.broadcast(self._batch.select(ORDINAL)), ORDINAL, "left_semi"
        )
