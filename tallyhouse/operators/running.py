"""Running totals and previous-row lookups over groups too large for one task.

A plain window sorts an entire group in one task, and a group here can be a topic partition or the
whole input. Instead, the sort order is split into ranges called *chunks*. Each chunk is aggregated
to one row, running totals are computed over those rows, and each chunk is then scanned
independently, seeded with the total of the preceding chunks. The input is read twice, so
materialize it if it is expensive to compute.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.checks import any_of
from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.keyed import (
    AggregateSpec,
    get_salt_bucket_count,
    detect_hot_keys,
)

_CHUNK = "_chunk"
_CARRIED = "_carried"
_MAX_BISECTIONS = 13


def chunk_by_offset() -> Column:
    """Assign rows to chunks of 8,192 consecutive offsets. Log offsets have no large gaps."""
    return F.shiftright("msg_offset", 13)


def chunk_by_sequence(df: DataFrame, seq_col: str) -> Column:
    """Assign rows to evenly sized chunks, however sparse or skewed ``seq_col`` is.

    One pass computes approximate quantiles, and each row's chunk is found by binary search.
    """
    num_steps = min(get_salt_bucket_count(df).bit_length(), _MAX_BISECTIONS)
    probabilities = np.arange(1, 1 << num_steps) / (1 << num_steps)
    bounds = F.lit(
        np.array(
            df.approxQuantile(seq_col, probabilities.tolist(), probabilities[0] / 4)
        )
    )

    def bisect_step(index: Column, step: Column) -> Column:
        exceeds_bound = F.get(bounds, index + step - 1) < F.col(seq_col)
        return F.when(exceeds_bound, index + step).otherwise(index)

    return F.aggregate(
        F.lit([1 << step for step in reversed(range(num_steps))]), F.lit(0), bisect_step
    )


def chunk_by_time(df: DataFrame, time_col: str, *tiebreakers: Column | str) -> Column:
    """Assign rows to roughly 8-second chunks, splitting hot ones by timestamp and ``tiebreakers``."""
    time_bucket = F.shiftright(epoch_micros(F.col(time_col)), 23)
    return F.struct(
        time_bucket,
        F.when(detect_hot_keys(df, [time_bucket]), F.struct(time_col, *tiebreakers)),
    )


def chunk_by_arrival(messages: DataFrame) -> Column:
    """Assign messages to chunks in arrival order, even when many share the same timestamp."""
    return chunk_by_time(messages, "msg_time", "msg_partition", chunk_by_offset())


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    chunk: Column,
    descending: bool = False,
    hot: Column | bool = True,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, or null if there are none.

    ``chunk`` must be non-decreasing in ``order_cols``. With ``descending``, the order is reversed,
    so the aggregates cover the following rows. Null is treated as a regular key value.
    If ``hot`` is a predicate from ``detect_hot_keys``, only the matching keys are chunked.
    """
    direction = F.desc if descending else F.asc
    preceding_frame = (Window.unboundedPreceding, -1)
    inter_chunk_window = (
        Window.partitionBy(*keys)
        .orderBy(direction(_CHUNK))
        .rowsBetween(*preceding_frame)
    )
    intra_chunk_window = (
        Window.partitionBy(*keys, _CHUNK)
        .orderBy(F.desc(_CARRIED), *map(direction, order_cols))
        .rowsBetween(*preceding_frame)
    )
    agg_inputs = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    chunked_df = df.withColumns(
        {_CHUNK: F.when(F.lit(hot), chunk), _CARRIED: F.lit(False), **agg_inputs}
    )
    prefix_totals = (
        chunked_df.filter(F.lit(hot))
        .groupBy(*keys, _CHUNK)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(inter_chunk_window) for name, expr in agg_exprs.items()}
        )
        .filter(any_of(F.col(name).isNotNull() for name in aggregates))
        .withColumn(_CARRIED, F.lit(True))
    )
    return (
        chunked_df.unionByName(prefix_totals, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(intra_chunk_window) for name, expr in agg_exprs.items()}
        )
        .filter(~F.col(_CARRIED))
        .drop(_CHUNK, _CARRIED)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    chunk: Column,
    value_cols: Sequence[str],
    hot: Column | bool = True,
) -> DataFrame:
    """Add a ``previous`` struct with the ``order_cols`` and ``value_cols`` of the key's prior row.

    The struct is null for the first row of each key.
    """
    return with_preceding_totals(
        df,
        keys,
        order_cols,
        chunk,
        hot=hot,
        previous=(F.max, F.struct(*order_cols, *value_cols)),
    )
