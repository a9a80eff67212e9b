"""Count the events that follow each row within a time limit, without a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import interval_seconds
from tallyhouse.operators.keyed import SALT, add_salt
from tallyhouse.operators.running import chunk_by_time, with_preceding_totals

# Tie-break order for markers with the same timestamp, making both interval bounds inclusive.
_OPENS, _EVENT, _CLOSES = 0, 1, 2


def count_following_events(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    limit_seconds: int,
    hot: Column | bool = True,
) -> DataFrame:
    """Add ``matches`` and ``first_match`` to each distinct row of ``df``.

    These are the count and earliest timestamp of the events with the same key that occur 0 to
    ``limit_seconds`` after the row, inclusive. A range join would emit every matching pair, which
    is quadratic for a key that is hot on both sides. Instead, each row adds start and end markers
    to its key's timeline, and its count is the difference between the event counts after each.
    """
    start = F.col(time_col)
    endpoints = F.array(
        F.struct(start.alias("_at"), F.lit(_OPENS).alias("_mark")),
        F.struct(
            (start + interval_seconds(limit_seconds)).alias("_at"),
            F.lit(_CLOSES).alias("_mark"),
        ),
    )
    event_counts = events.groupBy(key, start.alias("_at")).agg(
        F.count("*").alias("_events")
    )
    salted_df = add_salt(df.distinct(), df.columns)
    timeline = salted_df.select("*", F.inline(endpoints)).unionByName(
        event_counts.withColumn("_mark", F.lit(_EVENT)), allowMissingColumns=True
    )
    markers = with_preceding_totals(
        timeline,
        [key],
        ["_at", "_mark", SALT],
        chunk_by_time(df.select(F.inline(endpoints)), "_at", "_mark", SALT),
        descending=True,
        hot=hot,
        _later=(F.sum, F.col("_events")),
        _next=(F.min, F.when(F.col("_mark") == _EVENT, F.col("_at"))),
    ).filter(F.col("_mark") != _EVENT)

    following_count = F.coalesce("_later", F.lit(0))
    match_count = F.sum(
        F.when(F.col("_mark") == _OPENS, following_count).otherwise(-following_count)
    )
    return markers.groupBy(*df.columns).agg(
        match_count.alias("matches"),
        F.when(match_count > 0, F.min("_next")).alias("first_match"),
    )
