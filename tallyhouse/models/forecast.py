"""Forecast each country's hourly ballot counts for the rest of a day, for capacity planning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR, floor_time, interval_seconds, utc_literal
from tallyhouse.operators.electorate import filter_has_location, with_demographics
from tallyhouse.operators.tallies import sum_or_zero
from tallyhouse.session import materialize

# Smoothing weight: above this many ballots, a country's hourly profile outweighs the pooled one.
_POOLED_BALLOTS = 500


def forecast_rest_of_day(
    votes: DataFrame, voters: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ``forecast`` and ``actual`` ballots per country and hour from ``cutoff`` to midnight.

    Previous days give the ratio of each remaining hour's ballots to those cast before the cutoff
    hour. That ratio is applied to today's count so far. With no history, the forecast falls back
    to today's hourly mean. Only data before ``cutoff``, a whole UTC hour, informs the forecast.
    """
    if cutoff.hour == 0 or cutoff != cutoff.replace(minute=0, second=0, microsecond=0):
        raise ValueError("the cutoff must be a full hour after midnight")
    hours = range(cutoff.hour, 24)
    start = F.col("hour_start")
    midnight = utc_literal(cutoff.date())
    hour = F.hour(start)

    def sum_ballots(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    is_today = start.cast("date") == F.lit(cutoff.date())
    countries = materialize(
        votes.dropna(subset="voting_time")
        .join(with_demographics(filter_has_location(voters)), "voter_id")
        .groupBy("country", floor_time(F.col("voting_time"), HOUR).alias("hour_start"))
        .count()
        .groupBy("country")
        .agg(
            sum_ballots((start < midnight) & (hour < cutoff.hour)).alias(
                "usual_so_far"
            ),
            F.array(
                *(sum_ballots((start < midnight) & (hour == h)) for h in hours)
            ).alias("usual"),
            sum_ballots(is_today & (hour < cutoff.hour)).alias("so_far"),
            F.array(*(sum_ballots(is_today & (hour == h)) for h in hours)).alias(
                "actuals"
            ),
            F.min(start).alias("first_hour"),
        )
        .filter(F.col("first_hour") < utc_literal(cutoff))
    )
    pooled_so_far, *pooled_hourly = countries.agg(
        sum_or_zero("usual_so_far"),
        *(F.sum(F.get("usual", i)) for i in range(len(hours)))
    ).first()
    pooled_ratios = [
        count / pooled_so_far if pooled_so_far else 1 / cutoff.hour
        for count in pooled_hourly
    ]

    offset = F.col("ahead")
    ratio = (
        F.get("usual", offset) + _POOLED_BALLOTS * F.get(F.lit(pooled_ratios), offset)
    ) / (F.col("usual_so_far") + _POOLED_BALLOTS)
    return countries.select(
        "*", F.posexplode("actuals").alias("ahead", "actual")
    ).select(
        "country",
        (utc_literal(cutoff) + interval_seconds(HOUR) * offset).alias("hour_start"),
        "actual",
        (F.col("so_far") * ratio).alias("forecast"),
    )
