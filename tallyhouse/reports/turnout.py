"""Voter turnout reports. Subtotals are computed from pre-aggregated counts, not voter rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.electorate import CITY_COLUMNS, count_turnout


def _build_turnout_aggregates() -> list[Column]:
    registered = F.sum("registered")
    voted = F.sum("voted")
    return [
        registered.alias("registered"),
        voted.alias("voted"),
        (voted / registered).alias("turnout"),
    ]


def turnout_by_region(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Roll up turnout by city, state, country and overall. Missing locations group under null."""
    level_exprs = (
        F.when(F.grouping(name) == 0, name) for name in reversed(CITY_COLUMNS)
    )
    return (
        count_turnout(voters, votes, CITY_COLUMNS)
        .rollup(*CITY_COLUMNS)
        .agg(
            F.coalesce(*level_exprs, F.lit("all")).alias("level"),
            *_build_turnout_aggregates()
        )
        .select("level", *CITY_COLUMNS, "registered", "voted", "turnout")
    )


def compute_turnout_by_age_and_gender(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute turnout by age band and gender, with subtotals for each. Null marks a subtotal."""
    group_cols = ("age_band", "gender")
    return (
        count_turnout(voters, votes, group_cols)
        .cube(*group_cols)
        .agg(*_build_turnout_aggregates())
    )
