"""Rank cities for review by how far their voting deviates from the rest of their state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.electorate import (
    CITY_COLUMNS,
    STATE_COLUMNS,
    filter_has_location,
    with_demographics,
)
from tallyhouse.operators.running import with_preceding_totals
from tallyhouse.operators.tallies import sum_or_zero
from tallyhouse.session import materialize

ASPECTS = ("turnout", "split", "timing")

_HOURS_PER_PART_OF_DAY = 6

# Below this sample size, noise masks the real variation between cities. Smaller samples are used
# to estimate overdispersion only if there are no larger ones.
_MIN_INFORMATIVE_SIZE = 30


def _count_observations(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count voters per city, aspect, stratum and outcome. Turnout is stratified by age band."""
    part_of_day = F.floor(F.hour("voting_time") / _HOURS_PER_PART_OF_DAY)
    counts = (
        with_demographics(filter_has_location(voters))
        .join(votes.withColumn("cast", F.lit(True)), "voter_id", "left")
        .groupBy(
            *CITY_COLUMNS,
            "age_band",
            "cast",
            "candidate_id",
            part_of_day.alias("part_of_day"),
        )
        .count()
        .join(candidates.select("candidate_id", "party"), "candidate_id", "left")
    )

    def build_aspect(name: str, outcome: Column, stratum: Column) -> Column:
        return F.struct(
            F.lit(name).alias("aspect"),
            stratum.alias("stratum"),
            outcome.cast("string").alias("outcome"),
        )

    aspects = F.array(
        build_aspect("turnout", F.isnotnull("cast"), F.col("age_band")),
        build_aspect("split", F.col("party"), F.lit("")),
        build_aspect("timing", F.col("part_of_day"), F.lit("")),
    )
    return (
        counts.select(*CITY_COLUMNS, "count", F.inline(aspects))
        .dropna(subset="outcome")
        .groupBy(*CITY_COLUMNS, "aspect", "stratum", "outcome")
        .agg(F.sum("count").alias("observed"))
    )


def _chi_squares(observations: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square per city, aspect and stratum against the rest of the state.

    In this form of the statistic, outcomes with a zero count contribute nothing and need no row.
    """
    partition_cols = (*STATE_COLUMNS, "aspect", "stratum")
    observed = F.col("observed")
    outcome_total = F.sum(observed).over(Window.partitionBy(*partition_cols, "outcome"))
    state_window = Window.partitionBy(*partition_cols)
    n_city = F.sum(observed).cast("double")
    n_state = F.max("total").cast("double")
    deviation = (
        F.sum(observed / F.col("in_state") * observed) - n_city * n_city / n_state
    )
    return (
        observations.withColumns(
            {"in_state": outcome_total, "total": F.sum(observed).over(state_window)}
        )
        .withColumn(
            "outcomes", F.round(F.sum(observed / F.col("in_state")).over(state_window))
        )
        .groupBy(*partition_cols, "city")
        .agg(
            F.sum(observed).alias("size"),
            sum_or_zero(F.when(F.col("outcome") == "true", observed)).alias("yes"),
            F.try_divide(
                deviation * n_state * n_state, n_city * (n_state - n_city)
            ).alias("statistic"),
            F.when(n_city < n_state, F.max("outcomes") - 1).alias("freedom"),
        )
    )


def _adjust_for_overdispersion(chi_squares: DataFrame) -> DataFrame:
    """Scale down each statistic by the estimated overdispersion between cities.

    Cities vary by more than sampling noise, so an unadjusted test would flag only the largest.
    Overdispersion (Williams, 1982) is estimated with a median, which is robust to the anomalies.
    """
    statistic = F.col("statistic")
    size = F.col("size")
    excess = (F.try_divide(statistic, "freedom") - 1) / size
    large_sample_median = F.percentile_approx(
        F.when(size >= _MIN_INFORMATIVE_SIZE, excess), 0.5
    )
    median = F.coalesce(large_sample_median, F.percentile_approx(excess, 0.5))
    dispersion = chi_squares.groupBy("aspect").agg(
        F.greatest(median, F.lit(0.0)).alias("usual")
    )
    with_dispersion = chi_squares.join(F.broadcast(dispersion), "aspect")
    return with_dispersion.withColumn(
        "statistic", statistic / (1 + F.col("usual") * size)
    )


def _z_score(condition: Column) -> Column:
    """Aggregate the chi-squares of matching rows into a z-score (Wilson and Hilferty, 1931)."""
    statistic = F.greatest(F.sum(F.when(condition, F.col("statistic"))), F.lit(0.0))
    dof = F.sum(F.when(condition, F.col("freedom")))
    variance = 2 / (9 * dof)
    score = (F.cbrt(F.round(statistic / dof, 9)) - 1 + variance) / F.sqrt(variance)
    return F.when(dof > 0, F.round(score, 6)).otherwise(0.0)


def city_anomaly_scores(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Score each city's turnout, party split and voting times against the rest of its state.

    Scores are z-scores adjusted for city size, so no city ranks highly just for being small and
    noisy, or large. Scores above 3 or 4 warrant review. A city that is the only one in its state
    scores 0. ``review_rank`` 1 has the highest combined ``anomaly_score``.
    """
    is_turnout = F.col("aspect") == "turnout"
    chi_squares = materialize(
        _chi_squares(_count_observations(votes, voters, candidates))
    )
    scored = materialize(
        _adjust_for_overdispersion(chi_squares)
        .groupBy(*CITY_COLUMNS)
        .agg(
            F.sum(F.when(is_turnout, F.col("size"))).alias("registered"),
            F.sum(F.when(is_turnout, F.col("yes"))).alias("voted"),
            *(
                _z_score(F.col("aspect") == name).alias(f"{name}_score")
                for name in ASPECTS
            ),
            _z_score(F.lit(True)).alias("anomaly_score"),
        )
    )
    ranked = with_preceding_totals(
        scored,
        [],
        ["anomaly_score", *CITY_COLUMNS],
        F.floor(F.col("anomaly_score") * 100),
        descending=True,
        review_rank=(F.sum, F.lit(1)),
    )
    return ranked.withColumn("review_rank", F.coalesce("review_rank", F.lit(0)) + 1)
