"""Weight those who voted to match the voter roll's marginals (iterative proportional fitting)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.people import AGE_BANDS, GENDERS, OTHER
from tallyhouse.operators.electorate import count_turnout
from tallyhouse.session import materialize

_BANDS = [*AGE_BANDS, OTHER]
_GENDERS = [*GENDERS, OTHER]
_SHAPE = (len(_BANDS), len(_GENDERS))


def _scaling_factors(targets: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return factors that scale sums to their targets, or 1 for categories with no respondents."""
    return np.divide(targets, sums, out=np.ones_like(sums), where=sums > 0)


def _total(countries: DataFrame, group_values: Column) -> np.ndarray:
    """Sum an array column (one value per age band and gender) element-wise across countries."""
    sums = (
        countries.select(F.posexplode(group_values)).groupBy("pos").sum("col").collect()
    )
    total = np.zeros(_SHAPE)
    for group, value in sums:
        total.flat[group] = value
    return total


def _array_literal(factors: np.ndarray) -> Column:
    return F.expr(
        f"array({', '.join(f'{factor!r}D' for factor in factors.ravel().tolist())})"
    )


def raking_weights(
    voters: DataFrame, votes: DataFrame, num_iterations: int = 25
) -> DataFrame:
    """Compute the respondent weight for each age band, gender and country.

    Each iteration rescales by age band, then gender, then country, so that each category's
    weights sum to its count on the roll. A weight is thus an age-gender factor times a country
    factor. Only the 15 age-gender factors are held on the driver; countries are parsed from
    free text and have unbounded cardinality, so they stay in a DataFrame.
    """
    band_index = F.array_position(F.lit(_BANDS), F.col("age_band")) - 1
    gender_index = F.array_position(F.lit(_GENDERS), F.col("gender")) - 1
    strata = materialize(
        count_turnout(voters, votes, ["age_band", "gender", "country"])
        .withColumnRenamed("voted", "respondents")
        .withColumn("group", (band_index * len(_GENDERS) + gender_index).cast("int"))
    )

    def sum_by_group(col_name: str) -> Column:
        sums = (
            f"sum(if(group = {group}, {col_name}, 0))"
            for group in range(np.prod(_SHAPE))
        )
        return F.expr(f"array({', '.join(sums)})")

    countries = materialize(
        strata.groupBy("country").agg(
            F.sum("registered").alias("size"),
            sum_by_group("registered").alias("on_roll"),
            sum_by_group("respondents").alias("responding"),
        )
    )
    targets = _total(countries, F.col("on_roll"))
    # Respondents per group, weighted by the country factor only.
    group_totals = _total(countries, F.col("responding"))
    factors = np.ones(_SHAPE)
    scaled = countries.withColumn("factor", F.lit(1.0))
    weighted_counts = F.zip_with(
        "responding", "factors", lambda count, factor: count * factor
    )
    weighted_total = F.aggregate(weighted_counts, F.lit(0.0), lambda acc, x: acc + x)
    for _ in range(num_iterations):
        for axis in (1, 0):
            sums = (factors * group_totals).sum(axis, keepdims=True)
            factors = factors * _scaling_factors(targets.sum(axis, keepdims=True), sums)
        scaled = countries.withColumn("factors", _array_literal(factors)).withColumn(
            "factor", F.coalesce(F.try_divide("size", weighted_total), F.lit(1.0))
        )
        group_totals = _total(scaled, F.expr("transform(responding, n -> n * factor)"))

    weight = (F.get(_array_literal(factors), F.col("group")) * F.col("factor")).alias(
        "weight"
    )
    country_factors = scaled.select(F.struct("country").alias("key"), "factor")
    return (
        strata.filter(F.col("respondents") > 0)
        .join(country_factors, F.struct("country") == F.col("key"))
        .select("age_band", "gender", "country", "registered", "respondents", weight)
    )
