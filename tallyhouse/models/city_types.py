"""K-means clustering of cities by party vote share."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.electorate import (
    CITY_COLUMNS,
    count_ballots,
    filter_has_location,
)
from tallyhouse.session import materialize, run_concurrently

# K-means always converges, so the iteration limit is effectively disabled.
_UNLIMITED = 2**31 - 1


@dataclass(frozen=True)
class CityClusters:
    """Cluster assignments per city, and each party's mean vote share per cluster."""

    cities: DataFrame
    mean_profiles: DataFrame


def city_types(
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    num_clusters: int = 5,
    min_ballots: int = 5,
    num_runs: int = 8,
) -> CityClusters:
    """Cluster cities with at least ``min_ballots``, weighting them equally regardless of size.

    K-means can converge to a poor local optimum, so ``num_runs`` seeded fits run concurrently.
    """
    party_candidates = candidates.dropna(subset="party")
    parties = sorted(
        row.party for row in party_candidates.select("party").distinct().collect()
    )
    total_ballots = F.sum("ballots")
    shares = (
        F.sum(F.when(F.col("party") == party, F.col("ballots")).otherwise(0))
        / total_ballots
        for party in parties
    )
    profiles = materialize(
        count_ballots(
            votes, filter_has_location(voters), party_candidates, CITY_COLUMNS
        )
        .groupBy(*CITY_COLUMNS)
        .agg(
            total_ballots.alias("ballots"),
            F.array(*shares).cast("array<double>").alias("profile"),
        )
        .filter(F.col("ballots") >= min_ballots)
        .sortWithinPartitions(*CITY_COLUMNS)
    )
    assigned = _assign_clusters(profiles, num_clusters, num_runs)

    centroids = assigned.groupBy("cluster_no").agg(
        F.array(*(F.avg(F.get("profile", i)) for i in range(len(parties))))
        .cast("array<double>")
        .alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    mean_by_party = F.map_from_arrays(F.lit(parties).cast("array<string>"), "mean")
    return CityClusters(
        assigned.join(F.broadcast(centroids), "cluster_no").select(
            *CITY_COLUMNS, "ballots", "cluster_no", distance.alias("distance")
        ),
        centroids.select(
            "cluster_no", F.explode(mean_by_party).alias("party", "share")
        ),
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=_UNLIMITED, tol=1e-12, solver="row"
        )
        return kmeans.setPredictionCol("cluster_no").fit(points)

    models = run_concurrently(
        profiles.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return best_model.transform(points).drop("features")
