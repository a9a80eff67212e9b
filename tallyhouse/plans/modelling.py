"""Plans that fit models to the recorded election data."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models import anomalies, classifiers, forecast, linkage, raking
from tallyhouse.models.city_types import city_types
from tallyhouse.operators.profiles import to_voters
from tallyhouse.session import materialize
from tallyhouse.sources.recording import read_tables
from tallyhouse.sources.workspace import Workspace

FORECAST_CUTOFF = datetime(2024, 3, 10, 12)


def turnout_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, save and evaluate a turnout classifier. Return probabilities for the holdout set."""
    out = Workspace(spark, out_dir)
    model_path = out.path(f"models/turnout-{uuid.uuid4().hex}")
    result = classifiers.evaluate_turnout(
        *read_tables(spark, data_dir, "voters", "votes"), model_path
    )
    out.save(
        "turnout_report", result.report.withColumn("model_path", F.lit(model_path))
    )
    return result.scores


def party_choice_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, save and evaluate a party choice classifier. Return predictions for the holdout set."""
    out = Workspace(spark, out_dir)
    model_path = out.path(f"models/party-choice-{uuid.uuid4().hex}")
    input_dfs = read_tables(spark, data_dir, "votes", "voters", "candidates")
    result = classifiers.evaluate_party_choice(*input_dfs, model_path)
    out.save(
        "party_choice_report", result.report.withColumn("model_path", F.lit(model_path))
    )
    return result.scores


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights so those who voted match the roll by age, gender and country."""
    return raking.raking_weights(*read_tables(spark, data_dir, "voters", "votes"))


def city_vote_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster cities by party vote share (k=5), write cluster means and return the assignments."""
    result = city_types(*read_tables(spark, data_dir, "votes", "voters", "candidates"))
    Workspace(spark, out_dir).save("city_types", result.mean_profiles)
    return result.cities


def vote_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly ballot counts per country from the cutoff to midnight."""
    return forecast.forecast_rest_of_day(
        *read_tables(spark, data_dir, "votes", "voters"), cutoff
    )


def city_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by deviation from their neighbours in turnout, vote share and timing."""
    input_dfs = read_tables(spark, data_dir, "votes", "voters", "candidates")
    return anomalies.city_anomaly_scores(*input_dfs)


def probabilistic_voter_linkage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and write per-field record linkage weights and return each registrant's match score."""
    responses, voters = read_tables(spark, data_dir, "voter_responses", "voters")
    # Flattening and comparing in one stage would generate a method over the JVM's size limit.
    registrants = materialize(to_voters(responses)).filter(F.isnull("reason"))
    result = linkage.link_registrants(registrants, voters)
    Workspace(spark, out_dir).save("linkage_weights", result.field_weights)
    return result.matches
