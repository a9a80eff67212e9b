"""Test the models against holdout data, reference implementations and injected effects."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import anomalies, classifiers, forecast, linkage
from tallyhouse.plans import modelling
from tallyhouse.schemas import CANDIDATE, LONG, VOTE, VOTER, record
from tallyhouse.sources.recording import read_tables
from tests.compare import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.rows import time_after_open, make_df

HOLDOUT_CONDITION = "md5(voter_id)[1] IN ('0', '1', '2')"


@pytest.fixture
def large(recordings) -> str:
    return str(recordings / "sf0.1")


def log_loss(predictions) -> float:
    return np.mean(
        [-math.log(prob if voted else 1 - prob) for _, voted, prob in predictions]
    )


def test_turnout_model_beats_age_band_baseline(spark, large, out):
    baseline = fetch_sql_rows(
        large,
        f"""SELECT voter_id, has_voted,
            avg(has_voted::INT) FILTER (NOT {HOLDOUT_CONDITION}) OVER (PARTITION BY age_band)
        FROM roll QUALIFY {HOLDOUT_CONDITION}""",
    )
    scores = modelling.turnout_model(spark, large, out.path("")).collect()
    assert_same_rows([row[:2] for row in scores], [row[:2] for row in baseline])
    assert log_loss(scores) < log_loss(baseline)
    assert abs(np.mean([row.probability - row.voted for row in scores])) < 0.02
    report = out.table("turnout_report").read().first()
    assert report.log_loss == pytest.approx(log_loss(scores))
    assert report.baseline_log_loss == pytest.approx(log_loss(baseline))


def test_holdout_labels_do_not_leak_into_scores(spark, odd_election, out):
    voters, votes = read_tables(spark, odd_election, "voters", "votes")
    train_votes = votes.filter(F.md5("voter_id") >= "3")
    full_scores, train_only_scores = (
        collect_sorted_rows(
            classifiers.evaluate_turnout(voters, ledger, out.path(name)).scores.drop(
                "voted"
            )
        )
        for name, ledger in (("all", votes), ("without", train_votes))
    )
    assert dict(full_scores) == pytest.approx(dict(train_only_scores), abs=2e-6)
    assert len(full_scores) == len(
        fetch_sql_rows(odd_election, f"SELECT 1 FROM voters WHERE {HOLDOUT_CONDITION}")
    )
    assert all(0 < prob < 1 for _, prob in full_scores)


def test_turnout_probability_is_small_but_nonzero_without_votes(
    spark, odd_election, out
):
    (voters,) = read_tables(spark, odd_election, "voters")
    scores = classifiers.evaluate_turnout(
        voters, make_df(spark, VOTE, []), out.path("model")
    ).scores
    assert all(0 < row.probability < 0.05 for row in scores.collect())


def test_party_model_beats_per_state_majority_class_baseline(spark, large, out):
    query = f"""SELECT voter_id, party, country, state, {HOLDOUT_CONDITION}
        FROM known_votes WHERE party IS NOT NULL"""
    overall_counts = Counter()
    counts_by_state = defaultdict(Counter)
    holdout_rows = []
    for voter_id, party, *state, is_holdout in fetch_sql_rows(large, query):
        if is_holdout:
            holdout_rows.append((voter_id, party, tuple(state)))
        else:
            overall_counts[party] += 1
            counts_by_state[tuple(state)][party] += 1
    counts_by_state.pop((None, None))

    def get_most_common_party(state) -> str:
        counts = counts_by_state.get(state, overall_counts)
        return min(counts, key=lambda party: (-counts[party], party))

    scores = modelling.party_choice_model(spark, large, out.path("")).collect()
    assert_same_rows([row[:2] for row in scores], [row[:2] for row in holdout_rows])
    accuracy = np.mean([row.party == row.predicted_party for row in scores])
    baseline = np.mean(
        [party == get_most_common_party(state) for _, party, state in holdout_rows]
    )
    assert accuracy > baseline
    report = out.table("party_choice_report").read().first()
    assert (report.accuracy, report.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )


def test_party_model_scores_edge_case_voters(spark, odd_election):
    query = f"SELECT voter_id, party FROM known_votes WHERE party IS NOT NULL AND {HOLDOUT_CONDITION}"
    scores = modelling.party_choice_model(spark, odd_election).collect()
    assert_same_rows([row[:2] for row in scores], fetch_sql_rows(odd_election, query))
    assert {row.predicted_party for row in scores} <= {"Harbour", "Meadow", ""}
    assert all(0 < row.confidence <= 1 for row in scores)


def test_raking_weights_match_reference_implementation(spark, data):
    query = """SELECT age_band, gender, country, count(*), count(*) FILTER (has_voted)
        FROM roll GROUP BY ALL"""
    cells = fetch_sql_rows(data, query)
    weights = {cell: 1.0 for cell in cells if cell[4]}
    for dim in [0, 1, 2] * 25:
        targets, sums = Counter(), Counter()
        for cell in cells:
            targets[cell[dim]] += cell[3]
            sums[cell[dim]] += cell[4] * weights.get(cell, 0)
        weights = {
            c: weight * targets[c[dim]] / sums[c[dim]] for c, weight in weights.items()
        }
    expected = [(*cell, weight) for cell, weight in weights.items()]
    assert_same_rows(modelling.raking_weights(spark, data).collect(), expected)


def kmeans_cost(points: np.ndarray, k: int, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), k, replace=False
    )
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_city_cluster_cost_is_close_to_best_of_ten_kmeans_runs(spark, data, out):
    query = """SELECT country, state, city, list(party) FROM known_votes
        WHERE party IS NOT NULL AND city IS NOT NULL GROUP BY ALL HAVING count(*) >= 5"""
    votes_by_city = {row[:3]: row[3] for row in fetch_sql_rows(data, query)}
    cities = modelling.city_vote_clusters(spark, data, out.path("")).collect()
    assert_same_rows(
        [row[:4] for row in cities], [(*k, len(v)) for k, v in votes_by_city.items()]
    )

    parties = sorted(
        {party for city_votes in votes_by_city.values() for party in city_votes}
    )
    counts = np.array(
        [[votes_by_city[row[:3]].count(party) for party in parties] for row in cities]
    )
    points = counts / counts.sum(axis=1, keepdims=True)
    cluster_ids, labels = np.unique(
        [row.cluster_no for row in cities], return_inverse=True
    )
    assert set(cluster_ids) <= set(range(5)) and len(cluster_ids) == min(
        5, len(np.unique(points, axis=0))
    )
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(cities)), labels]
    assert [row.distance for row in cities] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    best_cost = min(kmeans_cost(points, len(cluster_ids), seed) for seed in range(10))
    assert (assigned_distances**2).sum() <= 1.1 * best_cost + 1e-9
    share_totals = out.table("city_types").read().groupBy("cluster_no").sum("share")
    assert dict(share_totals.collect()) == pytest.approx(
        dict.fromkeys(cluster_ids, 1.0)
    )


def test_forecast_beats_previous_day_baseline(spark, large):
    query = """SELECT country, date_trunc('hour', voting_time), count(*)
        FROM votes JOIN roll USING (voter_id) WHERE country IS NOT NULL GROUP BY ALL"""
    counts = Counter({row[:2]: row[2] for row in fetch_sql_rows(large, query)})
    forecasts = modelling.vote_volume_forecast(spark, large).collect()
    assert len(forecasts) == 12 * len({country for country, _ in counts})
    assert all(row.actual == counts[row.country, row.hour_start] for row in forecasts)
    baseline = [
        counts[row.country, row.hour_start - timedelta(days=1)] for row in forecasts
    ]
    baseline_error = sum(
        abs(predicted - row.actual) for predicted, row in zip(baseline, forecasts)
    )
    assert sum(abs(row.forecast - row.actual) for row in forecasts) < baseline_error


@pytest.mark.parametrize(
    "cutoff", [time_after_open(hours=9), time_after_open(hours=36)]
)
def test_forecast_ignores_votes_after_cutoff(spark, odd_election, cutoff):
    votes, voters = read_tables(spark, odd_election, "votes", "voters")
    votes_before_cutoff = votes.filter(f"voting_time < TIMESTAMP_NTZ '{cutoff}'")
    full_input_forecast, truncated_input_forecast = (
        collect_sorted_rows(
            forecast.forecast_rest_of_day(ledger, voters, cutoff).drop("actual")
        )
        for ledger in (votes, votes_before_cutoff)
    )
    assert full_input_forecast and all(
        predicted >= 0 for *_, predicted in full_input_forecast
    )
    assert_same_rows(full_input_forecast, truncated_input_forecast)


def rank_cities(spark, voters, votes) -> list:
    candidates = [{"candidate_id": key, "party": key} for key in ("c1", "c2")]
    scores = anomalies.city_anomaly_scores(
        make_df(spark, VOTE, votes),
        make_df(spark, VOTER, voters),
        make_df(spark, CANDIDATE, candidates),
    )
    return scores.orderBy("review_rank").collect()


def test_cities_with_injected_anomalies_rank_first(spark):
    rng, voters, votes = random.Random(3), [], []
    base_rates = {"turnout": 0.6, "split": 0.5, "timing": 0.05}
    rates_by_city = {f"town {n}": base_rates for n in range(60)} | {
        name: base_rates | {name: 1} for name in base_rates
    }
    for city, rates in rates_by_city.items():
        for i in range(rng.choice([2, 300]) if rates is base_rates else 120):
            voter_id = f"{city}/{i}"
            address = f"1 Elm Row, {city}, North, Vell"
            voters.append({"voter_id": voter_id, "voter_age": 40, "address": address})
            if rng.random() < rates["turnout"]:
                candidate_id = "c1" if rng.random() < rates["split"] else "c2"
                hour = 3 if rng.random() < rates["timing"] else 14
                votes.append((candidate_id, voter_id, time_after_open(hours=hour), 1))
    ranked = rank_cities(spark, voters, votes)
    assert {row.city for row in ranked[:3]} == set(base_rates)
    for row in ranked[:3]:
        assert max(base_rates, key=lambda metric: row[f"{metric}_score"]) == row.city
    assert ranked[3].anomaly_score < 4 < ranked[2].anomaly_score


def test_large_city_with_typical_vote_share_is_not_anomalous(spark):
    city_specs = {f"town {n}": (100, 0.3 + n / 100) for n in range(41)}
    city_specs |= {"capital": (6000, 0.62), "unanimous": (60, 0.0)}
    voters, votes = [], []
    for city, (size, share) in city_specs.items():
        for i in range(size):
            voters.append(
                {"voter_id": f"{city}/{i}", "address": f"1 Row, {city}, East, Vell"}
            )
            votes.append(("c1" if i < size * share else "c2", f"{city}/{i}"))
    ranked = rank_cities(spark, voters, votes)
    assert ranked[0].city == "unanimous"
    assert next(row.split_score for row in ranked if row.city == "capital") < 2


def test_every_city_has_finite_score_and_unique_rank(spark, data):
    query = """SELECT country, state, city, count(*), count(*) FILTER (has_voted)
        FROM roll WHERE city IS NOT NULL GROUP BY ALL"""
    ranked = modelling.city_anomaly_scores(spark, data).orderBy("review_rank").collect()
    assert_same_rows([row[:5] for row in ranked], fetch_sql_rows(data, query))
    assert [row.review_rank for row in ranked] == list(range(1, len(ranked) + 1))
    scores = [row.anomaly_score for row in ranked]
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)


def test_linkage_finds_injected_duplicates_with_few_false_positives(spark):
    rng = random.Random(5)

    def make_voter(i: int) -> dict:
        return {
            "voter_id": f"v{i}",
            "voter_name": f"Name {rng.randrange(3000)}",
            "voter_age": rng.randrange(18, 90),
            "email": rng.choice([f"{i}@example.test"] * 9 + ["n/a"]),
            "phone": "555-0100" if i % 3 == 0 else f"555-1{i}",
            "address": f"{rng.randrange(1500)} Elm Row, Arn, North, Vell",
        }

    voters = [make_voter(i) for i in range(3000)]
    registrants = [make_voter(i) | {"seq": i - 3000} for i in range(3000, 3600)]
    for registrant, voter in zip(registrants[:100], voters):
        shared_fields = rng.sample(
            ["voter_name", "voter_age", "email", "phone", "address"], 4
        )
        registrant |= {name: voter[name] for name in shared_fields}

    result = linkage.link_registrants(
        make_df(spark, record(VOTER, seq=LONG), registrants),
        make_df(spark, VOTER, voters),
    )
    matches = result.matches.collect()
    linked = {row.seq: row.voter_id for row in matches if row.match_probability > 0.5}
    true_positives = sum(
        seq < 100 and voter_id == f"v{seq}" for seq, voter_id in linked.items()
    )
    assert (
        len(matches) == 600
        and true_positives >= 95
        and len(linked) - true_positives <= 5
    )
    u_probabilities = dict(
        result.field_weights.select("field", "agrees_if_different").collect()
    )
    assert u_probabilities["phone"] == pytest.approx(1 / 9, rel=0.1)
    assert u_probabilities["age"] == pytest.approx(1 / 72, rel=0.1)


def test_linkage_scores_every_valid_registrant_once(spark, data):
    query = (
        "SELECT seq, voter_id FROM applicants WHERE kind = 'voter' AND fault IS NULL"
    )
    matches = modelling.probabilistic_voter_linkage(spark, data).collect()
    assert_same_rows([row[:2] for row in matches], fetch_sql_rows(data, query))
    assert all(0 <= row.match_probability <= 1 for row in matches)
