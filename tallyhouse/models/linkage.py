"""Unsupervised record linkage: score new registrants as possible duplicates of existing voters.

Uses the Fellegi-Sunter (1969) model, fitted by expectation-maximisation. Fitting needs the number
of registrant-voter pairs per agreement pattern. These counts cover *all* pairs without a cross
join: the number of pairs agreeing on at least a given set of fields is the sum, over those
fields' values, of registrants times voters, and inclusion-exclusion gives the exact counts.
No match is lost to a blocking rule, and a value shared by millions aggregates to one row.

A *pattern* is a set of fields, encoded as a bit mask over ``FIELDS``. Ids are not compared.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.people import (
    comparable_email,
    normalize_name,
    comparable_phone,
    has_location,
)
from tallyhouse.operators.keyed import (
    detect_hot_keys,
    get_last_per_key,
    left_join_nullable_key,
    salted_join,
    with_key_totals,
)
from tallyhouse.session import materialize

# Age must be last: agreement on age alone does not make a pair a match candidate.
FIELDS = ("name", "email", "phone", "address", "age")

_IDENTIFYING_FIELDS = FIELDS[:-1]
_AGE_ONLY_PATTERN = 1 << FIELDS.index("age")
_PATTERNS = np.arange(1 << len(FIELDS))
_AGREEMENT_MATRIX = (_PATTERNS[:, None] >> np.arange(len(FIELDS))) & 1 == 1
_MAX_ITERATIONS = 1_000_000
_TOLERANCE = 1e-9
_MAX_AGREEMENT_PROBABILITY = 0.99


@dataclass(frozen=True)
class LinkageModel:
    """The match prior and per-field m (``if_same``) and u (``if_different``) probabilities."""

    prior: float
    if_same: np.ndarray
    if_different: np.ndarray

    @classmethod
    def fit(cls, pair_counts: np.ndarray, expected_matches: float) -> "LinkageModel":
        """Fit the model to per-pattern ``pair_counts``, starting from ``expected_matches``.

        A pseudocount of one pair per class keeps the estimates stable when there are no matches.
        """
        total = pair_counts.sum()
        initial_u_probs = (pair_counts @ _AGREEMENT_MATRIX + 0.1) / (total + 1)
        model = cls(
            (expected_matches + 1) / (total + 2),
            np.full(len(FIELDS), 0.9),
            initial_u_probs,
        )
        for _ in range(_MAX_ITERATIONS):
            matches = pair_counts * model.probabilities()
            non_matches = pair_counts - matches
            u_probs = (non_matches @ _AGREEMENT_MATRIX + 0.1) / (non_matches.sum() + 1)
            m_probs = np.minimum(
                (matches @ _AGREEMENT_MATRIX + 0.9) / (matches.sum() + 1),
                _MAX_AGREEMENT_PROBABILITY,
            )
            prior = (matches.sum() + 1) / (total + 2)
            previous = model
            model = cls(prior, np.maximum(m_probs, u_probs), u_probs)
            if np.allclose(
                previous.probabilities(), model.probabilities(), _TOLERANCE, 0
            ):
                return model
        raise RuntimeError("the linkage model did not converge")

    def weights(self) -> np.ndarray:
        """Return each pattern's match weight in bits. More agreement never lowers the weight."""
        agree = np.log2(self.if_same / self.if_different)
        disagree = np.log2((1 - self.if_same) / (1 - self.if_different))
        return np.where(_AGREEMENT_MATRIX, agree, disagree).sum(axis=1)

    def probabilities(self) -> np.ndarray:
        """Return the posterior match probability for each pattern."""
        odds = self.prior / (1 - self.prior) * 2 ** self.weights()
        return odds / (1 + odds)


@dataclass(frozen=True)
class LinkageResult:
    """Each registrant's best-matching voter, and the fitted agreement probabilities per field."""

    matches: DataFrame
    field_weights: DataFrame


def _field_agrees(field: str) -> Column:
    return F.col("pattern").bitwiseAND(1 << FIELDS.index(field)) > 0


def _union_hashed_records(registrants: DataFrame, voters: DataFrame) -> DataFrame:
    """Union both inputs and hash their fields. Registrants have ``seq``, voters ``voter_id``."""
    address = F.col("address")
    normalized = {
        "name": F.nullif(normalize_name(F.col("voter_name")), F.lit("")),
        "email": comparable_email(F.col("email")),
        "phone": comparable_phone(F.col("phone")),
        "address": F.when(has_location(address), F.lower(address)),
        "age": F.col("voter_age"),
    }
    registrant_records = registrants.withColumnRenamed("voter_id", "registrant_id")
    records = registrant_records.unionByName(voters, allowMissingColumns=True)
    hashes = (
        F.when(F.isnotnull(name), F.xxhash64(name)).alias(name) for name in FIELDS
    )
    return records.withColumns(normalized).select(
        "seq", "registrant_id", "voter_id", *hashes
    )


def _find_match_candidates(records: DataFrame) -> DataFrame:
    """Return records sharing an identifying value with the other side, nulling unshared values."""
    values = records.select(
        "seq",
        "voter_id",
        "age",
        F.posexplode(F.array(*_IDENTIFYING_FIELDS)).alias("field", "value"),
    ).dropna(subset="value")
    flagged = with_key_totals(
        values,
        ["field", "value"],
        ["seq", "voter_id"],
        detect_hot_keys(values, ["field", "value"]),
        has_registrant=(F.max, F.isnotnull("seq")),
        has_voter=(F.max, F.isnull("seq")),
    )
    pivot_exprs = (
        F.max(F.when(F.col("field") == i, F.col("value"))).alias(name)
        for i, name in enumerate(_IDENTIFYING_FIELDS)
    )
    shared_values = flagged.filter("has_registrant AND has_voter")
    return shared_values.groupBy("seq", "voter_id", "age").agg(*pivot_exprs)


def _explode_blocking_keys(match_candidates: DataFrame) -> DataFrame:
    """Explode to one row per record and possible pattern, keyed by a hash of its field values."""
    non_null_mask = sum(
        F.isnotnull(name).cast("int") * (1 << i) for i, name in enumerate(FIELDS)
    )
    pattern = F.col("pattern")
    return (
        match_candidates.withColumn(
            "pattern", F.explode(F.sequence(F.lit(1), non_null_mask))
        )
        .filter(
            (pattern.bitwiseAND(non_null_mask) == pattern)
            & (pattern != _AGE_ONLY_PATTERN)
        )
        .select(
            "seq",
            "voter_id",
            pattern,
            F.xxhash64(
                *(F.when(_field_agrees(name), F.col(name)) for name in FIELDS)
            ).alias("key"),
        )
    )


def _group_sizes() -> list[Column]:
    return [F.count("seq").alias("registrants"), F.count("voter_id").alias("voters")]


def _fit_linkage_model(records: DataFrame, groups: DataFrame) -> LinkageModel:
    num_pairs = F.col("registrants").cast("double") * F.col("voters")
    num_registrants, num_voters, same_age_pairs = (
        records.groupBy("age")
        .agg(*_group_sizes())
        .agg(
            F.sum("registrants"),
            F.sum("voters"),
            F.sum(F.when(F.isnotnull("age"), num_pairs)),
        )
        .fillna(0)
        .first()
    )
    pair_counts = np.zeros(len(_PATTERNS))
    pair_counts[[0, _AGE_ONLY_PATTERN]] = num_registrants * num_voters, same_age_pairs
    for pattern, inclusive_count in (
        groups.groupBy("pattern").agg(F.sum(num_pairs)).collect()
    ):
        pair_counts[pattern] = inclusive_count
    for agrees in _AGREEMENT_MATRIX.T:
        pair_counts[~agrees] -= pair_counts[agrees]
    return LinkageModel.fit(
        pair_counts.clip(min=0), expected_matches=min(num_registrants, num_voters) / 10
    )


def link_registrants(registrants: DataFrame, voters: DataFrame) -> LinkageResult:
    """Find each registrant's best-matching voter. ``registrants`` needs ``seq`` and voter fields.

    ``equally_likely`` counts the voters tied for the best match; the smallest id is returned.
    A registrant who shares no identifying value with any voter gets a null voter and probability 0.
    ``already_registered`` flags ids that are already on the roll; these are not new duplicates.
    """
    records = materialize(_union_hashed_records(registrants, voters))
    keys = _explode_blocking_keys(materialize(_find_match_candidates(records)))
    groups = materialize(
        keys.groupBy("pattern", "key")
        .agg(*_group_sizes(), F.min("voter_id").alias("voter_id"))
        .filter("registrants > 0 AND voters > 0")
    )
    model = _fit_linkage_model(records, groups)

    def lookup_by_pattern(values: np.ndarray) -> Column:
        return F.get(F.lit(values.round(9).tolist()), F.col("pattern"))

    registrant_keys = keys.dropna(subset="seq").drop("voter_id")
    candidate_matches = salted_join(
        registrant_keys, groups, ["pattern", "key"], ["seq"], "inner"
    )
    scored = candidate_matches.withColumn(
        "match_weight", lookup_by_pattern(model.weights())
    )
    existing_ids = voters.select(
        F.col("voter_id").alias("registrant_id"), F.lit(True).alias("on_roll")
    )
    registrant_ids = records.select("seq", "registrant_id").dropna(subset="seq")
    matches = (
        left_join_nullable_key(registrant_ids, existing_ids, "registrant_id")
        .join(
            get_last_per_key(scored, ["seq"], ["match_weight", "pattern"]),
            "seq",
            "left",
        )
        .select(
            "seq",
            "registrant_id",
            F.isnotnull("on_roll").alias("already_registered"),
            "voter_id",
            F.coalesce("voters", F.lit(0)).alias("equally_likely"),
            *(_field_agrees(name).alias(f"same_{name}") for name in FIELDS),
            "match_weight",
            F.coalesce(lookup_by_pattern(model.probabilities()), F.lit(0.0)).alias(
                "match_probability"
            ),
        )
    )
    field_weights = F.arrays_zip(
        F.lit(list(FIELDS)).alias("field"),
        F.lit(model.if_same.tolist()).alias("agrees_if_same"),
        F.lit(model.if_different.tolist()).alias("agrees_if_different"),
    )
    return LinkageResult(
        matches, voters.sparkSession.range(1).select(F.inline(field_weights))
    )
