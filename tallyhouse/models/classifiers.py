"""Logistic regression models that predict turnout and party choice from age, gender and location.

Voters with identical features are aggregated into one weighted row before fitting, so training
iterates over demographic groups, whose number plateaus as the voter roll grows. A fixed fraction
of voters, selected by a hash of the id, is held out, scored and compared with a simple baseline.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.people import VOTING_AGE
from tallyhouse.operators.electorate import with_demographics, with_voted
from tallyhouse.operators.footprint import broadcast_if_small
from tallyhouse.session import materialize

# A voter is held out if the hex MD5 of the id starts with one of these: 3 voters in 16.
HELD_OUT_DIGITS = ("0", "1", "2")

# State is hashed both alone and with its country, so a single collision can't merge two states.
_FEATURE_COLUMNS = (
    "age_band",
    "age_slope",
    "age_curve",
    "gender",
    "country",
    "state",
    "region",
)
_MAX_PLAUSIBLE_AGE = 110
_MIN_FEATURES = 4096
_FEATURES_PER_REGION = 64
_EFFECT_SIZE = (
    0.5  # prior standard deviation of the coefficients (log odds); sets the L2 penalty
)
_PROBABILITY_EPSILON = 1e-6


@dataclass(frozen=True)
class Evaluation:
    """Scores for the held-out voters, and a one-row report comparing them with the baseline."""

    scores: DataFrame
    report: DataFrame


def with_model_inputs(voters: DataFrame) -> DataFrame:
    """Add feature columns and ``held_out``. ``age_slope`` is 0 for null or implausible ages."""
    age = F.col("voter_age")
    scaled_age = F.when(
        age.between(VOTING_AGE, _MAX_PLAUSIBLE_AGE), (age - 48) / 20
    ).otherwise(0.0)
    return with_demographics(voters).withColumns(
        {
            "age_slope": scaled_age,
            "age_curve": scaled_age * scaled_age,
            "region": F.concat("state", F.lit(", "), "country"),
            "held_out": F.md5("voter_id").substr(1, 1).isin(*HELD_OUT_DIGITS),
        }
    )


def aggregate_training_examples(examples: DataFrame, label_col: str) -> DataFrame:
    """Count examples per label and feature combination, excluding the holdout set."""
    return materialize(
        examples.filter(~F.col("held_out"))
        .groupBy(*_FEATURE_COLUMNS, label_col)
        .count()
    )


def fit_classifier(train_counts: DataFrame, label_col: str, path: str) -> PipelineModel:
    """Fit a model on ``aggregate_training_examples`` output, save it and reload it.

    ``path`` must not already exist.
    """
    class_name = F.col(label_col).cast("string")
    class_counts = dict(train_counts.groupBy(class_name).sum("count").collect())
    if not class_counts:
        raise ValueError(f"there is no example to learn {label_col} from")
    classes = sorted(class_counts)
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (_EFFECT_SIZE**2 * sum(class_counts.values())),
        standardization=False,
        tol=1e-5,
    )
    num_features = max(
        train_counts.select("region").distinct().count() * _FEATURES_PER_REGION,
        _MIN_FEATURES,
    )
    stages = [
        FeatureHasher(
            inputCols=list(_FEATURE_COLUMNS),
            outputCol="features",
            numFeatures=num_features,
        ),
        regression,
        IndexToString(inputCol="prediction", outputCol="predicted", labels=classes),
    ]
    indexed = train_counts.withColumn(
        "label", F.array_position(F.lit(classes), class_name) - 1.0
    )
    Pipeline(stages=stages).fit(indexed).save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Add the ``predicted`` class and ``chances``, a map from each class to its probability."""
    classes = model.stages[-1].getLabels()
    probabilities = F.slice(vector_to_array(F.col("probability")), 1, len(classes))
    # Round for reproducibility: the last digits depend on task completion order during the fit.
    rounded = F.transform(probabilities, lambda prob: F.round(prob, 6))
    class_probs = F.map_from_arrays(F.lit(classes), rounded)
    return model.transform(inputs).select(
        *inputs.columns, "predicted", class_probs.alias("chances")
    )


def _clip_probability(prob: Column) -> Column:
    return F.least(
        F.greatest(prob, F.lit(_PROBABILITY_EPSILON)), F.lit(1 - _PROBABILITY_EPSILON)
    )


def evaluate_turnout(
    voters: DataFrame, votes: DataFrame, model_path: str
) -> Evaluation:
    """Train and evaluate a turnout model. The baseline is the training turnout per age band."""
    examples = with_model_inputs(with_voted(voters, votes))
    train_counts = aggregate_training_examples(examples, "voted")
    scored = score(
        fit_classifier(train_counts, "voted", model_path), examples.filter("held_out")
    )
    probability = _clip_probability(F.try_element_at("chances", F.lit("true"))).alias(
        "probability"
    )
    scores = materialize(scored.select("voter_id", "voted", probability, "age_band"))

    def log_loss(prob: Column) -> Column:
        return F.avg(-F.log(F.when(F.col("voted"), prob).otherwise(1 - prob)))

    turnout = F.sum(F.col("count") * F.col("voted").cast("int")) / F.sum("count")
    baseline = train_counts.groupBy("age_band").agg(turnout.alias("baseline"))
    report = scores.join(F.broadcast(baseline), "age_band", "left").agg(
        F.count("*").alias("held_out"),
        log_loss(F.col("probability")).alias("log_loss"),
        log_loss(_clip_probability(F.coalesce("baseline", F.lit(0.5)))).alias(
            "baseline_log_loss"
        ),
    )
    return Evaluation(scores.drop("age_band"), report)


def evaluate_party_choice(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame, model_path: str
) -> Evaluation:
    """Train and evaluate a party choice model.

    The baseline predicts each state's most frequent party in the training set.
    """
    parties = broadcast_if_small(candidates.select("candidate_id", "party").dropna())
    examples = with_model_inputs(
        votes.join(parties, "candidate_id").join(voters, "voter_id")
    )
    train_counts = aggregate_training_examples(examples, "party")
    scores = materialize(
        score(
            fit_classifier(train_counts, "party", model_path),
            examples.filter("held_out"),
        ).select(
            "voter_id",
            "party",
            F.col("predicted").alias("predicted_party"),
            F.element_at("chances", F.col("predicted")).alias("confidence"),
            "region",
        )
    )

    def get_top_party(*group_cols: str) -> DataFrame:
        counts = train_counts.groupBy(*group_cols, "party").agg(
            F.sum("count").alias("count")
        )
        top_party = F.min_by("party", F.struct(-F.col("count"), "party"))
        return counts.groupBy(*group_cols).agg(top_party.alias("baseline"))

    def accuracy(prediction: Column) -> Column:
        return F.sum(
            F.when(prediction == F.col("party"), F.col("count")).otherwise(0)
        ) / F.sum("count")

    outcomes = scores.groupBy("region", "party", "predicted_party").count()
    report = outcomes.join(get_top_party("region"), "region", "left").agg(
        F.sum("count").alias("held_out"),
        accuracy(F.col("predicted_party")).alias("accuracy"),
        accuracy(F.coalesce("baseline", get_top_party().scalar())).alias(
            "baseline_accuracy"
        ),
    )
    return Evaluation(scores.drop("region"), report)
