"""Semi-supervised quality classifier, co-trained on a few labels and an unlabelled corpus.

Based on Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). One
classifier uses a document's *content* (character and word features), the other its *metadata*
(source, raw and compressed size, and layout). In each round both score the whole corpus, and each
is retrained with the other's high-confidence predictions as pseudo-labels.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import run_starts, segment_sums
from tallyhouse.llm.documents import fields, pack_columns, make_text_udf, unpack_columns
from tallyhouse.llm.learning import Linear, bounded_sample, sigmoid
from tallyhouse.llm.scratch import scratch_tables
from tallyhouse.llm.words import Words, encode_utf8

_VIEWS = ("content", "metadata")
_FOLDS = 4
_WORD_SLOTS = _TAG_SLOTS = 64
# Added to the denominator of every ratio to avoid extreme values for very short texts.
_SMOOTHING = 10
_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    "!?",
    "".join(mark for mark in string.punctuation if mark not in _PROSE_PUNCTUATION),
)
_CHARACTER_CLASS_LOOKUP = np.array(
    [[chr(code) in chars for chars in _CHARACTER_CLASSES] for code in range(256)]
)
# Number of dense features per view. The hashed features follow them in the feature vector.
_DENSE_FEATURE_COUNTS = {"content": len(_CHARACTER_CLASSES) + 4, "metadata": 7}
_VIEW_DIMENSIONS = {
    "content": _DENSE_FEATURE_COUNTS["content"] + _WORD_SLOTS,
    "metadata": _DENSE_FEATURE_COUNTS["metadata"] + _TAG_SLOTS,
}


def _content_features(texts: list[bytes]) -> np.ndarray:
    """Compute ratios of character classes, short, long and repeated words, and word hash buckets."""
    words = Words.of(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    byte_counts = np.zeros((len(texts), 256))
    repeat_counts = np.zeros((len(texts), 2))
    bucket_counts = np.zeros((len(texts), _WORD_SLOTS))
    for row, (text, start, end) in enumerate(
        zip(texts, words.bounds, words.bounds[1:])
    ):
        unigrams = hashes[start:end]
        bigrams = np.sort(unigrams[1:] + 3 * unigrams[:-1])
        byte_counts[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        repeat_counts[row] = len(unigrams) - len(run_starts(unigrams)), len(
            bigrams
        ) - len(run_starts(bigrams))
        bucket_counts[row] = np.bincount(
            (unigrams % _WORD_SLOTS).view(np.int64), minlength=_WORD_SLOTS
        )
    length_counts = [
        segment_sums(mask, words.bounds) for mask in (lengths <= 3, lengths > 20)
    ]
    word_ratios = np.column_stack([*length_counts, repeat_counts, bucket_counts]) / (
        words.counts[:, None] + _SMOOTHING
    )
    char_ratios = (
        byte_counts
        @ _CHARACTER_CLASS_LOOKUP
        / (byte_counts.sum(axis=1)[:, None] + 5 * _SMOOTHING)
    )
    return np.column_stack([char_ratios, word_ratios]).astype(np.float32)


def _metadata_features(texts: list[bytes], tags: pa.Array) -> np.ndarray:
    """Compute features from raw and compressed size, line count and length, and hashed ``tags``."""
    features = np.zeros((len(texts), _VIEW_DIMENSIONS["metadata"]), np.float32)
    codec = pa.Codec("zstd", compression_level=1)
    for row, (text, row_tags) in enumerate(zip(texts, tags.to_pylist())):
        log_size = math.log1p(len(text))
        line_lengths = list(map(len, text.split(b"\n")))
        log_compression = math.log(codec.compress(text).size) - log_size
        layout_features = math.log(len(line_lengths)), math.log1p(max(line_lengths))
        size_features = (
            log_size,
            log_size**2,
            log_compression,
            log_compression**2,
            log_size * log_compression,
        )
        features[row, : _DENSE_FEATURE_COUNTS["metadata"]] = (
            *size_features,
            *layout_features,
        )
        features[
            row,
            [_DENSE_FEATURE_COUNTS["metadata"] + tag % _TAG_SLOTS for tag in row_tags],
        ] = 0.25
    return features


def _hash_tags(columns: Sequence[str]) -> Column:
    hashes = (F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in columns)
    return F.array(*hashes).cast("array<long>")


def _to_feature_matrix(column: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(-1, _VIEW_DIMENSIONS[view])


@dataclass(frozen=True)
class _Examples:
    """Feature rows for one view, with their true labels or pseudo-labels."""

    features: np.ndarray
    labels: np.ndarray

    def __add__(self, other: "_Examples") -> "_Examples":
        features = np.vstack([self.features, other.features])
        return _Examples(features, np.append(self.labels, other.labels))

    def __getitem__(self, rows: np.ndarray | slice) -> "_Examples":
        return _Examples(self.features[rows], self.labels[rows])


def _fit_view(
    view: str, labelled: _Examples, pseudo_labelled: _Examples
) -> tuple[Linear, np.ndarray]:
    """Return a calibrated log-odds model and the out-of-fold log odds of the ``labelled`` rows.

    Calibration (Platt, 1999) uses only true labels and their out-of-fold predictions.
    """
    scale, mean, n_dense = (
        np.ones(_VIEW_DIMENSIONS[view]),
        np.zeros(_VIEW_DIMENSIONS[view]),
        _DENSE_FEATURE_COUNTS[view],
    )
    if len(labelled.labels):
        mean = labelled.features.mean(axis=0, dtype=float)
        scale[:n_dense] = np.maximum(
            labelled.features[:, :n_dense].std(axis=0, dtype=float), 0.02
        )

    def fit(examples: _Examples) -> Linear:
        model = Linear.fit((examples.features - mean) / scale, examples.labels)
        return Linear(
            model.weights / scale, model.intercept - mean @ (model.weights / scale)
        )

    folds = np.arange(len(labelled.labels)) % _FOLDS
    oof_log_odds = np.zeros((len(labelled.labels), 1))
    for fold in range(_FOLDS):
        oof_log_odds[folds == fold, 0] = fit(labelled[folds != fold] + pseudo_labelled)(
            labelled.features[folds == fold]
        )
    model = fit(labelled + pseudo_labelled)
    calibration = Linear.fit(oof_log_odds, labelled.labels)
    slope = calibration.weights[0]
    calibrated = Linear(
        slope * model.weights, slope * model.intercept + calibration.intercept
    )
    return calibrated, calibration(oof_log_odds)


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier for each of the two views, and a model that combines their log odds.

    ``taught`` is the number of pseudo-labels each view received from the other.
    """

    views: dict[str, Linear]
    combined: Linear
    tag_columns: tuple[str, ...]
    taught: dict[str, int]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``content_score``, ``metadata_score`` and the combined ``quality_score``.

        Each is the probability of good quality, or 0 for null or blank text. A null tag is treated
        as a regular category. Rows are scored independently, regardless of id.
        """
        score_columns = ("content_score", "metadata_score", "quality_score")
        views, combined = self.views, self.combined

        def score_batch(texts: pa.Array, tags: pa.Array) -> Iterator[tuple]:
            encoded = encode_utf8(texts)
            content_log_odds = views["content"](_content_features(encoded))
            log_odds = np.column_stack(
                [content_log_odds, views["metadata"](_metadata_features(encoded, tags))]
            )
            has_text = np.array([bool(text.strip()) for text in encoded])
            return map(
                tuple,
                sigmoid(np.column_stack([log_odds, combined(log_odds)]))
                * has_text[:, None],
            )

        score_udf = make_text_udf(
            score_batch, ", ".join(f"{name} double" for name in score_columns)
        )
        scored = pack_columns(
            docs, score_udf("text", _hash_tags(self.tag_columns)).alias("scores")
        )
        return unpack_columns(scored, **fields("scores", *score_columns))


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    tag_columns: Sequence[str] = ("source", "lang"),
    rounds: int = 3,
    confidence: float = 0.98,
    max_labelled: int = 10_000,
    max_taught: int = 2_000,
) -> QualityModel:
    """Co-train a model from ``labels``, which has ``doc_id`` and ``label`` (1 = good, 0 = bad).

    Training uses a hash-based sample of at most ``max_labelled`` labelled documents. Each round
    pseudo-labels up to ``max_taught`` more, sampled from those where one view's probability
    reaches ``confidence`` and the other does not confidently predict the opposite class.

    Labels with a null or no matching document are ignored; conflicting labels count as good. Rows
    are deduplicated by id and text. With no labels every score is 0.5, and with only one class
    every score is close to that label.
    """

    def extract_features(texts: pa.Array, tags: pa.Array) -> Iterator[tuple]:
        encoded = encode_utf8(texts)
        return zip(_content_features(encoded), _metadata_features(encoded, tags))

    feature_udf = make_text_udf(
        extract_features, "content array<float>, metadata array<float>"
    )
    features = docs.filter(F.col("text").rlike(r"\S")).select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("page"),
        feature_udf("text", _hash_tags(tag_columns)).alias("views"),
    )
    with scratch_tables(docs.sparkSession) as save:
        features = save(features.select("doc_id", "page", "views.*"))
        doc_labels = (
            labels.groupBy("doc_id").agg((F.max("label") == 1).alias("good")).dropna()
        )
        doc_labels = (
            features.select("doc_id", "page")
            .join(doc_labels, "doc_id")
            .drop("doc_id")
            .distinct()
        )
        labelled_sample = _collect_feature_sample(
            features, save(doc_labels), max_labelled
        )
        is_good = np.array(labelled_sample["good"].to_pylist(), bool)
        labelled = {
            view: _Examples(_to_feature_matrix(labelled_sample[view], view), is_good)
            for view in _VIEWS
        }
        pseudo_labelled = {view: labelled[view][:0] for view in _VIEWS}
        used_keys = labelled_sample.select(["page"])

        def fit() -> QualityModel:
            models, oof_log_odds = zip(
                *(
                    _fit_view(view, labelled[view], pseudo_labelled[view])
                    for view in _VIEWS
                )
            )
            combined = Linear.fit(np.column_stack(oof_log_odds), is_good)
            counts = {view: len(pseudo_labelled[view].labels) for view in _VIEWS}
            return QualityModel(
                dict(zip(_VIEWS, models)), combined, tuple(tag_columns), counts
            )

        model, min_log_odds = fit(), math.log(confidence / (1 - confidence))
        for _ in range(rounds):
            used_keys_df = F.broadcast(
                docs.sparkSession.createDataFrame(used_keys.combine_chunks())
            )
            candidates = features.join(used_keys_df, "page", "left_anti")
            sample = _collect_feature_sample(
                features,
                save(_select_confident_predictions(candidates, model, min_log_odds)),
                max_taught,
            )
            for teacher, student in (_VIEWS, _VIEWS[::-1]):
                log_odds = sample[f"{teacher}_odds"].to_numpy()
                predictions = _Examples(
                    _to_feature_matrix(sample[student], student), log_odds > 0
                )
                pseudo_labelled[student] += predictions[abs(log_odds) >= min_log_odds]
            model, used_keys = fit(), pa.concat_tables(
                [used_keys, sample.select(["page"])]
            )
        return model


def _collect_feature_sample(
    features: DataFrame, candidates: DataFrame, limit: int
) -> pa.Table:
    """Collect features for up to ``limit`` candidates, in an order independent of partitioning."""
    sample = F.broadcast(bounded_sample(candidates, limit, "page"))
    return (
        features.join(sample, "page").dropDuplicates(["page"]).toArrow().sort_by("page")
    )


def _select_confident_predictions(
    features: DataFrame, model: QualityModel, min_log_odds: float
) -> DataFrame:
    """Return both views' log odds where one is confident, unless the other confidently disagrees."""

    def predict_log_odds(view: str) -> Column:
        view_model = model.views[view]

        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(view_model(_to_feature_matrix(batch, view)))

        return (
            F.arrow_udf(predict_batch, "double")
            .asNondeterministic()(view)
            .alias(f"{view}_odds")
        )

    log_odds_columns = [f"{view}_odds" for view in _VIEWS]
    scored = features.select("page", *map(predict_log_odds, _VIEWS))
    return scored.filter(
        (F.greatest(*log_odds_columns) >= min_log_odds)
        != (F.least(*log_odds_columns) <= -min_log_odds)
    )
