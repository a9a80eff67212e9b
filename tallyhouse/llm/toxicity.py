"""Toxicity scoring with a sentence-level support vector machine (SVM) and a string kernel.

The kernel of two sentences is the sum of the subsequence kernels of their words. With Nyström
landmarks, a sentence's margin is therefore a sum over its words, and a task scores each
distinct word only once. Adjacent words whose concatenation matches a toxic landmark to within one
character are scored as a single word.

Labels are per document. All sentences of a clean document are clean, and a toxic document has at
least one toxic sentence. Training alternates between labelling those sentences and fitting the
SVM (Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002).
"""

import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import sizes_to_offsets, run_starts
from tallyhouse.llm.documents import (
    pack_columns,
    make_text_udf,
    text_slices,
    unpack_columns,
)
from tallyhouse.llm.gapped_words import GappedWordIndex
from tallyhouse.llm.learning import Linear, bounded_sample, sigmoid, squared_hinge
from tallyhouse.llm.string_kernel import Landmarks
from tallyhouse.llm.words import NOT_ALPHANUMERIC, Words, encode_utf8
from tallyhouse.session import materialize

_MAX_SENTENCE_LENGTH = 24
_MAX_WORD_LENGTH = 256
_MIN_SPELLED_OUT_LETTERS = 3
_STEM_BYTES = 6
_TURNS = 2
_PENALTY = 1.0
# Approximate limit on the number of word margins cached per task.
_WORD_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class _Sentences:
    """Texts split into sentences, with each word encoded as an index into ``vocabulary``.

    Sentence ``i`` begins at word ``starts[i]``. Text ``t`` has ``lengths[t]`` words, and the
    sentences ``bounds[t]:bounds[t + 1]``.
    """

    vocabulary: list[bytes]
    words: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        """Split texts at line breaks, ``.``, ``!`` and ``?``, chunking overlong sentences."""
        word_to_id: dict[bytes, int] = {}
        parts = [
            _tokenize(encode_utf8(texts[batch]), word_to_id)
            for batch in text_slices(texts)
        ]
        words, is_start, lengths = map(np.concatenate, zip(*parts))
        starts = np.flatnonzero(is_start)
        bounds = np.searchsorted(starts, sizes_to_offsets(lengths))
        return cls(list(word_to_id), words, starts, bounds, lengths)

    def combine(
        self, word_values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate values indexed by vocabulary id into one value per sentence."""
        return reducer.reduceat(word_values[self.words], self.starts)

    def per_text(self, sentence_values: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        """Aggregate sentence values per text. Texts with no sentences get 0."""
        result = np.zeros(len(self.lengths))
        non_empty = self.lengths > 0
        result[non_empty] = reducer.reduceat(
            sentence_values, self.bounds[:-1][non_empty]
        )
        return result

    def strongest(self, sentence_values: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-valued sentence. Texts must not be blank."""
        spans = zip(self.bounds, self.bounds[1:])
        return np.array(
            [start + sentence_values[start:end].argmax() for start, end in spans], int
        )

    def words_of(self, sentences: np.ndarray) -> list[list[bytes]]:
        """Return the words of the sentences at the given indices."""
        spans = zip(
            self.starts[sentences],
            np.append(self.starts[1:], len(self.words))[sentences],
        )
        return [
            [self.vocabulary[word] for word in self.words[start:end]]
            for start, end in spans
        ]


def _tokenize(
    texts: list[bytes], word_to_id: dict[bytes, int]
) -> tuple[np.ndarray, ...]:
    """Return word ids, a sentence-start mask and the word count of each text.

    Punctuation is stripped from words, and words spelt out in single letters are rejoined.
    Words longer than ``_MAX_WORD_LENGTH`` are split into chunks.
    """

    def encode_word(word: bytes) -> int:
        return word_to_id.setdefault(
            word.translate(None, NOT_ALPHANUMERIC), len(word_to_id)
        )

    words = Words.of(texts)
    if (words.ends - words.starts).max(initial=0) > _MAX_WORD_LENGTH:
        words = Words.of(
            [re.sub(rb"\S{%d}(?=\S)" % _MAX_WORD_LENGTH, rb"\g<0> ", t) for t in texts]
        )
    distinct, indices = words.vocabulary()
    word_ids = np.fromiter(map(encode_word, distinct), np.int32, len(distinct))[indices]

    data = np.frombuffer(words.data, np.uint8)
    position = np.arange(len(word_ids))
    is_end = np.isin(data[words.ends - 1], list(b".!?")) | np.isin(
        data[words.ends], list(b"\r\n")
    )
    is_start = np.roll(is_end, 1)
    is_start[words.bounds[:-1][words.counts > 0]] = True

    is_single = words.ends - words.starts == 1
    runs = np.append(
        np.flatnonzero(is_start | ~is_single | ~np.roll(is_single, 1)), len(is_single)
    )
    for run in np.flatnonzero(np.diff(runs) >= _MIN_SPELLED_OUT_LETTERS):
        first, last = runs[run], runs[run + 1] - 1
        word_ids[first] = encode_word(
            words.data[words.starts[first] : words.ends[last]].lower()
        )

    position_in_sentence = position - np.maximum.accumulate(position * is_start)
    return word_ids, position_in_sentence % _MAX_SENTENCE_LENGTH == 0, words.counts


def _document_features(sentences: _Sentences, margins: np.ndarray) -> np.ndarray:
    """Build per-text features from the maximum margin and the toxic sentence count and density."""
    max_margin = sentences.per_text(margins, np.maximum).clip(-1, 1)
    hits = sentences.per_text((margins + 0.5).clip(0, 1), np.add)
    density = np.minimum(100 * hits / np.maximum(sentences.lengths, 1), 2)
    return np.column_stack([max_margin, np.log1p(hits), np.sqrt(density)])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model whose SVM, ``machine``, maps ``landmarks`` kernel values to sentence margins.

    ``calibration`` converts the margins of a document's sentences into log odds.
    """

    landmarks: Landmarks
    machine: Linear
    calibration: Linear

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic. It depends only on the text.

        Null and blank texts score 0. Long texts are scored in full, without truncation.
        """
        packed = pack_columns(
            docs, make_text_udf(self.scorer(), "double")("text").alias("score")
        )
        return unpack_columns(packed, score=F.col("score"))

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that scores texts and caches word margins across calls."""
        landmarks, svm, calibration = self.landmarks, self.machine, self.calibration
        cache: dict[bytes, float] = {}
        toxic_index = None

        def score_batch(texts: pa.Array) -> np.ndarray:
            # The index is large, so build it in each task instead of serialising it.
            nonlocal toxic_index
            toxic_index = toxic_index or self._insults()
            if len(cache) > _WORD_CACHE_SIZE:
                cache.clear()
            sentences = _Sentences.of(texts)
            uncached = [word for word in sentences.vocabulary if word not in cache]
            cache.update(
                zip(uncached, landmarks.project(uncached, svm.weights).tolist())
            )
            word_margins = np.fromiter(
                map(cache.__getitem__, sentences.vocabulary), float
            )
            margins = sentences.combine(word_margins) + svm.intercept
            margins += self._gains_of_joins(sentences, word_margins, toxic_index)
            probability = sigmoid(calibration(_document_features(sentences, margins)))
            return np.where(sentences.lengths > 0, probability.round(9), 0.0)

        return score_batch

    def _insults(self) -> GappedWordIndex:
        """Build an index of the landmarks that score as toxic on their own."""
        words = self.landmarks.words
        margins = (
            self.landmarks.project(words, self.machine.weights) + self.machine.intercept
        )
        return GappedWordIndex(
            [word for word, margin in zip(words, margins) if margin > 0]
        )

    def _gains_of_joins(
        self,
        sentences: _Sentences,
        word_margins: np.ndarray,
        toxic_index: GappedWordIndex,
    ) -> np.ndarray:
        """Return each sentence's margin gain from rejoining toxic words split across tokens.

        Among overlapping matches only the most toxic counts, in the sentence where it starts.
        """
        words = sentences.words
        gains = np.zeros(len(sentences.starts))
        covered = set()
        matches = list(
            toxic_index.find(
                sentences.vocabulary, words, sizes_to_offsets(sentences.lengths)
            )
        )
        match_margins = self.landmarks.project(
            [word for *_, word in matches], self.machine.weights
        )
        for match_idx in np.argsort(-match_margins.round(9), kind="stable"):
            start, end, _ = matches[match_idx]
            gain = match_margins[match_idx] - word_margins[words[start:end]].sum()
            if gain > 0 and covered.isdisjoint(range(start, end)):
                covered.update(range(start, end))
                gains[np.searchsorted(sentences.starts, start, "right") - 1] += gain
        return gains


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    landmarks: int = 320,
    max_labelled: int = 6_000,
    max_bytes: int = 32 << 20,
    max_sentences: int | None = 5_000,
) -> ToxicityModel:
    """Train a model on ``labels``, which has ``doc_id`` and ``label`` (1 for toxic, 0 for clean).

    Training uses a hash-based sample of whole texts, capped at ``max_labelled`` texts and
    ``max_bytes`` in total, with each limit split evenly between the labels. Each iteration uses
    up to ``max_sentences`` each of evenly spaced toxic sentences, evenly spaced clean sentences
    and additional hard negatives. None disables this limit.

    Labels with a null, no matching document or a blank text are ignored. Texts are deduplicated
    and count as toxic if any copy is labelled toxic. With no toxic examples, all scores are near 0.
    """
    if max_sentences is not None and max_sentences < 1:
        raise ValueError("max_sentences must be at least 1, or None")
    texts = docs.filter(F.col("text").rlike(r"\S")).select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        F.octet_length("text").alias("size"),
        "text",
    )
    labelled = texts.drop("text").join(
        labels.select("doc_id", "label").dropna(), "doc_id"
    )
    labelled = materialize(
        labelled.groupBy("digest", "size").agg((F.max("label") == 1).alias("toxic"))
    )
    class_samples = []
    for is_toxic in (False, True):
        eligible = labelled.filter(
            (F.col("toxic") == is_toxic) & (F.col("size") <= max_bytes // 2)
        )
        sampled = (
            bounded_sample(eligible, max_labelled // 2, "digest")
            .toArrow()
            .sort_by("digest")
        )
        class_samples.append(
            sampled[: np.sum(np.cumsum(sampled["size"].to_numpy()) <= max_bytes // 2)]
        )
    keys_df = docs.sparkSession.createDataFrame(
        pa.concat_tables(class_samples).combine_chunks()
    )
    sample = texts.join(F.broadcast(keys_df), ["digest", "size"]).select(
        "digest", "text", "toxic"
    )
    sample = sample.distinct().toArrow().sort_by("digest")
    is_toxic = np.array(sample["toxic"].to_pylist(), bool)
    return fit_toxicity(sample["text"], is_toxic, landmarks, max_sentences)


def fit_toxicity(
    texts: pa.ChunkedArray,
    is_toxic: np.ndarray,
    landmark_count: int,
    max_sentences: int | None,
) -> ToxicityModel:
    """Fit a model to a sample of texts, which must not be blank."""
    if not is_toxic.any():
        return ToxicityModel(
            Landmarks([]), Linear(np.zeros(0), -1.0), Linear(np.zeros(3), -10.0)
        )
    sentences = _Sentences.of(texts)
    limit = max_sentences or len(sentences.starts) + 1
    landmarks, initial_margins = _choose_landmarks(sentences, is_toxic, landmark_count)
    whitening = landmarks.whitening()
    in_toxic = np.repeat(is_toxic, np.diff(sentences.bounds))
    featurize = partial(_nystroem_features, landmarks, whitening)
    margins = sentences.combine(initial_margins, np.maximum)
    negatives = np.flatnonzero(~in_toxic)
    clean_rows = featurize(sentences.words_of(_downsample(negatives, limit)))
    for _ in range(_TURNS):
        hard_negatives = negatives[
            np.argsort(-margins[negatives], kind="stable")[:limit]
        ]
        clean_rows = np.vstack(
            [clean_rows, featurize(sentences.words_of(hard_negatives))]
        )
        positives = np.flatnonzero(in_toxic & (margins > 0))
        positives = np.union1d(positives, sentences.strongest(margins)[is_toxic])
        examples = sentences.words_of(_downsample(positives, limit))
        misspelt = [list(map(_insert_typo, example)) for example in examples]
        rows = np.vstack([clean_rows, featurize(examples + misspelt)])
        fitted = Linear.fit(
            rows, np.arange(len(rows)) >= len(clean_rows), squared_hinge, _PENALTY
        )
        svm = Linear(whitening @ fitted.weights, fitted.intercept)
        word_margins = landmarks.project(sentences.vocabulary, svm.weights)
        margins = sentences.combine(word_margins) + svm.intercept
    return ToxicityModel(
        landmarks, svm, Linear.fit(_document_features(sentences, margins), is_toxic)
    )


def _downsample(sentences: np.ndarray, limit: int) -> np.ndarray:
    return sentences[:: len(sentences) // limit + 1]


def _insert_typo(word: bytes) -> bytes:
    """Insert one letter deterministically. Skip short words, which could become other words."""
    if len(word) < 4:
        return word
    position, letter_idx = divmod(zlib.crc32(word), len(string.ascii_lowercase))
    position %= len(word) + 1
    return (
        word[:position] + string.ascii_lowercase[letter_idx].encode() + word[position:]
    )


def _nystroem_features(
    landmarks: Landmarks, whitening: np.ndarray, sentences: list[list[bytes]]
) -> np.ndarray:
    """Return each sentence's whitened kernel values against the landmarks."""

    def featurize(batch: list[list[bytes]]) -> np.ndarray:
        values = landmarks.kernel([word for sentence in batch for word in sentence])
        summed = np.add.reduceat(
            values, sizes_to_offsets(np.array(list(map(len, batch)), int))[:-1]
        )
        return (summed @ whitening).astype(np.float32)

    return np.vstack(
        [featurize(sentences[i : i + 64]) for i in range(0, len(sentences) + 1, 64)]
    )


def _document_term_pairs(
    sentences: _Sentences, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, term) pairs, where ``terms`` maps word ids to term ids."""
    edges = sizes_to_offsets(sentences.lengths)
    ordered = (
        np.sort(terms[sentences.words[start:end]])
        for start, end in zip(edges, edges[1:])
    )
    doc_terms = [
        term_ids[run_starts(term_ids)].astype(np.int32) for term_ids in ordered
    ]
    return np.arange(len(doc_terms), dtype=np.int32).repeat(
        list(map(len, doc_terms))
    ), np.concatenate(doc_terms)


def _term_purity(
    sentences: _Sentences, is_toxic: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Score each word from 0 to 1 by how specific its term is to toxic texts."""
    text_ids, term_ids = _document_term_pairs(sentences, terms)
    toxic_freq, clean_freq = (
        np.bincount(term_ids, mask[text_ids]) for mask in (is_toxic, ~is_toxic)
    )
    class_ratio = is_toxic.sum() / max((~is_toxic).sum(), 1)
    return (toxic_freq / (toxic_freq + 3 * class_ratio * clean_freq + 1))[terms] ** 4


def _choose_landmarks(
    sentences: _Sentences, is_toxic: np.ndarray, count: int
) -> tuple[Landmarks, np.ndarray]:
    """Select landmarks and estimate an initial margin for each word.

    Up to 60% are words that indicate toxic texts, directly or through their stem. A text is
    down-weighted for each selected landmark it contains, so near-duplicates cannot dominate.
    The rest are the most similar words from clean texts, which help the SVM place its boundary.
    """
    vocabulary, stems = sentences.vocabulary, {}
    stem_ids = np.array(
        [stems.setdefault(word[:_STEM_BYTES], len(stems)) for word in vocabulary]
    )
    word_ids = np.arange(len(vocabulary))
    purity = np.maximum(
        _term_purity(sentences, is_toxic, word_ids),
        _term_purity(sentences, is_toxic, stem_ids),
    )

    texts, words = _document_term_pairs(sentences, word_ids)
    is_predictive = is_toxic[texts] & (purity[words] >= purity.max() / 3)
    texts = texts[is_predictive]
    words = words[is_predictive]
    weights = is_toxic * 1.0
    toxic_ids = []
    while len(words) and len(toxic_ids) < count * 3 // 5:
        toxic_ids.append(np.bincount(words, weights[texts] * purity[words]).argmax())
        is_selected = words == toxic_ids[-1]
        weights[texts[is_selected]] *= 2 / 3
        texts = texts[~is_selected]
        words = words[~is_selected]

    toxic_words = [vocabulary[word] for word in toxic_ids]
    clean_freq = np.bincount(
        sentences.words, np.repeat(~is_toxic, sentences.lengths), len(vocabulary)
    )
    hardness = Landmarks(toxic_words).project(vocabulary, purity[toxic_ids]) * np.log1p(
        clean_freq
    )
    hardness[toxic_ids] = 0
    hard_negatives = np.argsort(-hardness, kind="stable")[: count - len(toxic_words)]
    initial_margins = np.minimum(hardness, 1) / 4 - 1
    initial_margins[toxic_ids] = purity[toxic_ids] - 0.5
    return (
        Landmarks(
            toxic_words
            + [vocabulary[word] for word in hard_negatives if hardness[word]]
        ),
        initial_margins,
    )
