"""Detect and remove benchmark passages so that a model isn't trained on its evaluation data.

Benchmark items are compiled into a suffix automaton, which each task uses to scan its documents.
The corpus is not shuffled.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import fields, pack_columns, make_text_udf, unpack_columns
from tallyhouse.llm.suffix_automaton import WindowAutomaton
from tallyhouse.llm.words import (
    NOT_ALPHANUMERIC,
    Span,
    Words,
    total_span_length,
    merged,
    encode_utf8,
)
from tallyhouse.session import materialize

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_MATCH_RESULT_SCHEMA = f"n_words long, n_hit long, hit_spans {_SPANS_SCHEMA}, item_ids array<string>, cut binary"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_coverage: float = 0.05,
    shard_bytes: int = 1 << 21,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    window is ``window_words`` consecutive words of an item, or all words of a shorter item. A
    document word is a *hit* if it falls within a matching window.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word offsets, end exclusive), ``item_ids``
    (distinct, as sorted strings), ``clean_text`` (with the spans removed) and ``contaminated``,
    which is true if there are hits and they cover at least ``max_coverage`` of the words.

    Null and blank texts have no words in either input. Items with a null id match but are omitted
    from ``item_ids``. Each row is evaluated independently, regardless of its id or duplicates.

    Each automaton holds up to roughly ``shard_bytes`` of items. A larger benchmark is sharded and
    requires one pass over the corpus per shard, with the same result.
    """
    empty_result = F.struct(
        F.array().cast(_SPANS_SCHEMA).alias("hit_spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    df = pack_columns(docs, empty_result.alias("found"))
    for shard_idx, shard in enumerate(_shard_benchmark(benchmark, shard_bytes)):
        df = _add_hits(
            materialize(df) if shard_idx else df, _Matcher(shard, window_words)
        )

    threshold = Fraction(max_coverage).limit_denominator(10_000)
    n_hit = F.col("found.n_hit")
    n_words = F.col("found.n_words")
    return unpack_columns(
        df,
        **fields("found", "n_words", "n_hit", "hit_spans", "item_ids"),
        clean_text=F.coalesce(F.col("found.cut").cast("string"), "row_text"),
        contaminated=(n_hit > 0)
        & (n_hit * threshold.denominator >= n_words * threshold.numerator),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_coverage: float = 0.05,
) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` and remove matched spans from the rest."""
    annotated_df = find_contamination(
        pack_columns(docs, "text"), benchmark, window_words, max_coverage
    )
    return unpack_columns(
        annotated_df.filter("NOT contaminated"), text=F.col("clean_text")
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into shards of up to roughly ``shard_bytes``."""
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = total_bytes // shard_bytes + 1
    for shard_idx in range(num_shards):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_idx
        ).toArrow()


class _Matcher:
    """Matches texts against one benchmark shard using its vocabulary and suffix automaton."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words.of(encode_utf8(items["text"]), NOT_ALPHANUMERIC)
        vocabulary, word_ids = words.vocabulary()
        self._vocabulary = pa.array(vocabulary, pa.large_binary())
        self._item_ids = items["item_id"].to_pylist()
        sequences = [item.tolist() for item in np.split(word_ids, words.bounds[1:-1])]
        self._automaton = WindowAutomaton(sequences, window_words)

    def hits(self, words: Words) -> Iterator[tuple[list[Span], set[str]]]:
        """Yield the matched window spans and the matching benchmark item ids for each text."""
        word_ids = pc.index_in(words.tokens, self._vocabulary).fill_null(-1).to_numpy()
        for text_start, text_end in zip(words.bounds, words.bounds[1:]):
            spans, states = [], set()
            for offset, run in self._known_runs(word_ids[text_start:text_end]):
                for start, stop, state in self._automaton.windows(run):
                    spans.append((offset + start, offset + stop))
                    states.add(state)
            item_indices = set().union(
                *(self._automaton.items[state] for state in states)
            )
            yield spans, {self._item_ids[item_idx] for item_idx in item_indices} - {
                None
            }

    def _known_runs(self, word_ids: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Yield in-vocabulary runs long enough to match, since unknown words reset the automaton."""
        breaks = np.concatenate([[-1], np.flatnonzero(word_ids < 0), [len(word_ids)]])
        for run_idx in np.flatnonzero(np.diff(breaks) > self._automaton.narrowest):
            start = int(breaks[run_idx]) + 1
            yield start, word_ids[start : breaks[run_idx + 1]].tolist()


def _add_hits(df: DataFrame, matcher: _Matcher) -> DataFrame:
    """Merge one shard's hits into the ``found`` column. Spark broadcasts the matcher with the UDF."""

    def merge_hits(
        texts: pa.Array, prev_spans: pa.Array, prev_ids: pa.Array
    ) -> Iterator[tuple]:
        words = Words.of(encode_utf8(texts), NOT_ALPHANUMERIC)
        word_counts, prev_spans, prev_ids = (
            words.counts,
            prev_spans.to_pylist(),
            prev_ids.to_pylist(),
        )
        for i, (spans, item_ids) in enumerate(matcher.hits(words)):
            spans = merged(
                spans + [(span["start"], span["end"]) for span in prev_spans[i]]
            )
            clean_text = words.without(i, spans) if spans else None
            yield word_counts[i], total_span_length(spans), spans, sorted(
                item_ids.union(prev_ids[i])
            ), clean_text

    match_result = make_text_udf(merge_hits, _MATCH_RESULT_SCHEMA)(
        "row_text", "found.hit_spans", "found.item_ids"
    )
    return df.withColumn("found", match_result)
