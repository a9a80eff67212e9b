"""Remove passages that are near-duplicates of a passage in an earlier document.

1. Compute a few signatures per passage length with compact windows, instead of one per word.
2. Assign all occurrences of a shared signature to one bucket (``cell``), keyed by the first one.
3. Merge each document's hits in a cell into intervals, and extract only the text they cover.
4. Deduplicate identical excerpts within a cell, keeping one representative (``variant``).
5. Compare the variants in each cell pairwise, window by window. Large cells are split into blocks,
   and each pair of blocks (a tile) is processed independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.compact_windows import signature_intervals
from tallyhouse.llm.documents import (
    doc_key,
    pack_columns,
    make_text_udf,
    unpack_columns,
)
from tallyhouse.llm.scratch import SaveFn, scratch_tables
from tallyhouse.llm.similarity import Jaccard
from tallyhouse.llm.window_search import find_repeated_spans
from tallyhouse.llm.words import Span, Words, total_span_length, merged, encode_utf8
from tallyhouse.operators.footprint import broadcast_if_small, broadcast_or_salted_join
from tallyhouse.operators.keyed import detect_hot_keys, salted_join
from tallyhouse.session import materialize

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
# Long intervals are verified in chunks of this many passage lengths.
_PIECE = 20
# Approximate block size in words when splitting a cell. Bounds the memory used per task.
_BLOCK_WORDS = 250_000


@dataclass(frozen=True)
class PassageDedupConfig:
    """Similarity threshold and LSH parameters for passage deduplication.

    Two windows of ``words`` words in different documents match if their shingle sets reach the
    Jaccard ``similarity``. The duplicate span runs from the first to the last shared shingle.

    Windows are compared if they agree on all ``hashes`` in any of the ``bands``, which identical
    windows always do. At similarity s the probability is 1 - (1 - s^hashes)^bands. With the
    defaults, this is at least 0.95 for a single window and increases with passage length.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 2
    bands: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.words:
            raise ValueError("a passage must hold at least one shingle")
        if min(self.hashes, self.bands) < 1:
            raise ValueError("hashes and bands must be at least 1")

    @property
    def width(self) -> int:
        """The number of shingles in a window."""
        return self.words - self.shingle_words + 1


def dedup_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove windows from ``text`` that duplicate a window in a document with a smaller id.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Adds ``repeated_spans`` (spans
    found in any other document, earlier or later), ``removed_spans``, ``n_removed`` (in words)
    and ``source_ids`` (earlier documents, at least one per removed window). Spans are zero-based
    word offsets, end exclusive.

    Every removal is verified, and every exact duplicate is removed. A near-duplicate pair is found
    if it shares a signature, regardless of how many other documents have that signature.

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    or a null or short text are unchanged. Rows with the same id and text get the same result.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", doc_key(), "text")
    with scratch_tables(docs.sparkSession) as save:
        with scratch_tables(docs.sparkSession) as save_temp:
            signatures = save_temp(_compute_signatures(texts, config))
            intervals = save(
                _merge_hits_into_intervals(
                    _find_shared_signatures(signatures, save_temp), config
                )
            )
        excerpts = save(_extract_excerpts(intervals, texts, config))
        variants = save(_deduplicate_variants(excerpts))
        matches = save(_compare_variants(_group_into_tiles(variants, save), config))
        spans = _exact_duplicate_spans(excerpts, variants).union(
            _near_duplicate_spans(excerpts, matches)
        )
        spans = materialize(_collect_spans_by_document(spans))
    return _remove_spans(docs, spans)


def _compute_signatures(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return ``(doc_id, start, signature)`` for each run of windows with the same signature."""

    def compute_batch_signatures(batch: pa.Array) -> Iterator[tuple]:
        words = Words.of(encode_utf8(batch))
        shingles, bounds = words.shingles(config.shingle_words)
        seeds = (
            range(band * config.hashes, (band + 1) * config.hashes)
            for band in range(config.bands)
        )
        bands = [
            signature_intervals(shingles, bounds, config.width, band_seeds)
            for band_seeds in seeds
        ]
        starts, signatures = map(np.concatenate, zip(*bands))
        order = np.argsort(starts, kind="stable")
        indices_by_doc = np.split(order, np.searchsorted(starts[order], bounds[1:-1]))
        for offset, indices in zip(bounds[:-1], indices_by_doc):
            yield (starts[indices] - offset).astype(np.int32), signatures[indices].view(
                np.int64
            )

    signature_udf = make_text_udf(
        compute_batch_signatures, "start array<int>, signature array<long>"
    )
    doc_signatures = texts.select(
        "doc_id", signature_udf("text").alias("found")
    ).select("doc_id", "found.*")
    return doc_signatures.select("doc_id", F.inline(F.arrays_zip("start", "signature")))


def _find_shared_signatures(signatures: DataFrame, save: SaveFn) -> DataFrame:
    """Find signatures shared across documents, with their first ``source_id`` and ``source_start``."""
    first_occurrences = signatures.groupBy("signature").agg(
        F.min("doc_id").alias("source_id"),
        F.min_by("start", "doc_id").alias("source_start"),
        F.max("doc_id").alias("last_id"),
    )
    shared = save(first_occurrences.filter("source_id < last_id").drop("last_id"))
    hot_keys = detect_hot_keys(signatures, ["signature"])
    return salted_join(signatures, shared, ["signature"], ["doc_id"], "inner", hot_keys)


def _merge_hits_into_intervals(
    hits: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Merge each document's hits in a cell into ``intervals``, padded to cover all their windows.

    The cell depends only on the signature, so windows that share one always land in the same cell.
    """

    def chunk_index(start_col: str) -> Column:
        return F.floor(F.col(start_col) / (_PIECE * config.words))

    doc_window = Window.partitionBy("doc_id").orderBy("cell", "start")
    intervals = (
        hits.select(
            "doc_id",
            "start",
            F.xxhash64("source_id", chunk_index("source_start")).alias("cell"),
        )
        .withColumn(
            "opens", F.col("start") - F.lag("start").over(doc_window) > 2 * config.words
        )
        .withColumn("chain", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "cell", "chain", chunk_index("start"))
        .agg(
            F.greatest(F.min("start") - config.words, F.lit(0)).alias("start"),
            (F.max("start") + 2 * config.words).alias("end"),
        )
    )
    interval = F.struct("cell", "start", "end")
    return intervals.groupBy("doc_id").agg(F.collect_list(interval).alias("intervals"))


def _extract_excerpts(
    intervals: DataFrame, texts: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Extract each interval's ``excerpt``, ``size`` in words and ``variant`` (cell and text hash)."""

    def extract_batch(
        batch: pa.Array, batch_intervals: pa.Array
    ) -> Iterator[list[tuple]]:
        words = Words.of(encode_utf8(batch))
        for row, (word_count, spans) in enumerate(
            zip(words.counts.tolist(), _to_span_lists(batch_intervals))
        ):
            yield [
                (words.excerpt(row, span), min(span[1], word_count) - span[0])
                for span in spans
            ]

    excerpt_udf = make_text_udf(
        extract_batch, "array<struct<excerpt: binary, size: long>>"
    )
    return (
        texts.join(broadcast_if_small(intervals), "doc_id")
        .withColumn("cut", excerpt_udf("text", "intervals"))
        .select("doc_id", "doc", F.inline(F.arrays_zip("intervals", "cut")))
        .select("doc_id", "doc", "intervals.*", "cut.*")
        .filter(F.col("size") >= config.words)
        .withColumn("variant", F.xxhash64("cell", "excerpt"))
    )


def _deduplicate_variants(excerpts: DataFrame) -> DataFrame:
    """Return one row per variant, with its ``first_id`` and whether a later document ``copied`` it."""
    return excerpts.groupBy("variant", "cell", "size").agg(
        F.min("doc_id").alias("first_id"),
        (F.min("doc_id") < F.max("doc_id")).alias("copied"),
        F.first("excerpt").cast("string").alias("excerpt"),
    )


def _group_into_tiles(variants: DataFrame, save: SaveFn) -> DataFrame:
    """Collect each tile's ``members`` in document order. Any two variants in a cell share a tile."""
    block_counts = variants.groupBy("cell").agg(
        F.ceil(F.sum("size") / _BLOCK_WORDS).alias("blocks")
    )
    large_cells = save(block_counts.filter("blocks > 2"))
    with_block_counts = broadcast_or_salted_join(
        variants, large_cells, "cell", ["variant"], "left"
    )
    block = F.pmod("variant", "blocks")
    other_blocks = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block)
    member = F.struct("first_id", "variant", "copied", "size", "excerpt")
    return (
        with_block_counts.withColumn("other", F.explode_outer(other_blocks))
        .withColumns(
            {"low": F.least(block, "other"), "high": F.greatest(block, "other")}
        )
        .repartition("cell", "low", "high")
        .groupBy("cell", "low", "high")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .filter(F.size("members") > 1)
    )


def _compare_variants(tiles: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return ``(variant, doc_id, low, high, source_id)`` per match in a variant's first document."""
    search_params = config.words, config.width, Jaccard.at_least(config.similarity)

    def compare_batch(
        batch: pa.Array, *member_columns: pa.Array
    ) -> Iterator[list[tuple]]:
        shingles, bounds = Words.of(encode_utf8(batch)).shingles(config.shingle_words)
        for tile_shingles, *fields in zip(
            np.split(shingles, bounds[1:-1]), *member_columns
        ):
            yield find_repeated_spans(
                tile_shingles,
                *(field.values.to_numpy(False) for field in fields),
                *search_params,
            )

    def resolve_member_ids(span: Column) -> Column:
        return F.struct(
            F.get("variant", span["member"]).alias("variant"),
            F.get("first_id", span["member"]).alias("doc_id"),
            *(span[bound].alias(bound) for bound in ("low", "high")),
            F.get("first_id", span["source"]).alias("source_id"),
        )

    return_type = "array<struct<member: int, low: long, high: long, source: int>>"
    repeated_spans = make_text_udf(compare_batch, return_type)(
        F.array_join("members.excerpt", " "),
        "members.size",
        "members.first_id",
        "members.copied",
    )
    matches = tiles.select(
        "members.variant", "members.first_id", repeated_spans.alias("found")
    )
    return matches.select(F.inline(F.transform("found", resolve_member_ids)))


def _exact_duplicate_spans(excerpts: DataFrame, variants: DataFrame) -> DataFrame:
    """Return ``(doc, start, end, source_id)`` for identical excerpts; the first has a null source."""
    duplicated = variants.filter("copied").select("variant", "first_id")
    return broadcast_or_salted_join(excerpts, duplicated, "variant", ["doc_id"]).select(
        "doc",
        "start",
        (F.col("start") + F.col("size")).alias("end"),
        F.nullif("first_id", "doc_id").alias("source_id"),
    )


def _near_duplicate_spans(excerpts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``(doc, start, end, source_id)`` for matches between distinct excerpts."""
    bounds = (F.col("start") + F.col(bound) for bound in ("low", "high"))
    return excerpts.join(matches, ["variant", "doc_id"]).select(
        "doc", *bounds, "source_id"
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate spans per ``doc``, at most one per start offset regardless of the duplicate count."""
    has_source = F.col("source_id").isNotNull()
    longest_spans = spans.groupBy("doc", "start").agg(
        F.max("end").alias("end"),
        F.max(F.when(has_source, F.col("end"))).alias("cut_end"),
        F.collect_set("source_id").alias("source_ids"),
    )
    removed_span = F.when(
        F.col("cut_end").isNotNull(), F.struct("start", F.col("cut_end").alias("end"))
    )
    return longest_spans.groupBy("doc").agg(
        F.collect_list(F.struct("start", "end")).alias("repeated"),
        F.collect_list(removed_span).alias("removed"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("source_ids")))).alias(
            "source_ids"
        ),
    )


def _to_span_lists(span_arrays: pa.Array) -> list[list[Span]]:
    return [
        [(span["start"], span["end"]) for span in spans or []]
        for spans in span_arrays.to_pylist()
    ]


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    def remove_batch_spans(
        batch: pa.Array, repeated: pa.Array, removed: pa.Array
    ) -> Iterator[tuple]:
        words = Words.of(encode_utf8(batch))
        for row, (repeats, removals) in enumerate(
            zip(_to_span_lists(repeated), map(merged, _to_span_lists(removed)))
        ):
            yield words.without(row, removals) if removals else None, merged(
                repeats
            ), removals, total_span_length(removals)

    removal_udf = make_text_udf(
        remove_batch_spans,
        f"text binary, repeated {_SPANS_SCHEMA}, removed {_SPANS_SCHEMA}, n long",
    )
    text_to_edit = F.when(F.size("removed") > 0, F.col("row_text"))
    joined = pack_columns(docs, doc_key()).join(
        broadcast_if_small(spans), "doc", "left"
    )
    return unpack_columns(
        joined.withColumn("cut", removal_udf(text_to_edit, "repeated", "removed")),
        text=F.coalesce(F.col("cut.text").cast("string"), "row_text"),
        repeated_spans=F.col("cut.repeated"),
        removed_spans=F.col("cut.removed"),
        n_removed=F.col("cut.n"),
        source_ids=F.coalesce("source_ids", F.array()),
    )
