"""Remove near-duplicates of earlier lines using an exact set-similarity join.

The filters come from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), and Sandes et al., "Bitmap Filter" (2017). Everything runs in the JVM.

1. Count tokens across the corpus and sort each line's tokens by ascending frequency.
2. Deduplicate lines with identical token sets, keeping the first occurrence.
3. Similar lines always share a prefix token. Find the *candidates*: lines that share one with
   another line, where the pair also passes the length, positional and bitmap filters.
4. Fetch the candidates' tokens and verify each candidate against the earlier ones it may match.

Both joins are semi joins, so a group of near-duplicates is never expanded into pairs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.checks import any_of
from tallyhouse.llm.documents import doc_key, pack_columns, unpack_columns
from tallyhouse.llm.scratch import SaveFn, scratch_tables
from tallyhouse.llm.similarity import Jaccard
from tallyhouse.operators.footprint import BatchKeyStats, broadcast_if_small
from tallyhouse.operators.keyed import with_key_totals
from tallyhouse.session import materialize, session_settings

_OTHER_WHITESPACE = "\t\x0b\x0c\r"
# A token's rank packs its log frequency into the high bits and this many hash bits below it.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 2
# Lines are compared only within size bands, each wider than the previous one by this factor.
_BAND_GROWTH = 1.3
# A single 64-bit bitmap can't distinguish long lines. Lines above these sizes get extra bitmaps,
# each covering only the tokens whose rank has all bits of the mask set.
_FINE_BITMAP_SPECS = {
    "half": (64, 0b01 << 6),
    "other_half": (150, 0b10 << 6),
    "quarter": (150, 0b11 << 6),
}
_SUMMARY_COLUMNS = ("line", "size", "bits", *_FINE_BITMAP_SPECS)
# Join keys with more rows than this are split into blocks, and each block pair is joined separately.
BLOCK_ROWS = 16_384
# The prefix join splits its keys into passes, so only part of its shuffle is on disk at a time.
_TURNS = 2
# Lets each task keep a million counters in the fast level of Spark's two-level aggregate hash map.
_LARGE_AGG_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, rarity_slots: int = 1 << 20
) -> DataFrame:
    """Drop from ``text`` every line whose token set is similar to that of any earlier line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position.
    Tokens are lowercased and split on ASCII whitespace. An earlier line counts as a match even if
    it is itself removed. Adds ``n_lines`` and ``n_removed``.

    Blank lines are kept. A null text stays null and has no lines. Rows with the same id and text
    are treated as one document and get the same result; ties on id are broken by text hash.

    Tokens are counted in ``rarity_slots`` hashed counters, rounded up to a power of two. Each slot
    costs one byte per task. More slots mean fewer comparisons but never change the result.
    """
    threshold = Jaccard.at_least(similarity)
    texts = docs.select(doc_key(), "text")
    with scratch_tables(docs.sparkSession) as save:
        lines = _summarize_lines(texts, rarity_slots, threshold, save)
        buckets = save(
            _assign_comparison_buckets(
                save(_find_candidate_lines(lines, threshold, save))
            )
        )
        candidates = save(
            lines.drop("prefix").join(broadcast_if_small(buckets), "line")
        )
        duplicates = save(
            _find_near_duplicate_lines(
                save(_with_text(candidates, texts, save)), threshold, save
            )
        )
        retained_lines = lines.join(broadcast_if_small(duplicates), "line", "left_anti")
        retained_lines = materialize(_line_numbers_by_document(retained_lines))
    return _rebuild_documents(docs, retained_lines)


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so Spark can't inline it into a filter or an interpreted lambda."""
    return F.explode(F.array(expr))


def _normalize_line(line: Column) -> Column:
    """Lowercase a line and convert whitespace to spaces, since splitting on one separator is fastest."""
    has_other_whitespace = any_of(map(line.contains, _OTHER_WHITESPACE))
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(line, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(line)
    return F.lower(normalized)


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(f" {_OTHER_WHITESPACE}")) == ""


def _token_sets(texts: DataFrame) -> DataFrame:
    """Return the position (``at``) and distinct token hashes of each non-blank line."""
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    hashes = F.transform(
        F.split(_normalize_line(F.col("text")), " "), lambda token: F.xxhash64(token)
    )
    distinct = _evaluate_once(
        F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))
    ).alias("hashes")
    return lines.select(F.struct("doc", "number").alias("at"), distinct).filter(
        "size(hashes) > 0"
    )


def _hash_slot(token_hash: Column, slot_bits: int) -> Column:
    return F.shiftrightunsigned(token_hash, 64 - slot_bits).cast("int")


def _collect_ordered(value_col: str, order_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def _token_frequency_levels(sets: DataFrame, slot_bits: int) -> DataFrame:
    """Return a single row with an array of log-scaled token counts, indexed by hash slot."""
    token_slots = sets.select(F.explode("hashes")).select(
        _hash_slot(F.col("col"), slot_bits).alias("slot")
    )
    level = (F.log2(F.count("*")) * _LEVELS_PER_DOUBLING).cast("tinyint")
    return (
        token_slots.union(sets.sparkSession.range(1 << slot_bits))
        .groupBy("slot")
        .agg(level.alias("level"))
        .groupBy(F.shiftright("slot", 14).alias("page"))
        .agg(_collect_ordered("level", "slot").alias("levels"))
        .agg(F.flatten(_collect_ordered("levels", "page")).alias("levels"))
    )


def _parity_bitmap(ranks: Column, mask: int = 0) -> Column:
    """Build an XOR bitmap, flipping one bit per token whose rank has all bits of ``mask`` set."""

    def flip_bit(bitmap: Column, rank: Column) -> Column:
        flipped = bitmap.bitwiseXOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), rank.bitwiseAND(63).cast("int")
            )
        )
        return (
            F.when(rank.bitwiseAND(mask) == mask, flipped).otherwise(bitmap)
            if mask
            else flipped
        )

    return F.aggregate(ranks, F.lit(0).cast("long"), flip_bit)


def _deduplicate_token_sets(
    sets: DataFrame, levels: DataFrame, slot_bits: int, threshold: Jaccard
) -> DataFrame:
    """Return ``_SUMMARY_COLUMNS``, ``prefix`` and first occurrence (``at``) per distinct token set."""

    def rank_token(token_hash: Column) -> Column:
        level = F.coalesce(
            F.get("levels", _hash_slot(token_hash, slot_bits)).cast("long"), F.lit(0)
        )
        return F.shiftleft(level, _HASH_BITS).bitwiseOR(
            token_hash.bitwiseAND((1 << _HASH_BITS) - 1)
        )

    ranks = F.col("ranks")
    size = F.size("ranks").cast("long")
    prefix_size = size - F.ceil(size * threshold.shared / threshold.of) + 1
    fine_bitmaps = [
        F.when(size > size_cutoff, _parity_bitmap(ranks, mask)).alias(name)
        for name, (size_cutoff, mask) in _FINE_BITMAP_SPECS.items()
    ]
    occurrence = F.struct(
        "at", F.slice(ranks, 1, prefix_size.cast("int")).alias("prefix"), *fine_bitmaps
    )
    return (
        sets.withColumn("levels", levels.scalar())
        .withColumn("ranks", F.sort_array(F.transform("hashes", rank_token)))
        .select(F.xxhash64(ranks), size, _parity_bitmap(ranks), occurrence)
        .toDF("fingerprint", "size", "bits", "first")
        .groupBy("fingerprint", "size", "bits")
        .agg(F.min("first").alias("first"))
        .select(
            F.monotonically_increasing_id().alias("line"), "size", "bits", "first.*"
        )
    )


def _summarize_lines(
    texts: DataFrame, num_slots: int, threshold: Jaccard, save: SaveFn
) -> DataFrame:
    """Count and rank tokens, caching the token sets to tokenize once. Lost blocks are recomputed."""
    slot_bits = max(num_slots - 1, 1).bit_length()
    sets = _token_sets(texts).persist(StorageLevel.DISK_ONLY)
    try:
        with session_settings(texts.sparkSession, _LARGE_AGG_CONF):
            levels = save(_token_frequency_levels(sets, slot_bits))
        return save(_deduplicate_token_sets(sets, levels, slot_bits, threshold))
    finally:
        sets.unpersist(blocking=True)


def _passes_bitmap_filter(threshold: Jaccard) -> Column:
    """Check the bitmaps' Hamming distance, a lower bound on the token sets' symmetric difference."""

    def hamming_distance(*subsets: Sequence[str]) -> Column:
        """Sum the distances over token subsets, each given as the XOR of the named bitmaps."""
        column_groups = (
            [f"{side}.{name}" for name in subset for side in ("one", "other")]
            for subset in subsets
        )
        return F.expr(
            " + ".join(f"bit_count({' ^ '.join(columns)})" for columns in column_groups)
        )

    quarters = (
        ["quarter"],
        ["quarter", "half"],
        ["quarter", "other_half"],
        ["bits", *_FINE_BITMAP_SPECS],
    )
    halves = ["half"], ["half", "bits"]
    tightest_bound = F.coalesce(
        hamming_distance(*quarters),
        hamming_distance(*halves),
        hamming_distance(["bits"]),
    )
    return threshold.allows(tightest_bound, F.col("one.size") + F.col("other.size"))


def _find_hot_keys(df: DataFrame, save: SaveFn) -> DataFrame:
    """Return ``(key, blocks)`` for each key whose rows don't fit in a single block."""
    block_counts = df.groupBy("key").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")
    )
    return broadcast_if_small(save(block_counts.filter("blocks > 1")))


def _tile_hot_keys(df: DataFrame, hot_keys: DataFrame, across: bool) -> DataFrame:
    """Salt each hot key into a square grid of keys, replicating each record along a row or column."""
    own_block = F.pmod(F.hash("line"), "blocks")
    other_block = F.col("each")
    salted_key = (
        F.hash("key", own_block, other_block)
        if across
        else F.hash("key", other_block, own_block)
    )
    return (
        df.join(hot_keys, "key", "left")
        .withColumn("each", F.explode_outer(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn(
            "key", F.when(other_block.isNull(), F.col("key")).otherwise(salted_key)
        )
        .drop("blocks", "each")
    )


def _filter_matching_rows(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    """Semi join ``left`` (alias ``one``) to ``right`` (alias ``other``) on ``key`` and ``condition``."""
    same_key = F.col("one.key") == F.col("other.key")
    right = right.hint("merge").alias("other")
    return left.alias("one").join(right, same_key & condition, "left_semi")


def _find_candidate_lines(
    lines: DataFrame, threshold: Jaccard, save: SaveFn
) -> DataFrame:
    """Return ``(key, line)`` rows such that any two similar lines share a key.

    The join key combines a prefix token with the longer line's size band. ``rest`` counts a line's
    tokens from that token onward, which bounds the overlap of two lines that share no rarer token.
    """
    size = F.col("size")

    def size_band(token_count: Column) -> Column:
        return F.floor(F.log(_BAND_GROWTH, token_count))

    def explode_join_keys(
        bands: Column, tokens: Column, condition: Column = F.lit(True)
    ) -> DataFrame:
        banded = lines.withColumn("band", F.explode(bands))
        entries = banded.select(
            *_SUMMARY_COLUMNS, "band", F.posexplode(tokens).alias("position", "rank")
        )
        suffix_size = (size - F.col("position")).alias("rest")
        return entries.filter(condition).select(
            F.hash("rank", "band").alias("key"), suffix_size, *_SUMMARY_COLUMNS
        )

    def passes_filters(longer_alias: str, shorter_alias: str) -> Column:
        total_size = F.col("one.size") + F.col("other.size")
        return (
            threshold.reached(F.least("one.rest", "other.rest"), total_size)
            & _passes_bitmap_filter(threshold)
            & (F.col(f"{shorter_alias}.size") <= F.col(f"{longer_alias}.size"))
            & (F.col("one.line") != F.col("other.line"))
        )

    hot_key_level = (BLOCK_ROWS.bit_length() - 1) * _LEVELS_PER_DOUBLING
    is_frequent = F.shiftright("rank", _HASH_BITS) >= hot_key_level
    own_band = F.array(size_band(size))
    prefix = F.col("prefix")
    hot_keys = _find_hot_keys(explode_join_keys(own_band, prefix, is_frequent), save)
    longer_side = _tile_hot_keys(
        explode_join_keys(own_band, prefix), hot_keys, across=True
    )

    # Matching a longer line requires more overlap, so the first shared token must appear earlier.
    match_bands = F.sequence(
        size_band(size), size_band(F.floor(size * threshold.of / threshold.shared))
    )
    min_total_size = size + F.greatest(
        size, F.floor(F.pow(F.lit(_BAND_GROWTH), "band"))
    )
    min_overlap = F.ceil(
        min_total_size * threshold.shared / (threshold.of + threshold.shared)
    )
    short_prefix = F.slice(prefix, 1, (size - min_overlap + 1).cast("int"))
    shorter_side = _tile_hot_keys(
        explode_join_keys(match_bands, short_prefix), hot_keys, across=False
    )

    def find_longer_matches(pass_index: int) -> DataFrame:
        in_pass = F.pmod("key", F.lit(_TURNS)) == pass_index
        sides = longer_side.filter(in_pass), shorter_side.filter(in_pass)
        return save(_filter_matching_rows(*sides, passes_filters("one", "other")))

    longer_matches = reduce(DataFrame.union, map(find_longer_matches, range(_TURNS)))
    shorter_side = BatchKeyStats(longer_matches, "key").sharing_keys(shorter_side)
    shorter_matches = _filter_matching_rows(
        shorter_side, longer_matches, passes_filters("other", "one")
    )
    return (
        longer_matches.select("key", "line")
        .union(shorter_matches.select("key", "line"))
        .distinct()
    )


def _assign_comparison_buckets(candidates: DataFrame) -> DataFrame:
    """Return ``(line, places)``. Keys are bucketed by minimum line id, so most of a line's keys share a bucket."""
    bucketed = with_key_totals(
        candidates, ["key"], ["line"], place=(F.min, F.col("line"))
    )
    return (
        bucketed.repartition("line")
        .groupBy("line")
        .agg(F.collect_set("place").alias("places"))
    )


def _line_numbers_by_document(lines: DataFrame) -> DataFrame:
    """Return ``(doc, numbers)``, repartitioning first because a document's lines span partitions."""
    repartitioned = lines.select("at.*").repartition("doc")
    return repartitioned.groupBy("doc").agg(F.collect_list("number").alias("numbers"))


def _with_text(candidates: DataFrame, texts: DataFrame, save: SaveFn) -> DataFrame:
    """Add each candidate line's ``text`` from its source document."""
    line_numbers = save(_line_numbers_by_document(candidates))
    line_texts = texts.join(broadcast_if_small(line_numbers), "doc").withColumn(
        "text", F.split("text", "\n")
    )
    line_texts = line_texts.withColumn("number", F.explode("numbers")).select(
        F.struct("doc", "number").alias("at"),
        F.get("text", F.col("number")).alias("text"),
    )
    return candidates.join(line_texts, "at")


def _find_near_duplicate_lines(
    candidates: DataFrame, threshold: Jaccard, save: SaveFn
) -> DataFrame:
    """Return the ids of lines whose token set is similar to an earlier line's in a shared bucket."""
    tokens = F.array_except(
        F.split(_normalize_line(F.col("text")), " "), F.array(F.lit(""))
    )
    bucketed = candidates.withColumn("tokens", tokens).withColumn(
        "key", F.explode("places")
    )
    hot_keys = _find_hot_keys(bucketed, save)
    overlap = F.size(F.array_intersect("one.tokens", "other.tokens")).cast("long")
    is_near_duplicate = (
        _passes_bitmap_filter(threshold)
        & (F.col("other.at") < F.col("one.at"))
        & threshold.reached(overlap, F.col("one.size") + F.col("other.size"))
    )
    sides = (_tile_hot_keys(bucketed, hot_keys, across) for across in (True, False))
    return _filter_matching_rows(*sides, is_near_duplicate).select("line")


def _rebuild_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each document from its ``retained_lines`` and its blank lines."""
    lines = F.col("lines")
    output_indices = F.col("staying")
    retained_indices = F.coalesce("numbers", F.array())
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, index: F.when(_is_blank(line), index))
    )
    joined = (
        pack_columns(docs, doc_key())
        .join(broadcast_if_small(retained_lines), "doc", "left")
        .withColumn("lines", _evaluate_once(F.split("row_text", "\n")))
        .withColumn(
            "staying",
            _evaluate_once(F.sort_array(F.concat(retained_indices, blank_indices))),
        )
    )
    return unpack_columns(
        joined,
        text=F.array_join(
            F.transform(output_indices, lambda index: F.get(lines, index)), "\n"
        ),
        n_lines=F.zeroifnull(F.array_size(lines)).cast("long"),
        n_removed=F.zeroifnull(F.array_size(lines) - F.array_size(output_indices)).cast(
            "long"
        ),
    )
