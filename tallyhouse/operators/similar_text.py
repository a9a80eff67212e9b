"""Find all pairs of strings within an edit distance of two, without a cross join.

Two lossless filters generate candidate pairs, which are then verified by edit distance:

* **Segments** (Li et al., "Pass-Join", 2011). Two edits leave at least one of a string's three
  segments unchanged, so the other string contains it near the same position. This needs few keys
  per string.
* **Deletions** (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). A frequent
  segment, such as a common first name, would pair all strings that contain it. Those strings are
  keyed instead by their variants with up to two characters deleted, which only near matches share.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import (
    detect_hot_keys,
    shuffle_partitions,
    with_key_totals,
)
from tallyhouse.session import materialize

MAX_EDIT_DISTANCE = 2

# Roughly the number of deletion keys per name. Above this many comparisons, that filter is cheaper.
HOT_SEGMENT_THRESHOLD = 256

_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1

# (length difference, segment, shift): where a string may contain a segment of a match of equal or
# shorter length. At least one unchanged segment has no more edits than segments on each side.
_PROBES = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDIT_DISTANCE + 1)
    for segment in range(_NUM_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDIT_DISTANCE - segment
]


def _generate_segment_keys(df: DataFrame) -> DataFrame:
    probes = F.inline(F.expr(f"array({', '.join(map(str, _PROBES))})"))
    length = F.length("text") - F.col("shorter_by")
    segment = F.col("segment")
    start = F.floor(length * segment / _NUM_SEGMENTS).cast("int")
    end = F.floor(length * (segment + 1) / _NUM_SEGMENTS).cast("int")
    segment_text = F.col("text").substr(start + F.col("shift") + 1, end - start)
    return (
        df.select("block", "text", probes.alias("shorter_by", "segment", "shift"))
        .filter((length >= 0) & (start + F.col("shift") >= 0))
        .select(
            "block",
            "text",
            F.xxhash64("block", length, segment, segment_text).alias("key"),
            ((F.col("shorter_by") == 0) & (F.col("shift") == 0)).alias("own"),
        )
    )


def _generate_deletion_keys(df: DataFrame) -> DataFrame:
    def delete_char(text_col: str, position_col: str) -> Column:
        return F.overlay(text_col, F.lit(""), F.col(position_col), 1)

    # Each row explodes into hundreds, so Spark must not coalesce partitions that look small.
    # Deleting at the position past the end leaves the string unchanged.
    return (
        df.repartition(shuffle_partitions(df), "block", "text")
        .distinct()
        .withColumn("second", F.explode(F.sequence(F.lit(1), F.length("text") + 1)))
        .withColumn("shortened", delete_char("text", "second"))
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("second"))))
        .select(
            "block", "text", F.xxhash64(delete_char("shortened", "first")).alias("key")
        )
    )


def _find_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.join(
            right.withColumnRenamed("text", "partner").hint("merge"), ["block", "key"]
        )
        .filter(F.col("text") != F.col("partner"))
        .select(
            "block",
            F.least("text", "partner").alias("text"),
            F.greatest("text", "partner").alias("partner"),
        )
    )


def find_similar_pairs(
    df: DataFrame, hot_segment_threshold: int = HOT_SEGMENT_THRESHOLD
) -> DataFrame:
    """Return one ``(block, text, partner, distance)`` row per near-duplicate pair within a block.

    ``df`` must contain distinct, non-null ``(block, text)`` rows. ``hot_segment_threshold`` only
    determines which filter finds a pair; the result is the same for any value.
    """
    segments = _generate_segment_keys(df)
    segments_with_stats = with_key_totals(
        segments,
        ["key"],
        ["text"],
        detect_hot_keys(segments, ["key"]),
        sharers=(F.sum, F.lit(1)),
        owned=(F.max, F.col("own")),
    )
    shared_segments = materialize(segments_with_stats.filter("owned AND sharers > 1"))
    rare_segments = shared_segments.filter(F.col("sharers") <= hot_segment_threshold)
    hot_segments = shared_segments.filter(F.col("sharers") > hot_segment_threshold)
    deletion_keys = _generate_deletion_keys(hot_segments.select("block", "text"))
    return (
        _find_candidate_pairs(rare_segments, rare_segments.filter("own"))
        .unionByName(_find_candidate_pairs(deletion_keys, deletion_keys))
        .withColumn("distance", F.levenshtein("text", "partner", MAX_EDIT_DISTANCE))
        .filter(F.col("distance") > 0)
        .distinct()
    )
