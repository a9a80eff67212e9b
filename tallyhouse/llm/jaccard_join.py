"""Exact Jaccard similarity self-join of documents over their word shingles.

An index over the whole corpus would not fit in a single task, so shingle sets are first bucketed
into *cells* such that every similar pair shares at least one cell:

1. Deduplicate identical shingle sets.
2. Hash-partition each set into more parts than its maximum difference from a similar set, so that
   similar sets share an identical part (Deng et al., "An Efficient Partition Based Method for Exact
   Set Similarity Joins", 2015). Sets that share a part go to a cell keyed by their minimum set id.
3. Generate candidate pairs in each cell with a count-vector R-tree and verify them on the shingles.
   Large cells are split into blocks, and each pair of blocks, a *tile*, is a task's unit of work.
4. Emit one row per linked set in each tile, not per pair, and merge tiles by connected components.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    concat_ranges,
    run_starts,
    segment_sums,
    mix64,
)
from tallyhouse.llm.count_tree import CountTree, count_vectors
from tallyhouse.llm.documents import (
    doc_key,
    pack_columns,
    make_text_udf,
    unpack_columns,
)
from tallyhouse.llm.scratch import SaveFn, scratch_tables
from tallyhouse.llm.similarity import Jaccard
from tallyhouse.llm.words import Words, encode_utf8
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.footprint import broadcast_if_small, broadcast_or_salted_join
from tallyhouse.operators.keyed import salted_join, with_key_totals
from tallyhouse.session import materialize

# With fewer parts, very small sets would often collide on the signature of an empty part.
_MIN_PARTS_LOG2 = 4
# Upper limits on the expected block size, which bound per-task memory.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20


def find_similarity_clusters(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, groups: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, and A to Z are lowercased. Each document is represented by
    its distinct shingles, or by its full word sequence if it is shorter than one shingle. Documents
    are linked if their Jaccard similarity is at least ``similarity``. ``component_id`` is the
    minimum id in the connected component, and ``n_links`` is the number of other rows linked
    directly. ``groups`` is the number of R-tree dimensions.

    Null or blank texts have no shingles and no links. Duplicate rows are linked like any other
    exact copies. Rows with a null id are included, but ``component_id`` is null only if all ids in
    the component are null. Other columns are dropped.
    """
    clusters = _cluster_documents(
        docs, shingle_words, Jaccard.at_least(similarity), groups
    )
    component_id = F.col("first.doc_id").alias("component_id")
    return clusters.select("doc.doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, groups: int = 128
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from ``find_similarity_clusters``.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    clusters = _cluster_documents(
        docs, shingle_words, Jaccard.at_least(similarity), groups
    )
    representatives = clusters.filter(F.col("doc") == F.col("first"))
    retained_docs = pack_columns(docs, doc_key()).join(
        representatives, "doc", "left_semi"
    )
    return unpack_columns(retained_docs.dropDuplicates(["doc"]))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, threshold: Jaccard, groups: int
) -> DataFrame:
    """Return ``(doc, n_shingles, n_links)`` per row, plus ``first``, its component's minimum doc key."""
    with scratch_tables(docs.sparkSession) as save:
        summaries = save(_summarize_sets(docs, shingle_words, threshold))
        sets = save(
            summaries.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
            .withColumn("set", F.monotonically_increasing_id())
        )
        members = save(
            _with_shingles(_assign_cells(summaries, sets, save), docs, shingle_words)
        )
        linked_sets = save(
            _find_linked_sets(_replicate_to_tiles(members), threshold, groups)
        )
        components = save(_assign_components(sets, linked_sets))
        joined = salted_join(
            summaries.drop("parts"), components, ["digest"], ["doc"], "left"
        )
        singleton_defaults = {
            "first": F.coalesce("first", "doc"),
            "n_links": F.zeroifnull("n_links"),
        }
        return materialize(joined.withColumns(singleton_defaults).drop("digest"))


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    hashes, offsets = Words.of(encode_utf8(texts)).shingles(shingle_words)
    for start, end in zip(offsets, offsets[1:]):
        sorted_hashes = np.sort(hashes[start:end])
        yield sorted_hashes[run_starts(sorted_hashes)]


def prefix_signatures(shingles: np.ndarray, threshold: Jaccard) -> np.ndarray:
    """Return part hashes of a sorted set, such that every similar set shares at least one.

    If at most d parts differ, the first d + 1 parts of both sets must overlap under any common
    ordering. The largest parts come first because they are the most selective. The smaller set of
    a pair determines the number of parts, so a set may need to be partitioned in several ways.
    """

    def partition_bits(size: int) -> int:
        return max(threshold.most_different(size).bit_length() + 1, _MIN_PARTS_LOG2)

    size, signatures = len(shingles), []
    for bits in range(
        partition_bits(threshold.least_partner(size)), partition_bits(size) + 1
    ):
        counts = np.bincount(
            (shingles >> 64 - bits).view(np.int64), minlength=1 << bits
        )
        part_ids = np.arange(1 << bits, 2 << bits, dtype=np.uint64)
        hashes = mix64(segment_sums(shingles, sizes_to_offsets(counts)) + part_ids)
        signatures.append(
            hashes[np.lexsort((hashes, -counts))[: threshold.most_different(size) + 1]]
        )
    return np.concatenate(signatures).view(np.int64)


def _summarize_sets(
    docs: DataFrame, shingle_words: int, threshold: Jaccard
) -> DataFrame:
    """Return each row's ``doc`` key with the size, digest and ``prefix_signatures`` of its set."""

    def summarize(texts: pa.Array) -> Iterator[tuple]:
        for shingles in _shingle_sets(texts, shingle_words):
            yield len(shingles), xxhash.xxh3_128_digest(shingles), prefix_signatures(
                shingles, threshold
            )

    summary_udf = make_text_udf(
        summarize, "n_shingles long, digest binary, parts array<long>"
    )
    return docs.select(doc_key(), summary_udf("text").alias("outline")).select(
        "doc", "outline.*"
    )


def _assign_cells(summaries: DataFrame, sets: DataFrame, save: SaveFn) -> DataFrame:
    """Return the ``sets`` that share a signature with another set, along with their ``cells``."""
    signatures = summaries.select("doc", "parts").join(sets.select("doc", "set"), "doc")
    signatures = signatures.select("set", F.explode("parts").alias("part"))
    signature_stats = signatures.groupBy("part").agg(
        F.min("set").alias("cell"), F.count("*").alias("holders")
    )
    shared_signatures = save(signature_stats.filter("holders > 1").drop("holders"))
    assignments = broadcast_or_salted_join(
        signatures, shared_signatures, "part", ["set"]
    )
    cells = assignments.groupBy("set").agg(F.collect_set("cell").alias("cells"))
    return save(cells.join(sets.drop("digest"), "set"))


def _with_shingles(sets: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """Replace each set's ``doc`` key with that document's ``shingles``."""

    def compute_signed_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            shingles.view(np.int64) for shingles in _shingle_sets(texts, shingle_words)
        )

    texts = docs.select(doc_key(), "text").join(broadcast_if_small(sets), "doc")
    shingles = make_text_udf(compute_signed_shingles, "array<long>")("text").alias(
        "shingles"
    )
    return texts.dropDuplicates(["doc"]).select("set", "copies", "cells", shingles)


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each cell member to every tile ``(cell, low, high)`` that includes its block.

    ``earlier`` lists its lower-numbered cells, so a pair is verified only in its first shared cell.
    """
    assignments = members.select(
        "set", F.explode("cells").alias("cell"), F.size("shingles").alias("n")
    )
    totals = {"sets": (F.sum, F.lit(1)), "size": (F.sum, F.col("n"))}
    blocks_needed = F.greatest(
        F.col("sets") / BLOCK_SETS, F.col("size") / BLOCK_SHINGLES
    )
    assignments = with_key_totals(assignments, ["cell"], ["set"], **totals).select(
        "set",
        "cell",
        F.least(F.ceil(blocks_needed), "sets").cast("int").alias("blocks"),
    )
    return (
        members.join(assignments, "set")
        .withColumn("block", F.pmod(F.hash("set"), "blocks"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "cell",
            F.least("block", "facing").alias("low"),
            F.greatest("block", "facing").alias("high"),
            "block",
            "set",
            "copies",
            "shingles",
            F.filter("cells", lambda cell: cell < F.col("cell")).alias("earlier"),
        )
    )


class _SetOverlapIndex:
    """Index of integer sets for computing one-to-many intersection sizes."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        self._bounds = sizes_to_offsets(sizes)
        distinct, self._codes = np.unique(values, return_inverse=True)
        self._marked = np.zeros(len(distinct), bool)

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``row`` with each of the ``candidates``."""
        row_codes = self._codes[self._bounds[row] : self._bounds[row + 1]]
        sizes = self.sizes[candidates]
        if not len(row_codes) or not len(candidates):
            return np.zeros_like(candidates)
        self._marked[row_codes] = True
        hits = self._marked[self._codes[concat_ranges(self._bounds[candidates], sizes)]]
        self._marked[row_codes] = False
        return segment_sums(hits, sizes_to_offsets(sizes))


def _find_tile_links(
    tile: pa.Table, threshold: Jaccard, groups: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each linked row in a tile's low block with its matching rows in the high block."""
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    hashes, sizes = flatten_lists(tile["shingles"])
    shingles = _SetOverlapIndex(hashes, sizes)
    earlier_cells = _SetOverlapIndex(*flatten_lists(tile["earlier"]))
    vectors = count_vectors(hashes, sizes, groups)
    indexed_rows = np.flatnonzero(block == high)
    tree = CountTree(vectors[indexed_rows])
    for row in np.flatnonzero(block == low):
        candidates = indexed_rows[tree.candidates(vectors[row], threshold)]
        if low == high:
            candidates = candidates[candidates < row]
        candidates = candidates[earlier_cells.overlaps(row, candidates) == 0]
        is_similar = threshold.reached(
            shingles.overlaps(row, candidates), sizes[row] + sizes[candidates]
        )
        if is_similar.any():
            yield row, candidates[is_similar]


def _find_linked_sets(tiles: DataFrame, threshold: Jaccard, groups: int) -> DataFrame:
    """Return the local component root (``leads``) and linked row count per tile and linked set."""

    def summarize_tile(tile: pa.Table) -> pa.Table:
        set_ids = tile["set"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = set_ids.copy()
        link_counts = np.zeros_like(copies)
        for row, neighbors in _find_tile_links(tile, threshold, groups):
            link_counts[row] += copies[neighbors].sum()
            link_counts[neighbors] += copies[row]
            roots_to_merge = np.unique(roots[np.append(neighbors, row)])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
        return pa.table({"set": set_ids, "leads": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    by_tile = tiles.groupBy("cell", "low", "high")
    return by_tile.applyInArrow(summarize_tile, "set long, leads long, links long")


def _assign_components(sets: DataFrame, linked_sets: DataFrame) -> DataFrame:
    """Return ``(digest, first, n_links)`` for each set that has an exact duplicate or a link."""
    link_counts = linked_sets.groupBy("set").agg(F.sum("links").alias("links"))
    docs = sets.select("set", "doc")
    edges = linked_sets.join(docs, "set").join(
        docs.toDF("leads", "leading_doc"), "leads"
    )
    roots = connected_components(edges, "doc", "leading_doc").toDF("doc", "root")
    n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    return (
        sets.join(link_counts, "set", "left")
        .join(roots, "doc", "left")
        .select("digest", F.coalesce("root", "doc").alias("first"), n_links)
        .filter("n_links > 0")
    )
