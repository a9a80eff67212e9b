"""Exact top-k search by inner product, using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Candidates and
queries are both hash-partitioned into blocks. Each task sorts one candidate block along every
dimension and searches it for one query block, so nothing is broadcast and task size stays bounded.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import flatten_lists, concat_ranges

# Approximate number of entries read per round of sorted access, across all lists.
_ENTRIES_PER_ROUND = 1024
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if non-finite or too large for a long."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    query_block_size: int = 2048,
    candidate_block_size: int = 16_384,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top candidates per query.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. Ties go to the smaller id,
    and candidates with the query's own id are excluded. Shorter vectors are zero-padded.

    Rows are dropped if their id, their vector or a component is null, or if the vector is so
    large that a score might exceed 62 bits. Duplicate candidates get consecutive ranks.
    Queries are deduplicated; different vectors with the same id share one ranking.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, grid_cols = _assign_blocks(
        _filter_valid_vectors(queries).distinct(), "across", query_block_size
    )
    candidates, grid_rows = _assign_blocks(
        _filter_valid_vectors(candidates), "down", candidate_block_size
    )

    def replicate_to_tiles(df: DataFrame, name: str, num_blocks: int):
        replicated = df.withColumn(
            name, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        return replicated.repartition(grid_cols * grid_rows, "across", "down").groupBy(
            "across", "down"
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidate_block, k)

    tiles = replicate_to_tiles(queries, "down", grid_rows).cogroup(
        replicate_to_tiles(candidates, "across", grid_cols)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.applyInArrow(search, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    max_square = F.aggregate("vector", F.lit(0.0), _accumulate_max_square)
    return df.filter(
        F.col("vec_id").isNotNull() & (max_square * F.size("vector") < 2.0**62)
    )


def _accumulate_max_square(so_far: Column, component: Column) -> Column:
    return F.greatest(so_far, F.coalesce(F.pow(component, 2), F.lit(float("inf"))))


def _assign_blocks(df: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Add a hash-based block id as column ``name``; return the DataFrame and the block count."""
    num_blocks = df.count() // size + 1
    return (
        df.withColumn(name, F.pmod(F.hash("vec_id", "vector"), F.lit(num_blocks))),
        num_blocks,
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to equal-width matrices, in the fastest dtype that stays exact."""
    flattened = [flatten_lists(column) for column in columns]
    width = max(sizes.max(initial=1) for _, sizes in flattened)
    max_abs = max(float(np.abs(values).max(initial=0)) for values, _ in flattened)
    dtype = np.float64 if width * max_abs**2 < 2**53 else np.int64
    matrices = [np.zeros((len(sizes), width), dtype) for _, sizes in flattened]
    for matrix, (values, sizes) in zip(matrices, flattened):
        matrix[np.arange(width) < sizes[:, None]] = values
    return matrices


def _search_tile(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    query_ids = query_block["vec_id"].to_numpy()
    queries, points = _to_matrices(query_block["vector"], candidate_block["vector"])
    ids, scores, _ = threshold_search(
        query_ids, queries, candidate_block["vec_id"].to_numpy(), points, k
    )
    result = {
        "query_id": np.repeat(query_ids, k),
        "vec_id": ids.ravel(),
        "score": scores.ravel(),
    }
    return pa.table(result).filter(pa.array(scores.ravel() != _NO_SCORE, pa.bool_()))


def threshold_search(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top-k ids and scores, and the number of points visited.

    Each dimension is scanned in descending order for a positive weight and ascending order for a
    negative one. Every visited point is fully scored. The values at the current scan depth give an
    upper bound for unseen points, so a query stops once its k-th score exceeds that bound.
    Equality isn't enough, since an unseen point might win the tie.
    """
    top_ids = np.zeros((len(queries), k), np.int64)
    top_scores = np.full((len(queries), k), _NO_SCORE)
    ascending = np.argsort(points, axis=0)
    descending = ascending[::-1]
    step = max(_ENTRIES_PER_ROUND // (2 * points.shape[1]), 1)
    seen = np.zeros(len(points), bool)
    active = np.arange(len(queries))
    depth = 0
    while len(active) and not seen.all():
        weights = queries[active]
        high = descending[depth : depth + step]
        low = ascending[depth : depth + step]
        visited = np.append(
            high[:, (weights >= 0).any(axis=0)], low[:, (weights < 0).any(axis=0)]
        )
        new = np.unique(visited[~seen[visited]])
        seen[new], depth = True, depth + step

        scores = (weights @ points[new].T).astype(np.int64)
        scores[query_ids[active, None] == ids[new]] = _NO_SCORE
        top_ids[active], top_scores[active] = _merge_top_k(
            top_ids[active], top_scores[active], ids[new], scores
        )

        dims = np.arange(points.shape[1])
        upper_bound = weights.clip(min=0) @ points[high[-1], dims]
        upper_bound += weights.clip(max=0) @ points[low[-1], dims]
        active = active[top_scores[active, -1] <= upper_bound.astype(np.int64)]
    return top_ids, top_scores, int(seen.sum())


def _merge_top_k(
    top_ids: np.ndarray, top_scores: np.ndarray, new_ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new ``scores`` into each row's top k and return the ids and scores in rank order."""
    num_rows, k = top_scores.shape
    cutoff = top_scores[:, -1]
    if len(new_ids) > k and (cutoff == _NO_SCORE).any():
        cutoff = np.maximum(cutoff, np.partition(scores, -k, axis=1)[:, -k])
    row, col = np.nonzero(scores >= cutoff[:, None])
    row_ids = np.append(np.repeat(np.arange(num_rows), k), row)
    all_ids = np.append(top_ids, new_ids[col])
    all_scores = np.append(top_scores, scores[row, col])
    order = np.lexsort((all_ids, ~all_scores, row_ids))
    top_idx = order[
        concat_ranges(
            np.searchsorted(row_ids[order], np.arange(num_rows)), np.full(num_rows, k)
        )
    ]
    return all_ids[top_idx].reshape(num_rows, k), all_scores[top_idx].reshape(
        num_rows, k
    )
