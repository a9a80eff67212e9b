"""All-pairs similarity search over sliding windows of excerpts from different documents.

The filters have no false negatives. Identical windows are deduplicated, a window must share enough
shingles with other documents, and a candidate must contain one of its rarest (prefix filtering).
Once matched, a window is only compared with candidates that could extend its match.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import sizes_to_offsets, concat_ranges, run_starts, mix64
from tallyhouse.llm.similarity import Jaccard

# Batch sizes for windows and their candidate matches, which bound memory use per step.
_WINDOWS_AT_ONCE = 1024
_PARTNERS_AT_ONCE = 192


def find_repeated_spans(
    shingles: np.ndarray,
    sizes: np.ndarray,
    doc_ids: np.ndarray,
    has_duplicate: np.ndarray,
    window_words: int,
    width: int,
    threshold: Jaccard,
) -> list[tuple]:
    """Return ``(excerpt, start, end, source)`` for spans with a near-duplicate in another document.

    ``shingles`` holds the shingles of the excerpts, concatenated in ``doc_ids`` order. ``sizes``
    gives their word counts, and ``has_duplicate`` flags those that recur in a later document.
    ``source`` is an excerpt of an earlier document, or None for spans that are only reported.
    """
    bounds = sizes_to_offsets(sizes)
    counts = sizes - window_words + 1
    starts = concat_ranges(bounds[:-1], counts)
    excerpt = np.repeat(np.arange(len(sizes)), counts)
    ranks = np.searchsorted(doc_ids, doc_ids)
    doc = ranks[excerpt]
    last_ranks = np.where(has_duplicate, len(sizes), ranks)

    hashes = _window_hashes(shingles, width)[starts]
    group, first, shared = _group_equal_values(hashes, doc, last_ranks[excerpt])
    is_later = doc > doc[first[group]]
    exact = np.flatnonzero(shared[group])
    source = np.where(is_later, excerpt[first[group]], -1)
    matches = [(starts[exact], starts[exact] + window_words, source[exact])]

    shingle_docs = (
        np.repeat(values, sizes)[: len(shingles)] for values in (ranks, last_ranks)
    )
    tokens, is_shared, previous = _rank_by_rarity(shingles, *shingle_docs)
    num_distinct, num_shared = (
        _count_distinct(previous, mask, width)[starts[first]]
        for mask in (np.ones(len(tokens), bool), is_shared[tokens])
    )
    candidates = np.flatnonzero(num_shared >= threshold.least_partner(num_distinct))
    if len(candidates):
        min_size = num_distinct[candidates].min()
        candidates = candidates[
            threshold.reached(
                num_shared[candidates], num_distinct[candidates] + min_size
            )
        ]
    if len(candidates):
        candidates = candidates[np.argsort(first[candidates])]
        window_ids = first[candidates]
        windows = sliding_window_view(tokens, width)[starts[window_ids]]
        first_match, *extents = _matches(
            windows, doc[window_ids], shared[candidates], is_shared, threshold
        )
        row = np.full(len(first), -1)
        row[candidates] = np.arange(len(candidates))
        originals = np.flatnonzero(~is_later & (row[group] >= 0))
        offset = starts[originals]
        row = row[group[originals]]
        sources = np.full(len(row), -1), excerpt[window_ids[first_match[row]]]
        for (low, high), source in zip(extents, sources):
            spans = np.stack(
                [
                    offset + low[row],
                    offset + high[row] + window_words - width + 1,
                    source,
                ]
            )
            matches.append(spans[:, high[row] >= 0])
    return _merge_spans_by_source(*map(np.concatenate, zip(*matches)), bounds)


def _window_hashes(shingles: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each window by combining runs of doubling length."""
    hashes, length = shingles, 1
    while step := min(length, width - length):
        hashes = mix64(hashes[:-step] * np.uint64(3) + hashes[step:])
        length = length + step
    return hashes


def _group_equal_values(
    values: np.ndarray, doc: np.ndarray, last_doc: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each value's group id, each group's first index, and whether documents share it."""
    _, first, group = np.unique(values, return_index=True, return_inverse=True)
    return group, first, np.bincount(group, last_doc > doc[first[group]]) > 0


def _rank_by_rarity(
    shingles: np.ndarray, doc: np.ndarray, last_doc: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return shingle ranks (rarest first), a shared flag per rank, and previous occurrences."""
    order = np.argsort(shingles, kind="stable")
    group_starts = run_starts(shingles[order])
    counts = np.diff(group_starts, append=len(order))
    is_shared = (
        np.maximum.reduceat(last_doc[order], group_starts) > doc[order[group_starts]]
    )
    rarity_order = np.argsort(counts * is_shared, kind="stable")
    ranks = np.empty_like(counts)
    ranks[rarity_order] = np.arange(len(rarity_order))
    tokens = np.empty(len(order), np.int32)
    previous = np.empty_like(order)
    tokens[order], previous[order[1:]] = np.repeat(ranks, counts), order[:-1]
    previous[order[group_starts]] = -1
    return tokens, is_shared[rarity_order], previous


def _count_distinct(previous: np.ndarray, mask: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct shingles selected by ``mask`` in the window starting at each position."""
    positions = np.flatnonzero(mask)
    size = len(previous) + 1
    starts = np.maximum(previous[positions], positions - width) + 1
    return np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(positions + 1, minlength=size)
    )


def _padded_unique_rows(windows: np.ndarray, sentinel: int) -> np.ndarray:
    """Sort and deduplicate each row, padding with ``sentinel``, which must exceed all values."""
    ordered = np.sort(windows, axis=1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = sentinel
    return np.sort(ordered, axis=1)


def _indicator_matrix(columns: np.ndarray, count: int) -> np.ndarray:
    """Multi-hot encode each row of ``columns``. Column 0 is reserved for missing values."""
    matrix = np.zeros((len(columns), count + 1), np.float32)
    matrix[np.arange(len(columns))[:, None], columns] = 1
    matrix[:, 0] = 0
    return matrix


def _iter_batches(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _matches(
    windows: np.ndarray,
    doc: np.ndarray,
    has_duplicate: np.ndarray,
    is_shared: np.ndarray,
    threshold: Jaccard,
) -> tuple[np.ndarray, ...]:
    """Return each window's first match and two match extents. Windows must be in document order.

    An extent runs from the first to the last shingle found in a similar window. One covers matches
    in any other document, the other only earlier documents. With no match, an extent ends at -1.
    """
    (count, width), sentinel = windows.shape, len(is_shared)
    sets = _padded_unique_rows(windows, sentinel)
    offsets = np.arange(width)
    sizes = np.count_nonzero(sets != sentinel, axis=1).astype(np.int32)
    shared_lookup = np.append(
        np.where(is_shared, np.arange(sentinel), sentinel), sentinel
    )
    probes = shared_lookup[sets[:, : width - threshold.least_partner(width) + 1]]
    first_match = np.full(count, -1)
    token_to_col = np.zeros(sentinel + 1, np.int32)
    repeated, removed = (np.repeat([[width], [-1]], count, axis=1) for _ in range(2))
    active = np.arange(count)
    is_done = np.zeros(count, bool)
    for candidates in _iter_batches(np.arange(count), _PARTNERS_AT_ONCE):
        tokens = np.sort(windows[candidates], axis=None)
        tokens = tokens[run_starts(tokens)]
        token_to_col[tokens] = np.arange(1, len(tokens) + 1)
        candidate_matrix = _indicator_matrix(
            token_to_col[windows[candidates]], len(tokens)
        )
        for rows in _iter_batches(
            active[token_to_col[probes[active]].any(axis=1)], _WINDOWS_AT_ONCE
        ):
            columns = token_to_col[windows[rows]]
            eligible = np.count_nonzero(columns, axis=1) >= threshold.least_partner(
                sizes[rows]
            )
            rows, columns = rows[eligible], columns[eligible]
            overlap = (
                _indicator_matrix(columns, len(tokens)) @ candidate_matrix.T
            ).astype(np.int32)
            similar = threshold.reached(overlap, sizes[rows, None] + sizes[candidates])
            similar &= (doc[rows, None] != doc[candidates]) | has_duplicate[candidates]
            matched = similar.any(axis=1)
            rows = rows[matched]
            columns = columns[matched]
            similar = similar[matched]
            first_match[rows] = np.where(
                first_match[rows] < 0, candidates[similar.argmax(1)], first_match[rows]
            )
            earlier = similar & (doc[rows, None] > doc[candidates])
            for (low, high), pairs in ((repeated, similar), (removed, earlier)):
                found = (
                    np.take_along_axis(
                        pairs.astype(np.float32) @ candidate_matrix, columns, 1
                    )
                    > 0
                )
                low[rows] = np.minimum(
                    low[rows], np.where(found, offsets, width).min(axis=1)
                )
                high[rows] = np.maximum(
                    high[rows], np.where(found, offsets, -1).max(axis=1)
                )
            outside = (offsets < repeated[0, rows, None]) | (
                offsets > repeated[1, rows, None]
            )
            unmatched = np.where(
                outside, shared_lookup[windows[rows]], sentinel
            ).astype(np.int32)
            probes[rows] = _padded_unique_rows(unmatched, sentinel)[
                :, : probes.shape[1]
            ]
            is_done[rows] = probes[rows, 0] == sentinel
        token_to_col[tokens] = 0
        active = active[~is_done[active]]
        if not len(active):
            break
    return first_match, repeated, removed


def _merge_spans_by_source(
    starts: np.ndarray, ends: np.ndarray, sources: np.ndarray, bounds: np.ndarray
) -> list[tuple]:
    """Merge overlapping spans per source and make their offsets relative to their excerpt."""
    if not len(starts):
        return []
    shift = (sources + 1) * bounds[-1]
    order = np.argsort(starts + shift)
    starts = starts[order]
    ends = ends[order]
    sources = sources[order]
    shift = shift[order]
    max_end = np.maximum.accumulate(ends + shift)
    group_starts = np.flatnonzero(np.append(True, (starts + shift)[1:] >= max_end[:-1]))
    starts = starts[group_starts]
    ends = np.maximum.reduceat(ends, group_starts)
    sources = sources[group_starts]
    excerpts = np.searchsorted(bounds, starts, "right") - 1
    spans = np.column_stack(
        [excerpts, starts - bounds[excerpts], ends - bounds[excerpts], sources]
    )
    return [
        (*span, source if source >= 0 else None) for *span, source in spans.tolist()
    ]
