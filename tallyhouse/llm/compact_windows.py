"""Compute MinHash signatures for all long token spans without enumerating the spans.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). The Cartesian tree of a text's token hashes has the minimum hash
at its root, with subtrees built from the tokens on either side. A node and its subtree form a
*compact window*: every span in the subtree that includes the node has its hash as the minimum.
"""

import numpy as np

from tallyhouse.llm.arrays import run_starts, mix64

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# Multiplying by this modulo 2^32 gives an invertible hash of a token's position.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return rows ``left``, ``node`` and ``right`` for subtrees of at least ``width`` tokens.

    Results are sorted by node. ``offsets`` delimits the texts, whose trees are built together,
    level by level. Ties are broken by hashed position so repeated tokens still give a shallow tree.
    """
    position_hashes = np.arange(len(hashes) + 1, dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    keys = np.append(hashes & ~_LOW_32_MASK, _LOW_32_MASK) | position_hashes
    subtrees = np.column_stack([offsets[:-1], offsets[1:]])
    levels = [np.zeros((3, 0), np.int64)]
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= width]):
        min_keys = np.minimum.reduceat(keys, subtrees.ravel())[::2]
        (left, right), node = subtrees.T, (
            min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK
        ).view(np.int64)
        levels.append(np.stack([left, node, right]))
        subtrees = np.column_stack([left, node, node + 1, right]).reshape(-1, 2)
    windows = np.hstack(levels)
    return windows[:, np.argsort(windows[1])]


def signature_intervals(
    tokens: np.ndarray, offsets: np.ndarray, width: int, seeds: range
) -> tuple[np.ndarray, np.ndarray]:
    """Group spans of ``width`` tokens by their MinHash signature across ``seeds``.

    For one seed, the start positions of a compact window's spans form an interval. Intersecting
    these across seeds gives intervals with a constant signature. Returns the first start position
    of each interval and a combined hash of its signature.
    """
    seed_intervals = []
    for seed in seeds:
        hashes = mix64(tokens + np.uint64(seed))
        left, node, _ = compact_windows(hashes, offsets, width)
        seed_intervals.append((np.maximum(left, node - width + 1), hashes[node]))
    starts = np.sort(np.concatenate([seed_starts for seed_starts, _ in seed_intervals]))
    starts = starts[run_starts(starts)]
    minhashes = [
        minima[np.searchsorted(seed_starts, starts, "right") - 1]
        for seed_starts, minima in seed_intervals
    ]
    return starts, np.sum([mix64(minima) for minima in minhashes], axis=0)
