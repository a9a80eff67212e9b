"""A gap-weighted subsequence kernel between words, and its Nyström approximation.

See Lodhi et al., "Text Classification using String Kernels" (2002), and Williams and Seeger,
"Using the Nyström Method to Speed Up Kernel Machines" (2001). Similarity is based on shared
three-byte subsequences, each weighted by a decay factor per skipped byte. This makes the kernel
robust to single-character insertions and deletions.
"""

import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import sizes_to_offsets, concat_ranges, run_starts

_DECAY = 0.75
# Maximum bytes a subsequence may skip, which keeps the cost linear in word length.
_MAX_GAP = 3
# Exponent applied to the normalised kernel to suppress weak similarities.
_SHARPNESS = 4
_BATCH_BYTES = 8192


@dataclass(frozen=True)
class _Profiles:
    """Sparse unit vectors: ``words[i]`` has the subsequence ``codes[i]`` with ``weights[i]``."""

    words: np.ndarray
    codes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> "_Profiles":
        """Build subsequence profiles, padding each word with spaces to mark its boundaries."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        padded = b"".join([b" %b " % word for word in words])
        data = np.frombuffer(padded, np.uint8).astype(np.int64)
        word_ids = np.repeat(np.arange(len(words)), sizes)
        remaining = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data)) - 1
        keys = []
        for gap in range(_MAX_GAP + 1):
            starts = np.flatnonzero(remaining >= gap + 2)
            base = (
                word_ids[starts] << 28
                | data[starts] << 20
                | data[starts + gap + 2] << 4
                | gap
            )
            keys += [base | data[starts + middle] << 12 for middle in range(1, gap + 2)]
        keys = np.sort(np.concatenate(keys))
        group_starts = run_starts(keys >> 4)
        weights = np.add.reduceat((_DECAY ** np.arange(16))[keys & 15], group_starts)
        word_ids = keys[group_starts] >> 28
        codes = keys[group_starts] >> 4 & 0xFFFFFF
        return cls(
            word_ids,
            codes,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class Landmarks:
    """Landmark words with an inverted index of their subsequences for kernel evaluation."""

    def __init__(self, words: list[bytes]):
        self.words = words
        profiles = _Profiles.of(words)
        order = np.argsort(profiles.codes, kind="stable")
        self._landmarks = profiles.words[order]
        self._weights = profiles.weights[order]
        codes, sizes = np.unique(profiles.codes, return_counts=True)
        # Two-level lookup table from a code to its postings. Row 0 and entry 0 mean "not found".
        prefixes, rows = np.unique(codes >> 8, return_inverse=True)
        self._rows = np.zeros(1 << 16, np.int64)
        self._rows[prefixes] = np.arange(1, len(prefixes) + 1) << 8
        self._entries = np.zeros(len(prefixes) + 1 << 8, np.int32)
        self._entries[rows + 1 << 8 | codes & 255] = np.arange(1, len(codes) + 1)
        self._sizes = np.append(0, sizes)
        self._starts = sizes_to_offsets(self._sizes)

    def project(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ weights`` in batches, for a weight vector or matrix."""
        batch = (
            np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 2)
            // _BATCH_BYTES
        )
        edges = [0, *run_starts(batch)[1:], len(words)]
        return np.concatenate(
            [self.kernel(words[a:b]) @ weights for a, b in zip(edges, edges[1:])]
        )

    def kernel(self, words: list[bytes]) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, with values from 0 to 1."""
        profiles = _Profiles.of(words)
        width = len(self.words)
        entries = self._entries[self._rows[profiles.codes >> 8] | profiles.codes & 255]
        matched = np.flatnonzero(entries)
        sizes = self._sizes[entries[matched]]
        postings = concat_ranges(self._starts[entries[matched]], sizes)
        cells = (
            np.repeat(profiles.words[matched] * width, sizes)
            + self._landmarks[postings]
        )
        products = np.repeat(profiles.weights[matched], sizes) * self._weights[postings]
        cosines = np.bincount(cells, products, len(words) * width).reshape(
            len(words), width
        )
        return math.prod([cosines] * (_SHARPNESS - 1), start=cosines)

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix that maps kernel values to approximate kernel features."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
