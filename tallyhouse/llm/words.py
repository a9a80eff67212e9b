"""Vectorised tokenisation, shingling and word span operations for batches of texts.

Only ASCII characters separate words and only A to Z are lower-cased, so everything operates
directly on UTF-8 bytes. A null text has no words.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.arrays import sizes_to_offsets, concat_ranges, mix64

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A half-open range of word indices: [start, end).
Span = tuple[int, int]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, or empty bytes for a null."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across batches and processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in flat arrays.

    Text ``i`` has the words ``bounds[i]:bounds[i + 1]``. ``data`` holds each text after a line
    feed. ``starts`` and ``ends`` are the byte offsets of words in it, ``origins`` those of texts.
    """

    data: bytes
    origins: np.ndarray
    tokens: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts at ``separators``, which must include the line feed."""
        data = b"\n".join([b"", *texts, b""])
        origins = sizes_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        token_bytes = data.lower().translate(None, separators)
        buffers = map(pa.py_buffer, (sizes_to_offsets(ends - starts), token_bytes))
        tokens = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
        return cls(
            data, origins, tokens, starts, ends, np.searchsorted(starts, origins)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the lower-cased words, returning the distinct words and the indices."""
        encoded = self.tokens.dictionary_encode()
        return encoded.dictionary.to_numpy(False).tolist(), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return the ``word_hashes`` of all lower-cased words."""
        distinct, indices = self.vocabulary()
        return word_hashes(distinct)[indices]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every ``width``-word shingle, and each text's offsets into them.

        A non-empty text with fewer than ``width`` words produces a single shingle of all its words.
        """
        counts, padding = self.counts, width - 1
        padded = np.insert(self.hashes(), np.repeat(self.bounds[1:], padding), 0)
        rolling_hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for offset in range(width):
            rolling_hashes *= _ODD_MULTIPLIER
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        sizes = np.maximum(counts - padding, counts > 0)
        text_starts = sizes_to_offsets(counts + padding)[:-1]
        return mix64(
            rolling_hashes[concat_ranges(text_starts, sizes)]
        ), sizes_to_offsets(sizes)

    def excerpt(self, text_idx: int, span: Span) -> bytes:
        """Return the bytes covered by a word span, clipped to the text's last word."""
        first, last = self._words(text_idx, span)
        return self.data[self.starts[first] : self.ends[last]] if first <= last else b""

    def without(self, text_idx: int, spans: Iterable[Span]) -> bytes:
        """Return a text with the sorted, disjoint ``spans`` removed, keeping surrounding bytes."""
        pieces, position = [], self.origins[text_idx]
        for span in spans:
            first, last = self._words(text_idx, span)
            pieces.append(self.data[position : self.starts[first]])
            position = self.ends[last]
        return b"".join([*pieces, self.data[position : self.origins[text_idx + 1] - 1]])

    def _words(self, text_idx: int, span: Span) -> tuple[int, int]:
        offset = self.bounds[text_idx]
        return offset + span[0], min(offset + span[1], self.bounds[text_idx + 1]) - 1


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    union: list[Span] = []
    for start, end in sorted(spans):
        if union and start <= union[-1][1]:
            union[-1] = (union[-1][0], max(end, union[-1][1]))
        else:
            union.append((start, end))
    return union


def total_span_length(spans: Iterable[Span]) -> int:
    """Return the total length of disjoint spans."""
    return sum(end - start for start, end in spans)
