"""Find target words that are split across multiple tokens, such as "block head"."""

import string
from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import mix64

_CHARACTERS = [
    b"",
    *(character.encode() for character in string.ascii_lowercase + string.digits),
]
# Shorter words must match exactly, since a single edit could turn them into a different word.
_MIN_EDIT_WORD_LENGTH = 4
_SLOT_BITS = 23


def _spellings(word: bytes) -> set[bytes]:
    """Return the word and, if it is long enough, all variants within edit distance 1."""
    if len(word) < _MIN_EDIT_WORD_LENGTH:
        return {word}
    splits = [
        (word[:i], word[i + num_deleted :])
        for i in range(len(word) + 1)
        for num_deleted in (0, 1)
    ]
    return {prefix + char + suffix for prefix, suffix in splits for char in _CHARACTERS}


def _encode_suffixes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's last eight bytes as an integer, along with the word lengths."""
    suffixes = np.array([int.from_bytes(word[-8:]) for word in words], np.uint64)
    return suffixes, np.fromiter(map(len, words), np.uint64, len(words))


def _hash_slots(suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return mix64(mix64(suffixes) + lengths) >> 64 - _SLOT_BITS


class GappedWordIndex:
    """An index of spelling variants that prunes candidates by hashed prefixes and full spellings."""

    def __init__(self, words: list[bytes]):
        self._spellings: set[bytes] = set()
        self._begins, self._whole = np.zeros((2, 1 << _SLOT_BITS), bool)
        for spellings in map(_spellings, words):
            self._spellings |= spellings
            prefixes = {
                spelling[:end]
                for spelling in spellings
                for end in range(1, len(spelling))
            }
            self._begins[_hash_slots(*_encode_suffixes(list(prefixes)))] = True
            self._whole[_hash_slots(*_encode_suffixes(list(spellings)))] = True

    def find(
        self, vocabulary: list[bytes], word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, bytes]]:
        """Yield ``(start, end, spelling)`` for each span of two or more words that forms a spelling.

        ``word_ids`` are indices into ``vocabulary``. Spans never cross the text boundaries in ``offsets``.
        """
        suffixes, lengths = _encode_suffixes(vocabulary)
        positions = np.flatnonzero((lengths > 0)[word_ids])
        word_ids, offsets = word_ids[positions], np.searchsorted(positions, offsets)
        is_boundary = np.zeros(len(word_ids) + 1, bool)
        is_boundary[offsets] = True
        starts = np.flatnonzero(
            self._begins[_hash_slots(suffixes, lengths)][word_ids] & ~is_boundary[1:]
        )
        span_suffixes, span_lengths, num_words = (
            suffixes[word_ids[starts]],
            lengths[word_ids[starts]],
            1,
        )
        while len(starts):
            next_ids, num_words = word_ids[starts + num_words], num_words + 1
            span_suffixes = span_suffixes << 8 * lengths[next_ids] | suffixes[next_ids]
            span_lengths = span_lengths + lengths[next_ids]
            slots = _hash_slots(span_suffixes, span_lengths)
            for start in starts[self._whole[slots]].tolist():
                candidate = b"".join(
                    [
                        vocabulary[word_id]
                        for word_id in word_ids[start : start + num_words].tolist()
                    ]
                )
                if candidate in self._spellings:
                    yield positions[start], positions[
                        start + num_words - 1
                    ] + 1, candidate
            can_extend = self._begins[slots] & ~is_boundary[starts + num_words]
            starts = starts[can_extend]
            span_suffixes = span_suffixes[can_extend]
            span_lengths = span_lengths[can_extend]
