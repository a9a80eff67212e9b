"""Test vectorised tokenisation, shingling and span removal against plain Python."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.documents import text_slices
from tallyhouse.llm.words import NOT_ALPHANUMERIC, Words, merged, encode_utf8

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé1_ \t\n\x0b\x00\xa0😀", max_size=30), max_size=6
)


@given(TEXTS_STRATEGY)
def test_tokenisation_matches_regex(texts):
    encoded_texts = encode_utf8(pa.array(texts, pa.string()))
    words = Words.of(encoded_texts, NOT_ALPHANUMERIC)
    expected = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        for text in encoded_texts
    ]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.tokens.to_pylist() == sum(expected, [])


@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingles_map_one_to_one_to_hashes(texts, width):
    encoded_texts = encode_utf8(pa.array(texts, pa.string()))
    hashes, _ = Words.of(encoded_texts).shingles(width)
    word_lists = [words for text in encoded_texts if (words := text.lower().split())]
    expected = [
        tuple(w[i : i + width])
        for w in word_lists
        for i in range(max(len(w) - width + 1, 1))
    ]
    assert len(hashes) == len(expected)
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_span_removal_and_excerpts_preserve_case_and_whitespace():
    words = Words.of([b"skip", " Één\ttwo  Three\nfour five ".encode()])
    assert words.without(1, [(1, 3), (4, 5)]).decode() == " Één\t\nfour  "
    assert words.excerpt(1, (2, 99)) == b"Three\nfour five"
    assert words.excerpt(0, (5, 9)) == b""


def test_merges_overlapping_and_adjacent_spans():
    assert merged([(5, 6), (0, 3), (1, 2), (3, 4)]) == [(0, 4), (5, 6)]


def test_text_slices_split_batch_into_bounded_chunks():
    texts = pa.array(["x" * 600_000, None, "y" * 5_000_000, "z"])
    assert list(text_slices(texts)) == [slice(0, 3), slice(3, 4)]
