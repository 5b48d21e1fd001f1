from __future__ import annotations

from itertools import chain, product

from hypothesis import example, given, settings
from hypothesis import strategies as st

from propensa.llm.word_hashes import shingle_hashes, window_hashes, word_hashes
from tests.llm.texts import EDGE_CASE_TEXTS, shingles

TEXT_FRAGMENTS = [*"aAbéÉ\0\x08\x0e \t\n\x0b\x0c\r\xa0", " ", "sevenup", "x" * 23]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=8
)
NON_NULL_EDGE_CASE_TEXTS = [text or "" for text in EDGE_CASE_TEXTS] * 2


def hash_words(texts):
    return word_hashes([text.encode() for text in texts])


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
@example(NON_NULL_EDGE_CASE_TEXTS, 1)
@example(["x" * length + suffix for length in range(40) for suffix in "ab\0"], 1)
def test_window_hashes_match_iff_words_match(texts, length):
    words_per_text = [text.encode().lower().split() for text in texts]
    windows = [
        list(zip(*(words[start:] for start in range(length))))
        for words in words_per_text
    ]
    actual = window_hashes(hash_words(texts), length)
    assert actual.sizes.tolist() == list(map(len, windows))
    pairs = set(zip(chain(*windows), actual.values))
    assert len(pairs) == len(set(chain(*windows))) == len(set(actual.values))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
@example(NON_NULL_EDGE_CASE_TEXTS, 5)
def test_shingle_hashes_preserve_intersection_sizes(texts, length):
    actual = shingle_hashes(hash_words(texts), length)
    expected = [shingles(text, length) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    overlaps = [
        len(left & right) for left, right in product(map(set, actual), repeat=2)
    ]
    assert overlaps == [
        len(left & right) for left, right in product(expected, repeat=2)
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.integers(1, 4))
def test_anchor_is_min_ngram_hash_in_window_regardless_of_batching(
    texts, ngram_length, n_ngrams
):
    batch_anchors = window_hashes(
        hash_words(texts), ngram_length + n_ngrams - 1, ngram_length
    )
    for text, anchors in zip(texts, batch_anchors, strict=True):
        (ngram_hashes,) = window_hashes(hash_words([text]), ngram_length)
        starts = range(len(ngram_hashes) - n_ngrams + 1)
        assert anchors.tolist() == [
            min(ngram_hashes[start : start + n_ngrams]) for start in starts
        ]


def test_window_hashes_depend_on_word_order():
    texts = [" ".join(words) for words in product("ab", repeat=14)]
    assert len(set(window_hashes(hash_words(texts), 14).values)) == len(texts)
