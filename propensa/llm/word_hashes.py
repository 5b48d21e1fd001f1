"""Vectorized hashing of words and word n-grams over batches of texts.

A paragraph has only a few dozen words, so NumPy call overhead would dominate if each were hashed
separately. Texts are therefore concatenated and hashed together. Batching never affects a hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from propensa.llm.sketches import mix64

# Sized so that the intermediate arrays fit in the CPU cache.
HASH_BATCH_BYTES = 256 * 1024

# Words up to this length use vectorized eight-byte steps. Longer words are hashed individually.
_SHORT_WORD_BYTES = 24
_PREFIX_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class HashLists:
    """One list of 64-bit hashes per text, stored as flat ``values`` with offsets in ``bounds``."""

    values: np.ndarray
    bounds: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> HashLists:
        indices = np.flatnonzero(mask)
        return HashLists(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> HashLists:
        """Return the distinct values of each list in ascending order."""
        sorted_lists = HashLists(self.values.copy(), self.bounds)
        for hashes in sorted_lists:
            hashes.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.bounds] = True
        return sorted_lists.where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def word_hashes(texts: Sequence[bytes]) -> HashLists:
    """Hash each word in order, after lowercasing A-Z and splitting on ASCII whitespace."""
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, stops = boundaries[::2], boundaries[1::2]
    lengths = stops - starts
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    hashes = lengths.astype(np.uint64) * _GOLDEN_RATIO
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        idx = np.flatnonzero(lengths > offset) if offset else slice(None)
        chunk = (
            uint64_view[starts[idx] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[idx] - offset, 8)]
        )
        hashes[idx] = mix64(hashes[idx] ^ chunk)
    for idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[idx] = xxh3_64_intdigest(joined[starts[idx] : stops[idx]])
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return HashLists(hashes, np.searchsorted(starts, text_starts))


def shingle_hashes(words: HashLists, length: int) -> HashLists:
    """Hash each text's distinct ``length``-word shingles. Shorter texts give one, or none if empty."""
    ngrams = _hash_ngrams(words.values, length)
    is_valid = _has_full_window(words, length)
    for text_index in np.flatnonzero((words.sizes > 0) & (words.sizes < length)):
        start, stop = words.bounds[text_index : text_index + 2]
        ngrams[start], is_valid[start] = (
            xxh3_64_intdigest(words.values[start:stop]),
            True,
        )
    return HashLists(ngrams, words.bounds).where(is_valid).distinct()


def window_hashes(
    words: HashLists, length: int, run_length: int | None = None
) -> HashLists:
    """Hash every sliding window of ``length`` words, in order. Shorter texts have no windows.

    If ``run_length`` is set, each hash is the MinHash of the window's n-grams of that length.
    """
    run_length = run_length or length
    min_hashes = _sliding_reduce(
        _hash_ngrams(words.values, run_length), length - run_length + 1, np.minimum
    )
    return HashLists(min_hashes, words.bounds).where(_has_full_window(words, length))


def _has_full_window(words: HashLists, length: int) -> np.ndarray:
    """Return a mask of the words that start a full window of ``length`` words within their text."""
    return np.repeat(words.bounds[1:] - length, words.sizes) >= np.arange(
        len(words.values)
    )


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ (left >> 29)) * _GOLDEN_RATIO + right

    return mix64(_sliding_reduce(hashes, length, combine_hashes))


def _sliding_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``length`` values, doubling the covered span at every step."""
    values = np.concatenate((values, np.zeros(length - 1, values.dtype)))
    span = 1
    while span < length:
        step = min(span, length - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
