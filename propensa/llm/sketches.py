"""Shingling, similarity sketches and locality-sensitive hashing (LSH) banding."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np

MAX_SKETCH_SIZE = 2048
_EMPTY_BIN = np.iinfo(np.uint64).max


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


# Fixed pseudorandom odd numbers, used as hash multipliers and seeds.
_HASH_COEFFICIENTS = (
    mix64(np.arange(1, 2 * MAX_SKETCH_SIZE + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15)
    | 1
)


def split_words(text: bytes) -> list[bytes]:
    """Lowercase A-Z and split on ASCII whitespace."""
    return text.lower().split()


def shingle_set(words: list[bytes], length: int) -> set[tuple[bytes, ...]]:
    """Return all shingles of ``length`` words. Shorter input gives one, and empty input none."""
    return set(zip(*(words[start:] for start in range(min(length, len(words))))))


def minhash(shingles: np.ndarray, size: int) -> np.ndarray:
    """Compute a MinHash signature using ``size`` hash functions (Broder 1997).

    Sketches are only used for candidate generation, so 32 bits suffice and vectorize well.
    """
    shingles, multipliers = shingles.astype(np.uint32), _HASH_COEFFICIENTS[
        :size
    ].astype(np.uint32)
    blocks = (
        shingles[start : start + 1024, None] for start in range(0, len(shingles), 1024)
    )
    return reduce(np.minimum, ((block * multipliers).min(axis=0) for block in blocks))


def fast_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """Compute the fast similarity sketch of a non-empty set (Dahlgaard, Knudsen and Thorup 2017).

    Each round hashes every shingle to a bin, with a value greater than any from earlier rounds,
    and each bin keeps its minimum. Iteration can therefore stop once all bins are filled, which
    takes one round for a large set. From round ``size`` on, each round assigns all shingles to the
    next bin, guaranteeing that none stays empty. Two sketches match in a bin with probability
    equal to their sets' Jaccard similarity, with concentration as tight as independent MinHashes.
    """
    sketch = np.full(size, _EMPTY_BIN, np.uint64)
    rounds_per_batch = math.ceil(size * (math.log(size) + 1) / len(shingles))
    for start in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(shingles ^ _HASH_COEFFICIENTS[rounds])
        bins = np.where(rounds < size, ((hashes >> 32) * size) >> 32, rounds - size)
        values = (rounds << 52) | (hashes & (2**32 - 1))
        np.minimum.at(sketch, bins.ravel().view(np.int64), values.ravel())
        if sketch.max() < _EMPTY_BIN:
            break
    return sketch


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` bands of ``rows`` values. Sets collide if any full band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_size: int) -> Banding:
        """Choose the most rows per band that still reach ``recall`` at ``similarity``."""
        if max_size > MAX_SKETCH_SIZE:
            raise ValueError(
                f"A sketch has at most {MAX_SKETCH_SIZE} values, not {max_size}."
            )
        for rows in range(max_size, 0, -1):
            banding = cls(max_size // rows, rows)
            if banding.collision_chance(similarity) >= recall:
                return banding
        raise ValueError(
            f"{max_size} values cannot give recall {recall} at {similarity}."
        )

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, sketches: np.ndarray) -> np.ndarray:
        """Return a flat array with one 64-bit bucket key per band, for one or more sketches."""
        hashes = mix64(
            sketches.reshape(-1, self.size) ^ _HASH_COEFFICIENTS[: self.size]
        )
        return hashes.reshape(-1, self.rows).sum(axis=1).view(np.int64)
