"""Deterministic, hash-based random values.

``rand`` and ``sample`` depend on row order and partitioning, so a rerun, or a task retried after
executor loss, may produce different values. These functions hash each row's keys instead.
``purpose`` salts the hash so that draws sharing a seed stay independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FRACTION_BITS = 53


def deterministic_uniform(keys: Sequence[str], seed: int, purpose: str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the keys, seed and purpose."""
    key_hash = F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)
    return F.shiftrightunsigned(key_hash, 64 - FRACTION_BITS) / float(2**FRACTION_BITS)


def choice(keys: Sequence[str], seed: int, purpose: str, n: int) -> Column:
    """Return a deterministic, uniformly distributed integer from 0 to ``n - 1``."""
    return F.floor(deterministic_uniform(keys, seed, purpose) * n)
