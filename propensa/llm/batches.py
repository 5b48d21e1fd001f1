"""Arrow helpers for operators that process text in Python tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propensa.llm.frames import MIB

Batches = Iterable[pa.RecordBatch]

TOKEN_DTYPE = np.dtype("<i4")

# A task clears its cache of encoded chunks once the estimated size exceeds this limit.
MAX_CACHE_BYTES = 128 * MIB
CACHE_ENTRY_BYTES = 120


def split_batches(
    batches: Batches, max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even slices of up to roughly ``max_bytes`` of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split non-empty ``sizes`` into (start, stop) ranges that each total at most about ``limit``."""
    cumulative_sizes = np.cumsum(sizes + 1)
    split_targets = np.linspace(
        0, cumulative_sizes[-1], math.ceil(cumulative_sizes[-1] / limit) + 1
    )
    return pairwise(
        np.unique(np.searchsorted(cumulative_sizes, split_targets, side="right"))
    )


def split_distinct_chunks(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split texts at the byte offsets that ``find_boundaries`` returns for their concatenation.

    Returns the distinct chunks, the dictionary index of each chunk occurrence, and the number of
    chunks per text.
    """
    texts = texts.cast(pa.large_binary())
    offsets, data = _offsets_and_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = is_start[find_boundaries(data)] = True
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(
        texts.type, len(starts) - 1, buffers
    ).dictionary_encode()
    chunk_counts = np.diff(np.searchsorted(starts, offsets))
    distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
    return distinct, chunks.indices.to_numpy(), chunk_counts


def assemble_token_ids(
    encoded_chunks: list[bytes],
    chunk_indices: np.ndarray,
    chunk_counts: np.ndarray,
    eos_id: int,
) -> pa.ListArray:
    """Reassemble encoded chunks from ``split_distinct_chunks`` per text, appending ``eos_id``."""
    dictionary = pa.array(
        [*encoded_chunks, np.array([eos_id], TOKEN_DTYPE).tobytes()], pa.large_binary()
    )
    ordered_chunks = dictionary.take(
        np.insert(chunk_indices, np.cumsum(chunk_counts), len(encoded_chunks))
    )
    offsets, data = _offsets_and_bytes(ordered_chunks)
    token_offsets = (
        offsets[np.r_[0, np.cumsum(chunk_counts + 1)]] // TOKEN_DTYPE.itemsize
    )
    return pa.ListArray.from_arrays(
        pa.array(token_offsets, pa.int32()), data.view(TOKEN_DTYPE)
    )


class ChunkTokenCache:
    """Per-task cache of packed token ids, used to avoid re-encoding repeated chunks."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def ids(self, chunks: list[bytes]) -> list[bytes]:
        if self._size > MAX_CACHE_BYTES:
            self._known, self._size = {}, 0
        cache = self._known
        if misses := [chunk for chunk in chunks if chunk not in cache]:
            encoded = self._encode(misses)
            cache.update(zip(misses, encoded, strict=True))
            self._size += (
                CACHE_ENTRY_BYTES * len(misses)
                + sum(map(len, misses))
                + sum(map(len, encoded))
            )
        return [cache[chunk] for chunk in chunks]


def _offsets_and_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
